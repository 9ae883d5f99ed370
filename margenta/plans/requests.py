"""Answering the chat client's logged report requests in bulk.

Each request names a report and carries raw arguments.  The arguments are
first resolved into the ones the report applies (defaults, clamping, empty
filters, search patterns).  The batch answers are then computed once per
distinct effective argument set and joined back to the requests, so a
thousand requests for the same month and filters cost one ranking.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import (
    MONEY,
    account_line,
    core_line,
    line_gp,
    pct,
    sum_money,
    sum_where,
    tfa_line,
)
from margenta.functions.months import month_cutoff_col, utc_date
from margenta.operators.text_match import match_contains
from margenta.plans.accounts import ACCOUNT_KEYS, PRODUCT_KEYS
from margenta.plans.common import write_table
from margenta.sources.periods import resolve_periods
from margenta.sources.tables import read_control, read_lines, read_requests

REPORTS = [
    "margin_summary",
    "margin_history",
    "channel_performance",
    "subgroup_performance",
    "regional_performance",
    "tfa_analysis",
    "price_realization",
    "margin_bridge",
    "account_history",
    "tfa_conversion_status",
    "top_customers",
    "product_performance",
    "report_config",
]

LOOKBACK_REPORTS = ["margin_history", "account_history"]
LIMIT_CAPS = {"top_customers": 100, "product_performance": 50}


def _clamped(c: Column, low: int, high: int, default: int) -> Column:
    return F.when(c.isNull(), F.lit(default)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def _given(c: Column) -> Column:
    """The text as given, or null when missing or empty; nothing is trimmed."""
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def request_arguments(requests: DataFrame, current_period: str | None) -> DataFrame:
    """The effective arguments of every logged request."""
    report = F.col("report")
    months = F.when(report.isin(LOOKBACK_REPORTS), _clamped(F.col("months"), 1, 24, 6))
    limit = F.when(report == "top_customers", _clamped(F.col("row_limit"), 1, 100, 20)).when(
        report == "product_performance", _clamped(F.col("row_limit"), 1, 50, 20)
    )
    month = F.when(
        report.isin("top_customers", "product_performance"),
        F.coalesce(_given(F.col("period_month")), F.lit(current_period)),
    )
    channel = F.when(report.isin("subgroup_performance", "top_customers"), _given(F.col("channel")))
    region = F.when(report == "top_customers", _given(F.col("region")))
    pattern = F.when(
        report == "account_history",
        F.when(F.col("account_name").isNotNull(), F.concat(F.lit("%"), F.col("account_name"), F.lit("%"))),
    ).when(
        report == "product_performance",
        F.when(_given(F.col("product_search")).isNotNull(), F.concat(F.lit("%"), F.col("product_search"), F.lit("%"))),
    )
    runnable = report.isin(REPORTS) & ~((report == "account_history") & F.col("account_name").isNull())
    return requests.select(
        "request_id",
        "report",
        utc_date("requested_at").alias("as_of"),
        months.cast(IntegerType()).alias("months"),
        limit.cast(IntegerType()).alias("row_limit"),
        month.alias("period_month"),
        channel.alias("channel"),
        region.alias("region"),
        pattern.alias("search_pattern"),
        F.coalesce(runnable, F.lit(False)).alias("runnable"),
    )


def request_arguments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = resolve_periods(read_control(spark, tables_dir))
    return request_arguments(read_requests(spark, tables_dir), periods.current)


def report_request_usage(requests: DataFrame) -> DataFrame:
    """Daily requests per report, with how many were clamped, defaulted or unusable."""
    report = F.col("report")
    months, limit = F.col("months"), F.col("row_limit")
    lookback = report.isin(LOOKBACK_REPORTS)
    clamped = (lookback & months.isNotNull() & ((months < 1) | (months > 24))) | (
        (report == "top_customers") & limit.isNotNull() & ((limit < 1) | (limit > 100))
    ) | ((report == "product_performance") & limit.isNotNull() & ((limit < 1) | (limit > 50)))
    defaulted = (lookback & months.isNull()) | (report.isin(list(LIMIT_CAPS)) & limit.isNull())
    unusable = (report == "account_history") & F.col("account_name").isNull()
    counts = requests.groupBy(utc_date("requested_at").alias("request_date"), "report").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(clamped, 1)).alias("clamped"),
        F.count(F.when(defaulted, 1)).alias("defaulted"),
        F.count(F.when(unusable, 1)).alias("unusable"),
    )
    return counts.select("request_date", "report", *[F.col(c).cast(LongType()) for c in ("requests", "clamped", "defaulted", "unusable")])


def report_request_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_request_usage(read_requests(spark, tables_dir))


def margin_history_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every margin-history request answered with its own look-back and date.

    Requests share few distinct cutoff months, and the fact table has one
    row per month after aggregation: the months are matched to the distinct
    cutoffs (two small sets), then joined back to the requests by cutoff.
    """
    asked = requests.where(F.col("report") == "margin_history").select(
        "request_id",
        month_cutoff_col(utc_date("requested_at"), _clamped(F.col("months"), 1, 24, 6)).alias("_cutoff"),
    )
    cutoffs = asked.select("_cutoff").distinct()
    core = core_line()
    monthly = lines.groupBy("period_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        sum_money("sales_amt").alias("revenue"),
        sum_money("cogs_amt").alias("cogs"),
        sum_money(line_gp()).alias("gp"),
        sum_where(core, line_gp()).alias("_core_gp"),
        sum_where(core, "sales_amt").alias("_core_rev"),
        sum_where(tfa_line(), line_gp()).alias("_tfa_gp"),
    )
    per_cutoff = cutoffs.join(monthly, F.col("period_month") >= F.col("_cutoff"))
    return asked.join(per_cutoff, "_cutoff").select(
        "request_id",
        "period_month",
        F.col("row_count").cast(LongType()),
        "revenue",
        "cogs",
        "gp",
        pct("gp", "revenue").alias("blended_margin_pct"),
        pct("_core_gp", "_core_rev").alias("core_margin_pct"),
        pct("_tfa_gp", "revenue").alias("tfa_drag_pp"),
    )


def margin_history_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_history_requests(read_lines(spark, tables_dir), read_requests(spark, tables_dir))


def account_history_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every account-history request answered with its own name, look-back and date.

    Monthly account rows are built once and dealt over the tasks by name, as are the
    names that each distinct search finds.  A search such as the empty one finds every
    account, and many requests share it: their ids come to each task as a small table and
    multiply its rows there at the very end, so the answers are never moved or gathered by search.
    """
    asked = requests.where((F.col("report") == "account_history") & F.col("account_name").isNotNull()).select(
        "request_id",
        F.col("account_name").alias("_search"),
        month_cutoff_col(utc_date("requested_at"), _clamped(F.col("months"), 1, 24, 6)).alias("_cutoff"),
    )
    groups = (
        lines.where(account_line() & F.col("parentname").isNotNull())
        .groupBy("period_month", *ACCOUNT_KEYS)
        .agg(
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
            sum_money(line_gp()).alias("gp"),
            sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
            F.count_distinct("item_sn2").alias("distinct_products"),
            sum_money("sales_qty").alias("total_qty"),
        )
        .withColumn("margin_pct", pct("gp", "revenue"))
    )
    groups = write_table(lines.sparkSession, groups, "account_months")
    names = groups.select("parentname").distinct()
    matched = match_contains(asked.select("_search").distinct(), "_search", names, ["parentname"])
    # A fixed number of parts: few bytes here become many rows below, so the parts must not be merged for their size.
    parts = 8 * lines.sparkSession.sparkContext.defaultParallelism
    found = matched.select("_search", "parentname").repartition(parts, "parentname").join(groups.repartition(parts, "parentname"), "parentname")
    same = asked.groupBy("_search", "_cutoff").agg(F.collect_list("request_id").alias("_ids"))
    return found.join(F.broadcast(same), "_search").where(F.col("period_month") >= F.col("_cutoff")).select(
        F.explode("_ids").alias("request_id"),
        "period_month",
        "parentname",
        "customer_type",
        "customer_subtype",
        "customer_tier",
        F.col("price_branch_region").alias("region"),
        "revenue",
        "cogs",
        "gp",
        "margin_pct",
        "tfa_gp",
        F.col("distinct_products").cast(LongType()),
        "total_qty",
    )


def account_history_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_history_requests(read_lines(spark, tables_dir), read_requests(spark, tables_dir))


def _ranked(rows: DataFrame, tuple_keys: list[str], order: list[Column], cap: int) -> DataFrame:
    """Rank rows within each argument set and keep the first ``cap`` (a per-task top-k first)."""
    w = Window.partitionBy(*tuple_keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)


def _lines_of_asked_months(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """Lines of the months in ``asked``, by a literal filter that prunes the scan.

    Only asked months that have lines reach the driver, so never more than the table has months.
    """
    present = lines.select(F.col("period_month").alias("_month")).distinct()
    months = asked.select("_month").distinct().join(present, "_month").collect()
    return lines.where(F.col("period_month").isin([r["_month"] for r in months]))


def top_customers_requests(lines: DataFrame, requests: DataFrame, current_period: str | None) -> DataFrame:
    """Every top-customers request answered with its own month, filters and limit.

    Account rows are aggregated once for the requested months.  Each row is
    offered to the four filter shapes it can satisfy (no filter, region only,
    channel only, both), keyed by the upper-cased values, so every distinct
    filter set finds its rows by an equi-join and is ranked once.
    """
    asked = requests.where(F.col("report") == "top_customers").select(
        "request_id",
        F.coalesce(_given(F.col("period_month")), F.lit(current_period)).alias("_month"),
        F.upper(_given(F.col("region"))).alias("_region"),
        F.upper(_given(F.col("channel"))).alias("_channel"),
        _clamped(F.col("row_limit"), 1, 100, 20).alias("_limit"),
    )
    key = ["_month", "_has_region", "_region_key", "_has_channel", "_channel_key"]
    wanted = asked.select(
        "_month",
        F.col("_region").isNotNull().alias("_has_region"),
        F.coalesce("_region", F.lit("")).alias("_region_key"),
        F.col("_channel").isNotNull().alias("_has_channel"),
        F.coalesce("_channel", F.lit("")).alias("_channel_key"),
    ).distinct()
    groups = (
        _lines_of_asked_months(lines, asked)
        .where(core_line())
        .groupBy("period_month", *ACCOUNT_KEYS)
        .agg(
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
            sum_money(line_gp()).alias("gp"),
            F.count_distinct("item_sn2").alias("distinct_products"),
        )
    )
    region, channel = F.upper(F.col("price_branch_region")), F.upper(F.col("customer_type"))
    shapes = F.array(
        F.struct(F.lit(False).alias("r"), F.lit("").alias("rk"), F.lit(False).alias("c"), F.lit("").alias("ck")),
        F.struct(F.lit(True).alias("r"), region.alias("rk"), F.lit(False).alias("c"), F.lit("").alias("ck")),
        F.struct(F.lit(False).alias("r"), F.lit("").alias("rk"), F.lit(True).alias("c"), channel.alias("ck")),
        F.struct(F.lit(True).alias("r"), region.alias("rk"), F.lit(True).alias("c"), channel.alias("ck")),
    )
    offered = (
        groups.select("*", F.explode(shapes).alias("_shape"))
        .where(F.col("_shape.rk").isNotNull() & F.col("_shape.ck").isNotNull())
        .select(
            F.col("period_month").alias("_month"),
            F.col("_shape.r").alias("_has_region"),
            F.col("_shape.rk").alias("_region_key"),
            F.col("_shape.c").alias("_has_channel"),
            F.col("_shape.ck").alias("_channel_key"),
            *ACCOUNT_KEYS,
            "revenue",
            "cogs",
            "gp",
            "distinct_products",
        )
        .join(wanted, key, "left_semi")
    )
    order = [F.col("revenue").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in ACCOUNT_KEYS]
    ranked = _ranked(offered, key, order, max(LIMIT_CAPS["top_customers"], 1))
    keyed = asked.select(
        "request_id",
        "_month",
        F.col("_region").isNotNull().alias("_has_region"),
        F.coalesce("_region", F.lit("")).alias("_region_key"),
        F.col("_channel").isNotNull().alias("_has_channel"),
        F.coalesce("_channel", F.lit("")).alias("_channel_key"),
        "_limit",
    )
    return keyed.join(ranked, key).where(F.col("rank") <= F.col("_limit")).select(
        "request_id",
        F.col("rank").cast(IntegerType()),
        "parentname",
        "customer_type",
        "customer_subtype",
        "customer_tier",
        F.col("price_branch_region").alias("region"),
        "revenue",
        "cogs",
        "gp",
        pct("gp", "revenue").alias("margin_pct"),
        F.col("distinct_products").cast(LongType()),
    )


def top_customers_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = resolve_periods(read_control(spark, tables_dir))
    return top_customers_requests(read_lines(spark, tables_dir), read_requests(spark, tables_dir), periods.current)


def product_performance_requests(lines: DataFrame, requests: DataFrame, current_period: str | None) -> DataFrame:
    """Every product-performance request answered with its own search, month and limit.

    The search tests item code, name and family, which are the grouping keys,
    so product rows are aggregated once per requested month and stored.  Each
    distinct search is matched once with each distinct product, whatever the months, by an n-gram equi-join.
    """
    asked = requests.where(F.col("report") == "product_performance").select(
        "request_id",
        F.coalesce(_given(F.col("period_month")), F.lit(current_period)).alias("_month"),
        _given(F.col("product_search")).alias("_search"),
        _clamped(F.col("row_limit"), 1, 50, 20).alias("_limit"),
    )
    groups = (
        _lines_of_asked_months(lines, asked)
        .where(core_line() & (F.col("sales_amt") > 0))
        .groupBy("period_month", *PRODUCT_KEYS)
        .agg(
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
            sum_money(line_gp()).alias("gp"),
            sum_money("sales_qty").alias("total_qty"),
            F.count_distinct("parentname").alias("customer_count"),
        )
        .withColumnRenamed("period_month", "_month")
    )
    groups = write_table(lines.sparkSession, groups, "asked_products")
    tuples = asked.select("_month", "_search").distinct()
    searched_texts = {k: f"_{k}" for k in ("item_sn2", "item_name", "master2")}
    products = groups.select(*searched_texts).distinct().withColumnsRenamed(searched_texts)
    searches = tuples.select("_search").where(F.col("_search").isNotNull()).distinct()
    pairs = match_contains(searches, "_search", products, list(searched_texts.values()))
    matched = tuples.withColumnRenamed("_month", "_asked_month").join(pairs, "_search")
    same = [F.col(k).eqNullSafe(F.col(c)) for k, c in searched_texts.items()]
    searched = groups.join(matched, reduce(and_, same, F.col("_month") == F.col("_asked_month"))).select(*groups.columns, "_search")
    unsearched = tuples.where(F.col("_search").isNull()).join(groups, "_month")
    offered = searched.unionByName(unsearched)
    order = [F.col("revenue").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in PRODUCT_KEYS]
    ranked = _ranked(offered, ["_month", "_search"], order, LIMIT_CAPS["product_performance"])
    answers = ranked.withColumnRenamed("_month", "_answer_month").withColumnRenamed("_search", "_answer_search")
    return (
        asked.join(
            answers,
            (F.col("_month") == F.col("_answer_month")) & F.col("_search").eqNullSafe(F.col("_answer_search")),
        )
        .where(F.col("rank") <= F.col("_limit"))
        .select(
            "request_id",
            F.col("rank").cast(IntegerType()),
            *PRODUCT_KEYS,
            "revenue",
            "cogs",
            "gp",
            pct("gp", "revenue").alias("margin_pct"),
            F.col("total_qty").cast(MONEY),
            F.col("customer_count").cast(LongType()),
        )
    )


def product_performance_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = resolve_periods(read_control(spark, tables_dir))
    return product_performance_requests(read_lines(spark, tables_dir), read_requests(spark, tables_dir), periods.current)


# DuckDB statements restating the reports above.
_KNOWN = ", ".join(sql.quote(r) for r in REPORTS)
REQUEST_ARGUMENTS_SQL = f"""
SELECT request_id, report, CAST(timezone('UTC', requested_at) AS DATE) AS as_of,
       CASE WHEN report IN ('margin_history', 'account_history') THEN CASE WHEN months IS NULL THEN 6 ELSE least(greatest(months, 1), 24) END END AS months,
       CAST(CASE WHEN report = 'top_customers' THEN CASE WHEN row_limit IS NULL THEN 20 ELSE least(greatest(row_limit, 1), 100) END
            WHEN report = 'product_performance' THEN CASE WHEN row_limit IS NULL THEN 20 ELSE least(greatest(row_limit, 1), 50) END END AS INT) AS row_limit,
       CASE WHEN report IN ('top_customers', 'product_performance')
            THEN coalesce(nullif(period_month, ''), (SELECT current_period FROM report_control)) END AS period_month,
       CASE WHEN report IN ('subgroup_performance', 'top_customers') THEN nullif(channel, '') END AS channel,
       CASE WHEN report = 'top_customers' THEN nullif(region, '') END AS region,
       CASE WHEN report = 'account_history' THEN '%' || account_name || '%'
            WHEN report = 'product_performance' THEN '%' || nullif(product_search, '') || '%' END AS search_pattern,
       coalesce(report IN ({_KNOWN}) AND NOT (report = 'account_history' AND account_name IS NULL), false) AS runnable
FROM report_requests
"""

REPORT_REQUEST_USAGE_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, report, count(*) AS requests,
       count(*) FILTER (WHERE (report IN ('margin_history', 'account_history') AND (months < 1 OR months > 24))
                           OR (report = 'top_customers' AND (row_limit < 1 OR row_limit > 100))
                           OR (report = 'product_performance' AND (row_limit < 1 OR row_limit > 50))) AS clamped,
       count(*) FILTER (WHERE (report IN ('margin_history', 'account_history') AND months IS NULL)
                           OR (report IN ('top_customers', 'product_performance') AND row_limit IS NULL)) AS defaulted,
       count(*) FILTER (WHERE report = 'account_history' AND account_name IS NULL) AS unusable
FROM report_requests GROUP BY ALL
"""

_CUTOFF = (
    "strftime(date_trunc('month', CAST(timezone('UTC', requested_at) AS DATE)) - to_months(CASE WHEN months IS NULL THEN 6 ELSE least(greatest(months, 1), 24) END), '%Y-%m')"
)

MARGIN_HISTORY_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, {_CUTOFF} AS cutoff FROM report_requests WHERE report = 'margin_history'),
m AS (SELECT period_month, count(*) AS row_count, sum(sales_amt) AS rev, sum(cogs_amt) AS cogs, sum({sql.GP}) AS gp,
             sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END) AS cgp, sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS crev,
             sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END) AS tgp
      FROM margin_lines GROUP BY ALL)
SELECT request_id, period_month, row_count, {sql.money('rev')} AS revenue, {sql.money('cogs')} AS cogs, {sql.money('gp')} AS gp,
       {sql.pct('gp', 'rev')} AS blended_margin_pct, {sql.pct('cgp', 'crev')} AS core_margin_pct, {sql.pct('tgp', 'rev')} AS tfa_drag_pp
FROM r JOIN m ON m.period_month >= r.cutoff
"""

ACCOUNT_HISTORY_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, account_name, {_CUTOFF} AS cutoff FROM report_requests
           WHERE report = 'account_history' AND account_name IS NOT NULL)
SELECT request_id, period_month, parentname, customer_type, customer_subtype, customer_tier, price_branch_region AS region,
       {sql.money('sum(sales_amt)')} AS revenue, {sql.money('sum(cogs_amt)')} AS cogs, {sql.money(f'sum({sql.GP})')} AS gp,
       {sql.pct(f'sum({sql.GP})', 'sum(sales_amt)')} AS margin_pct,
       {sql.money(f'sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END)')} AS tfa_gp,
       count(DISTINCT item_sn2) AS distinct_products, {sql.money('sum(sales_qty)')} AS total_qty
FROM r JOIN margin_lines l ON upper(l.parentname) LIKE '%' || upper(r.account_name) || '%'
     AND l.period_month >= r.cutoff AND {sql.ACCOUNT}
GROUP BY ALL
"""

TOP_CUSTOMERS_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, coalesce(nullif(period_month, ''), (SELECT current_period FROM report_control)) AS m,
                  nullif(region, '') AS rg, nullif(channel, '') AS ch, CASE WHEN row_limit IS NULL THEN 20 ELSE least(greatest(row_limit, 1), 100) END AS lim
           FROM report_requests WHERE report = 'top_customers'),
g AS (SELECT request_id, any_value(lim) AS lim, parentname, customer_type, customer_subtype, customer_tier, price_branch_region,
             sum(sales_amt) AS rev, sum(cogs_amt) AS cogs, sum({sql.GP}) AS gp, count(DISTINCT item_sn2) AS products
      FROM r JOIN margin_lines l ON l.period_month = r.m AND {sql.CORE}
           AND (r.rg IS NULL OR upper(l.price_branch_region) = upper(r.rg))
           AND (r.ch IS NULL OR upper(l.customer_type) = upper(r.ch))
      GROUP BY request_id, parentname, customer_type, customer_subtype, customer_tier, price_branch_region),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rev DESC NULLS LAST, parentname NULLS LAST,
             customer_type NULLS LAST, customer_subtype NULLS LAST, customer_tier NULLS LAST, price_branch_region NULLS LAST) AS rk
      FROM g)
SELECT request_id, CAST(rk AS INT) AS rank, parentname, customer_type, customer_subtype, customer_tier,
       price_branch_region AS region, {sql.money('rev')} AS revenue, {sql.money('cogs')} AS cogs, {sql.money('gp')} AS gp,
       {sql.pct('gp', 'rev')} AS margin_pct, products AS distinct_products
FROM k WHERE rk <= lim
"""

PRODUCT_PERFORMANCE_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, coalesce(nullif(period_month, ''), (SELECT current_period FROM report_control)) AS m,
                  nullif(product_search, '') AS s, CASE WHEN row_limit IS NULL THEN 20 ELSE least(greatest(row_limit, 1), 50) END AS lim
           FROM report_requests WHERE report = 'product_performance'),
g AS (SELECT request_id, any_value(lim) AS lim, item_sn2, item_name, master2, gl_code, sum(sales_amt) AS rev,
             sum(cogs_amt) AS cogs, sum({sql.GP}) AS gp, sum(sales_qty) AS qty, count(DISTINCT parentname) AS customers
      FROM r JOIN margin_lines l ON l.period_month = r.m AND {sql.CORE} AND l.sales_amt > 0
           AND (r.s IS NULL OR upper(item_sn2) LIKE '%' || upper(r.s) || '%' OR upper(item_name) LIKE '%' || upper(r.s) || '%'
                OR upper(master2) LIKE '%' || upper(r.s) || '%')
      GROUP BY request_id, item_sn2, item_name, master2, gl_code),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY rev DESC NULLS LAST, item_sn2 NULLS LAST,
             item_name NULLS LAST, master2 NULLS LAST, gl_code NULLS LAST) AS rk FROM g)
SELECT request_id, CAST(rk AS INT) AS rank, item_sn2, item_name, master2, gl_code, {sql.money('rev')} AS revenue,
       {sql.money('cogs')} AS cogs, {sql.money('gp')} AS gp, {sql.pct('gp', 'rev')} AS margin_pct,
       {sql.money('qty')} AS total_qty, customers AS customer_count
FROM k WHERE rk <= lim
"""
