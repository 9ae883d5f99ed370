"""What tool placements led to over time: conversion every month, payback, lift and repeats.

Placements are the large tool-placement losses of one account and region in
one month.  Each report joins placements to the account's monthly core
figures on (account, month) keys: a placement is first expanded to the few
calendar months it looks at, so the join is an equi-join on a composite key
and the largest account's rows spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import LARGE_PLACEMENT_LOSS, MONEY, core_line, line_gp, pct, placement_line, round_money
from margenta.functions.months import month_index, well_formed
from margenta.operators.placements import account_month_core, all_month_placements
from margenta.plans.tools import revenue_status
from margenta.sources.tables import read_lines


def last_month_index(lines: DataFrame) -> int | None:
    """Index of the last well-formed month in the table (one value to the driver)."""
    row = lines.where(well_formed()).agg(F.max(month_index()).alias("m")).first()
    return None if row is None else row["m"]


def placement_tool_mix(lines: DataFrame, threshold: int = LARGE_PLACEMENT_LOSS, months: int = 3) -> DataFrame:
    """Item groups placed in large tool placements per month, and what the accounts bought afterwards.

    A line's cost is what its tools cost beyond what was charged for them.
    ``revenue_after`` is the core revenue of the item's accounts in the next
    ``months`` months, each account counted once.
    """
    cost = F.sum(F.coalesce(-line_gp(), F.lit(0))).cast(MONEY)
    placement = Window.partitionBy("period_month", "parentname", "price_branch_region")
    placed = (
        lines.where(placement_line() & well_formed() & F.col("parentname").isNotNull())
        .groupBy("period_month", "parentname", "price_branch_region", "item_sn2")
        .agg(cost.alias("cost"))
        .withColumn("_placement_cost", F.sum("cost").over(placement))
        .where(F.col("_placement_cost") > threshold)
        .withColumn("month_idx", month_index())
    )
    # A month's core revenue counts for the placements of each of the months before it.
    after = (
        account_month_core(lines, placed)
        .withColumn("month_idx", F.explode(F.sequence(F.col("month_idx") - months, F.col("month_idx") - 1)))
        .groupBy("parentname", "month_idx")
        .agg(F.sum("core_revenue").alias("revenue"))
    )
    items = (
        placed.groupBy("period_month", "month_idx", "item_sn2", "parentname")
        .agg(F.count(F.lit(1)).alias("placements"), F.sum("cost").alias("cost"))
        .join(after, ["parentname", "month_idx"], "left")
        .groupBy("period_month", "month_idx", "item_sn2")
        .agg(
            F.sum("placements").cast(LongType()).alias("placements"),
            F.count(F.lit(1)).cast(LongType()).alias("accounts"),
            F.sum("cost").cast(MONEY).alias("tool_cost"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue_after"),
        )
    )
    totals = placed.groupBy("period_month").agg(F.sum("cost").cast(MONEY).alias("_total"))
    observed = F.least(F.lit(months), F.lit(last_month_index(lines)) - F.col("month_idx"))
    return items.join(totals, "period_month").select(
        "period_month",
        "item_sn2",
        "placements",
        "accounts",
        "tool_cost",
        pct("tool_cost", "_total").alias("cost_share_pct"),
        "revenue_after",
        observed.cast(IntegerType()).alias("months_after"),
    )


def tfa_conversion_all_months(lines: DataFrame) -> DataFrame:
    """Conversion status of every month's large placements against the calendar month before."""
    placed = all_month_placements(lines, named_only=False)
    core = account_month_core(lines, placed)
    current = core.select(
        F.col("parentname").alias("_cur_name"),
        F.col("month_idx").alias("_cur_idx"),
        F.col("core_revenue").alias("cur_revenue"),
        F.col("core_gp").alias("cur_gp"),
        F.col("core_lines").alias("cur_lines"),
    )
    prior = core.select(
        F.col("parentname").alias("_prior_name"),
        (F.col("month_idx") + 1).alias("_prior_for"),
        F.col("core_revenue").alias("prior_revenue_raw"),
        F.col("core_lines").alias("prior_lines"),
    )
    joined = placed.join(
        current, (F.col("parentname") == F.col("_cur_name")) & (F.col("month_idx") == F.col("_cur_idx")), "left"
    ).join(prior, (F.col("parentname") == F.col("_prior_name")) & (F.col("month_idx") == F.col("_prior_for")), "left")
    return joined.select(
        "period_month",
        F.col("parentname").alias("customer"),
        F.col("price_branch_region").alias("region"),
        round_money(F.abs("net_gp")).alias("placement_cost"),
        F.coalesce("cur_revenue", F.lit(0)).cast(MONEY).alias("current_revenue"),
        F.coalesce(pct("cur_gp", "cur_revenue"), F.lit(0)).cast(MONEY).alias("current_margin_pct"),
        F.coalesce("prior_revenue_raw", F.lit(0)).cast(MONEY).alias("prior_revenue"),
        revenue_status(F.col("cur_lines"), F.col("cur_revenue"), F.col("prior_lines"), F.col("prior_revenue_raw")).alias(
            "revenue_status"
        ),
    )


def placement_payback(lines: DataFrame) -> DataFrame:
    """Months of the account's core GP needed to cover each large placement's cost.

    Each placement is expanded to the months from its own to the last month of
    the table; a running sum over those few rows finds the first month where
    the cumulative core GP reaches the cost.
    """
    last = last_month_index(lines)
    placed = all_month_placements(lines).withColumn("placement_cost", (-F.col("net_gp")).cast(MONEY))
    if last is None:
        last = 0
    core = account_month_core(lines, placed).select(
        "parentname", F.col("month_idx").alias("_idx"), F.coalesce("core_gp", F.lit(0)).alias("_gp")
    )
    key = ["period_month", "parentname", "price_branch_region"]
    expanded = placed.select(
        *key, "placement_cost", "month_idx", F.explode(F.sequence("month_idx", F.lit(last))).alias("_idx")
    )
    with_gp = expanded.join(core, ["parentname", "_idx"], "left").withColumn("_gp", F.coalesce("_gp", F.lit(0)))
    running = F.sum("_gp").over(Window.partitionBy(*key).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0))
    marked = with_gp.withColumn("_cum", running)
    result = marked.groupBy(*key).agg(
        F.first("placement_cost").alias("placement_cost"),
        F.first("month_idx").alias("month_idx"),
        F.min(F.when(F.col("_cum") >= F.col("placement_cost"), F.col("_idx"))).alias("_paid_idx"),
        F.sum("_gp").cast(MONEY).alias("core_gp_to_date"),
    )
    return result.select(
        "period_month",
        "parentname",
        F.col("price_branch_region").alias("region"),
        "placement_cost",
        (F.col("_paid_idx") - F.col("month_idx")).cast(IntegerType()).alias("payback_months"),
        "core_gp_to_date",
        (F.lit(last) - F.col("month_idx") + 1).cast(IntegerType()).alias("months_observed"),
    )


def placement_cohort_revenue(lines: DataFrame, window_months: int = 3) -> DataFrame:
    """Core revenue of each placed account in the months before and after the placement."""
    last = last_month_index(lines)
    if last is None:
        last = 0
    placed = all_month_placements(lines)
    core = account_month_core(lines, placed).select(
        "parentname", F.col("month_idx").alias("_idx"), F.coalesce("core_revenue", F.lit(0)).alias("_rev")
    )
    offsets = [o for o in range(-window_months, window_months + 1) if o != 0]
    key = ["period_month", "parentname", "price_branch_region"]
    expanded = placed.select(
        *key, "month_idx", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_offset")
    ).withColumn("_idx", F.col("month_idx") + F.col("_offset"))
    joined = expanded.join(core, ["parentname", "_idx"], "left")
    sums = joined.groupBy(*key).agg(
        F.first("month_idx").alias("month_idx"),
        F.coalesce(F.sum(F.when(F.col("_offset") < 0, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("pre_revenue"),
        F.coalesce(F.sum(F.when(F.col("_offset") > 0, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("post_revenue"),
    )
    post_months = F.greatest(F.least(F.lit(last) - F.col("month_idx"), F.lit(window_months)), F.lit(0))
    return sums.select(
        "period_month",
        "parentname",
        F.col("price_branch_region").alias("region"),
        "pre_revenue",
        "post_revenue",
        post_months.cast(IntegerType()).alias("post_months"),
        pct((F.col("post_revenue") - F.col("pre_revenue")), "pre_revenue").alias("lift_pct"),
    )


def repeat_placement_accounts(lines: DataFrame) -> DataFrame:
    """Accounts with large placements in more than one month, with months and total cost."""
    placed = all_month_placements(lines)
    per = placed.groupBy("parentname").agg(
        F.count_distinct("period_month").alias("placement_months"),
        F.count(F.lit(1)).alias("placements"),
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
        F.sum(-F.col("net_gp")).cast(MONEY).alias("total_cost"),
    )
    return per.where(F.col("placement_months") >= 2).select(
        "parentname",
        F.col("placement_months").cast(LongType()),
        F.col("placements").cast(LongType()),
        "first_month",
        "last_month",
        "total_cost",
    )


def placement_region_spread(lines: DataFrame) -> DataFrame:
    """Large placements whose account bought most of its core revenue that month in another region.

    Core revenue is summed per account, month and region (a few rows per
    account); the account's main region is the one with the most revenue,
    ties to the smaller region name with nulls last.  Spellings of a region that
    differ in case or surrounding spaces are one region.
    """
    lines = lines.withColumn("price_branch_region", F.initcap(F.trim("price_branch_region")))
    placed = all_month_placements(lines)
    by_region = (
        lines.where(core_line() & F.col("parentname").isNotNull() & well_formed())
        .groupBy("parentname", "period_month", "price_branch_region")
        .agg(F.sum("sales_amt").alias("_rev"))
        .join(placed.select("parentname").distinct(), "parentname", "left_semi")
    )
    w = Window.partitionBy("parentname", "period_month")
    ranked = by_region.withColumn("_total", F.sum("_rev").over(w)).withColumn(
        "_rank",
        F.row_number().over(
            w.orderBy(F.col("_rev").desc_nulls_last(), F.col("price_branch_region").asc_nulls_last())
        ),
    )
    main = ranked.where(F.col("_rank") == 1).select(
        "parentname", "period_month", F.col("price_branch_region").alias("main_region"),
        F.col("_rev").alias("_main_rev"), "_total",
    )
    own = ranked.select(
        F.col("parentname").alias("_own_name"),
        F.col("period_month").alias("_own_month"),
        F.col("price_branch_region").alias("_own_region"),
        F.col("_rev").alias("_own_rev"),
    )
    joined = placed.join(main, ["parentname", "period_month"]).join(
        own,
        (F.col("parentname") == F.col("_own_name"))
        & (F.col("period_month") == F.col("_own_month"))
        & F.col("price_branch_region").eqNullSafe(F.col("_own_region")),
        "left",
    )
    return joined.where(~F.col("main_region").eqNullSafe(F.col("price_branch_region"))).select(
        "period_month",
        "parentname",
        F.col("price_branch_region").alias("region"),
        "main_region",
        pct(F.coalesce("_own_rev", F.lit(0)).cast(MONEY), F.col("_total").cast(MONEY)).alias("region_share_pct"),
        pct(F.col("_main_rev").cast(MONEY), F.col("_total").cast(MONEY)).alias("main_region_share_pct"),
    )


def placement_region_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_region_spread(read_lines(spark, tables_dir))


def placement_tool_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_tool_mix(read_lines(spark, tables_dir))


def tfa_conversion_all_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfa_conversion_all_months(read_lines(spark, tables_dir))


def placement_payback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_payback(read_lines(spark, tables_dir))


def placement_cohort_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placement_cohort_revenue(read_lines(spark, tables_dir))


def repeat_placement_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_placement_accounts(read_lines(spark, tables_dir))


# DuckDB statements restating the reports above.
_IDX = "(CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1)"
_PLACED = f"""SELECT period_month, {_IDX} AS idx, parentname, price_branch_region, sum({sql.GP}) AS net_gp
    FROM margin_lines WHERE {sql.PLACEMENT} AND {sql.WELL_FORMED} $named GROUP BY ALL HAVING sum({sql.GP}) < -500"""
_CORE = f"""SELECT parentname, {_IDX} AS idx, sum(sales_amt) FILTER (WHERE {sql.CORE}) AS rev,
    sum({sql.GP}) FILTER (WHERE {sql.CORE}) AS gp, count(*) FILTER (WHERE {sql.CORE}) AS n
    FROM margin_lines WHERE {sql.WELL_FORMED} AND parentname IS NOT NULL GROUP BY ALL"""
_LAST = f"(SELECT max({_IDX}) FROM margin_lines WHERE {sql.WELL_FORMED})"

TFA_CONVERSION_ALL_MONTHS_SQL = f"""
WITH p AS ({_PLACED.replace('$named', '')}), c AS ({_CORE})
SELECT p.period_month, p.parentname AS customer, p.price_branch_region AS region,
       {sql.ratio('abs(p.net_gp)', '1', 0, 2, 0)} AS placement_cost, {sql.money('coalesce(cur.rev, 0)')} AS current_revenue,
       {sql.money(f"coalesce({sql.pct('cur.gp', 'cur.rev')}, 0)")} AS current_margin_pct,
       {sql.money('coalesce(pr.rev, 0)')} AS prior_revenue,
       CASE WHEN coalesce(pr.n, 0) = 0 THEN 'New Account' WHEN cur.rev IS NULL OR cur.rev = 0 THEN 'No Revenue Yet'
            WHEN cur.rev > coalesce(pr.rev, 0) THEN 'Growing' ELSE 'Flat / Declining' END AS revenue_status
FROM p LEFT JOIN c cur ON cur.parentname = p.parentname AND cur.idx = p.idx
       LEFT JOIN c pr ON pr.parentname = p.parentname AND pr.idx = p.idx - 1
"""

PLACEMENT_PAYBACK_SQL = f"""
WITH p AS ({_PLACED.replace('$named', 'AND parentname IS NOT NULL')}), c AS ({_CORE}),
e AS (SELECT period_month, parentname, price_branch_region, -net_gp AS cost, idx AS pidx,
             unnest(range(idx, {_LAST} + 1)) AS i FROM p),
m AS (SELECT e.*, coalesce(c.gp, 0) AS gp FROM e LEFT JOIN c ON c.parentname = e.parentname AND c.idx = e.i),
r AS (SELECT *, sum(gp) OVER (PARTITION BY period_month, parentname, price_branch_region ORDER BY i) AS cum FROM m)
SELECT period_month, parentname, price_branch_region AS region, {sql.money('any_value(cost)')} AS placement_cost,
       CAST(min(i) FILTER (WHERE cum >= cost) - any_value(pidx) AS INT) AS payback_months,
       {sql.money('sum(gp)')} AS core_gp_to_date, CAST({_LAST} - any_value(pidx) + 1 AS INT) AS months_observed
FROM r GROUP BY period_month, parentname, price_branch_region
"""

PLACEMENT_COHORT_REVENUE_SQL = f"""
WITH p AS ({_PLACED.replace('$named', 'AND parentname IS NOT NULL')}), c AS ({_CORE}),
s AS (SELECT p.period_month, p.parentname, p.price_branch_region, p.idx,
             coalesce(sum(c.rev) FILTER (WHERE c.idx BETWEEN p.idx - 3 AND p.idx - 1), 0) AS pre,
             coalesce(sum(c.rev) FILTER (WHERE c.idx BETWEEN p.idx + 1 AND p.idx + 3), 0) AS post
      FROM p LEFT JOIN c ON c.parentname = p.parentname GROUP BY ALL)
SELECT period_month, parentname, price_branch_region AS region, {sql.money('pre')} AS pre_revenue,
       {sql.money('post')} AS post_revenue, CAST(greatest(least({_LAST} - idx, 3), 0) AS INT) AS post_months,
       {sql.pct('post - pre', 'pre')} AS lift_pct
FROM s
"""

REPEAT_PLACEMENT_ACCOUNTS_SQL = f"""
SELECT parentname, count(DISTINCT period_month) AS placement_months, count(*) AS placements,
       min(period_month) AS first_month, max(period_month) AS last_month, {sql.money('sum(-net_gp)')} AS total_cost
FROM ({_PLACED.replace('$named', 'AND parentname IS NOT NULL')}) GROUP BY parentname HAVING count(DISTINCT period_month) >= 2
"""

PLACEMENT_REGION_SPREAD_SQL = f"""
WITH margin_lines AS (SELECT * REPLACE (upper(trim(price_branch_region)[1]) || lower(trim(price_branch_region)[2:]) AS price_branch_region)
                      FROM main.margin_lines),
p AS ({_PLACED.replace('$named', 'AND parentname IS NOT NULL')}),
r AS (SELECT parentname, period_month, price_branch_region, sum(sales_amt) AS rev FROM margin_lines
      WHERE {sql.CORE} AND parentname IS NOT NULL AND {sql.WELL_FORMED} GROUP BY ALL),
k AS (SELECT *, sum(rev) OVER (PARTITION BY parentname, period_month) AS total,
             row_number() OVER (PARTITION BY parentname, period_month ORDER BY rev DESC NULLS LAST,
                                price_branch_region ASC NULLS LAST) AS rk FROM r)
SELECT p.period_month, p.parentname, p.price_branch_region AS region, m.price_branch_region AS main_region,
       {sql.pct('coalesce(o.rev, 0)', 'm.total')} AS region_share_pct, {sql.pct('m.rev', 'm.total')} AS main_region_share_pct
FROM p JOIN k m ON m.parentname = p.parentname AND m.period_month = p.period_month AND m.rk = 1
LEFT JOIN k o ON o.parentname = p.parentname AND o.period_month = p.period_month
     AND o.price_branch_region IS NOT DISTINCT FROM p.price_branch_region
WHERE m.price_branch_region IS DISTINCT FROM p.price_branch_region
"""

PLACEMENT_TOOL_MIX_SQL = f"""
WITH l AS (SELECT period_month, {_IDX} AS idx, parentname, price_branch_region AS region, item_sn2,
                  coalesce(cogs_amt - sales_amt, 0) AS cost FROM margin_lines
           WHERE is_tfa IS TRUE AND gl_code = 'FASTENER TOOLS' AND parentname IS NOT NULL AND {sql.WELL_FORMED}),
p AS (SELECT *, sum(cost) OVER (PARTITION BY period_month, parentname, region) AS placed FROM l),
i AS (SELECT period_month, idx, item_sn2, count(DISTINCT (parentname, coalesce(region, '-'))) AS placements,
             count(DISTINCT parentname) AS accounts, sum(cost) AS cost FROM p WHERE placed > 500 GROUP BY ALL),
c AS ({_CORE}),
a AS (SELECT d.idx, d.item_sn2, sum(c.rev) AS rev FROM (SELECT DISTINCT idx, item_sn2, parentname FROM p WHERE placed > 500) d
      JOIN c ON c.parentname = d.parentname AND c.idx BETWEEN d.idx + 1 AND d.idx + 3 GROUP BY ALL)
SELECT period_month, i.item_sn2, placements, accounts, {sql.money('cost')} AS tool_cost,
       {sql.pct('cost', 'sum(cost) OVER (PARTITION BY period_month)')} AS cost_share_pct,
       {sql.money('coalesce(a.rev, 0)')} AS revenue_after, CAST(least(3, {_LAST} - i.idx) AS INT) AS months_after
FROM i LEFT JOIN a ON a.idx = i.idx AND a.item_sn2 IS NOT DISTINCT FROM i.item_sn2
"""
