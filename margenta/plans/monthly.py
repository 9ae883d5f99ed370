"""Reports over every month of the fact table: trends, rankings, shares and rollups.

Each report aggregates the lines once to its own grain; windows and joins
then work on those aggregated rows, which are small compared with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import (
    MONEY,
    core_line,
    count_where,
    is_false,
    is_true,
    line_gp,
    pct,
    per_day,
    sum_money,
    sum_where,
    tfa_line,
)
from margenta.functions.months import month_index, well_formed
from margenta.sources.periods import Periods
from margenta.sources.tables import read_lines


def _job(report):
    """A (spark, table folder) job for a report that reads only the sales lines."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(read_lines(spark, tables_dir))

    run.__name__ = f"{report.__name__}_job"
    run.__doc__ = report.__doc__
    return run


def account_month_margin(lines: DataFrame) -> DataFrame:
    """Revenue, profit and blended and core margin per account and month."""
    core = core_line()
    sums = lines.groupBy("parentname", "period_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        sum_money("sales_amt").alias("revenue"),
        sum_money(line_gp()).alias("gp"),
        sum_where(core, "sales_amt").alias("core_revenue"),
        sum_where(core, line_gp()).alias("core_gp"),
        sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
        F.count_distinct("item_sn2").alias("distinct_products"),
    )
    return sums.select(
        "parentname",
        "period_month",
        F.col("line_count").cast(LongType()),
        "revenue",
        "gp",
        pct("gp", "revenue").alias("margin_pct"),
        "core_revenue",
        "core_gp",
        pct("core_gp", "core_revenue").alias("core_margin_pct"),
        "tfa_gp",
        F.col("distinct_products").cast(LongType()),
    )


def margin_cube(lines: DataFrame) -> DataFrame:
    """Core revenue, profit and margin per month at four levels of detail.

    The finest level is aggregated from the lines once; the three coarser
    levels are sums of those few rows, so the lines are read a single time.
    """
    fine = (
        lines.where(core_line())
        .groupBy("period_month", F.col("customer_type").alias("channel"), F.col("price_branch_region").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amt").alias("revenue"),
            F.sum(line_gp()).alias("gp"),
        )
    )

    def level(name: str, keys: list[str]) -> DataFrame:
        rolled = fine.groupBy("period_month", *keys).agg(
            F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("gp").alias("gp")
        )
        for k in ("channel", "region"):
            if k not in keys:
                rolled = rolled.withColumn(k, F.lit(None).cast("string"))
        return rolled.withColumn("level", F.lit(name))

    cube = (
        level("month", [])
        .unionByName(level("month_channel", ["channel"]))
        .unionByName(level("month_region", ["region"]))
        .unionByName(level("month_channel_region", ["channel", "region"]))
    )
    return cube.select(
        "level",
        "period_month",
        "channel",
        "region",
        F.col("lines").cast(LongType()),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("gp").cast(MONEY).alias("gp"),
        pct("gp", "revenue").alias("margin_pct"),
    )


def _channel_month(lines: DataFrame) -> DataFrame:
    return (
        lines.where(core_line())
        .groupBy("period_month", F.col("customer_type").alias("channel"))
        .agg(sum_money("sales_amt").alias("revenue"), sum_money(line_gp()).alias("gp"))
    )


def channel_share_trend(lines: DataFrame) -> DataFrame:
    """Each channel's share of core revenue per month and its move from the previous month present."""
    per = _channel_month(lines)
    month_total = F.sum("revenue").over(Window.partitionBy("period_month"))
    shares = per.withColumn("share_pct", pct(F.col("revenue"), month_total))
    months = per.select("period_month").distinct()
    prev = months.withColumn("prev_month", F.lag("period_month").over(Window.orderBy("period_month")))
    current = shares.join(prev, "period_month")
    earlier = shares.select(
        F.col("period_month").alias("prev_month"),
        F.col("channel").alias("_channel"),
        F.col("share_pct").alias("prev_share_pct"),
    )
    joined = current.join(
        earlier,
        (current["prev_month"] == earlier["prev_month"]) & current["channel"].eqNullSafe(earlier["_channel"]),
        "left",
    )
    return joined.select(
        current["period_month"],
        current["channel"],
        current["revenue"],
        current["share_pct"],
        earlier["prev_share_pct"],
        (current["share_pct"] - earlier["prev_share_pct"]).cast(MONEY).alias("share_change_pp"),
    )


def yoy_channel_margin(lines: DataFrame) -> DataFrame:
    """Core revenue and margin per channel against the same month a year earlier."""
    per = _channel_month(lines.where(well_formed())).withColumn("_idx", month_index())
    prior = per.select(
        (F.col("_idx") + 12).alias("_pidx"),
        F.col("channel").alias("_pchannel"),
        F.col("revenue").alias("prior_revenue"),
        F.col("gp").alias("prior_gp"),
    )
    joined = per.join(prior, (per["_idx"] == prior["_pidx"]) & per["channel"].eqNullSafe(prior["_pchannel"]))
    margin = pct("gp", "revenue")
    prior_margin = pct("prior_gp", "prior_revenue")
    return joined.select(
        "period_month",
        "channel",
        "revenue",
        "prior_revenue",
        pct((F.col("revenue") - F.col("prior_revenue")), "prior_revenue").alias("revenue_growth_pct"),
        margin.alias("margin_pct"),
        prior_margin.alias("prior_margin_pct"),
        (margin - prior_margin).cast(MONEY).alias("margin_change_pp"),
    )


def monthly_top_customers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """The largest accounts by core revenue in every month, ranked."""
    core = lines.where(core_line())
    totals = core.groupBy("period_month").agg(sum_money("sales_amt").alias("_month_revenue"))
    per = (
        core.where(F.col("parentname").isNotNull())
        .groupBy("period_month", "parentname")
        .agg(sum_money("sales_amt").alias("revenue"), sum_money(line_gp()).alias("gp"))
    )
    w = Window.partitionBy("period_month").orderBy(F.col("revenue").desc_nulls_last(), F.col("parentname").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.join(totals, "period_month").select(
        "period_month",
        F.col("rank").cast(IntegerType()),
        "parentname",
        "revenue",
        "gp",
        pct("gp", "revenue").alias("margin_pct"),
        pct("revenue", "_month_revenue").alias("share_pct"),
    )


def monthly_top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """The best-selling item groups by core revenue from positive sales lines in every month."""
    per = (
        lines.where(core_line() & (F.col("sales_amt") > 0) & F.col("item_sn2").isNotNull())
        .groupBy("period_month", "item_sn2")
        .agg(
            sum_money("sales_amt").alias("revenue"),
            sum_money(line_gp()).alias("gp"),
            sum_money("sales_qty").alias("total_qty"),
            F.count_distinct("parentname").alias("customer_count"),
        )
    )
    w = Window.partitionBy("period_month").orderBy(F.col("revenue").desc_nulls_last(), F.col("item_sn2").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(
        "period_month",
        F.col("rank").cast(IntegerType()),
        "item_sn2",
        "revenue",
        "gp",
        pct("gp", "revenue").alias("margin_pct"),
        "total_qty",
        F.col("customer_count").cast(LongType()),
    )


def rolling_account_margin(lines: DataFrame) -> DataFrame:
    """Trailing three-calendar-month core revenue, profit and margin per account and month."""
    per = (
        lines.where(core_line() & F.col("parentname").isNotNull() & well_formed())
        .groupBy("parentname", "period_month")
        .agg(F.sum("sales_amt").alias("_rev"), F.sum(line_gp()).alias("_gp"))
        .withColumn("_idx", month_index())
    )
    w = Window.partitionBy("parentname").orderBy("_idx").rangeBetween(-2, 0)
    rolled = per.select(
        "parentname",
        "period_month",
        F.sum("_rev").over(w).cast(MONEY).alias("revenue_3m"),
        F.sum("_gp").over(w).cast(MONEY).alias("gp_3m"),
        F.count(F.lit(1)).over(w).cast(IntegerType()).alias("active_months"),
    )
    return rolled.select(
        "parentname",
        "period_month",
        "revenue_3m",
        "gp_3m",
        pct("gp_3m", "revenue_3m").alias("margin_3m_pct"),
        "active_months",
    )


def cumulative_channel_revenue(lines: DataFrame) -> DataFrame:
    """Calendar year-to-date core revenue and profit per channel at the end of every month."""
    per = (
        lines.where(core_line() & well_formed())
        .groupBy(F.col("customer_type").alias("channel"), "period_month")
        .agg(F.sum("sales_amt").alias("_rev"), F.sum(line_gp()).alias("_gp"))
        .withColumn("_idx", month_index())
        .withColumn("_year", F.substring("period_month", 1, 4))
    )
    w = Window.partitionBy("channel", "_year").orderBy("_idx").rangeBetween(Window.unboundedPreceding, 0)
    out = per.select(
        "channel",
        "period_month",
        F.col("_rev").cast(MONEY).alias("month_revenue"),
        F.sum("_rev").over(w).cast(MONEY).alias("ytd_revenue"),
        F.sum("_gp").over(w).cast(MONEY).alias("ytd_gp"),
    )
    return out.withColumn("ytd_margin_pct", pct("ytd_gp", "ytd_revenue"))


def item_month_margin(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin, quantity and customer reach per item group and month."""
    sums = (
        lines.where(core_line())
        .groupBy("item_sn2", "period_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
            sum_money(line_gp()).alias("gp"),
            sum_money("sales_qty").alias("total_qty"),
            F.count_distinct("parentname").alias("customer_count"),
        )
    )
    return sums.select(
        "item_sn2",
        "period_month",
        F.col("lines").cast(LongType()),
        "revenue",
        "cogs",
        "gp",
        pct("gp", "revenue").alias("margin_pct"),
        "total_qty",
        F.col("customer_count").cast(LongType()),
    )


def revenue_concentration(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Account count, top-ten share and Herfindahl index of core revenue per month.

    The index is ``10000 * sum(r^2) / (sum r)^2``, so it needs only sums per
    month; the top-ten share ranks accounts with a per-month top-k.
    """
    per = (
        lines.where(core_line() & F.col("parentname").isNotNull())
        .groupBy("period_month", "parentname")
        .agg(F.sum("sales_amt").cast(MONEY).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    totals = per.groupBy("period_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("revenue").cast(MONEY).alias("core_revenue"),
        F.sum(F.col("revenue").cast("double") * F.col("revenue").cast("double")).alias("_sq"),
    )
    w = Window.partitionBy("period_month").orderBy(F.col("revenue").desc(), F.col("parentname").asc())
    top = (
        per.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= top_n)
        .groupBy("period_month")
        .agg(F.sum("revenue").cast(MONEY).alias("_top"))
    )
    joined = totals.join(top, "period_month")
    total = F.col("core_revenue").cast("double")
    return joined.select(
        "period_month",
        F.col("accounts").cast(LongType()),
        "core_revenue",
        pct("_top", "core_revenue").alias("top10_share_pct"),
        (F.lit(10000.0) * F.col("_sq") / (total * total)).alias("hhi"),
    )


def below_cost_lines(lines: DataFrame) -> DataFrame:
    """Core sales made below cost, summed by month and account."""
    sums = (
        lines.where(core_line() & (F.col("sales_amt") > 0) & (F.col("cogs_amt") > F.col("sales_amt")))
        .groupBy("period_month", "parentname")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
        )
    )
    loss = (F.col("cogs") - F.col("revenue")).cast(MONEY)
    return sums.select(
        "period_month",
        "parentname",
        F.col("lines").cast(LongType()),
        "revenue",
        "cogs",
        loss.alias("loss"),
        pct(loss, "revenue").alias("loss_pct"),
    )


def credit_activity(lines: DataFrame) -> DataFrame:
    """Credits against gross sales per account and month, for accounts with credits."""
    credit = F.col("sales_amt") < 0
    sums = (
        lines.groupBy("period_month", "parentname")
        .agg(
            count_where(credit).alias("credit_lines"),
            (-F.sum(F.when(credit, F.col("sales_amt")))).cast(MONEY).alias("credit_amount"),
            sum_where(F.col("sales_amt") > 0, "sales_amt").alias("gross_sales"),
        )
        .where(F.col("credit_lines") > 0)
    )
    return sums.select(
        "period_month",
        "parentname",
        F.col("credit_lines").cast(LongType()),
        "credit_amount",
        "gross_sales",
        pct("credit_amount", "gross_sales").alias("credit_ratio_pct"),
    )


def service_margin_trend(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin and revenue share of service lines per month."""
    service = is_true("is_service")
    sums = lines.groupBy("period_month").agg(
        count_where(service).alias("service_lines"),
        sum_where(service, "sales_amt").alias("service_revenue"),
        sum_where(service, line_gp()).alias("service_gp"),
        sum_money("sales_amt").alias("_revenue"),
    )
    return sums.select(
        "period_month",
        F.col("service_lines").cast(LongType()),
        "service_revenue",
        "service_gp",
        pct("service_gp", "service_revenue").alias("service_margin_pct"),
        pct("service_revenue", "_revenue").alias("service_share_pct"),
    )


def crossover_impact(lines: DataFrame) -> DataFrame:
    """Period-crossover lines per month and the core margin with and without them."""
    crossover = is_true("is_period_crossover")
    with_crossover = is_false("is_tfa") & is_false("is_service") & F.col("is_period_crossover").isNotNull()
    core = core_line()
    sums = lines.groupBy("period_month").agg(
        count_where(crossover).alias("crossover_lines"),
        sum_where(crossover, "sales_amt").alias("crossover_revenue"),
        sum_where(crossover, line_gp()).alias("crossover_gp"),
        sum_where(core, "sales_amt").alias("_core_rev"),
        sum_where(core, line_gp()).alias("_core_gp"),
        sum_where(with_crossover, "sales_amt").alias("_with_rev"),
        sum_where(with_crossover, line_gp()).alias("_with_gp"),
    )
    core_margin = pct("_core_gp", "_core_rev")
    with_margin = pct("_with_gp", "_with_rev")
    return sums.select(
        "period_month",
        F.col("crossover_lines").cast(LongType()),
        "crossover_revenue",
        "crossover_gp",
        core_margin.alias("core_margin_pct"),
        with_margin.alias("with_crossover_margin_pct"),
        (with_margin - core_margin).cast(MONEY).alias("difference_pp"),
    )


def gl_category_trend(lines: DataFrame) -> DataFrame:
    """Tool-agreement revenue, cost and profit per ledger category and month."""
    days = lines.groupBy("period_month").agg(F.count_distinct("txn_date").alias("_days"))
    sums = (
        lines.where(tfa_line())
        .groupBy("period_month", "gl_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("parentname").alias("accounts"),
            sum_money("sales_amt").alias("tfa_revenue"),
            sum_money("cogs_amt").alias("tfa_cogs"),
            sum_money(line_gp()).alias("tfa_gp"),
        )
    )
    return sums.join(days, "period_month").select(
        "period_month",
        "gl_code",
        F.col("lines").cast(LongType()),
        F.col("accounts").cast(LongType()),
        "tfa_revenue",
        "tfa_cogs",
        "tfa_gp",
        per_day("tfa_gp", "_days").alias("tfa_gp_per_day"),
    )


def region_channel_shift(lines: DataFrame, periods: Periods) -> DataFrame:
    """Shift in core revenue share by region and channel between the two reporting months."""
    is_prior = F.col("period_month") == F.lit(periods.comparison)
    is_current = F.col("period_month") == F.lit(periods.current)
    per = (
        lines.where(periods.in_periods() & core_line())
        .groupBy(F.col("price_branch_region").alias("region"), F.col("customer_type").alias("channel"))
        .agg(
            F.coalesce(F.sum(F.when(is_prior, F.col("sales_amt"))), F.lit(0)).cast(MONEY).alias("prior_revenue"),
            F.coalesce(F.sum(F.when(is_current, F.col("sales_amt"))), F.lit(0)).cast(MONEY).alias("current_revenue"),
        )
    )
    # Region and channel pairs are few, so the two totals come from one small window.
    everything = Window.partitionBy()
    prior_share = pct(F.col("prior_revenue"), F.sum("prior_revenue").over(everything))
    current_share = pct(F.col("current_revenue"), F.sum("current_revenue").over(everything))
    shares = per.select("region", "channel", "prior_revenue", "current_revenue",
                        prior_share.alias("prior_share_pct"), current_share.alias("current_share_pct"))
    return shares.withColumn(
        "share_change_pp", (F.col("current_share_pct") - F.col("prior_share_pct")).cast(MONEY)
    )


def region_channel_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from margenta.plans.common import lines_and_periods

    lines, periods = lines_and_periods(spark, tables_dir)
    return region_channel_shift(lines, periods)


account_month_margin_job = _job(account_month_margin)
margin_cube_job = _job(margin_cube)
channel_share_trend_job = _job(channel_share_trend)
yoy_channel_margin_job = _job(yoy_channel_margin)
monthly_top_customers_job = _job(monthly_top_customers)
monthly_top_products_job = _job(monthly_top_products)
rolling_account_margin_job = _job(rolling_account_margin)
cumulative_channel_revenue_job = _job(cumulative_channel_revenue)
item_month_margin_job = _job(item_month_margin)
revenue_concentration_job = _job(revenue_concentration)
below_cost_lines_job = _job(below_cost_lines)
credit_activity_job = _job(credit_activity)
service_margin_trend_job = _job(service_margin_trend)
crossover_impact_job = _job(crossover_impact)
gl_category_trend_job = _job(gl_category_trend)


# DuckDB statements restating the reports above.
_CHANNEL_MONTH_SQL = f"""SELECT period_month, customer_type AS channel, sum(sales_amt) AS rev, sum({sql.GP}) AS gp
    FROM margin_lines WHERE {sql.CORE} GROUP BY ALL"""

ACCOUNT_MONTH_MARGIN_SQL = f"""
SELECT parentname, period_month, count(*) AS line_count, {sql.money('sum(sales_amt)')} AS revenue,
       {sql.money(f'sum({sql.GP})')} AS gp, {sql.pct(f'sum({sql.GP})', 'sum(sales_amt)')} AS margin_pct,
       {sql.money(f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_revenue,
       {sql.money(f'sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END)')} AS core_gp,
       {sql.pct(f'sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END)', f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_margin_pct,
       {sql.money(f'sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END)')} AS tfa_gp,
       count(DISTINCT item_sn2) AS distinct_products
FROM margin_lines GROUP BY ALL
"""

MARGIN_CUBE_SQL = f"""
SELECT CASE GROUPING(customer_type, price_branch_region) WHEN 3 THEN 'month' WHEN 1 THEN 'month_channel'
            WHEN 2 THEN 'month_region' ELSE 'month_channel_region' END AS level,
       period_month, customer_type AS channel, price_branch_region AS region, count(*) AS lines,
       {sql.money('sum(sales_amt)')} AS revenue, {sql.money(f'sum({sql.GP})')} AS gp,
       {sql.pct(f'sum({sql.GP})', 'sum(sales_amt)')} AS margin_pct
FROM margin_lines WHERE {sql.CORE}
GROUP BY GROUPING SETS ((period_month), (period_month, customer_type), (period_month, price_branch_region),
                        (period_month, customer_type, price_branch_region))
"""

CHANNEL_SHARE_TREND_SQL = f"""
WITH c AS ({_CHANNEL_MONTH_SQL}),
s AS (SELECT period_month, channel, rev, {sql.pct('rev', 'sum(rev) OVER (PARTITION BY period_month)')} AS share FROM c),
m AS (SELECT period_month, lag(period_month) OVER (ORDER BY period_month) AS prev FROM (SELECT DISTINCT period_month FROM c))
SELECT s.period_month, s.channel, {sql.money('s.rev')} AS revenue, s.share AS share_pct, p.share AS prev_share_pct,
       CAST(s.share - p.share AS DECIMAL(38,2)) AS share_change_pp
FROM s JOIN m ON s.period_month = m.period_month
LEFT JOIN s p ON p.period_month = m.prev AND p.channel IS NOT DISTINCT FROM s.channel
"""

YOY_CHANNEL_MARGIN_SQL = f"""
WITH c AS (SELECT *, CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1 AS idx
           FROM ({_CHANNEL_MONTH_SQL}) WHERE {sql.WELL_FORMED})
SELECT a.period_month, a.channel, {sql.money('a.rev')} AS revenue, {sql.money('b.rev')} AS prior_revenue,
       {sql.pct('(a.rev - b.rev)', 'b.rev')} AS revenue_growth_pct,
       {sql.pct('a.gp', 'a.rev')} AS margin_pct, {sql.pct('b.gp', 'b.rev')} AS prior_margin_pct,
       CAST({sql.pct('a.gp', 'a.rev')} - {sql.pct('b.gp', 'b.rev')} AS DECIMAL(38,2)) AS margin_change_pp
FROM c a JOIN c b ON b.idx = a.idx - 12 AND a.channel IS NOT DISTINCT FROM b.channel
"""

MONTHLY_TOP_CUSTOMERS_SQL = f"""
WITH t AS (SELECT period_month, sum(sales_amt) AS total FROM margin_lines WHERE {sql.CORE} GROUP BY ALL),
a AS (SELECT period_month, parentname, sum(sales_amt) AS rev, sum({sql.GP}) AS gp FROM margin_lines
      WHERE {sql.CORE} AND parentname IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY rev DESC NULLS LAST, parentname) AS rank FROM a)
SELECT r.period_month, CAST(rank AS INT) AS rank, parentname, {sql.money('rev')} AS revenue, {sql.money('gp')} AS gp,
       {sql.pct('gp', 'rev')} AS margin_pct, {sql.pct('rev', 'total')} AS share_pct
FROM r JOIN t ON r.period_month = t.period_month WHERE rank <= 10
"""

MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH a AS (SELECT period_month, item_sn2, sum(sales_amt) AS rev, sum({sql.GP}) AS gp, sum(sales_qty) AS qty,
                  count(DISTINCT parentname) AS customers
           FROM margin_lines WHERE {sql.CORE} AND sales_amt > 0 AND item_sn2 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY rev DESC NULLS LAST, item_sn2) AS rank FROM a)
SELECT period_month, CAST(rank AS INT) AS rank, item_sn2, {sql.money('rev')} AS revenue, {sql.money('gp')} AS gp,
       {sql.pct('gp', 'rev')} AS margin_pct, {sql.money('qty')} AS total_qty, customers AS customer_count
FROM r WHERE rank <= 10
"""

ROLLING_ACCOUNT_MARGIN_SQL = f"""
WITH a AS (SELECT parentname, period_month,
                  CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1 AS idx,
                  sum(sales_amt) AS rev, sum({sql.GP}) AS gp
           FROM margin_lines WHERE {sql.CORE} AND parentname IS NOT NULL AND {sql.WELL_FORMED} GROUP BY ALL),
w AS (SELECT a.parentname, a.period_month, sum(b.rev) AS rev, sum(b.gp) AS gp, count(*) AS n
      FROM a JOIN a b ON a.parentname = b.parentname AND b.idx BETWEEN a.idx - 2 AND a.idx GROUP BY ALL)
SELECT parentname, period_month, {sql.money('rev')} AS revenue_3m, {sql.money('gp')} AS gp_3m,
       {sql.pct('gp', 'rev')} AS margin_3m_pct, CAST(n AS INT) AS active_months FROM w
"""

CUMULATIVE_CHANNEL_REVENUE_SQL = f"""
WITH c AS (SELECT * FROM ({_CHANNEL_MONTH_SQL}) WHERE {sql.WELL_FORMED}),
y AS (SELECT a.channel, a.period_month, any_value(a.rev) AS month_rev, sum(b.rev) AS ytd_rev, sum(b.gp) AS ytd_gp
      FROM c a JOIN c b ON a.channel IS NOT DISTINCT FROM b.channel AND substr(b.period_month, 1, 4) = substr(a.period_month, 1, 4)
                         AND b.period_month <= a.period_month GROUP BY a.channel, a.period_month)
SELECT channel, period_month, {sql.money('month_rev')} AS month_revenue, {sql.money('ytd_rev')} AS ytd_revenue,
       {sql.money('ytd_gp')} AS ytd_gp, {sql.pct('ytd_gp', 'ytd_rev')} AS ytd_margin_pct FROM y
"""

ITEM_MONTH_MARGIN_SQL = f"""
SELECT item_sn2, period_month, count(*) AS lines, {sql.money('sum(sales_amt)')} AS revenue,
       {sql.money('sum(cogs_amt)')} AS cogs, {sql.money(f'sum({sql.GP})')} AS gp,
       {sql.pct(f'sum({sql.GP})', 'sum(sales_amt)')} AS margin_pct, {sql.money('sum(sales_qty)')} AS total_qty,
       count(DISTINCT parentname) AS customer_count
FROM margin_lines WHERE {sql.CORE} GROUP BY ALL
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH a AS (SELECT period_month, parentname, sum(sales_amt) AS rev FROM margin_lines
           WHERE {sql.CORE} AND parentname IS NOT NULL GROUP BY ALL HAVING sum(sales_amt) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY rev DESC, parentname) AS rk,
             sum(rev) OVER (PARTITION BY period_month) AS total FROM a)
SELECT period_month, count(*) AS accounts, {sql.money('any_value(total)')} AS core_revenue,
       {sql.pct('sum(CASE WHEN rk <= 10 THEN rev ELSE 0 END)', 'any_value(total)')} AS top10_share_pct,
       sum(power(100 * CAST(rev AS DOUBLE) / CAST(total AS DOUBLE), 2)) AS hhi
FROM r GROUP BY period_month
"""

BELOW_COST_LINES_SQL = f"""
SELECT period_month, parentname, count(*) AS lines, {sql.money('sum(sales_amt)')} AS revenue,
       {sql.money('sum(cogs_amt)')} AS cogs, {sql.money('sum(cogs_amt) - sum(sales_amt)')} AS loss,
       {sql.pct('sum(cogs_amt) - sum(sales_amt)', 'sum(sales_amt)')} AS loss_pct
FROM margin_lines WHERE {sql.CORE} AND sales_amt > 0 AND cogs_amt > sales_amt GROUP BY ALL
"""

CREDIT_ACTIVITY_SQL = f"""
SELECT period_month, parentname, count(*) FILTER (WHERE sales_amt < 0) AS credit_lines,
       {sql.money('-sum(sales_amt) FILTER (WHERE sales_amt < 0)')} AS credit_amount,
       {sql.money('coalesce(sum(sales_amt) FILTER (WHERE sales_amt > 0), 0)')} AS gross_sales,
       {sql.pct('-sum(sales_amt) FILTER (WHERE sales_amt < 0)', 'coalesce(sum(sales_amt) FILTER (WHERE sales_amt > 0), 0)')} AS credit_ratio_pct
FROM margin_lines GROUP BY ALL HAVING count(*) FILTER (WHERE sales_amt < 0) > 0
"""

SERVICE_MARGIN_TREND_SQL = f"""
SELECT period_month, count(*) FILTER (WHERE is_service IS TRUE) AS service_lines,
       {sql.money('sum(CASE WHEN is_service IS TRUE THEN sales_amt ELSE 0 END)')} AS service_revenue,
       {sql.money(f'sum(CASE WHEN is_service IS TRUE THEN {sql.GP} ELSE 0 END)')} AS service_gp,
       {sql.pct(f'sum(CASE WHEN is_service IS TRUE THEN {sql.GP} ELSE 0 END)', 'sum(CASE WHEN is_service IS TRUE THEN sales_amt ELSE 0 END)')} AS service_margin_pct,
       {sql.pct('sum(CASE WHEN is_service IS TRUE THEN sales_amt ELSE 0 END)', 'sum(sales_amt)')} AS service_share_pct
FROM margin_lines GROUP BY ALL
"""

_WITH_CROSSOVER = "(is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS NOT NULL)"
CROSSOVER_IMPACT_SQL = f"""
WITH m AS (SELECT period_month, count(*) FILTER (WHERE is_period_crossover IS TRUE) AS n,
       sum(CASE WHEN is_period_crossover IS TRUE THEN sales_amt ELSE 0 END) AS xrev,
       sum(CASE WHEN is_period_crossover IS TRUE THEN {sql.GP} ELSE 0 END) AS xgp,
       sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS crev, sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END) AS cgp,
       sum(CASE WHEN {_WITH_CROSSOVER} THEN sales_amt ELSE 0 END) AS wrev,
       sum(CASE WHEN {_WITH_CROSSOVER} THEN {sql.GP} ELSE 0 END) AS wgp
       FROM margin_lines GROUP BY ALL)
SELECT period_month, n AS crossover_lines, {sql.money('xrev')} AS crossover_revenue, {sql.money('xgp')} AS crossover_gp,
       {sql.pct('cgp', 'crev')} AS core_margin_pct, {sql.pct('wgp', 'wrev')} AS with_crossover_margin_pct,
       CAST({sql.pct('wgp', 'wrev')} - {sql.pct('cgp', 'crev')} AS DECIMAL(38,2)) AS difference_pp
FROM m
"""

GL_CATEGORY_TREND_SQL = f"""
WITH d AS (SELECT period_month, count(DISTINCT txn_date) AS days FROM margin_lines GROUP BY ALL),
g AS (SELECT period_month, gl_code, count(*) AS lines, count(DISTINCT parentname) AS accounts, sum(sales_amt) AS rev,
             sum(cogs_amt) AS cogs, sum({sql.GP}) AS gp FROM margin_lines WHERE {sql.TFA} GROUP BY ALL)
SELECT g.period_month, gl_code, lines, accounts, {sql.money('rev')} AS tfa_revenue, {sql.money('cogs')} AS tfa_cogs,
       {sql.money('gp')} AS tfa_gp, {sql.per_day('gp', 'days')} AS tfa_gp_per_day
FROM g JOIN d ON g.period_month = d.period_month
"""

REGION_CHANNEL_SHIFT_SQL = f"""
WITH c AS (SELECT current_period AS cur, comparison_period AS cmp FROM report_control),
g AS (SELECT price_branch_region AS region, customer_type AS channel,
             coalesce(sum(sales_amt) FILTER (WHERE period_month = (SELECT cmp FROM c)), 0) AS prev,
             coalesce(sum(sales_amt) FILTER (WHERE period_month = (SELECT cur FROM c)), 0) AS curr
      FROM margin_lines WHERE {sql.CORE} AND period_month IN ((SELECT cur FROM c), (SELECT cmp FROM c)) GROUP BY ALL),
t AS (SELECT sum(prev) AS tp, sum(curr) AS tc FROM g)
SELECT region, channel, {sql.money('prev')} AS prior_revenue, {sql.money('curr')} AS current_revenue,
       {sql.pct('prev', 'tp')} AS prior_share_pct, {sql.pct('curr', 'tc')} AS current_share_pct,
       CAST({sql.pct('curr', 'tc')} - {sql.pct('prev', 'tp')} AS DECIMAL(38,2)) AS share_change_pp
FROM g, t
"""
