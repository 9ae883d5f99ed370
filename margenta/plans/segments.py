"""Channel, subgroup and regional margin reports for the two reporting months.

The reports sum rows of the derived datasets and divide once, so shares and
daily rates are never built by adding rounded ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.functions import sql_text as sql
from margenta.functions.measures import equals_ignore_case, pct, round_money, round_ratio
from margenta.operators.segments import channel_margin, regional_margin
from margenta.plans.common import lines_and_periods, write_table


def channel_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return write_table(spark, channel_margin(lines, periods), "channel_margin")


def regional_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return write_table(spark, regional_margin(lines, periods), "regional_margin")


def _rollup(dataset: DataFrame, keys: list[str]) -> DataFrame:
    return dataset.groupBy("period_label", *keys).agg(
        F.sum("revenue").alias("_revenue"),
        F.sum("gross_profit").alias("_gp"),
        F.first("period_core_revenue").alias("_period_revenue"),
        F.first("period_days").alias("_days"),
    )


def channel_performance(dataset: DataFrame) -> DataFrame:
    """Core margin, revenue share and daily rates per channel, from the channel dataset."""
    rolled = _rollup(dataset, ["customer_type"])
    return rolled.select(
        "period_label",
        F.col("customer_type").alias("channel"),
        round_money("_revenue").alias("revenue"),
        round_money("_gp").alias("gp"),
        pct("_gp", "_revenue").alias("margin_pct"),
        pct("_revenue", "_period_revenue").alias("revenue_share_pct"),
        round_ratio("_revenue", "_days", 0, den_scale=0).alias("revenue_per_day"),
        round_ratio("_gp", "_days", 0, den_scale=0).alias("gp_per_day"),
        "_revenue",
    ).orderBy("period_label", F.col("_revenue").desc_nulls_last(), F.col("channel").asc_nulls_last()).drop("_revenue")


def channel_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return channel_performance(channel_margin(lines, periods))


def subgroup_performance(dataset: DataFrame, channel: str | None = None) -> DataFrame:
    """Core margin and daily profit per channel and subgroup.

    A non-empty ``channel`` keeps lines whose channel equals it ignoring case
    (no trimming); rows still group by the stored spelling.
    """
    src = dataset
    filtered = channel is not None and channel != ""
    if filtered:
        src = src.where(equals_ignore_case("customer_type", channel))
    rolled = _rollup(src, ["customer_type", "customer_subtype"])
    out = rolled.select(
        "period_label",
        F.col("customer_type").alias("channel"),
        F.col("customer_subtype").alias("subgroup"),
        round_money("_revenue").alias("revenue"),
        round_money("_gp").alias("gp"),
        pct("_gp", "_revenue").alias("margin_pct"),
        round_ratio("_gp", "_days", 0, den_scale=0).alias("gp_per_day"),
        "_revenue",
    )
    tail = [F.col("_revenue").desc_nulls_last(), F.col("channel").asc_nulls_last(), F.col("subgroup").asc_nulls_last()]
    if filtered:
        out = out.orderBy("period_label", *tail)
    else:
        out = out.orderBy("period_label", F.col("channel").asc_nulls_last(), *tail)
    return out.drop("_revenue")


def subgroup_performance_job(spark: SparkSession, tables_dir: str, channel: str | None = None) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return subgroup_performance(channel_margin(lines, periods), channel)


def regional_performance(dataset: DataFrame) -> DataFrame:
    """Core margin, share and daily revenue per region, without the exact region 'Corporate'.

    The inequality also drops null regions.  Shares keep the whole period's
    core revenue as denominator, so they need not total 100.
    """
    rolled = _rollup(dataset.where(F.col("price_branch_region") != F.lit("Corporate")), ["price_branch_region"])
    return rolled.select(
        "period_label",
        F.col("price_branch_region").alias("region"),
        round_money("_revenue").alias("revenue"),
        round_money("_gp").alias("gp"),
        pct("_gp", "_revenue").alias("margin_pct"),
        pct("_revenue", "_period_revenue").alias("revenue_share_pct"),
        round_ratio("_revenue", "_days", 0, den_scale=0).alias("revenue_per_day"),
        "_revenue",
    ).orderBy("period_label", F.col("_revenue").desc_nulls_last(), F.col("region").asc_nulls_last()).drop("_revenue")


def regional_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return regional_performance(regional_margin(lines, periods))


# DuckDB statements restating the reports above; $-placeholders take the report's arguments.
_PERIODS = (
    "SELECT 'Comparison' AS period_label, comparison_period AS period_month FROM report_control "
    "UNION ALL SELECT 'Current', current_period FROM report_control"
)


def _segment_sql(keys: str) -> str:
    return f"""
WITH p AS ({_PERIODS}),
base AS (SELECT * FROM margin_lines WHERE period_month IN (SELECT period_month FROM p)),
g AS (SELECT period_month, {keys}, sum(sales_amt) AS rev, sum({sql.GP}) AS gp
      FROM base WHERE {sql.CORE} GROUP BY period_month, {keys}),
t AS (SELECT period_month, sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS pcr,
             count(DISTINCT txn_date) AS days FROM base GROUP BY period_month)
SELECT p.period_label, g.period_month, {', '.join('g.' + k.strip() for k in keys.split(','))},
       {sql.money('rev')} AS revenue, {sql.money('gp')} AS gross_profit, {sql.money('pcr')} AS period_core_revenue,
       days AS period_days,
       CASE WHEN pcr = 0 THEN NULL ELSE 100 * CAST(rev AS DOUBLE) / CAST(pcr AS DOUBLE) END AS revenue_share_pct,
       CASE WHEN days = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / days END AS revenue_per_day,
       CASE WHEN days = 0 THEN NULL ELSE CAST(gp AS DOUBLE) / days END AS gp_per_day
FROM p JOIN g ON p.period_month = g.period_month JOIN t ON t.period_month = g.period_month
"""


CHANNEL_MARGIN_SQL = _segment_sql("customer_type, customer_subtype")
REGIONAL_MARGIN_SQL = _segment_sql("price_branch_region")


def _whole(c: str) -> str:
    return sql.ratio(c, "1", 0, 2, 0)


def _rollup_sql(keys: str, names: str, where: str, extra: str) -> str:
    return f"""
WITH p AS ({_PERIODS}),
base AS (SELECT * FROM margin_lines WHERE period_month IN (SELECT period_month FROM p)),
g AS (SELECT period_month, {keys}, sum(sales_amt) AS rev, sum({sql.GP}) AS gp
      FROM base WHERE {sql.CORE} {where} GROUP BY period_month, {keys}),
t AS (SELECT period_month, sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS pcr,
             count(DISTINCT txn_date) AS days FROM base GROUP BY period_month)
SELECT p.period_label, {names}, {_whole('rev')} AS revenue, {_whole('gp')} AS gp,
       {sql.pct('gp', 'rev')} AS margin_pct{extra}
FROM p JOIN g ON p.period_month = g.period_month JOIN t ON t.period_month = g.period_month
"""


CHANNEL_PERFORMANCE_SQL = _rollup_sql(
    "customer_type",
    "customer_type AS channel",
    "",
    f""", {sql.pct('rev', 'pcr')} AS revenue_share_pct, {sql.ratio('rev', 'days', 0, 2, 0)} AS revenue_per_day,
       {sql.ratio('gp', 'days', 0, 2, 0)} AS gp_per_day""",
)
SUBGROUP_PERFORMANCE_SQL = _rollup_sql(
    "customer_type, customer_subtype",
    "customer_type AS channel, customer_subtype AS subgroup",
    "",
    f", {sql.ratio('gp', 'days', 0, 2, 0)} AS gp_per_day",
)
SUBGROUP_PERFORMANCE_CHANNEL_SQL = _rollup_sql(
    "customer_type, customer_subtype",
    "customer_type AS channel, customer_subtype AS subgroup",
    "AND upper(customer_type) = upper('$channel')",
    f", {sql.ratio('gp', 'days', 0, 2, 0)} AS gp_per_day",
)
REGIONAL_PERFORMANCE_SQL = _rollup_sql(
    "price_branch_region",
    "price_branch_region AS region",
    "AND price_branch_region <> 'Corporate'",
    f", {sql.pct('rev', 'pcr')} AS revenue_share_pct, {sql.ratio('rev', 'days', 0, 2, 0)} AS revenue_per_day",
)
