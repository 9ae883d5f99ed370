"""Price realization reports: the reporting months, every month and by tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import MONEY, pct
from margenta.operators.realization import realization_detail, realization_lines, realization_ratios, realization_sums
from margenta.plans.common import lines_and_periods, write_table
from margenta.sources.tables import read_lines


def price_realization(detail: DataFrame) -> DataFrame:
    """The realization detail ordered by record type, period and rank."""
    return detail.orderBy("record_type", "period_label", F.col("rank_by_opportunity").asc_nulls_first())


def price_realization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the realization detail as a table and report from it."""
    lines, periods = lines_and_periods(spark, tables_dir)
    return price_realization(write_table(spark, realization_detail(lines, periods), "price_realization"))


def price_realization_monthly(lines: DataFrame) -> DataFrame:
    """The realization summary of every month."""
    return (
        realization_lines(lines)
        .groupBy("period_month")
        .agg(*realization_sums())
        .select("period_month", *realization_ratios())
        .orderBy("period_month")
    )


def price_realization_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_realization_monthly(read_lines(spark, tables_dir))


def _realization_of(lines: DataFrame, segment: str) -> DataFrame:
    """Realization per month and value of a column; a null value is one of its own."""
    sums = realization_lines(lines).groupBy("period_month", segment).agg(F.count(F.lit(1)).alias("lines"), *realization_sums())
    opportunity = (F.col("suggested_revenue") - F.col("actual_revenue")).cast(MONEY)
    return sums.select(
        "period_month",
        segment,
        F.col("lines").cast(LongType()),
        "actual_revenue",
        "suggested_revenue",
        opportunity.alias("gp_opportunity"),
        pct("actual_revenue", "suggested_revenue").alias("realization_pct"),
        pct(opportunity, "actual_revenue").alias("pct_revenue_left_on_table"),
    ).orderBy("period_month", F.col(segment).asc_nulls_last())


def tier_price_realization(lines: DataFrame) -> DataFrame:
    """Realization by customer tier and month: which tiers get the deepest discounts."""
    return _realization_of(lines, "customer_tier")


def tier_price_realization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier_price_realization(read_lines(spark, tables_dir))


def price_realization_by_region(lines: DataFrame) -> DataFrame:
    """Realization by pricing region, as stored, and month: where discounting concentrates."""
    return _realization_of(lines, "price_branch_region").withColumnRenamed("price_branch_region", "region")


def price_realization_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_realization_by_region(read_lines(spark, tables_dir))


# DuckDB statements restating the reports above.
_REALIZATION_LINES = f"{sql.CORE} AND sales_amt > 0 AND suggested_amt > 0"
_REALIZATION_SUMS = f"sum(sales_amt) AS ar, sum(suggested_amt) AS sr, sum({sql.GP}) AS gp"
_REALIZATION_COLUMNS = f"""{sql.money('ar')} AS actual_revenue, {sql.money('sr')} AS suggested_revenue,
       {sql.money('gp')} AS actual_gp, {sql.money('sr - ar')} AS gp_opportunity,
       {sql.pct('ar', 'sr')} AS realization_pct, {sql.pct('gp', 'ar')} AS actual_margin_pct,
       {sql.pct('gp + (sr - ar)', 'sr')} AS suggested_margin_pct, {sql.pct('sr - ar', 'ar')} AS pct_revenue_left_on_table"""

PRICE_REALIZATION_MONTHLY_SQL = f"""
SELECT period_month, {_REALIZATION_COLUMNS}
FROM (SELECT period_month, {_REALIZATION_SUMS} FROM margin_lines WHERE {_REALIZATION_LINES} GROUP BY ALL)
"""

PRICE_REALIZATION_BY_REGION_SQL = f"""
SELECT period_month, region, n AS lines, {sql.money('ar')} AS actual_revenue, {sql.money('sr')} AS suggested_revenue,
       {sql.money('sr - ar')} AS gp_opportunity, {sql.pct('ar', 'sr')} AS realization_pct,
       {sql.pct('sr - ar', 'ar')} AS pct_revenue_left_on_table
FROM (SELECT period_month, price_branch_region AS region, count(*) AS n, {_REALIZATION_SUMS} FROM margin_lines
      WHERE {_REALIZATION_LINES} GROUP BY ALL)
"""

TIER_PRICE_REALIZATION_SQL = f"""
SELECT period_month, customer_tier, n AS lines, {sql.money('ar')} AS actual_revenue, {sql.money('sr')} AS suggested_revenue,
       {sql.money('sr - ar')} AS gp_opportunity, {sql.pct('ar', 'sr')} AS realization_pct,
       {sql.pct('sr - ar', 'ar')} AS pct_revenue_left_on_table
FROM (SELECT period_month, customer_tier, count(*) AS n, {_REALIZATION_SUMS} FROM margin_lines
      WHERE {_REALIZATION_LINES} GROUP BY ALL)
"""

PRICE_REALIZATION_SQL = f"""
WITH p AS (SELECT 'Comparison' AS period_label, comparison_period AS period_month FROM report_control
           UNION ALL SELECT 'Current', current_period FROM report_control),
l AS (SELECT * FROM margin_lines WHERE {_REALIZATION_LINES} AND period_month IN (SELECT period_month FROM p)),
s AS (SELECT period_month, {_REALIZATION_SUMS} FROM l GROUP BY ALL),
pr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY (sr - ar) DESC NULLS LAST,
                      item_sn2 NULLS LAST, master2 NULLS LAST) AS rk
                      FROM (SELECT period_month, item_sn2, master2, {_REALIZATION_SUMS} FROM l GROUP BY ALL)) WHERE rk <= 20),
cu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY (sr - ar) DESC NULLS LAST,
                      parentname NULLS LAST, customer_type NULLS LAST, customer_tier NULLS LAST,
                      price_branch_region NULLS LAST) AS rk
                      FROM (SELECT period_month, parentname, customer_type, customer_tier, price_branch_region,
                                   {_REALIZATION_SUMS} FROM l GROUP BY ALL)) WHERE rk <= 20)
SELECT 'SUMMARY' AS record_type, p.period_label, s.period_month, NULL AS item_sn2, NULL AS master2, NULL AS customer,
       NULL AS customer_type, NULL AS customer_tier, NULL AS region, {_REALIZATION_COLUMNS}, CAST(NULL AS INT) AS rank_by_opportunity
FROM s JOIN p ON s.period_month = p.period_month
UNION ALL
SELECT 'PRODUCT', p.period_label, pr.period_month, item_sn2, master2, NULL, NULL, NULL, NULL, {_REALIZATION_COLUMNS}, CAST(rk AS INT)
FROM pr JOIN p ON pr.period_month = p.period_month
UNION ALL
SELECT 'CUSTOMER', p.period_label, cu.period_month, NULL, NULL, parentname, customer_type, customer_tier, price_branch_region,
       {_REALIZATION_COLUMNS}, CAST(rk AS INT)
FROM cu JOIN p ON cu.period_month = p.period_month
"""
