"""Tool-agreement reports: cost analysis and whether placements led to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.functions import sql_text as sql
from margenta.functions.measures import (
    LARGE_PLACEMENT_LOSS,
    MONEY,
    core_line,
    count_where,
    line_gp,
    pct,
    round_money,
    sum_only,
)
from margenta.operators.placements import large_placements
from margenta.operators.tool_detail import tool_detail
from margenta.plans.common import lines_and_periods, write_table
from margenta.sources.periods import Periods

STATUS_COLUMNS = [
    "customer",
    "region",
    "placement_cost",
    "current_revenue",
    "current_margin_pct",
    "prior_revenue",
    "revenue_status",
]


def tfa_analysis(detail: DataFrame) -> DataFrame:
    """The tool-agreement detail, largest loss first within each record type and period."""
    return detail.orderBy(
        "record_type",
        "period_label",
        F.col("tfa_gp").asc_nulls_last(),
        F.col("gl_code").asc_nulls_last(),
        F.col("placement_segment").asc_nulls_last(),
        F.col("customer").asc_nulls_last(),
        F.col("customer_type").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )


def tfa_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tool-agreement detail as a table and report from it."""
    lines, periods = lines_and_periods(spark, tables_dir)
    return tfa_analysis(write_table(spark, tool_detail(lines, periods), "tfa_detail"))


def revenue_status(current_lines: F.Column, current: F.Column, prior_lines: F.Column, prior: F.Column) -> F.Column:
    """The first rule that holds: new account, no revenue yet, growing, else flat or declining."""
    return (
        F.when(F.coalesce(prior_lines, F.lit(0)) == 0, F.lit("New Account"))
        .when(current.isNull() | (current == 0), F.lit("No Revenue Yet"))
        .when(current > F.coalesce(prior, F.lit(0)), F.lit("Growing"))
        .otherwise(F.lit("Flat / Declining"))
    )


def tfa_conversion_status(
    lines: DataFrame, periods: Periods, threshold: int = LARGE_PLACEMENT_LOSS
) -> DataFrame:
    """Whether each large placement of the current month led to core revenue.

    Placements are grouped by account and region; revenue is the account's
    core revenue over all regions, so an account placed in two regions gets
    two rows with the same revenue.  Lines are summed per account before the
    join, so the largest account costs one row a task.
    """
    placed = large_placements(
        lines,
        ["parentname", "price_branch_region"],
        threshold=threshold,
        months_filter=F.col("period_month") == F.lit(periods.current),
    )
    core = core_line()
    is_current = F.col("period_month") == F.lit(periods.current)
    is_prior = F.col("period_month") == F.lit(periods.comparison)
    accounts = (
        lines.where(periods.in_periods() & core)
        .groupBy("parentname")
        .agg(
            sum_only(is_current, "sales_amt").alias("cur_revenue"),
            sum_only(is_current, line_gp()).alias("cur_gp"),
            count_where(is_current).alias("cur_lines"),
            sum_only(is_prior, "sales_amt").alias("prior_revenue_raw"),
            count_where(is_prior).alias("prior_lines"),
        )
    )
    joined = placed.join(accounts, "parentname", "left")
    return joined.select(
        F.col("parentname").alias("customer"),
        F.col("price_branch_region").alias("region"),
        round_money(F.abs("net_gp")).alias("placement_cost"),
        F.coalesce("cur_revenue", F.lit(0)).cast(MONEY).alias("current_revenue"),
        F.coalesce(pct("cur_gp", "cur_revenue"), F.lit(0)).cast(MONEY).alias("current_margin_pct"),
        F.coalesce("prior_revenue_raw", F.lit(0)).cast(MONEY).alias("prior_revenue"),
        revenue_status(F.col("cur_lines"), F.col("cur_revenue"), F.col("prior_lines"), F.col("prior_revenue_raw")).alias(
            "revenue_status"
        ),
        F.col("net_gp"),
    ).orderBy(F.col("net_gp").asc(), F.col("customer").asc_nulls_last(), F.col("region").asc_nulls_last()).drop("net_gp")


def tfa_conversion_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return tfa_conversion_status(lines, periods)


# DuckDB statements restating the reports above.
TFA_CONVERSION_STATUS_SQL = f"""
WITH c AS (SELECT current_period AS cur, comparison_period AS cmp FROM report_control),
placed AS (SELECT parentname, price_branch_region, sum({sql.GP}) AS net_gp FROM margin_lines
           WHERE {sql.PLACEMENT} AND period_month = (SELECT cur FROM c)
           GROUP BY ALL HAVING sum({sql.GP}) < -500),
cur AS (SELECT parentname, sum(sales_amt) AS rev, sum({sql.GP}) AS gp FROM margin_lines
        WHERE {sql.CORE} AND period_month = (SELECT cur FROM c) GROUP BY ALL),
prior AS (SELECT parentname, sum(sales_amt) AS rev, count(*) AS n FROM margin_lines
          WHERE {sql.CORE} AND period_month = (SELECT cmp FROM c) GROUP BY ALL)
SELECT p.parentname AS customer, p.price_branch_region AS region, {sql.ratio('abs(p.net_gp)', '1', 0, 2, 0)} AS placement_cost,
       {sql.money('coalesce(cur.rev, 0)')} AS current_revenue,
       {sql.money(f"coalesce({sql.pct('cur.gp', 'cur.rev')}, 0)")} AS current_margin_pct,
       {sql.money('coalesce(prior.rev, 0)')} AS prior_revenue,
       CASE WHEN prior.n IS NULL THEN 'New Account'
            WHEN cur.rev IS NULL OR cur.rev = 0 THEN 'No Revenue Yet'
            WHEN cur.rev > coalesce(prior.rev, 0) THEN 'Growing'
            ELSE 'Flat / Declining' END AS revenue_status
FROM placed p LEFT JOIN cur ON p.parentname = cur.parentname LEFT JOIN prior ON p.parentname = prior.parentname
"""

TFA_ANALYSIS_SQL = f"""
WITH p AS (SELECT 'Comparison' AS period_label, comparison_period AS period_month FROM report_control
           UNION ALL SELECT 'Current', current_period FROM report_control),
d AS (SELECT period_month, count(DISTINCT txn_date) AS days FROM margin_lines
      WHERE period_month IN (SELECT period_month FROM p) GROUP BY ALL),
t AS (SELECT * FROM margin_lines WHERE {sql.TFA} AND period_month IN (SELECT period_month FROM p)),
pl AS (SELECT period_month, parentname, customer_type, price_branch_region, sum(sales_amt) AS rev, sum(cogs_amt) AS cogs,
              sum({sql.GP}) AS gp FROM t WHERE gl_code = 'FASTENER TOOLS' GROUP BY ALL HAVING sum({sql.GP}) IS NOT NULL),
seg AS (SELECT *, CASE WHEN gp < -500 THEN 'Large' WHEN gp < 0 THEN 'Small' ELSE 'No Loss' END AS segment FROM pl),
big AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY period_month ORDER BY gp, parentname NULLS LAST,
                       customer_type NULLS LAST, price_branch_region NULLS LAST) AS rk FROM seg WHERE segment = 'Large')
        WHERE rk <= 20),
hist AS (SELECT DISTINCT parentname,
                CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1 AS idx
         FROM margin_lines WHERE {sql.PLACEMENT} AND {sql.WELL_FORMED}),
rows AS (
  SELECT 'GL_CATEGORY' AS record_type, period_month, gl_code, NULL AS placement_segment, NULL AS customer,
         NULL AS customer_type, NULL AS region, count(DISTINCT parentname) AS customer_count, sum(sales_amt) AS rev,
         sum(cogs_amt) AS cogs, sum({sql.GP}) AS gp, CAST(NULL AS BOOLEAN) AS is_new_customer
  FROM t GROUP BY period_month, gl_code
  UNION ALL
  SELECT 'PLACEMENT_SEGMENT', period_month, NULL, segment, NULL, NULL, NULL, count(DISTINCT parentname), sum(rev),
         sum(cogs), sum(gp), NULL
  FROM seg GROUP BY period_month, segment
  UNION ALL
  SELECT 'LARGE_PLACEMENT', period_month, NULL, NULL, parentname, customer_type, price_branch_region,
         CASE WHEN parentname IS NULL THEN 0 ELSE 1 END, rev, cogs, gp,
         NOT EXISTS (SELECT 1 FROM hist h WHERE h.parentname = big.parentname
                     AND h.idx BETWEEN (CAST(substr(big.period_month, 1, 4) AS INT) * 12 + CAST(substr(big.period_month, 6, 2) AS INT) - 1) - 12
                                   AND (CAST(substr(big.period_month, 1, 4) AS INT) * 12 + CAST(substr(big.period_month, 6, 2) AS INT) - 1) - 1)
  FROM big)
SELECT record_type, p.period_label, rows.period_month, gl_code, placement_segment, customer, customer_type, region,
       customer_count, {sql.money('rev')} AS tfa_revenue, {sql.money('cogs')} AS tfa_cogs, {sql.money('gp')} AS tfa_gp,
       {sql.per_day('gp', 'days')} AS tfa_gp_per_day, is_new_customer
FROM rows JOIN p ON rows.period_month = p.period_month JOIN d ON rows.period_month = d.period_month
"""
