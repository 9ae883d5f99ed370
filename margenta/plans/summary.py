"""Overall margin reports: the period summary, the monthly trend and the settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import core_line, line_gp, pct, sum_money, sum_where, tfa_line
from margenta.functions.months import clamp, month_cutoff
from margenta.operators.totals import monthly_totals, period_totals
from margenta.plans.common import lines_and_periods, write_table
from margenta.sources.periods import Periods, control_periods
from margenta.sources.tables import read_control, read_lines

SUMMARY_COLUMNS = [
    "period_label",
    "period_month",
    "period_days_calc",
    "blended_revenue",
    "blended_gp",
    "blended_margin_pct",
    "core_revenue",
    "core_gp",
    "core_margin_pct",
    "tfa_gp",
    "tfa_drag_pp",
    "revenue_per_day",
    "gp_per_day",
    "core_gp_per_day",
]


def margin_summary(totals: DataFrame) -> DataFrame:
    """Blended and core margin, drag and daily rates of both periods, by month."""
    return totals.select(*SUMMARY_COLUMNS).orderBy("period_month", "period_label")


def margin_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the periods, store their totals as a table and report from it."""
    lines, periods = lines_and_periods(spark, tables_dir)
    stored = write_table(spark, period_totals(lines, periods), "period_totals")
    return margin_summary(stored)


def period_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return write_table(spark, period_totals(lines, periods), "period_totals")


def margin_history(lines: DataFrame, months: int | None = 6, as_of: dt.date | str | None = None) -> DataFrame:
    """Monthly trend from the month ``months`` before as_of's month onwards.

    ``months`` is clamped to 1..24.  There is no upper bound: later months stay.
    """
    cutoff = month_cutoff(as_of, clamp(months, 1, 24, 6))
    core = core_line()
    sums = (
        lines.where(F.col("period_month") >= F.lit(cutoff))
        .groupBy("period_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            sum_money("sales_amt").alias("revenue"),
            sum_money("cogs_amt").alias("cogs"),
            sum_money(line_gp()).alias("gp"),
            sum_where(core, line_gp()).alias("core_gp"),
            sum_where(core, "sales_amt").alias("core_revenue"),
            sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
        )
    )
    return sums.select(
        "period_month",
        F.col("row_count").cast(LongType()),
        "revenue",
        "cogs",
        "gp",
        pct("gp", "revenue").alias("blended_margin_pct"),
        pct("core_gp", "core_revenue").alias("core_margin_pct"),
        pct("tfa_gp", "revenue").alias("tfa_drag_pp"),
    ).orderBy(F.col("period_month").desc())


def margin_history_job(
    spark: SparkSession, tables_dir: str, months: int | None = 6, as_of: dt.date | str | None = None
) -> DataFrame:
    return margin_history(read_lines(spark, tables_dir), months=months, as_of=as_of)


def monthly_summary_all(lines: DataFrame) -> DataFrame:
    """The period summary's measures for every month in the fact table."""
    return monthly_totals(lines)


def monthly_summary_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of every month, stored as a table partitioned by month."""
    result = monthly_summary_all(read_lines(spark, tables_dir))
    return write_table(spark, result, "monthly_summary", partition_by=["period_month"])


def report_config(control: DataFrame) -> DataFrame:
    """The reporting settings exactly as stored, every row."""
    return control.select(
        "current_period", "comparison_period", "report_recipients", "is_active", "send_on_weekends", "last_updated_at"
    )


def report_config_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_config(read_control(spark, tables_dir))


def resolve_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current and comparison months; fails unless the control table has one row."""
    return control_periods(read_control(spark, tables_dir))


def periods_of(spark: SparkSession, tables_dir: str) -> Periods:
    return lines_and_periods(spark, tables_dir)[1]


# DuckDB statements restating the reports above; $-placeholders take the report's arguments.
_PERIODS = (
    "SELECT 'Comparison' AS period_label, comparison_period AS period_month FROM report_control "
    "UNION ALL SELECT 'Current', current_period FROM report_control"
)
_MONTH_SUMS = f"""
    count(DISTINCT txn_date) AS period_days,
    sum(sales_amt) AS rev, sum({sql.GP}) AS gp,
    sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS core_rev,
    sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END) AS core_gp,
    sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END) AS tfa_gp"""
_MONTH_COLUMNS = f"""
    {sql.money('rev')} AS blended_revenue, {sql.money('gp')} AS blended_gp, {sql.pct('gp', 'rev')} AS blended_margin_pct,
    {sql.money('core_rev')} AS core_revenue, {sql.money('core_gp')} AS core_gp, {sql.pct('core_gp', 'core_rev')} AS core_margin_pct,
    {sql.money('tfa_gp')} AS tfa_gp, {sql.pct('tfa_gp', 'rev')} AS tfa_drag_pp,
    {sql.per_day('rev', 'period_days')} AS revenue_per_day, {sql.per_day('gp', 'period_days')} AS gp_per_day,
    {sql.per_day('core_gp', 'period_days')} AS core_gp_per_day"""

MARGIN_SUMMARY_SQL = f"""
WITH p AS ({_PERIODS}),
m AS (SELECT period_month, {_MONTH_SUMS} FROM margin_lines
      WHERE period_month IN (SELECT period_month FROM p) GROUP BY period_month)
SELECT p.period_label, m.period_month, m.period_days AS period_days_calc, {_MONTH_COLUMNS}
FROM p JOIN m ON p.period_month = m.period_month
"""

MONTHLY_SUMMARY_ALL_SQL = f"""
SELECT period_month, period_days, {_MONTH_COLUMNS}
FROM (SELECT period_month, {_MONTH_SUMS} FROM margin_lines WHERE period_month IS NOT NULL GROUP BY period_month)
"""

MARGIN_HISTORY_SQL = f"""
SELECT period_month, count(*) AS row_count, {sql.money('sum(sales_amt)')} AS revenue,
       {sql.money('sum(cogs_amt)')} AS cogs, {sql.money(f'sum({sql.GP})')} AS gp,
       {sql.pct(f'sum({sql.GP})', 'sum(sales_amt)')} AS blended_margin_pct,
       {sql.pct(f'sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END)', f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_margin_pct,
       {sql.pct(f'sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END)', 'sum(sales_amt)')} AS tfa_drag_pp
FROM margin_lines
WHERE period_month >= strftime(date_trunc('month', DATE '$as_of') - to_months($months), '%Y-%m')
GROUP BY period_month
"""

REPORT_CONFIG_SQL = """
SELECT current_period, comparison_period, report_recipients, is_active, send_on_weekends, last_updated_at
FROM report_control
"""

RESOLVE_PERIODS_SQL = "SELECT current_period, comparison_period FROM report_control"
