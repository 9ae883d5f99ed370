"""Blended, core and tool-agreement totals per month.

One pass over the lines gives every measure of a month through conditional
sums, so blended and core figures always come from the same scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margenta.functions.measures import (
    core_line,
    line_gp,
    pct,
    per_day,
    sum_money,
    sum_where,
    tfa_line,
)
from margenta.sources.periods import Periods, with_labels


def month_sums(*, with_counts: bool = False) -> list[Column]:
    """Aggregates shared by the monthly summaries."""
    core = core_line()
    aggs = [
        F.count_distinct("txn_date").alias("period_days"),
        sum_money("sales_amt").alias("blended_revenue"),
        sum_money(line_gp()).alias("blended_gp"),
        sum_where(core, "sales_amt").alias("core_revenue"),
        sum_where(core, line_gp()).alias("core_gp"),
        sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
    ]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("row_count"))
    return aggs


def summary_columns(days: str = "period_days") -> list[Column]:
    """Margins, drag and daily rates from the month sums."""
    return [
        pct("blended_gp", "blended_revenue").alias("blended_margin_pct"),
        pct("core_gp", "core_revenue").alias("core_margin_pct"),
        pct("tfa_gp", "blended_revenue").alias("tfa_drag_pp"),
        per_day("blended_revenue", days).alias("revenue_per_day"),
        per_day("blended_gp", days).alias("gp_per_day"),
        per_day("core_gp", days).alias("core_gp_per_day"),
    ]


def monthly_totals(lines: DataFrame) -> DataFrame:
    """One row per month present: day count, blended, core and tool-agreement measures."""
    sums = lines.where(F.col("period_month").isNotNull()).groupBy("period_month").agg(*month_sums())
    return sums.select(
        "period_month",
        "period_days",
        "blended_revenue",
        "blended_gp",
        pct("blended_gp", "blended_revenue").alias("blended_margin_pct"),
        "core_revenue",
        "core_gp",
        pct("core_gp", "core_revenue").alias("core_margin_pct"),
        "tfa_gp",
        pct("tfa_gp", "blended_revenue").alias("tfa_drag_pp"),
        per_day("blended_revenue", "period_days").alias("revenue_per_day"),
        per_day("blended_gp", "period_days").alias("gp_per_day"),
        per_day("core_gp", "period_days").alias("core_gp_per_day"),
    )


def period_totals(lines: DataFrame, periods: Periods) -> DataFrame:
    """Totals of the comparison and current months, one row per label with lines.

    The month filter is a literal, so it reaches the scan; the label is added
    after aggregation, which also covers equal months without a join.
    """
    totals = monthly_totals(lines.where(periods.in_periods()))
    labelled = with_labels(totals, periods)
    return labelled.select(
        "period_label",
        "period_month",
        F.col("period_days").alias("period_days_calc"),
        *[c for c in totals.columns if c not in ("period_month", "period_days")],
    )


def period_days(lines: DataFrame, periods: Periods) -> DataFrame:
    """Distinct transaction dates of each reporting month over all its lines."""
    return (
        lines.where(periods.in_periods())
        .groupBy("period_month")
        .agg(F.count_distinct("txn_date").alias("period_days"))
    )
