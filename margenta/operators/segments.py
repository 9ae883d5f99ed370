"""Core measures by channel, subgroup or region for the two reporting months.

The derived dataset keeps, on every row, the period's core revenue and day
count, so that reports can sum any number of rows and divide once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margenta.functions.measures import core_line, line_gp, safe_div, sum_money, sum_where
from margenta.sources.periods import Periods, with_labels


def segment_margin(lines: DataFrame, periods: Periods, keys: list[str]) -> DataFrame:
    """Core revenue and profit per month and key, with the period's denominators.

    Groups are the stored values; null is a group of its own.  The per-period
    frame has at most two rows, so joining it costs a broadcast of two rows.
    """
    in_periods = lines.where(periods.in_periods())
    groups = (
        in_periods.where(core_line())
        .groupBy("period_month", *keys)
        .agg(sum_money("sales_amt").alias("revenue"), sum_money(line_gp()).alias("gross_profit"))
    )
    per_period = in_periods.groupBy("period_month").agg(
        sum_where(core_line(), "sales_amt").alias("period_core_revenue"),
        F.count_distinct("txn_date").alias("period_days"),
    )
    joined = groups.join(F.broadcast(per_period), "period_month")
    labelled = with_labels(joined, periods)
    return labelled.select(
        "period_label",
        "period_month",
        *keys,
        "revenue",
        "gross_profit",
        "period_core_revenue",
        "period_days",
        safe_div("revenue", "period_core_revenue", 100.0).alias("revenue_share_pct"),
        safe_div("revenue", "period_days").alias("revenue_per_day"),
        safe_div("gross_profit", "period_days").alias("gp_per_day"),
    )


def channel_margin(lines: DataFrame, periods: Periods) -> DataFrame:
    """Core measures by channel (customer type) and subgroup (customer subtype)."""
    return segment_margin(lines, periods, ["customer_type", "customer_subtype"])


def regional_margin(lines: DataFrame, periods: Periods) -> DataFrame:
    """Core measures by pricing region."""
    return segment_margin(lines, periods, ["price_branch_region"])
