"""Tool placements: tools placed with a customer under a tool agreement.

A placement is the net result of the tool-placement lines of one account in
one month and region.  When the tools' cost outweighs what was charged for
them by more than the threshold, the placement is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margenta.functions.measures import (
    LARGE_PLACEMENT_LOSS,
    core_line,
    count_where,
    line_gp,
    placement_line,
    sum_money,
    sum_only,
)
from margenta.functions.months import month_index, well_formed


def placements(lines: DataFrame, keys: list[str], *, months_filter=None) -> DataFrame:
    """Net revenue, cost and GP of placement lines per month and key (nulls are values)."""
    src = lines.where(placement_line())
    if months_filter is not None:
        src = src.where(months_filter)
    return src.groupBy("period_month", *keys).agg(
        sum_money("sales_amt").alias("revenue"),
        sum_money("cogs_amt").alias("cogs"),
        sum_money(line_gp()).alias("net_gp"),
    )


def large_placements(
    lines: DataFrame,
    keys: list[str] | None = None,
    *,
    threshold: int = LARGE_PLACEMENT_LOSS,
    months_filter=None,
    named_only: bool = False,
) -> DataFrame:
    """Placements whose net GP is strictly below ``-threshold``."""
    keys = keys or ["parentname", "price_branch_region"]
    src = lines
    if named_only:
        src = src.where(F.col("parentname").isNotNull())
    found = placements(src, keys, months_filter=months_filter)
    return found.where(F.col("net_gp") < F.lit(-threshold))


def all_month_placements(lines: DataFrame, threshold: int = LARGE_PLACEMENT_LOSS, named_only: bool = True) -> DataFrame:
    """Large placements of every well-formed month, keyed by account and region."""
    return large_placements(
        lines,
        ["parentname", "price_branch_region"],
        threshold=threshold,
        months_filter=well_formed("period_month"),
        named_only=named_only,
    ).withColumn("month_idx", month_index("period_month"))


def account_month_core(lines: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Core revenue, GP and line count per account and well-formed month, all regions.

    The lines are aggregated first (combined per task before the shuffle, so
    the largest account costs a few rows per task); with ``accounts`` given,
    only the aggregated rows of those accounts are kept, by a semi join.
    """
    src = lines.where(well_formed("period_month") & F.col("parentname").isNotNull())
    core = core_line()
    sums = (
        src.groupBy("parentname", "period_month")
        .agg(
            sum_only(core, "sales_amt").alias("core_revenue"),
            sum_only(core, line_gp()).alias("core_gp"),
            count_where(core).alias("core_lines"),
        )
        .withColumn("month_idx", month_index("period_month"))
    )
    if accounts is not None:
        sums = sums.join(accounts.select("parentname").distinct(), "parentname", "left_semi")
    return sums
