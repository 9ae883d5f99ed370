"""Tool-agreement detail for the two reporting months.

Three kinds of rows, told apart by ``record_type``:

* ``GL_CATEGORY``: all tool-agreement lines per ledger category;
* ``PLACEMENT_SEGMENT``: placements sorted into Large, Small and No Loss;
* ``LARGE_PLACEMENT``: the largest losses of each period, with whether the
  account is new to tool placements (no placement line in the look-back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions.measures import (
    LARGE_PLACEMENT_LOSS,
    PLACEMENT_GL_CODE,
    line_gp,
    per_day,
    placement_line,
    sum_money,
    tfa_line,
)
from margenta.functions.months import month_index, months_before
from margenta.operators.totals import period_days
from margenta.sources.periods import Periods, with_labels

OUTPUT = [
    "record_type",
    "period_label",
    "period_month",
    "gl_code",
    "placement_segment",
    "customer",
    "customer_type",
    "region",
    "customer_count",
    "tfa_revenue",
    "tfa_cogs",
    "tfa_gp",
    "tfa_gp_per_day",
    "is_new_customer",
]


KINDS = ["GL_CATEGORY", "PLACEMENT_SEGMENT", "LARGE_PLACEMENT"]
GRAIN = ["record_type", "period_month", "gl_code", "placement_segment", "customer", "customer_type", "region"]
#: Parts that the large placements of a period are ranked in before those left are ranked together.
_PARTS = 256


def _lowest(rows: DataFrame, top_n: int, *keys: str | F.Column) -> DataFrame:
    """All rows but the large placements beyond the ``top_n`` lowest of each period and ``keys``."""
    rank = Window.partitionBy("record_type", "period_month", *keys).orderBy(
        F.col("tfa_gp").asc(),
        F.col("customer").asc_nulls_last(),
        F.col("customer_type").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )
    kept = (F.col("record_type") != F.lit("LARGE_PLACEMENT")) | (F.col("_rank") <= top_n)
    return rows.withColumn("_rank", F.row_number().over(rank)).where(kept).drop("_rank")


def tool_detail(
    lines: DataFrame,
    periods: Periods,
    *,
    threshold: int = LARGE_PLACEMENT_LOSS,
    top_n: int = 20,
    lookback_months: int = 12,
) -> DataFrame:
    """All three kinds of rows, from one aggregate per ledger category, account, channel and region.

    Each of its rows counts towards its category and, if it is a placement with a
    known GP, towards its segment and, if large, as a row of its own.
    """
    totals = (
        lines.where(periods.in_periods() & tfa_line())
        .groupBy("period_month", "gl_code", "parentname", "customer_type", F.col("price_branch_region").alias("region"))
        .agg(
            sum_money("sales_amt").alias("tfa_revenue"),
            sum_money("cogs_amt").alias("tfa_cogs"),
            sum_money(line_gp()).alias("tfa_gp"),
        )
    )
    size = (
        F.when(F.col("tfa_gp") < F.lit(-threshold), F.lit("Large"))
        .when(F.col("tfa_gp") < F.lit(0), F.lit("Small"))
        .when(F.col("tfa_gp").isNotNull(), F.lit("No Loss"))
    )
    placed = (F.col("gl_code") == F.lit(PLACEMENT_GL_CODE)) & F.col("size").isNotNull()
    kinds = F.when(placed & (F.col("size") == "Large"), F.array(*map(F.lit, KINDS))).when(placed, F.array(*map(F.lit, KINDS[:2])))

    def only(kind: str, column: str) -> F.Column:
        return F.when(F.col("record_type") == F.lit(kind), F.col(column))

    detail = (
        totals.withColumn("size", size)
        .withColumn("record_type", F.explode(F.coalesce(kinds, F.array(F.lit(KINDS[0])))))
        .select(
            "record_type",
            "period_month",
            only("GL_CATEGORY", "gl_code").alias("gl_code"),
            only("PLACEMENT_SEGMENT", "size").alias("placement_segment"),
            only("LARGE_PLACEMENT", "parentname").alias("customer"),
            only("LARGE_PLACEMENT", "customer_type").alias("customer_type"),
            only("LARGE_PLACEMENT", "region").alias("region"),
            "parentname",
            "tfa_revenue",
            "tfa_cogs",
            "tfa_gp",
        )
        .groupBy(*GRAIN)
        .agg(
            F.count_distinct("parentname").alias("customer_count"),
            *[sum_money(c).alias(c) for c in ("tfa_revenue", "tfa_cogs", "tfa_gp")],
        )
    )
    detail = _lowest(_lowest(detail, top_n, F.pmod(F.hash("customer", "region"), F.lit(_PARTS))), top_n)
    detail = _mark_new_accounts(lines.where(months_before(periods.months(), lookback_months)), detail, lookback_months)
    detail = with_labels(detail.join(F.broadcast(period_days(lines, periods)), "period_month"), periods)
    return detail.withColumns(
        {
            "customer_count": F.col("customer_count").cast(LongType()),
            "tfa_gp_per_day": per_day("tfa_gp", "period_days"),
        }
    ).select(*OUTPUT)


def _mark_new_accounts(earlier: DataFrame, detail: DataFrame, lookback_months: int) -> DataFrame:
    """Flag large placements of accounts without a placement line in the ``lookback_months`` before."""
    placed = (
        earlier.where(placement_line() & F.col("parentname").isNotNull())
        .groupBy(F.col("parentname").alias("customer"))
        .agg(F.collect_set(month_index("period_month")).alias("_months"))
    )
    month = month_index("period_month")
    before = F.exists("_months", lambda m: (m < month) & (m >= month - lookback_months))
    return (
        detail.join(placed, "customer", "left")
        .withColumn("is_new_customer", F.when(F.col("record_type") == F.lit("LARGE_PLACEMENT"), ~F.coalesce(before, F.lit(False))))
        .drop("_months")
    )
