"""Margin bridge: the change in blended margin between two months, split into drivers.

For each channel, ``w`` is its share of core revenue and ``m`` its core margin
in percent; suffix 0 is the earlier (comparison) month and 1 the later one.

====  ======================  ==========  ==================================
step  component               category    value
====  ======================  ==========  ==================================
1     Comparison Margin       TOTAL       blended margin 0
2     Channel Mix             DRIVER      sum of (w1 - w0) * m0
3     Within-Channel Rate     DRIVER      sum of w0 * (m1 - m0)
4     TFA Impact              DRIVER      drag 1 minus drag 0
5     Interaction / Other     RESIDUAL    step 6 minus steps 1-4
6     Current Margin          TOTAL       blended margin 1
====  ======================  ==========  ==================================

A channel without core revenue in one month has ``w = 0`` there and borrows
the other month's ``m``, so its whole effect counts as mix.  Values are
rounded to 2 places first and the residual is taken after rounding, so the
steps always add up.

The computation works on any set of month pairs at once: channel rows and
month rows carry a ``pair`` key and a ``side`` (0 or 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from margenta.functions.measures import MONEY, core_line, line_gp, pct, sum_money, sum_where, tfa_line

STEPS = [
    (1, "Comparison Margin", "TOTAL"),
    (2, "Channel Mix", "DRIVER"),
    (3, "Within-Channel Rate", "DRIVER"),
    (4, "TFA Impact", "DRIVER"),
    (5, "Interaction / Other", "RESIDUAL"),
    (6, "Current Margin", "TOTAL"),
]

# The same waterfall with pricing regions in place of channels.
REGION_STEPS = [
    (1, "Comparison Margin", "TOTAL"),
    (2, "Region Mix", "DRIVER"),
    (3, "Within-Region Rate", "DRIVER"),
    (4, "TFA Impact", "DRIVER"),
    (5, "Interaction / Other", "RESIDUAL"),
    (6, "Current Margin", "TOTAL"),
]


def channel_month_sums(lines: DataFrame, key: str = "customer_type") -> DataFrame:
    """Core revenue and GP per month and segment (the channel unless ``key`` names another column)."""
    return (
        lines.where(core_line())
        .groupBy("period_month", F.col(key).alias("segment"))
        .agg(sum_money("sales_amt").alias("core_revenue"), sum_money(line_gp()).alias("core_gp"))
    )


def month_sums(lines: DataFrame) -> DataFrame:
    """Blended revenue, GP, tool-agreement GP and core revenue per month."""
    return lines.groupBy("period_month").agg(
        sum_money("sales_amt").alias("revenue"),
        sum_money(line_gp()).alias("gp"),
        sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
        sum_where(core_line(), "sales_amt").alias("core_revenue"),
    )


def _side(c: str, side: int) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(c)))


def d(c: str) -> Column:
    return F.col(c).cast("double")


def _round2(x: Column) -> Column:
    """Round a double to 2 places half away from zero, reading it as a decimal first."""
    return F.round(x.cast(DecimalType(38, 10)), 2).cast(MONEY)


def step_rows(steps: list[tuple[int, str, str]] = STEPS) -> Column:
    """The six (step, component, category) rows as an array of structs."""
    return F.array(
        *[
            F.struct(
                F.lit(step).cast(IntegerType()).alias("step"),
                F.lit(name).alias("bridge_component"),
                F.lit(category).alias("bridge_category"),
            )
            for step, name, category in steps
        ]
    )


def bridge_pairs(
    channels: DataFrame,
    months: DataFrame,
    *,
    require_both: bool = True,
    steps: list[tuple[int, str, str]] = STEPS,
) -> DataFrame:
    """The six bridge steps for every pair present on both sides of ``months``.

    ``channels``: pair, side, segment, core_revenue, core_gp.
    ``months``: pair, side, revenue, gp, tfa_gp, core_revenue.
    Returns pair, step, bridge_component, bridge_value_pp, bridge_category.
    With ``require_both`` a pair needs lines on both sides to appear.
    """
    per_pair = months.groupBy("pair").agg(
        _side("revenue", 0).alias("rev0"),
        _side("revenue", 1).alias("rev1"),
        _side("gp", 0).alias("gp0"),
        _side("gp", 1).alias("gp1"),
        _side("tfa_gp", 0).alias("tfa0"),
        _side("tfa_gp", 1).alias("tfa1"),
        _side("core_revenue", 0).alias("t0"),
        _side("core_revenue", 1).alias("t1"),
        F.max(F.when(F.col("side") == 0, F.lit(1))).alias("has_side0"),
        F.max(F.when(F.col("side") == 1, F.lit(1))).alias("has_side1"),
    )
    if require_both:
        per_pair = per_pair.where(F.col("has_side0").isNotNull() & F.col("has_side1").isNotNull())

    per_channel = channels.groupBy("pair", "segment").agg(
        _side("core_revenue", 0).alias("r0"),
        _side("core_revenue", 1).alias("r1"),
        _side("core_gp", 0).alias("g0"),
        _side("core_gp", 1).alias("g1"),
    )
    totals = per_pair.select("pair", "t0", "t1")
    has0 = F.coalesce(F.col("r0") != 0, F.lit(False))
    has1 = F.coalesce(F.col("r1") != 0, F.lit(False))
    own_m0 = F.when(has0, d("g0") * 100.0 / d("r0"))
    own_m1 = F.when(has1, d("g1") * 100.0 / d("r1"))
    m0 = F.coalesce(own_m0, own_m1, F.lit(0.0))
    m1 = F.coalesce(own_m1, own_m0, F.lit(0.0))
    t0_ok = F.coalesce(F.col("t0") != 0, F.lit(False))
    t1_ok = F.coalesce(F.col("t1") != 0, F.lit(False))
    w0 = F.when(t0_ok, F.when(has0, d("r0") / d("t0")).otherwise(F.lit(0.0)))
    w1 = F.when(t1_ok, F.when(has1, d("r1") / d("t1")).otherwise(F.lit(0.0)))
    terms = (
        per_channel.join(totals, "pair")
        .select(
            "pair",
            ((w1 - w0) * m0).alias("mix"),
            (w0 * (m1 - m0)).alias("rate"),
            (t0_ok & t1_ok).alias("ok"),
        )
        .groupBy("pair")
        .agg(F.sum("mix").alias("mix"), F.sum("rate").alias("rate"), F.min("ok").alias("ok"))
    )

    s1 = pct("gp0", "rev0")
    s6 = pct("gp1", "rev1")
    s2 = F.when(F.col("ok"), _round2(F.col("mix")))
    s3 = F.when(F.col("ok"), _round2(F.col("rate")))
    s4 = (pct("tfa1", "rev1") - pct("tfa0", "rev0")).cast(MONEY)
    values_by_pair = per_pair.join(terms, "pair", "left").select(
        "pair",
        s1.alias("s1"),
        s2.alias("s2"),
        s3.alias("s3"),
        s4.alias("s4"),
        s6.alias("s6"),
    )
    s5 = (F.col("s6") - F.col("s1") - F.col("s2") - F.col("s3") - F.col("s4")).cast(MONEY)
    values = {1: F.col("s1"), 2: F.col("s2"), 3: F.col("s3"), 4: F.col("s4"), 5: s5, 6: F.col("s6")}
    rows = F.array(
        *[
            F.struct(
                F.lit(step).cast(IntegerType()).alias("step"),
                F.lit(name).alias("bridge_component"),
                values[step].cast(MONEY).alias("bridge_value_pp"),
                F.lit(category).alias("bridge_category"),
            )
            for step, name, category in steps
        ]
    )
    return values_by_pair.select("pair", F.inline(rows))
