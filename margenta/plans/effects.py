"""What changed each account's gross profit between the reporting months: price, cost, volume, or the items bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.functions import sql_text as sql
from margenta.functions.measures import MONEY, core_line, round_ratio
from margenta.plans.common import lines_and_periods
from margenta.sources.periods import Periods

EFFECTS = ["price_effect", "cost_effect", "volume_effect", "new_item_effect", "lost_item_effect", "other_effect"]


def price_cost_volume_effects(lines: DataFrame, periods: Periods) -> DataFrame:
    """One row per account with core lines in either reporting month; the effects add up to its change in profit.

    Items bought in both months are compared at the quantity of the current one:
    ``price_effect`` is what they brought in beyond the earlier price, ``cost_effect``
    what they cost less than at the earlier cost, and ``volume_effect`` the rest.  Without
    positive, known quantities on both sides the change counts as ``other_effect``.
    """
    months = (periods.comparison, periods.current)
    known = core_line() & F.col("sales_amt").isNotNull() & F.col("cogs_amt").isNotNull() & F.col("period_month").isin(*months)

    def side(value: Column, i: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period_month") == months[i], value)), F.lit(0)).cast(MONEY)

    sums = {f"{name}{i}": side(F.col(c), i) for name, c in (("s", "sales_amt"), ("c", "cogs_amt"), ("q", "sales_qty")) for i in (0, 1)}
    items = (
        lines.where(known)
        .groupBy("parentname", "item_sn2")
        .agg(
            *[v.alias(k) for k, v in sums.items()],
            *[F.count_if(F.col("period_month") == m).alias(f"n{i}") for i, m in enumerate(months)],
            F.count_if(F.col("sales_qty").isNull()).alias("unknown"),
        )
        .withColumns({"g0": F.col("s0") - F.col("c0"), "g1": F.col("s1") - F.col("c1")})
    )
    new, lost = F.col("n0") == 0, F.col("n1") == 0
    comparable = (F.col("n0") > 0) & (F.col("n1") > 0) & (F.col("unknown") == 0) & (F.col("q0") > 0) & (F.col("q1") > 0)
    s0, s1, c0, c1, q0, q1 = (F.col(c) for c in ("s0", "s1", "c0", "c1", "q0", "q1"))
    change = F.col("g1") - F.col("g0")
    split = items.withColumns(
        {
            "price_effect": F.when(comparable, round_ratio(s1 * q0 - s0 * q1, q0, num_scale=4)),
            "cost_effect": F.when(comparable, round_ratio(c0 * q1 - c1 * q0, q0, num_scale=4)),
            "new_item_effect": F.when(new, F.col("g1")),
            "lost_item_effect": F.when(lost, -F.col("g0")),
            "other_effect": F.when(~(new | lost | comparable), change),
        }
    ).withColumn("volume_effect", change - F.col("price_effect") - F.col("cost_effect"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    return split.groupBy("parentname").agg(total("g0").alias("prior_gp"), total("g1").alias("current_gp"), *[total(c).alias(c) for c in EFFECTS])


def price_cost_volume_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_cost_volume_effects(*lines_and_periods(spark, tables_dir))


# DuckDB statement of the effects.
PRICE_COST_VOLUME_EFFECTS_SQL = f"""
WITH l AS (SELECT m.*, period_month = current_period AS now FROM margin_lines m, report_control
           WHERE {sql.CORE} AND sales_amt IS NOT NULL AND cogs_amt IS NOT NULL AND period_month IN (current_period, comparison_period)),
i AS (SELECT parentname, item_sn2, bool_or(now) AS is_now, bool_or(NOT now) AS was, bool_or(sales_qty IS NULL) AS unknown,
             coalesce(sum(sales_amt) FILTER (WHERE NOT now), 0) AS s0, coalesce(sum(sales_amt) FILTER (WHERE now), 0) AS s1,
             coalesce(sum(cogs_amt) FILTER (WHERE NOT now), 0) AS c0, coalesce(sum(cogs_amt) FILTER (WHERE now), 0) AS c1,
             coalesce(sum(sales_qty) FILTER (WHERE NOT now), 0) AS q0, coalesce(sum(sales_qty) FILTER (WHERE now), 0) AS q1
      FROM l GROUP BY ALL),
k AS (SELECT *, CASE WHEN NOT was THEN 'new' WHEN NOT is_now THEN 'lost' WHEN NOT unknown AND q0 > 0 AND q1 > 0 THEN 'both' ELSE 'other' END AS kind,
             s0 - c0 AS g0, s1 - c1 AS g1 FROM i),
e AS (SELECT *, {sql.ratio('CAST(s1 AS DECIMAL(18,2)) * CAST(q0 AS DECIMAL(18,2)) - CAST(s0 AS DECIMAL(18,2)) * CAST(q1 AS DECIMAL(18,2))', 'q0', 2, 4, 2)} AS p,
             {sql.ratio('CAST(c0 AS DECIMAL(18,2)) * CAST(q1 AS DECIMAL(18,2)) - CAST(c1 AS DECIMAL(18,2)) * CAST(q0 AS DECIMAL(18,2))', 'q0', 2, 4, 2)} AS c FROM k)
SELECT parentname, {sql.money('sum(g0)')} AS prior_gp, {sql.money('sum(g1)')} AS current_gp,
       {sql.money("coalesce(sum(p) FILTER (WHERE kind = 'both'), 0)")} AS price_effect,
       {sql.money("coalesce(sum(c) FILTER (WHERE kind = 'both'), 0)")} AS cost_effect,
       {sql.money("coalesce(sum(g1 - g0 - p - c) FILTER (WHERE kind = 'both'), 0)")} AS volume_effect,
       {sql.money("coalesce(sum(g1) FILTER (WHERE kind = 'new'), 0)")} AS new_item_effect,
       {sql.money("coalesce(sum(-g0) FILTER (WHERE kind = 'lost'), 0)")} AS lost_item_effect,
       {sql.money("coalesce(sum(g1 - g0) FILTER (WHERE kind = 'other'), 0)")} AS other_effect
FROM e GROUP BY parentname
"""
