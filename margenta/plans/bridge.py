"""Margin bridge reports: the reporting months, and every pair of consecutive months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.functions import sql_text as sql
from margenta.functions.months import month_index, month_text, well_formed
from margenta.operators.bridge import REGION_STEPS, STEPS, bridge_pairs, channel_month_sums, month_sums, step_rows
from margenta.plans.common import lines_and_periods, write_table
from margenta.sources.periods import Periods
from margenta.sources.tables import read_lines


def _sides(periods: Periods) -> F.Column:
    """Sides a month plays in the reporting pair: 0 comparison, 1 current, or both."""
    parts = []
    if periods.comparison is not None:
        parts.append(F.when(F.col("period_month") == F.lit(periods.comparison), F.lit(0)))
    if periods.current is not None:
        parts.append(F.when(F.col("period_month") == F.lit(periods.current), F.lit(1)))
    if not parts:
        return F.array().cast("array<int>")
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def margin_bridge(
    lines: DataFrame, periods: Periods, key: str = "customer_type", names: list[tuple[int, str, str]] = STEPS
) -> DataFrame:
    """Six waterfall steps from the comparison month's blended margin to the current one's.

    Mix and rate are taken over channels, or over the segments of ``key``.
    """
    src = lines.where(periods.in_periods())
    channels = channel_month_sums(src, key).withColumn("side", F.explode(_sides(periods))).withColumn("pair", F.lit(0))
    months = month_sums(src).withColumn("side", F.explode(_sides(periods))).withColumn("pair", F.lit(0))
    steps = bridge_pairs(channels, months, require_both=False, steps=names).drop("pair")
    # The six steps always appear, even when a reporting month has no line at all.
    shell = lines.sparkSession.range(1).select(F.inline(step_rows(names)))
    return (
        shell.join(steps.drop("bridge_component", "bridge_category"), "step", "left")
        .select("step", "bridge_component", "bridge_value_pp", "bridge_category")
        .orderBy("step")
    )


def margin_bridge_by_region(lines: DataFrame, periods: Periods) -> DataFrame:
    """The margin waterfall with pricing regions in place of channels: regional mix against regional rate."""
    return margin_bridge(lines, periods, "price_branch_region", REGION_STEPS)


def margin_bridge_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, periods = lines_and_periods(spark, tables_dir)
    return margin_bridge_by_region(lines, periods)


def margin_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bridge steps as a table and report from it."""
    lines, periods = lines_and_periods(spark, tables_dir)
    return write_table(spark, margin_bridge(lines, periods), "margin_bridge").orderBy("step")


def margin_bridge_all_months(lines: DataFrame) -> DataFrame:
    """The bridge for every month whose previous calendar month also has lines.

    Each month's aggregated rows play side 1 of their own pair and side 0 of
    the next month's pair, so all pairs come from one aggregation pass.
    """
    src = lines.where(well_formed("period_month"))

    def as_pairs(df: DataFrame) -> DataFrame:
        idx = month_index("period_month")
        return df.withColumn("_roles", F.array(F.struct(idx.alias("pair"), F.lit(1).alias("side")),
                                               F.struct((idx + 1).alias("pair"), F.lit(0).alias("side")))) \
            .withColumn("_role", F.explode("_roles")) \
            .select("*", "_role.pair", "_role.side").drop("_roles", "_role")

    steps = bridge_pairs(as_pairs(channel_month_sums(src)), as_pairs(month_sums(src)))
    return steps.select(
        month_text("pair").alias("period_month"), "step", "bridge_component", "bridge_value_pp", "bridge_category"
    ).orderBy("period_month", "step")


def margin_bridge_all_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return margin_bridge_all_months(read_lines(spark, tables_dir))


# DuckDB statements restating the reports above.  $months lists (pair, side, month) rows.
_IDX = "(CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1)"


def _bridge_sql(sides: str, require_both: bool, key: str = "customer_type", names: list = STEPS) -> str:
    both = "WHERE has0 AND has1" if require_both else ""
    return f"""
WITH sides AS ({sides}),
ch AS (SELECT s.pair, s.side, {key} AS segment, sum(sales_amt) AS r, sum({sql.GP}) AS g
       FROM margin_lines l JOIN sides s ON l.period_month = s.period_month WHERE {sql.CORE} GROUP BY ALL),
mo AS (SELECT s.pair, s.side, sum(sales_amt) AS rev, sum({sql.GP}) AS gp,
              sum(CASE WHEN {sql.TFA} THEN {sql.GP} ELSE 0 END) AS tfa,
              sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END) AS t
       FROM margin_lines l JOIN sides s ON l.period_month = s.period_month GROUP BY ALL),
pp AS (SELECT pair, max(rev) FILTER (WHERE side = 0) AS rev0, max(rev) FILTER (WHERE side = 1) AS rev1,
              max(gp) FILTER (WHERE side = 0) AS gp0, max(gp) FILTER (WHERE side = 1) AS gp1,
              max(tfa) FILTER (WHERE side = 0) AS tfa0, max(tfa) FILTER (WHERE side = 1) AS tfa1,
              max(t) FILTER (WHERE side = 0) AS t0, max(t) FILTER (WHERE side = 1) AS t1,
              bool_or(side = 0) AS has0, bool_or(side = 1) AS has1
       FROM mo GROUP BY pair),
cc AS (SELECT pair, segment, max(r) FILTER (WHERE side = 0) AS r0, max(r) FILTER (WHERE side = 1) AS r1,
              max(g) FILTER (WHERE side = 0) AS g0, max(g) FILTER (WHERE side = 1) AS g1
       FROM ch GROUP BY ALL),
cm AS (SELECT cc.pair, coalesce(r0 <> 0, false) AS h0, coalesce(r1 <> 0, false) AS h1,
              CASE WHEN coalesce(r0 <> 0, false) THEN CAST(g0 AS DOUBLE) * 100 / CAST(r0 AS DOUBLE) END AS om0,
              CASE WHEN coalesce(r1 <> 0, false) THEN CAST(g1 AS DOUBLE) * 100 / CAST(r1 AS DOUBLE) END AS om1,
              CASE WHEN coalesce(t0 <> 0, false) THEN CASE WHEN coalesce(r0 <> 0, false) THEN CAST(r0 AS DOUBLE) / CAST(t0 AS DOUBLE) ELSE 0 END END AS w0,
              CASE WHEN coalesce(t1 <> 0, false) THEN CASE WHEN coalesce(r1 <> 0, false) THEN CAST(r1 AS DOUBLE) / CAST(t1 AS DOUBLE) ELSE 0 END END AS w1,
              coalesce(t0 <> 0, false) AND coalesce(t1 <> 0, false) AS ok
       FROM cc JOIN pp ON cc.pair = pp.pair),
terms AS (SELECT pair, sum((w1 - w0) * coalesce(om0, om1, 0)) AS mix,
                 sum(w0 * (coalesce(om1, om0, 0) - coalesce(om0, om1, 0))) AS rate, bool_and(ok) AS ok
          FROM cm GROUP BY pair),
st AS (SELECT pp.pair, {sql.pct('gp0', 'rev0')} AS s1,
              CASE WHEN ok THEN CAST(round(CAST(mix AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) END AS s2,
              CASE WHEN ok THEN CAST(round(CAST(rate AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) END AS s3,
              CAST({sql.pct('tfa1', 'rev1')} - {sql.pct('tfa0', 'rev0')} AS DECIMAL(38,2)) AS s4,
              {sql.pct('gp1', 'rev1')} AS s6
       FROM pp LEFT JOIN terms ON pp.pair = terms.pair {both})
SELECT pair, step, bridge_component,
       CAST(CASE step WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3 WHEN 4 THEN s4
                      WHEN 5 THEN s6 - s1 - s2 - s3 - s4 ELSE s6 END AS DECIMAL(38,2)) AS bridge_value_pp,
       bridge_category
FROM st, (VALUES {", ".join(f"({n}, {sql.quote(c)}, {sql.quote(k)})" for n, c, k in names)})
     AS steps(step, bridge_component, bridge_category)
"""


MARGIN_BRIDGE_SQL = (
    "SELECT step, bridge_component, bridge_value_pp, bridge_category FROM ("
    + _bridge_sql(
        "SELECT 0 AS pair, 0 AS side, comparison_period AS period_month FROM report_control "
        "UNION ALL SELECT 0, 1, current_period FROM report_control",
        False,
    )
    + ")"
)

MARGIN_BRIDGE_BY_REGION_SQL = (
    "SELECT step, bridge_component, bridge_value_pp, bridge_category FROM ("
    + _bridge_sql(
        "SELECT 0 AS pair, 0 AS side, comparison_period AS period_month FROM report_control "
        "UNION ALL SELECT 0, 1, current_period FROM report_control",
        False,
        "price_branch_region",
        REGION_STEPS,
    )
    + ")"
)

MARGIN_BRIDGE_ALL_MONTHS_SQL = (
    "SELECT printf('%04d-%02d', pair // 12, pair % 12 + 1) AS period_month, step, bridge_component, bridge_value_pp, "
    "bridge_category FROM ("
    + _bridge_sql(
        f"SELECT DISTINCT {_IDX} AS pair, 1 AS side, period_month FROM margin_lines WHERE {sql.WELL_FORMED} "
        f"UNION ALL SELECT DISTINCT {_IDX} + 1, 0, period_month FROM margin_lines WHERE {sql.WELL_FORMED}",
        True,
    )
    + ")"
)
