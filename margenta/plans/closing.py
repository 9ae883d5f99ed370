"""The ledger of month closes: what every period's totals were when each month's books were closed.

A line's version belongs to the state of all closes from the first one after its
load until the first one after the line's next version.  So each version
enters the totals at one close and leaves them at another, and all closes come
from one pass over the lines, however many there are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from margenta.functions.measures import MONEY, core_line, line_gp
from margenta.functions.months import month_index, month_text, utc_date, well_formed
from margenta.plans.common import write_table
from margenta.session import run_folder
from margenta.sources import schema
from margenta.sources.snapshots import Snapshots, Version
from margenta.sources.tables import read_lines

MEASURES = ["lines", "revenue", "gp", "core_revenue", "core_gp"]
LEDGER = StructType(
    [StructField("close_month", StringType()), StructField("period_month", StringType()), StructField("lines", LongType())]
    + [StructField(c, MONEY) for c in [*MEASURES[1:], "revenue_change", "gp_change"]]
)


def first_close(loaded_at: Column, grace_days: int) -> Column:
    """Index of the first month that closes after a load: months close ``grace_days`` after their last day."""
    day = F.date_sub(utc_date(loaded_at), grace_days)
    return F.year(day) * 12 + F.month(day) - 1


def line_versions(lines: DataFrame) -> DataFrame:
    """Different rows of each line with what the ledger needs of them, and ``rivals``: rows of that load time.

    Copies collapse inside each task before the shuffle.  Rows are told apart by a
    64-bit hash of all columns and of which ones are null.
    """
    row = F.xxhash64(*schema.LINE_COLUMNS, *[F.col(c).isNull() for c in schema.LINE_COLUMNS])
    different = lines.select(
        "line_id", "loaded_at", "period_month", row.alias("row"), "sales_amt", "cogs_amt", F.coalesce(core_line(), F.lit(False)).alias("core")
    ).distinct()
    same_time = Window.partitionBy("line_id").orderBy("loaded_at").rangeBetween(Window.currentRow, Window.currentRow)
    return different.withColumn("rivals", F.count("*").over(same_time))


def period_changes(versions: DataFrame, first: int, last: int, grace_days: int) -> DataFrame:
    """What enters and leaves each period's totals at the closes from ``first`` to ``last``: close, period_month, measures.

    Everything known before the first of these closes enters there.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("line_id").orderBy("loaded_at"))
    period = month_index()

    def close(loaded_at: Column) -> Column:
        return F.greatest(first_close(loaded_at, grace_days), period, F.lit(first))

    moves = F.array(
        F.struct(close(F.col("loaded_at")).alias("close"), F.lit(1).alias("sign")),
        F.struct(F.when(F.col("following").isNotNull(), close(F.col("following"))).alias("close"), F.lit(-1).alias("sign")),
    )
    nothing = F.lit(0).cast(MONEY)
    revenue, gp = (F.coalesce(c.cast(MONEY), nothing) for c in (F.col("sales_amt"), line_gp()))
    measures = {"lines": F.lit(1), "revenue": revenue, "gp": gp}
    measures |= {f"core_{c}": F.when(F.col("core"), measures[c]).otherwise(nothing) for c in ("revenue", "gp")}
    moved = (
        versions.where("rivals = 1")
        .withColumn("following", following)
        .where(well_formed())
        .withColumns(measures)
        .select("period_month", *MEASURES, F.inline(moves))
        .where(F.col("close") <= last)
    )
    return moved.groupBy("close", "period_month").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in MEASURES])


def ledger_rows(changes: DataFrame, before: DataFrame, first: int) -> DataFrame:
    """Rows of the ledger for new closes; ``before`` holds each period's latest totals in the ledger so far."""
    opening = before.select(F.lit(first).alias("close"), "period_month", *[F.lit(0).alias(c) for c in MEASURES])
    order = Window.partitionBy("period_month").orderBy("close")
    totals = changes.unionByName(opening).groupBy("close", "period_month").agg(*[F.sum(c).alias(c) for c in MEASURES])
    known = before.select("period_month", *[F.col(c).alias(f"old_{c}") for c in MEASURES])
    totals = totals.select("close", "period_month", *[F.sum(c).over(order).alias(c) for c in MEASURES]).join(
        known, "period_month", "left"
    )
    change = {c: F.col(c) - F.coalesce(F.lag(c).over(order), F.col(f"old_{c}"), F.lit(0)) for c in MEASURES}
    moved = totals.select("*", *[v.alias(f"{c}_change") for c, v in change.items()])
    differs = reduce(Column.__or__, [F.col(f"{c}_change") != 0 for c in MEASURES])
    return moved.where(differs).select(
        month_text("close").alias("close_month"), *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER.fields[1:]]
    )


def month_close_ledger(spark: SparkSession, lines: DataFrame, root: str, grace_days: int = 3) -> DataFrame:
    """Add all closes that the lines allow to the ledger at ``root``, and return the whole ledger.

    A month can be closed once a line was loaded after its grace days.  Closes in
    the ledger never change, whatever arrives later: the next close takes up the
    difference.  Rows that share line id and load time but differ are conflicts:
    they go to the table ``conflicts`` and count nowhere, so the line's
    version before them stays in force.
    """
    books = Snapshots(spark, root)
    version = books.latest()
    oldest, newest = lines.agg(*[f(first_close(F.col("loaded_at"), grace_days)) for f in (F.min, F.max)]).first()
    first = int(version.facts["closed_through"]) + 1 if version.number else oldest
    if newest is None or first > newest - 1:
        return books.read(version, "ledger", LEDGER)
    ledger = books.read(version, "ledger", LEDGER)
    latest = F.max(F.struct("close_month", *MEASURES)).alias("latest")
    before = ledger.groupBy("period_month").agg(latest).select("period_month", "latest.*")
    versions = write_table(spark, line_versions(lines), "line_versions")
    rows = ledger_rows(period_changes(versions, first, newest - 1, grace_days), before, first)
    # Written first: being few, they then go to the lines instead of all lines to them.
    disputed = write_table(spark, versions.where("rivals > 1").select("line_id", "loaded_at").distinct(), "disputed_lines")
    conflicts = lines.select(*schema.LINE_COLUMNS).join(disputed, ["line_id", "loaded_at"], "left_semi")
    folders = version.folders | {
        f"ledger/{newest - 1}": books.write(rows.coalesce(1), "ledger"),
        "conflicts/all": books.write(conflicts, "conflicts"),
    }
    books.publish(Version(version.number + 1, {"closed_through": str(newest - 1)}, folders))
    return books.read(books.latest(), "ledger", LEDGER)


def conflicting_rows(spark: SparkSession, root: str) -> DataFrame:
    """The conflicting rows that the latest closing of the ledger at ``root`` set apart."""
    books = Snapshots(spark, root)
    return books.read(books.latest(), "conflicts", schema.MARGIN_LINES)


def month_close_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_close_ledger(spark, read_lines(spark, tables_dir), run_folder(spark, "month_closes"))


# DuckDB statement of the ledger: the state of every close by itself, compared with the close before.
MONTH_CLOSE_LEDGER_SQL = """
WITH l AS (SELECT DISTINCT * FROM margin_lines),
u AS (SELECT *, is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE AS core FROM l
      QUALIFY count(*) OVER (PARTITION BY line_id, loaded_at) = 1),
m AS (SELECT date_trunc('month', min(loaded_at AT TIME ZONE 'UTC')) - INTERVAL 1 MONTH AS a, max(loaded_at AT TIME ZONE 'UTC') AS z FROM l),
c AS (SELECT s AS c, s + INTERVAL 1 MONTH + INTERVAL ($grace) DAY AS cut
      FROM m, unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS t(s) WHERE s + INTERVAL 1 MONTH + INTERVAL ($grace) DAY <= z),
s AS (SELECT strftime(c.c, '%Y-%m') AS close_month, u.* FROM c JOIN u ON u.loaded_at AT TIME ZONE 'UTC' < c.cut
      QUALIFY row_number() OVER (PARTITION BY c.c, line_id ORDER BY loaded_at DESC) = 1),
p AS (SELECT DISTINCT period_month FROM l WHERE regexp_full_match(period_month, '[0-9]{4}-(0[1-9]|1[0-2])')),
g AS (SELECT strftime(c.c, '%Y-%m') AS close_month, p.period_month FROM c JOIN p ON p.period_month <= strftime(c.c, '%Y-%m')),
t AS (SELECT g.*, count(line_id) AS lines, coalesce(sum(sales_amt), 0) AS revenue, coalesce(sum(sales_amt - cogs_amt), 0) AS gp,
             coalesce(sum(sales_amt) FILTER (WHERE core), 0) AS core_revenue,
             coalesce(sum(sales_amt - cogs_amt) FILTER (WHERE core), 0) AS core_gp
      FROM g LEFT JOIN s USING (close_month, period_month) GROUP BY ALL),
d AS (SELECT *, lag((lines, revenue, gp, core_revenue, core_gp)) OVER w AS before, coalesce(lag(revenue) OVER w, 0) AS old_revenue,
             coalesce(lag(gp) OVER w, 0) AS old_gp FROM t WINDOW w AS (PARTITION BY period_month ORDER BY close_month))
SELECT close_month, period_month, lines, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(gp AS DECIMAL(38,2)) AS gp,
       CAST(core_revenue AS DECIMAL(38,2)) AS core_revenue, CAST(core_gp AS DECIMAL(38,2)) AS core_gp,
       CAST(revenue - old_revenue AS DECIMAL(38,2)) AS revenue_change, CAST(gp - old_gp AS DECIMAL(38,2)) AS gp_change
FROM d WHERE CASE WHEN before IS NULL THEN lines > 0 OR revenue <> 0 OR gp <> 0 ELSE (lines, revenue, gp, core_revenue, core_gp) <> before END
"""
