"""Monthly margin totals kept up to date load by load.

Lines arrive in batches by UTC load date.  Each batch is merged into two tables:

* ``current``: the current version of every line, a part per month;
* ``monthly``: the totals, one row per month.

A merge finds the stored versions of the batch's line ids, keeps the latest
version of each id, writes the months those versions touch anew, and
recomputes the totals of exactly those months.  Both tables and the load time they
are complete through change together, by publishing one record at the end:
a merge that stops before has changed nothing and is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions.measures import core_line, line_gp, sum_money, sum_where, tfa_line
from margenta.functions.months import utc_date
from margenta.plans.common import write_table
from margenta.plans.quality import ConflictingVersions, current_lines
from margenta.session import run_folder
from margenta.sources import schema
from margenta.sources.snapshots import Snapshots, Version
from margenta.sources.tables import read_lines

TOTAL_COLUMNS = [
    "period_month",
    "line_count",
    "revenue",
    "cogs",
    "gp",
    "core_revenue",
    "core_gp",
    "tfa_gp",
    "last_loaded_at",
]


def month_totals(current: DataFrame) -> DataFrame:
    """Totals per month of current lines."""
    core = core_line()
    return current.groupBy("period_month").agg(
        F.count(F.lit(1)).cast(LongType()).alias("line_count"),
        sum_money("sales_amt").alias("revenue"),
        sum_money("cogs_amt").alias("cogs"),
        sum_money(line_gp()).alias("gp"),
        sum_where(core, "sales_amt").alias("core_revenue"),
        sum_where(core, line_gp()).alias("core_gp"),
        sum_where(tfa_line(), line_gp()).alias("tfa_gp"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merged_batches(spark: SparkSession, root: str) -> set[str]:
    """Load dates (first_last) of all batches merged so far."""
    return {v.facts["batch"] for v in Snapshots(spark, root).versions()}


def monthly_table(spark: SparkSession, root: str) -> DataFrame:
    books = Snapshots(spark, root)
    return books.read(books.latest(), "monthly", month_totals(spark.createDataFrame([], schema.MARGIN_LINES)).schema)


def _checked_current(lines: DataFrame) -> DataFrame:
    """The latest version of each delivered line, written once for all that a merge does with it."""
    result = write_table(lines.sparkSession, current_lines(lines), "upsert_batch")
    clash = result.where(F.col("_versions") > 1).select("line_id").distinct().limit(5).collect()
    if clash:
        ids = ", ".join(str(r["line_id"]) for r in clash)
        raise ConflictingVersions(f"different rows share the latest load time of line ids {ids}")
    return result.drop("_versions")


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, label: str) -> None:
    """Merge delivered lines, all loaded later than those merged before."""
    books = Snapshots(spark, root)
    version = books.latest()
    new = _checked_current(batch.select(*schema.LINE_COLUMNS))
    stored = books.read(version, "current", schema.MARGIN_LINES)
    left_behind = stored.join(new.select("line_id"), "line_id", "left_semi").select("period_month")
    touched = [r.period_month for r in new.select("period_month").union(left_behind).distinct().orderBy("period_month").collect()]

    folders = dict(version.folders)
    before = Version(0, {}, {f"current/{m}": folders.pop(f"current/{m}") for m in touched if f"current/{m}" in folders})
    kept = books.read(before, "current", schema.MARGIN_LINES).join(new.select("line_id"), "line_id", "left_anti")
    months = spark.createDataFrame(list(enumerate(touched)), "part int, period_month string")
    rebuilt = kept.unionByName(new).join(F.broadcast(months), "period_month").select(*schema.LINE_COLUMNS, "part")
    folder = books.write(rebuilt, "current", "part")
    totals = month_totals(spark.read.schema(schema.MARGIN_LINES).parquet(folder))
    left = {r.period_month for r in totals.select("period_month").collect()}
    folders |= {f"current/{m}": f"{folder}/part={i}" for i, m in enumerate(touched) if m in left}

    untouched = monthly_table(spark, root).join(F.broadcast(months), "period_month", "left_anti")
    folders["monthly/all"] = books.write(untouched.unionByName(totals).coalesce(1), "monthly")
    through = new.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    books.publish(Version(version.number + 1, {"batch": label, "through": str(through)}, folders))


def load_dates(lines: DataFrame) -> list[dt.date]:
    """The UTC load dates present, in order (one small list to the driver)."""
    return [r["d"] for r in lines.select(utc_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def monthly_totals_upsert(spark: SparkSession, lines: DataFrame, root: str, nightly: int = 3) -> DataFrame:
    """Bring the monthly totals at ``root`` up to date with every line loaded since the last merge.

    The backlog before the last ``nightly`` load dates is merged as one batch, then
    each remaining date on its own, as a nightly run would; the totals do
    not depend on the boundaries.
    """
    books = Snapshots(spark, root)
    version, lines = books.latest(), lines.select(*schema.LINE_COLUMNS)
    if version.number:
        through = F.timestamp_micros(F.lit(int(version.facts["through"])))
        at_once = F.col("loaded_at") == through
        # A load may have been delivered in part: of its last moment only the rows not yet stored are new.
        rest = lines.where(at_once).subtract(books.read(version, "current", schema.MARGIN_LINES).where(at_once))
        lines = lines.where(F.col("loaded_at") > through).union(rest)
    dates = load_dates(lines)
    at = max(0, len(dates) - nightly)
    day = utc_date("loaded_at")
    for part in [dates[:at], *([d] for d in dates[at:])]:
        if not part:
            continue
        first, last = part[0], part[-1]
        merge_batch(spark, root, lines.where(day.between(F.lit(first), F.lit(last))), f"{first}_{last}")
    return monthly_table(spark, root)


def monthly_totals_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_totals_upsert(spark, read_lines(spark, tables_dir), run_folder(spark, "monthly_totals"))


# DuckDB statement of the final totals: the monthly sums of the current lines.
MONTHLY_TOTALS_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM margin_lines m
           WHERE loaded_at = (SELECT max(loaded_at) FROM margin_lines x WHERE x.line_id = m.line_id))
SELECT period_month, count(*) AS line_count, CAST(sum(sales_amt) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(cogs_amt) AS DECIMAL(38,2)) AS cogs, CAST(sum(sales_amt - cogs_amt) AS DECIMAL(38,2)) AS gp,
       CAST(sum(CASE WHEN is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE THEN sales_amt ELSE 0 END) AS DECIMAL(38,2)) AS core_revenue,
       CAST(sum(CASE WHEN is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE THEN sales_amt - cogs_amt ELSE 0 END) AS DECIMAL(38,2)) AS core_gp,
       CAST(sum(CASE WHEN is_tfa IS TRUE THEN sales_amt - cogs_amt ELSE 0 END) AS DECIMAL(38,2)) AS tfa_gp,
       max(loaded_at) AS last_loaded_at
FROM c GROUP BY period_month
"""
