"""Streaming jobs over the sales lines as they are loaded.

Every job reads the lines with Structured Streaming, keeps its state in a
checkpoint folder and stores each micro-batch's output under its epoch, so a
restart neither loses nor double counts rows.  Each job runs over everything
available, stops, and returns its final result as a batch DataFrame.

* channel totals: a plain streaming aggregation (state: one row per month
  and channel);
* placement alerts: running net GP per month, account and region in load
  order; an alert is given once, when the running value first falls below the
  threshold, and put right if older lines arrive later (state: the placement
  lines, a part per month);
* daily revenue: per transaction date, lines split into on-time and late by
  their own dates, in whatever order they arrive (state: one row per date that
  still awaits lines on time).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import LARGE_PLACEMENT_LOSS, MONEY, core_line, line_gp, pct, placement_line, sum_where
from margenta.functions.months import utc_midnight
from margenta.session import run_folder, table_path
from margenta.streaming.sources import last_epoch, line_stream, run_until_caught_up, write_epoch


def channel_totals(lines: DataFrame) -> DataFrame:
    """Lines, core revenue and core GP per month and channel (works on a stream or a table)."""
    core = core_line()
    return lines.groupBy("period_month", "customer_type").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_where(core, "sales_amt").alias("core_revenue"),
        sum_where(core, line_gp()).alias("core_gp"),
    )


def streaming_channel_totals(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep core revenue and GP per month and channel current as lines stream in."""
    totals = channel_totals(line_stream(spark, source, max_files_per_trigger))
    writer = totals.writeStream.outputMode("complete").foreachBatch(write_epoch(f"{folder}/output"))
    run_until_caught_up(writer, f"{folder}/checkpoint")
    final = last_epoch(spark.read.parquet(f"{folder}/output"))
    return final.select(
        "period_month",
        "customer_type",
        F.col("lines").cast(LongType()),
        F.col("core_revenue").cast(MONEY),
        F.col("core_gp").cast(MONEY),
        pct("core_gp", "core_revenue").alias("core_margin_pct"),
    )


GROUP = ["period_month", "parentname", "region"]
PLACED = "period_month string, parentname string, region string, loaded_at timestamp, line_id long, gp decimal(38,2), epoch long, part string"
ALERTS = (
    "period_month string, parentname string, region string, alert_loaded_at timestamp, net_gp_at_alert decimal(38,2), epoch long"
)


def placed_lines(lines: DataFrame) -> DataFrame:
    """Gross profit of the tool-placement lines, with the folder part (one per month) that stores them."""
    return lines.where(placement_line()).select(
        "period_month",
        "parentname",
        F.col("price_branch_region").alias("region"),
        "loaded_at",
        "line_id",
        F.coalesce(line_gp(), F.lit(0)).cast(MONEY).alias("gp"),
        F.concat(F.lit("m"), F.coalesce("period_month", F.lit(""))).alias("part"),
    )


def first_losses(placed: DataFrame, threshold: int = LARGE_PLACEMENT_LOSS) -> DataFrame:
    """Per placement group, when its running GP in load order first fell below -threshold, and the GP then.

    Both are null for groups that never fell so low.
    """
    in_order = Window.partitionBy(*GROUP).orderBy("loaded_at", "line_id", "gp")
    running = F.sum("gp").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    event = F.when(F.col("running") < -threshold, F.struct("place", "loaded_at", "running"))
    return (
        placed.withColumn("place", F.row_number().over(in_order))
        .withColumn("running", running)
        .groupBy(*GROUP)
        .agg(F.min(event).alias("event"))
        .select(*GROUP, F.col("event.loaded_at").alias("alert_loaded_at"), F.col("event.running").alias("net_gp_at_alert"))
    )


def latest_alerts(stored: DataFrame) -> DataFrame:
    """What was last said about each group: its alert, or nulls if that was withdrawn."""
    said = F.max_by(F.struct("alert_loaded_at", "net_gp_at_alert"), "epoch").alias("said")
    return stored.groupBy(*GROUP).agg(said).select(*GROUP, "said.*")


def same_group(left: DataFrame, right: DataFrame) -> F.Column:
    """Rows of one placement group; nulls are values."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in GROUP])


def write_alerts(folder: str, threshold: int):
    """A foreachBatch writer that stores each batch's placement lines and the alerts they change.

    Groups that the batch adds lines to are followed again from their first
    line, in load order, reading only the months concerned.  So an older file that arrives
    late corrects an alert, or withdraws it (null columns), and all others are said once.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_epoch(f"{folder}/lines", "part")(placed_lines(batch), epoch)
        placed = spark.read.schema(PLACED).parquet(f"{folder}/lines").where(F.col("epoch") <= epoch)
        arrived = placed.where(F.col("epoch") == epoch)
        parts = [r["part"] for r in arrived.select("part").distinct().collect()]
        touched = arrived.select(*GROUP).distinct()
        months = placed.where(F.col("part").isin(parts))
        found = first_losses(months.join(touched, same_group(months, touched), "left_semi"), threshold)
        if epoch:
            said = latest_alerts(spark.read.schema(ALERTS).parquet(f"{folder}/output").where(F.col("epoch") < epoch))
        else:
            said = spark.createDataFrame([], ALERTS).drop("epoch")
        changed = ~found["alert_loaded_at"].eqNullSafe(said["alert_loaded_at"]) | ~found["net_gp_at_alert"].eqNullSafe(
            said["net_gp_at_alert"]
        )
        write_epoch(f"{folder}/output")(found.join(said, same_group(found, said), "left").where(changed).select(found["*"]), epoch)

    return write


def streaming_placement_alerts(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    threshold: int = LARGE_PLACEMENT_LOSS,
) -> DataFrame:
    """Alert once per month, account and region when running tool GP falls below -threshold.

    The group's GP over all lines that have arrived is added when the alerts are read.
    """
    writer = line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_alerts(folder, threshold))
    run_until_caught_up(writer, f"{folder}/checkpoint")
    alerts = latest_alerts(spark.read.schema(ALERTS).parquet(f"{folder}/output")).where("alert_loaded_at IS NOT NULL")
    placed = spark.read.schema(PLACED).parquet(f"{folder}/lines")
    totals = placed.groupBy(*GROUP).agg(F.sum("gp").cast(MONEY).alias("final_net_gp"))
    return alerts.join(totals, same_group(alerts, totals)).select(alerts["*"], "final_net_gp")


DAYS = (
    "txn_date date, lines long, revenue decimal(38,2), on_time_revenue decimal(38,2), late_revenue decimal(38,2), "
    "late_lines long, clock timestamp, is_open boolean, epoch long"
)
SUMS = ["lines", "revenue", "on_time_revenue", "late_revenue", "late_lines"]


def deadline(lateness_days: int) -> F.Column:
    """Midnight UTC of txn_date + lateness + 1 day: lines loaded before it are on time, and then the day closes."""
    return utc_midnight(F.date_add("txn_date", lateness_days + 1))


def daily_revenue(lines: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Revenue per transaction date, on-time and late apart, and the latest load time as ``clock``.

    Whether a line is late follows from its own dates, so lines count the same
    in whatever order they arrive.  A last row without a date sums up all others.
    """
    timely = F.col("loaded_at") < deadline(lateness_days)
    amount = F.coalesce("sales_amt", F.lit(0))
    return (
        lines.where(F.col("txn_date").isNotNull())
        .withColumns({"timely": timely, "amount": amount})
        .rollup("txn_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.sum(F.when(F.col("timely"), F.col("amount")).otherwise(0)).cast(MONEY).alias("on_time_revenue"),
            F.sum(F.when(F.col("timely"), 0).otherwise(F.col("amount"))).cast(MONEY).alias("late_revenue"),
            F.count(F.when(~F.col("timely"), 1)).alias("late_lines"),
            F.max("loaded_at").alias("clock"),
        )
    )


def add_up(days: DataFrame) -> DataFrame:
    """One row per date from several with partial sums."""
    return days.groupBy("txn_date").agg(*[F.sum(c).cast(days.schema[c].dataType).alias(c) for c in SUMS], F.max("clock").alias("clock"))


def write_days(output: str, lateness_days: int):
    """A foreachBatch writer that adds each batch to the days still open and closes those whose lateness has passed.

    A closed day is written once and not read again by later batches; lines
    that arrive for it afterwards are written apart, as further closed rows of that day.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        days = daily_revenue(batch, lateness_days)
        if epoch:
            before = batch.sparkSession.read.schema(DAYS).parquet(output).where((F.col("epoch") == epoch - 1) & F.col("is_open"))
            days = add_up(days.union(before.select(*days.columns)))
        # A few rows, one per date.  The row without a date stays open and hands on the clock.
        now = F.max("clock").over(Window.partitionBy())
        write_epoch(output)(days.withColumn("is_open", F.coalesce(deadline(lateness_days) > now, F.lit(True))), epoch)

    return write


def streaming_daily_revenue(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    lateness_days: int = 3,
) -> DataFrame:
    """Daily revenue by transaction date, late arrivals counted apart from on-time ones.

    The stream hands on one row of sums per date that is still open.
    """
    output = f"{folder}/output"
    writer = line_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_days(output, lateness_days))
    run_until_caught_up(writer, f"{folder}/checkpoint")
    stored = spark.read.schema(DAYS).parquet(output).where("txn_date IS NOT NULL")
    still_open = last_epoch(stored).where("is_open")
    return add_up(stored.where("NOT is_open").unionByName(still_open)).select("txn_date", *SUMS)


def streaming_channel_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_channel_totals(spark, table_path(tables_dir, "margin_lines"), run_folder(spark, "stream_channels"))


def streaming_placement_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_placement_alerts(spark, table_path(tables_dir, "margin_lines"), run_folder(spark, "stream_alerts"))


def streaming_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streaming_daily_revenue(spark, table_path(tables_dir, "margin_lines"), run_folder(spark, "stream_days"))


# DuckDB statements of the final results once every line has arrived.
STREAMING_CHANNEL_TOTALS_SQL = f"""
SELECT period_month, customer_type, count(*) AS lines,
       {sql.money(f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_revenue,
       {sql.money(f'sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END)')} AS core_gp,
       {sql.pct(f'sum(CASE WHEN {sql.CORE} THEN {sql.GP} ELSE 0 END)', f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_margin_pct
FROM margin_lines GROUP BY ALL
"""

STREAMING_PLACEMENT_ALERTS_SQL = """
WITH p AS (SELECT period_month, parentname, price_branch_region AS region, loaded_at, line_id,
                  coalesce(sales_amt - cogs_amt, 0) AS gp FROM margin_lines
           WHERE is_tfa IS TRUE AND gl_code = 'FASTENER TOOLS'),
r AS (SELECT *, sum(gp) OVER (PARTITION BY period_month, parentname, region ORDER BY loaded_at, line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(gp) OVER (PARTITION BY period_month, parentname, region) AS total FROM p),
f AS (SELECT *, row_number() OVER (PARTITION BY period_month, parentname, region ORDER BY loaded_at, line_id) AS k
      FROM r WHERE running < -500)
SELECT period_month, parentname, region, loaded_at AS alert_loaded_at, CAST(running AS DECIMAL(38,2)) AS net_gp_at_alert,
       CAST(total AS DECIMAL(38,2)) AS final_net_gp
FROM f WHERE k = 1
"""

STREAMING_DAILY_REVENUE_SQL = """
WITH l AS (SELECT txn_date, sales_amt, loaded_at < timezone('UTC', CAST(txn_date + INTERVAL ($lateness + 1) DAY AS TIMESTAMP)) AS on_time
           FROM margin_lines WHERE txn_date IS NOT NULL)
SELECT txn_date, count(*) AS lines, CAST(coalesce(sum(sales_amt), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(sales_amt) FILTER (WHERE on_time), 0) AS DECIMAL(38,2)) AS on_time_revenue,
       CAST(coalesce(sum(sales_amt) FILTER (WHERE NOT on_time), 0) AS DECIMAL(38,2)) AS late_revenue,
       count(*) FILTER (WHERE NOT on_time) AS late_lines
FROM l GROUP BY txn_date
"""
