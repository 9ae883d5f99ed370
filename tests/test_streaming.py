"""Streaming jobs fed file by file, with a restart half way, end with the exact totals."""

import os
import tempfile
from string import Template

import pytest
from pyspark.sql import functions as F

import oracle
from margenta.sources.tables import read_lines
from margenta.streaming import jobs

CASES = {
    "channels": (jobs.streaming_channel_totals, jobs.STREAMING_CHANNEL_TOTALS_SQL),
    "alerts": (jobs.streaming_placement_alerts, jobs.STREAMING_PLACEMENT_ALERTS_SQL),
    "days": (jobs.streaming_daily_revenue, Template(jobs.STREAMING_DAILY_REVENUE_SQL).substitute(lateness=3)),
}


@pytest.fixture(scope="module")
def deliveries(spark, sf001):
    """The sales lines split into one file per load quarter, written in load order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_lines(spark, sf001).withColumn("_q", F.concat(F.year("loaded_at"), F.lit("-q"), F.quarter("loaded_at")))
    quarters = sorted(r["_q"] for r in lines.select("_q").distinct().collect())
    for i, q in enumerate(quarters):
        lines.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{folder}/staging/{i:03d}")
    return folder, len(quarters)


def _link(source, inbox, i):
    for name in os.listdir(source):
        if name.endswith(".parquet") and not os.path.exists(f"{inbox}/{i:03d}-{name}"):
            os.link(f"{source}/{name}", f"{inbox}/{i:03d}-{name}")


def _arrive(folder, upto):
    """Move the first ``upto`` delivered files into the watched folder (made up for the test)."""
    inbox = f"{folder}/inbox"
    os.makedirs(inbox, exist_ok=True)
    for i in range(upto):
        _link(f"{folder}/staging/{i:03d}", inbox, i)
    return inbox


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restart_matches_exact_totals(spark, sf001, deliveries, name):
    folder, count = deliveries
    job, statement = CASES[name]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = _arrive(folder, count // 2)
    job(spark, inbox, out, max_files_per_trigger=1).collect()
    inbox = _arrive(folder, count)
    result = job(spark, inbox, out, max_files_per_trigger=1)
    problem = oracle.diff(oracle.rows_of_spark(result), oracle.rows_of_duck(oracle.duck(sf001), statement))
    assert problem == "", problem


def test_days_count_every_line_when_the_newest_file_arrives_first(spark, sf001, deliveries):
    folder, count = deliveries
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job, statement = CASES["days"]
    for i in reversed(range(count)):
        _link(f"{folder}/staging/{i:03d}", inbox, i)
        if i in (count - 1, 0):
            result = job(spark, inbox, out, max_files_per_trigger=1)
            result.collect()
    assert oracle.diff(oracle.rows_of_spark(result), oracle.rows_of_duck(oracle.duck(sf001), statement)) == ""


def test_stored_alerts_hold_each_alert_once(spark, deliveries):
    folder, count = deliveries
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = _arrive(folder, count)
    alerts = jobs.streaming_placement_alerts(spark, inbox, out, max_files_per_trigger=1).count()
    stored = spark.read.parquet(f"{out}/output")
    assert stored.count() == stored.select("period_month", "parentname", "region").distinct().count() == alerts > 0


def test_alerts_are_put_right_when_older_files_arrive_later(spark, sf001, deliveries):
    folder, count = deliveries
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job, statement = CASES["alerts"]
    for i in reversed(range(count)):
        _link(f"{folder}/staging/{i:03d}", inbox, i)
        if i in (count // 2, 0):
            result = job(spark, inbox, out, max_files_per_trigger=1)
            result.collect()
    assert oracle.diff(oracle.rows_of_spark(result), oracle.rows_of_duck(oracle.duck(sf001), statement)) == ""


def test_closed_days_leave_the_state(spark, deliveries):
    folder, count = deliveries
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.streaming_daily_revenue(spark, _arrive(folder, count), out, max_files_per_trigger=1).collect()
    stored = spark.read.parquet(f"{out}/output")
    rows = stored.groupBy("epoch").agg(F.count(F.when(F.col("is_open") & F.col("txn_date").isNotNull(), 1)).alias("n")).collect()
    assert len(rows) == count and max(r["n"] for r in rows) <= 5
    closed = stored.where("NOT is_open")
    assert closed.select("txn_date").distinct().count() > 100
