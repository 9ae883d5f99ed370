"""Delivering reports: JSON records for the chat client and the nightly run.

The nightly run resolves the reporting months once, stores every derived
dataset as a table, writes each report as JSON lines and returns a manifest
with one row per report: how many rows it holds, where it was written and
whether it goes out to the recipients tonight.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions.months import as_date
from margenta.operators.realization import realization_detail
from margenta.operators.segments import channel_margin, regional_margin
from margenta.operators.tool_detail import tool_detail
from margenta.operators.totals import period_totals
from margenta.plans import accounts, bridge, pricing, segments, summary, tools
from margenta.plans.common import write_table
from margenta.session import run_folder
from margenta.sources.json_sink import json_records, write_json
from margenta.sources.periods import resolve_periods
from margenta.sources.tables import read_control, read_lines


def export_json(spark: SparkSession, report: DataFrame, folder: str) -> DataFrame:
    """Write a report's rows as JSON lines to ``folder`` (replacing it) and read them back."""
    write_json(json_records(report), folder)
    return spark.read.text(folder).withColumnRenamed("value", "record")


def report_json_export_job(
    spark: SparkSession, tables_dir: str, months: int | None = 6, as_of: dt.date | str | None = None
) -> DataFrame:
    """The monthly margin trend as JSON records, written to a fresh folder of this run."""
    report = summary.margin_history(read_lines(spark, tables_dir), months=months, as_of=as_of)
    return export_json(spark, report, run_folder(spark, "report_json"))


def recipients(c: str = "report_recipients") -> F.Column:
    """Recipient addresses split on ';' or ',' with surrounding spaces removed."""
    parts = F.split(F.coalesce(F.col(c), F.lit("")), "[;,]")
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")


def nightly_report_run(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild the derived datasets and write every period report; returns the manifest."""
    lines = read_lines(spark, tables_dir)
    control = read_control(spark, tables_dir)
    periods = resolve_periods(control)
    run = run_folder(spark, "nightly")
    stored = {
        "period_totals": write_table(spark, period_totals(lines, periods), "nightly_period_totals"),
        "channel_margin": write_table(spark, channel_margin(lines, periods), "nightly_channel_margin"),
        "regional_margin": write_table(spark, regional_margin(lines, periods), "nightly_regional_margin"),
        "tfa_detail": write_table(spark, tool_detail(lines, periods), "nightly_tfa_detail"),
        "price_realization": write_table(spark, realization_detail(lines, periods), "nightly_price_realization"),
        "margin_bridge": write_table(spark, bridge.margin_bridge(lines, periods), "nightly_margin_bridge"),
    }
    reports = {
        "margin_summary": summary.margin_summary(stored["period_totals"]),
        "margin_history": summary.margin_history(lines, as_of=as_of),
        "channel_performance": segments.channel_performance(stored["channel_margin"]),
        "subgroup_performance": segments.subgroup_performance(stored["channel_margin"]),
        "regional_performance": segments.regional_performance(stored["regional_margin"]),
        "tfa_analysis": tools.tfa_analysis(stored["tfa_detail"]),
        "price_realization": pricing.price_realization(stored["price_realization"]),
        "margin_bridge": stored["margin_bridge"].orderBy("step"),
        "tfa_conversion_status": tools.tfa_conversion_status(lines, periods),
        "top_customers": accounts.top_customers(lines, periods.current),
        "product_performance": accounts.product_performance(lines, periods.current),
        "report_config": summary.report_config(control),
    }
    day = as_date(as_of)
    weekend = day.weekday() >= 5
    # The control table holds one row (checked above), so its settings come back as plain values.
    settings = control.select(
        recipients().alias("recipients"),
        (F.coalesce("is_active", F.lit(False)) & (F.lit(not weekend) | F.coalesce("send_on_weekends", F.lit(False))))
        .alias("deliver"),
    ).first()
    manifest = []
    for name, report in reports.items():
        folder = f"{run}/reports/{name}"
        written = export_json(spark, report, folder)
        manifest.append(
            written.agg(F.count(F.lit(1)).cast(LongType()).alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(folder).alias("path")
            )
        )
    listing = reduce(DataFrame.unionByName, manifest)
    return listing.select(
        "report",
        "rows",
        "path",
        F.lit(day).alias("run_date"),
        F.array(*[F.lit(a) for a in settings["recipients"]]).cast("array<string>").alias("recipients"),
        F.lit(bool(settings["deliver"])).alias("deliver"),
    )


def nightly_report_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return nightly_report_run(spark, tables_dir, as_of)


# DuckDB statement restating the JSON records of the monthly margin trend.
REPORT_JSON_EXPORT_SQL = """
SELECT CAST(json_object('PERIOD_MONTH', period_month, 'ROW_COUNT', row_count, 'REVENUE', CAST(revenue AS VARCHAR),
       'COGS', CAST(cogs AS VARCHAR), 'GP', CAST(gp AS VARCHAR), 'BLENDED_MARGIN_PCT', CAST(blended_margin_pct AS VARCHAR),
       'CORE_MARGIN_PCT', CAST(core_margin_pct AS VARCHAR), 'TFA_DRAG_PP', CAST(tfa_drag_pp AS VARCHAR)) AS VARCHAR) AS record
FROM ($history)
"""
