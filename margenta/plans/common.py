"""Helpers shared by the report jobs: reading a table folder and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from margenta.session import run_folder
from margenta.sources.periods import Periods, resolve_periods
from margenta.sources.tables import read_control, read_lines


def lines_and_periods(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Periods]:
    return read_lines(spark, tables_dir), resolve_periods(read_control(spark, tables_dir))


def write_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of this run and read it back.

    Reading the written table back cuts the lineage: later steps start from
    the stored files, and a lost executor never recomputes the aggregation.
    """
    path = run_folder(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
