"""Helpers shared by the corpus operators: reading tables, stored intermediates, word counts and running totals."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margenta.plans.common import write_table
from margenta.session import table_path

#: Characters that separate words: space and the ASCII control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps survive lost executors."""
    return write_table(df.sparkSession, df, f"llm/{name}")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A batch's texts, with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def running_total(
    df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``keys``, in (chunk, order) order.

    No task sees more than one chunk of a key: chunk sums are totalled first
    (one row per key and chunk), then added to the running sum inside each
    chunk.  ``df`` should be stored, as it is read twice, and ``keys`` and
    ``chunk`` never null.
    """
    earlier = (Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, chunk).agg(F.sum(value).alias("_sum"))
    starts = sums.select(
        *keys,
        chunk,
        F.coalesce(F.sum("_sum").over(Window.partitionBy(*keys).orderBy(chunk).rowsBetween(*earlier)), F.lit(0)).alias(
            "_start"
        ),
    )
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(*earlier)
    return (
        df.join(starts, [*keys, chunk])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_start")
    )
