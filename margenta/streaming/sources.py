"""Reading the sales lines as a stream and storing stream results idempotently."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.sources import schema


def _single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder of files."""
    found = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(found) == 1 and found[0]["path"].rstrip("/").endswith("/" + posixpath.basename(path.rstrip("/")))


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed sales lines of ``source`` (a folder, or one Parquet file) as a stream.

    New files in the folder are picked up in the order they arrive; with
    ``max_files_per_trigger`` each micro-batch takes at most that many files.
    """
    reader = spark.readStream.schema(schema.MARGIN_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _single_file(spark, source):
        folder, name = posixpath.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_epoch(output: str, *parts: str):
    """A foreachBatch writer storing each micro-batch under its own epoch partition, cut further by ``parts``.

    Replaying an epoch after a restart rewrites only that epoch's partition,
    so the stored result never counts a batch twice.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch", *parts)
            .parquet(output)
        )

    return write


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def last_epoch(stored: DataFrame) -> DataFrame:
    """Rows of the last epoch of a complete-mode result."""
    top = stored.agg(F.max("epoch").alias("_last"))
    return stored.join(F.broadcast(top), stored["epoch"] == top["_last"]).drop("_last")
