"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal length.  A schedule of slots walks the golden-ratio sequence through the
sources' cumulative shares, so every stretch of the schedule holds the sources
near their targets.  A source's n-th slot takes its n-th block, starting over
when its blocks are used up.  All sources share one length of blocks, but for
those whose target would then be few blocks and easily missed: theirs are
shorter, and get more slots.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margenta.llm.common import read_table, running_total, stored, word_count

#: Length of the schedule; blocks grow with the corpus, so its size is bounded.
SLOTS = 1 << 20
#: Blocks that a source's target holds at least, unless it has fewer words.
FEWEST_BLOCKS = 1024
#: No source, and so no document, is taken more often than this.
REPEATS = 3
#: Cells that the unit interval is cut into to look up a slot's source.
_CELLS = 4096
_GOLDEN = 0.6180339887498949
_SOURCE = ["unnamed", "name"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source (``unnamed``, ``name``) its size and target: all words shared by weight.

    Sources in code-point order, the null source last, take the weights in
    turn.  No target exceeds REPEATS times its source's size; what is cut off
    goes to the others by weight.  With sources in order of size per weight,
    the full ones come first, and the others share what those leave.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(*_SOURCE)) - 1
    filling = everything.orderBy("fill", *_SOURCE)
    most = REPEATS * F.col("source_size")
    full_before = F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy(*_SOURCE)
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("fill", most / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("open_level", F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(everything))
        .select(
            *_SOURCE,
            "source_size",
            F.when(F.col("fill") < F.col("level"), most.cast("double"))
            .otherwise(F.col("open_level") * F.col("weight"))
            .alias("target"),
        )
    )


def block_uses(targets: DataFrame) -> DataFrame:
    """How often the schedule takes each block: ``unnamed``, ``name``, ``block``, ``uses``.

    ``targets`` is the stored result of ``source_targets`` with each source's ``length`` of blocks.
    The sequence gives a source a few slots more or less than its target asks for:
    the last ones fall away, or missing ones follow at the end.
    """
    spark = targets.sparkSession
    slots = F.col("target") / F.col("length")
    total = targets.agg(F.sum(slots)).first()[0] or 0
    high = F.sum(slots).over(Window.partitionBy().orderBy(*_SOURCE)) / F.lit(float(total or 1))
    shares = targets.where("target > 0").select(
        *_SOURCE,
        F.ceil(F.col("source_size") / F.col("length")).alias("blocks"),
        F.round(slots).cast("long").alias("slots"),
        (high - slots / F.lit(float(total or 1))).alias("low"),
        high.alias("high"),
    )
    cells = shares.withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))),
    )
    point = (F.col("id") + 0.5) * _GOLDEN
    schedule = spark.range(math.ceil(total)).select("id", (point - F.floor(point)).alias("point"))
    turn = F.row_number().over(Window.partitionBy(*_SOURCE).orderBy("id")) - 1
    block = (F.col("turn") % F.col("blocks")).alias("block")
    scheduled = stored(
        schedule.withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell")
        .where("point >= low AND point < high")
        .withColumn("turn", turn)
        .where("turn < slots")
        .groupBy(*_SOURCE, block)
        .agg(F.count("*").alias("uses")),
        "scheduled_blocks",
    )
    given = scheduled.groupBy(*_SOURCE).agg(F.sum("uses").alias("given"))
    missing = (
        shares.join(given, _SOURCE, "left")
        .fillna(0, ["given"])
        .where("given < slots")
        .withColumn("turn", F.explode(F.sequence("given", F.col("slots") - 1)))
        .select(*_SOURCE, block, F.lit(1).cast("long").alias("uses"))
    )
    return scheduled.union(missing).groupBy(*_SOURCE, "block").agg(F.sum("uses").alias("uses"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, size, source_size, target (its source's) and taken.

    ``size`` counts words (0 for a null text).  ``taken`` counts the words
    that the mix takes from the document, repeats included.  A null source is
    a source of its own; null and repeated doc_ids are mixed like others.
    Documents are shuffled by a hash of their id, so reruns agree.
    """
    rows = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.col("source").isNull().alias("unnamed"),
            F.coalesce("source", F.lit("")).alias("name"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", F.lit("mix")).alias("shuffle"),
        ),
        "mix_rows",
    )
    count, words = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(1, -(-words // SLOTS))
    shorter = F.floor(F.col("target") / FEWEST_BLOCKS)
    targets = stored(
        source_targets(rows).withColumn("length", F.greatest(F.least(shorter, F.lit(block)), F.lit(1))), "mix_targets"
    )
    chunked = rows.withColumn("chunk", F.pmod("shuffle", F.lit(max(64, count // 20_000))))
    order = [F.col("shuffle"), F.col("doc_id"), F.col("size")]
    placed = running_total(chunked, _SOURCE, "chunk", order, F.col("size"), "start").where("size > 0")
    end, length = F.col("start") + F.col("size"), F.col("length")
    pieces = (
        placed.join(targets.select(*_SOURCE, "length"), _SOURCE)
        .select(
            "row",
            *_SOURCE,
            "start",
            "length",
            end.alias("end"),
            F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block"),
        )
        .withColumn("part", F.least("end", (F.col("block") + 1) * length) - F.greatest("start", F.col("block") * length))
    )
    taken = (
        pieces.join(block_uses(targets), [*_SOURCE, "block"]).groupBy("row").agg(F.sum(F.col("part") * F.col("uses")).alias("taken"))
    )
    return (
        rows.join(taken, "row", "left")
        .join(targets, _SOURCE)
        .select(
            "doc_id",
            "size",
            F.col("source_size").cast("long"),
            "target",
            F.coalesce(F.col("taken").cast("long"), F.lit(0).cast("long")).alias("taken"),
        )
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them, all columns: each as often as its words are taken, rounded.

    A document is absent if less than half of it is taken, as is one without words.
    """
    times = stored(
        mix_sources(documents)
        .where("size > 0")
        .groupBy("doc_id", "size")
        .agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times"))
        .where("times > 0"),
        "mix_times",
    )
    # Whole rows are kept in one column, so their names cannot clash with those of the counts.
    whole = documents.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (word_count(F.col("document.text")) == F.col("size"))
    # The counts hold a row per document, too many to broadcast.
    return whole.join(times.hint("merge"), same).select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))
