"""Deal documents into shards of near-equal bytes, words and rows by vector bin packing.

Documents with equal texts form a group that stays in one shard, unless the
group is so large or so lopsided for a shard that no even split would be left;
such a group is cut into pieces.  Groups are gathered into a bounded number of parcels, and each parcel,
largest first, goes to the shard whose residual capacity has the highest dot
product with the parcel's demand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, running_total, stored, word_count

#: Small groups share this many parcels; larger groups are parcels of their own.
PARCELS = 4096
#: A group is cut if it fills more than this part of a shard, or if what it takes of two totals differs by more than that.
MOST_FILLED, MOST_LOPSIDED = 3 / 4, 1 / 4
#: Pieces of a cut group are about this share of any total.
PIECE_SHARE = 1 / 512
_GROUP = ["text_hash", "text_crc32", "size"]


def pack(demands: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``demands`` (one column per resource), by the largest dot product with what is left.

    Demands and capacities are shares of each resource's total.  Only shards
    with the parcel's room left in every resource compete, as long as any has.
    """
    totals = np.maximum(demands.sum(axis=0), 1)
    shares = demands / totals
    left = np.full((shards, demands.shape[1]), 1 / shards)
    placed = np.zeros(len(demands), np.int32)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        fits = (left >= shares[i]).all(axis=1)
        worth = left @ shares[i]
        at = int(np.argmax(np.where(fits, worth, -np.inf) if fits.any() else left.min(axis=1)))
        placed[i] = at
        left[at] -= shares[i]
    return placed


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document row: doc_id, size, text_crc32, law, shard, slot and grown_shard, and its words.

    ``size`` is the UTF-8 length plus one; a null text counts as empty.
    Shards hold near-equal bytes (``law``), and ``slot`` numbers the documents
    of a shard from 0.  ``grown_shard`` is null, as a new packing is needed for
    another number of shards.  Null and repeated doc_ids are dealt like others.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            word_count(text).alias("words"),
        ),
        "shard_rows",
    )
    total = rows.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    if not total[2]:
        total = (1, 1, 1)
    shares = [F.sum("size") / total[0], F.sum("words") / max(1, total[1] or 0), F.count("*") / total[2]]
    share = F.col("share")
    upsetting = (share > MOST_FILLED / shards) | (share - F.col("least") > MOST_LOPSIDED / shards)
    # Shares add up to 1 for each of three totals, so at most 3 * PARCELS groups are large: safe to broadcast.
    large = (
        rows.groupBy(*_GROUP)
        .agg(F.greatest(*shares).alias("share"), F.least(*shares).alias("least"))
        .where(share > 1 / PARCELS)
        .select(*_GROUP, F.when(upsetting, F.ceil(share / PIECE_SHARE)).otherwise(F.lit(1)).alias("pieces"))
    )
    spread = F.xxhash64("doc_id", F.lit("piece"))
    parcelled = stored(
        rows.join(F.broadcast(large), _GROUP, "left").select(
            "doc_id",
            "size",
            "text_crc32",
            "words",
            F.when(F.col("pieces").isNull(), F.pmod("text_hash", F.lit(PARCELS))).otherwise(F.col("text_hash")).alias("parcel"),
            F.coalesce(F.pmod(spread, F.col("pieces")), F.lit(-1)).alias("piece"),
        ),
        "shard_parcels",
    )
    demands = (
        parcelled.groupBy("parcel", "piece")
        .agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows"))
        .orderBy("parcel", "piece")
        .toPandas()
    )
    demands["shard"] = pack(demands[["size", "words", "rows"]].to_numpy(float), shards)
    where = spark.createDataFrame(
        list(demands[["parcel", "piece", "shard"]].itertuples(index=False, name=None)),
        "parcel long, piece long, shard int",
    )
    chunks = max(16, total[2] // 50_000)
    dealt = stored(
        parcelled.join(F.broadcast(where), ["parcel", "piece"]).select(
            "doc_id", "size", "text_crc32", "words", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk")
        ),
        "shard_dealt",
    )
    order = [F.col("doc_id"), F.col("text_crc32")]
    return running_total(dealt, ["shard"], "chunk", order, F.lit(1), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
        "words",
    )


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into sixteen shards."""
    return shard_documents(read_table(spark, folder, "documents"))
