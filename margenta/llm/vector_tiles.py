"""Find near-equal embeddings with quantised tile products and exact recounts of unclear pairs.

Unit vectors are rounded to 8-bit integers with a scale per vector.  The length
of each rounding error bounds how far a quantised product can be from the true
cosine, so most pairs are settled by the products of integer tiles; only pairs
within the bound of the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, stored
from margenta.llm.components import components

#: Vectors with at least this cosine are linked.
THRESHOLD = 0.9
#: Different vectors per tile side while the table makes up to BLOCKS blocks of them.
TILE = 2048
#: Every vector is sent to all blocks, so larger tables get larger blocks, not more of them ...
BLOCKS = 8
#: ... until a block holds so many components (16 MB in double precision).
MOST_COMPONENTS = 1 << 21


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, scales and error lengths of unit vectors: ``|unit - scale * integers| <= error``."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole, scale, error + 1e-12


def linked(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD, of_b: tuple | None = None) -> np.ndarray:
    """Matrix of which rows of ``a`` and ``b`` (unit vectors in double precision) reach the threshold.

    ``of_b`` is the result of ``quantised(b)``, for callers that use it again.

    With p the product of the quantised vectors and e, f their error lengths,
    the cosine differs from p by at most e + f + e * f.
    """
    (qa, sa, ea), (qb, sb, eb) = quantised(a), of_b or quantised(b)
    # Products of 8-bit integers add up exactly in single precision for up to 1,040 dimensions; longer sums need double.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    about = (qa.astype(exact) @ qb.astype(exact).T).astype(np.float64)
    about *= sa[:, None]
    about *= sb
    slack = ea.max(initial=0) + eb.max(initial=0) + ea.max(initial=0) * eb.max(initial=0) + 1e-9
    sure = about >= threshold + slack
    rows, columns = np.nonzero((about >= threshold - slack) & ~sure)
    off = ea[rows] + eb[columns] + ea[rows] * eb[columns] + 1e-9
    near = about[rows, columns]
    sure[rows, columns] = near >= threshold + off
    unclear = np.abs(near - threshold) <= off
    for at in range(0, len(rows), 100_000):
        part = unclear[at : at + 100_000]
        i, j = rows[at : at + 100_000][part], columns[at : at + 100_000][part]
        sure[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return sure


def _tile_links(table: pa.Table) -> pa.Table:
    """Links between the two blocks of a tile, or within one: per vector with links their number and one neighbour tree."""
    vectors = table["vector"].combine_chunks()
    data = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    data /= np.abs(data).max(axis=1, keepdims=True)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
    first = table["block"].to_numpy() == table["low"][0].as_py()
    rows = np.flatnonzero(first)
    one_block = table["low"][0].as_py() == table["high"][0].as_py()
    columns = rows if one_block else np.flatnonzero(~first)
    links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
    others = data[columns]
    of_others, step = quantised(others), max(64, (1 << 22) // max(1, len(columns), 1 << 13))
    for at in range(0, len(rows), step):
        part = rows[at : at + step]
        found = linked(data[part], others, of_b=of_others)
        if one_block:
            found[np.arange(len(part)), np.arange(at, at + len(part))] = False
        links[part] += found @ copies[columns]
        if not one_block:
            links[columns] += copies[part] @ found
        for i in np.flatnonzero(found.any(axis=1)):
            near = np.append(columns[found[i]], part[i])
            tops = np.unique(root[near])
            if len(tops) > 1:
                root[np.isin(root, tops)] = tops[0]
    some = links > 0
    return pa.table({"key": keys[some], "neighbour": keys[root[some]], "links": links[some]})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector row: vec_id, n_links, component_id and kept.

    All rows are compared, whatever their other columns say.  Null vectors,
    zero vectors and vectors with null or non-finite components link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared
    once and counted as often as they occur.  Repeated vec_ids are separate
    vectors; a component without any vec_id has a null component_id.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = stored(
        embeddings.select("vec_id", F.col("embedding").alias("vector")).withColumn(
            "usable", F.coalesce((size > 0) & (size < float("inf")), F.lit(False))
        ),
        "vectors",
    )
    different = stored(
        rows.where("usable")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id()),
        "vector_classes",
    )
    count, components_each = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, min(-(-count // TILE), BLOCKS), -(-count * (components_each or 0) // MOST_COMPONENTS))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    tiles = (
        different.select("key", "copies", "vector", F.size("vector").alias("length"), block.alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other")
    )
    found = stored(
        tiles.groupBy("length", "low", "high").applyInArrow(_tile_links, "key long, neighbour long, links long"),
        "vector_links",
    )
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    joined = components(found.select("key", "neighbour")).withColumnRenamed("node", "key")
    classes = different.join(joined, "key", "left").join(counts, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(
        classes.join(smallest, "root").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        ),
        "vector_components",
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        rows.where("usable")
        .join(classes, "vector")
        .select("vec_id", "n_links", "component_id")
        .union(alone)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings by cosine."""
    return near_vectors(read_table(spark, folder, "embeddings"))
