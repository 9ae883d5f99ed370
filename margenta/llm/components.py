"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margenta.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", F.col("least").alias("low"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link up at most, and none that has one is linked to from below."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (two columns of any ordered type) its component's smallest node: ``node``, ``root``.

    Links of a node with itself, repeated links and links with a null end are
    allowed; the latter are ignored.  Rounds grow with the logarithm of the
    graph's size, and every round starts from a stored table.
    """
    one, other = (F.col(c) for c in links.columns)
    ends = links.where(one != other).select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
    current = stored(ends.distinct(), "links")
    while not _settled(current):
        current = stored(_small_star(stored(_large_star(current), "links")), "links")
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        current.select("low", "low").distinct()
    )
