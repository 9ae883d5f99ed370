"""Mine hard negatives: rows of other labels that score close to, but clearly below, an anchor's positives.

Rows are dealt into plots, each held as an R-tree packed by sort-tile-recursive.
For any anchor a node's bounding box gives an interval that holds the inner
products of all its rows.  A best-first search opens nodes by the interval's
upper end and skips those outside the wanted scores or below the worst of the
best rows found so far.  The best rows of all plots are merged by Spark.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from margenta.llm.common import stored

#: Components are scaled by this and rounded down, so scores are whole numbers.
SCALE = 256
#: Rows in a leaf, and children of an inner node.
LEAF, CHILDREN = 128, 16
#: Rows of a plot at most, on average, and anchors searched for at once in it.
PLOT_ROWS, WAVE_ANCHORS = 1 << 16, 1 << 16
FEWEST_PLOTS = 16


def packed_pages(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """Sort-tile-recursive: ``rows`` in pages of LEAF, cut into equal slabs along one coordinate after the other."""
    pages, axes = -(-len(rows) // LEAF), vectors.shape[1] - axis
    if pages <= 1 or not axes:
        return [rows[at : at + LEAF] for at in range(0, len(rows), LEAF)]
    slab = LEAF * -(-pages // int(np.ceil(pages ** (1 / axes) - 1e-9)))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    return [page for at in range(0, len(rows), slab) for page in packed_pages(vectors, rows[at : at + slab], axis + 1)]


class VectorTree:
    """An R-tree over vectors of one length, for searches by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        pages = packed_pages(vectors, np.arange(len(vectors)))
        order = np.concatenate(pages)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.cumsum([0, *map(len, pages)])
        self.pages = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
        #: Lower and upper corners of the nodes' boxes, a level each, leaves first.
        self.boxes = [(np.minimum.reduceat(self.vectors, starts[:-1]), np.maximum.reduceat(self.vectors, starts[:-1]))]
        while len(self.boxes[-1][0]) > CHILDREN:
            low, high = self.boxes[-1]
            firsts = np.arange(0, len(low), CHILDREN)
            self.boxes.append((np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)))

    def search(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], most: int
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores its first ``most`` allowed rows as (-score, id), in this order."""
        floors, ceilings = (np.array(edge, self.vectors.dtype) for edge in zip(*windows))
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        queue: list[tuple[int, int, int]] = []

        def add(level: int, start: int) -> None:
            corners = [corner[start : start + CHILDREN] * anchor for corner in self.boxes[level]]
            least, greatest = np.minimum(*corners).sum(axis=1), np.maximum(*corners).sum(axis=1)
            inside = ((greatest[:, None] >= floors) & (least[:, None] <= ceilings)).any(axis=1)
            for i in np.flatnonzero(inside).tolist():
                heapq.heappush(queue, (-greatest[i], level, start + i))

        add(len(self.boxes) - 1, 0)
        while queue and -queue[0][0] >= floors.min():
            _, level, node = heapq.heappop(queue)
            if level:
                add(level - 1, node * CHILDREN)
                continue
            start, end = self.pages[node]
            scores = self.vectors[start:end] @ anchor
            for i, (found, ceiling) in enumerate(zip(best, ceilings)):
                some = np.flatnonzero((scores >= floors[i]) & (scores <= ceiling) & allowed[start:end])
                if len(some):
                    found += zip((-scores[some]).astype(np.int64).tolist(), self.ids[start:end][some].tolist())
                    found.sort()
                    del found[most:]
                    if len(found) == most:
                        floors[i] = max(floors[i], -found[-1][0])
        return best


def _searched(same_label: bool, most: int):
    """A search of a plot's tree for the anchors beside it: the best rows per anchor and window."""

    def search(table: pa.Table) -> pa.Table:
        columns = ("anchor", "window", "found_id", "score")
        is_anchor = table["anchor"].is_valid().to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        largest = int(np.abs(vectors.astype(np.float64)).max(initial=0))
        if largest * largest * vectors.shape[1] < 1 << 53:
            vectors = vectors.astype(np.float64)  # exact for such whole numbers, and faster
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        out = []
        if not is_anchor.all():
            tree = VectorTree(ids[~is_anchor], labels[~is_anchor], vectors[~is_anchor])
            of_label = {label: tree.labels == label for label in set(labels[is_anchor].tolist())}
            keys, windows = table["anchor"].to_pylist(), table["windows"].to_pylist()
            for i in np.flatnonzero(is_anchor).tolist():
                own = of_label[labels[i]]
                allowed = own & (tree.ids != ids[i]) if same_label else ~own
                edges = [(w["low"], w["high"]) for w in windows[i]]
                for window, found in zip(windows[i], tree.search(vectors[i], allowed, edges, most)):
                    out += [(keys[i], window["name"], row, -score) for score, row in found]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)], names=columns)

    return search


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int, plots: int, waves: int) -> DataFrame:
    """For each anchor and window the ``most`` best rows with the anchor's label, or with another one.

    Returns anchor, window, found_id, score and rank.  Every anchor meets
    every plot once; rows are copied once per wave of anchors, and no task
    holds more than a plot and a wave.
    """
    numbers = {"plot": plots, "wave": waves}

    def dealt(df: DataFrame, by: str, copied: str) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(numbers[by])).alias(by)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(numbers[copied] - 1).cast("long"))).alias(copied)
        return df.select("*", own, every, F.size("vector").alias("length"))

    found = (
        dealt(rows, "plot", "wave")
        .unionByName(dealt(anchors, "wave", "plot"), allowMissingColumns=True)
        .groupBy("plot", "wave", "length")
        .applyInArrow(_searched(same_label, most), "anchor long, window long, found_id long, score long")
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _hundredths(number: Column) -> Column:
    """A whole number divided by 100 and rounded down, without leaving whole numbers."""
    return F.call_function("div", number - F.pmod(number, F.lit(100)), F.lit(100))


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = SCALE,
) -> DataFrame:
    """Per anchor and positive the best negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``embeddings`` has vec_id, embedding and label (a whole number); anchors are its rows for which
    ``is_anchor`` holds.  Scores are inner products after scaling and rounding
    down, higher ones first and smaller ids first among equals; they must fit
    in 64 bits.  An anchor's positives are its best rows of the same label.
    Negatives have another label and a score within ``percent`` of the positive's.

    Rows without a vec_id, label or vector, and vectors with null or
    non-finite components, take no part; vectors of different lengths never
    meet.  Repeated vec_ids are separate rows, but none is a positive of its
    own id.
    """
    usable = F.size("embedding") > 0
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    known = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable & finite)
    rows = known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    everything = F.struct(F.lit(0).cast("long").alias("name"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    anchors = stored(
        known.where(is_anchor).select(
            F.monotonically_increasing_id().alias("anchor"),
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            whole.alias("vector"),
        ),
        "anchors",
    )
    plots = max(FEWEST_PLOTS, -(-rows.count() // PLOT_ROWS))
    waves = max(1, -(-anchors.count() // WAVE_ANCHORS))
    near = stored(
        best_rows(rows, anchors.withColumn("windows", F.array(everything)), True, positives, plots, waves), "positives"
    )
    lowest, highest = percent
    window = F.struct(
        F.col("rank").cast("long").alias("name"),
        (-_hundredths(-lowest * F.col("score"))).alias("low"),
        _hundredths(highest * F.col("score")).alias("high"),
    )
    wanted = near.groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    found = best_rows(rows, anchors.join(wanted, "anchor"), False, negatives, plots, waves)
    positive = near.select(
        "anchor", F.col("rank").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        found.join(positive, ["anchor", "window"])
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
