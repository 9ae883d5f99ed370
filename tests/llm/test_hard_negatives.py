"""Hard negatives against a comparison of all rows, and the tree's pages."""

import math

import numpy as np
from pyspark.sql import functions as F

from margenta.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def expected(rows, is_anchor):
    usable = []
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, label, vector) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    out = []
    for anchor_id, a, label in usable:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, own) for i, v, own in usable if len(v) == len(a))
        positives = [(i, -s) for s, i, own in scored if own == label and i != anchor_id][:5]
        for positive_id, p in positives:
            near = [(i, -s) for s, i, own in scored if own != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(anchor_id, positive_id, rank, i, p, s) for rank, (i, s) in enumerate(near, 1)]
    return sorted(out)


def test_equals_a_comparison_of_all_rows(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] * (i % 3) + random.normal(size=6)).round(1).tolist(), i % 4, "x") for i in range(900)]
    rows += [(900 + i, rows[5][1], i % 3, "x") for i in range(200)]  # one vector many times, so scores tie
    rows += [(2000, None, 1, "x"), (2010, [float("nan")] * 6, 1, "x"), (2020, [None] * 6, 1, "x"), (2030, [1.0] * 6, None, "x")]
    rows += [(None, [1.0] * 6, 1, "x"), (2040, [], 1, "x"), (2050, [1.0] * 3, 1, "x"), (2051, [0.5] * 3, 2, "x"), (2052, [0.7] * 3, 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows, lambda i: i % 10 == 0)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_large_components_and_several_waves(spark, monkeypatch):
    monkeypatch.setattr(hn, "WAVE_ANCHORS", 7)
    random = np.random.default_rng(4)
    rows = [(i, (random.normal(size=3) * 3e5).tolist(), i % 2, "x") for i in range(300)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_pages_hold_every_row_once():
    vectors = np.random.default_rng(5).normal(size=(5000, 8))
    pages = hn.packed_pages(vectors, np.arange(5000))
    assert sorted(np.concatenate(pages)) == list(range(5000))
    assert max(map(len, pages)) <= hn.LEAF and len(pages) < 2 * 5000 / hn.LEAF


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
