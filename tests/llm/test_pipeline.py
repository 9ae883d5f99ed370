"""The corpus pipeline from documents to piece ids on a small table."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    copy = documents.where("doc_id = 0").withColumn("doc_id", F.lit(10**6).cast("long"))
    # A credential made up for the test.
    secret = copy.select(F.lit(10**6 + 1).cast("long").alias("doc_id"), F.concat("text", F.lit(" password = hunter2hunter2")).alias("text"), "lang", "source", "n_chars")
    docs, counts = documents.union(copy).union(secret), []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test/{name.replace(' ', '_')}")
        counts.append(docs.count())
        if name == "near copies":
            assert {10**6, 10**6 + 1}.isdisjoint(r.doc_id for r in docs.collect())
            assert docs.columns == documents.columns
        if name == "secrets":
            assert counts[-1] == counts[-2] and docs.columns == documents.columns
    assert documents.count() > counts[0] > counts[1] > 0
    assert docs.where("NOT decodes_back").isEmpty() and counts[-1] == before.count()


def test_run_gives_piece_ids(spark, data_root):
    encoded = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "piece_ids"} <= set(encoded.columns) and encoded.count() > 0
