"""From raw documents to encoded training text: filter, deduplicate, redact, mix, encode.

Each stage takes the documents its predecessor kept, as a stored table, and
returns those it keeps; the last returns their piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from margenta.llm.common import read_table, stored
from margenta.llm.overlap_join import keep_one_of_each_group
from margenta.llm.piece_codec import encode_documents
from margenta.llm.quality_fm import fit_quality_model, keep_good_documents
from margenta.llm.secret_scan import redact_documents
from margenta.llm.source_mix import mixed_documents


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the folder's labels, accepts."""
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    return redact_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the sources' target proportions, some of them repeated."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", different_documents),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
