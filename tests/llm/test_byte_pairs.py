"""Byte-level BPE against the tiktoken library, with chunks small enough to need many seams."""

import os

import pytest
import tiktoken

from margenta.llm import byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

#: Texts made up for the test.
TEXTS = [
    None,
    "",
    " ",
    "it's they'll ''s 'r we've  two   spaces\n\n end  ",
    "größer naïve 東京 🙂🙂 12345 67,89 ... !!",
    "x" * 700 + " tail",
    "'" * 90 + "re" * 40,
    " \t\n" * 200 + "a",
    "word another's, 12 " * 400,
    "ab1 " * 100 + "long" * 300 + " ab" * 100,
]


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.read_ranks(VOCABULARY)
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("chunk, overlap", [(byte_pairs.CHUNK, byte_pairs.OVERLAP), (64, 16), (37, 30)])
def test_ids_equal_the_librarys_and_decode_back(spark, library, chunk, overlap):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "null id"), (3, TEXTS[4], "repeated id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, VOCABULARY, chunk, overlap), VOCABULARY)
    got = sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in encoded.collect()), key=repr)
    want = sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows), key=repr)
    assert got == want


def test_all_documents_match_the_library(spark, library, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    want = {r.doc_id: library.encode_ordinary(r.text or "") for r in documents.collect()}
    encoded = byte_pairs.encode_texts(documents, VOCABULARY, chunk=2000, overlap=100)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encode_texts(documents, VOCABULARY).collect() == []
