"""Byte-level BPE: long texts are split in overlapping chunks, every piece is merged by rank, and ids decode to raw bytes.

A pre-token boundary leaves no trace of what came before it: from any common
boundary on, two runs of the split pattern agree.  Chunks of a long text are
therefore split in parallel, each from its own start, and stitched at the
first boundary that a chunk and its successor both find where they overlap.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, stored, texts

#: How the vocabulary's texts are split before merging; every character belongs to a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a match that may decide where it ends.
LOOKAHEAD = 2
#: Texts with more characters are split in chunks of this size, each seeing OVERLAP characters of the next.
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Pieces of more bytes are merged by way of a heap.
SHORT = 256
#: Pieces that a task remembers the tokens of.
REMEMBERED = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Splits texts by PATTERN and merges each piece's bytes, the lowest rank first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.memory: dict[str, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Token ids of one piece; of equal ranks the leftmost pair is merged first."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merged_short(piece) if len(piece) <= SHORT else self._merged_long(piece)

    def _merged_short(self, piece: bytes) -> list[int]:
        """Look through all pairs for every merge, which is fastest for a word."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
        return [self.ranks[part] for part in parts]

    def _merged_long(self, piece: bytes) -> list[int]:
        """Keep the pairs in a heap, so time hardly grows faster than the piece."""
        ranks, length = self.ranks, len(piece)
        end, before = list(range(1, length + 1)), list(range(-1, length))
        pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(length - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, start, stop = heapq.heappop(pairs)
            middle = end[start]
            if not middle or middle == length or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            wider = [(start, end[stop])] if stop < length else []
            if start:
                wider.append((before[start], stop))
            for a, b in wider:
                if piece[a:b] in ranks:
                    heapq.heappush(pairs, (ranks[piece[a:b]], a, b))
        ids, at = [], 0
        while at < length:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, pieces: list[str]) -> np.ndarray:
        """Token ids of consecutive pieces."""
        memory = self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        for piece in set(pieces).difference(memory):
            memory[piece] = array("i", self.merged(piece.encode())).tobytes()
        return np.frombuffer(b"".join(map(memory.__getitem__, pieces)), np.int32)


def boundaries(text: str, last: bool) -> list[int]:
    """Where matches of PATTERN end, up to the last end that text beyond this chunk cannot move."""
    ends = list(accumulate(map(len, regex.findall(PATTERN, text))))
    return ends if last else ends[: bisect_right(ends, len(text) - LOOKAHEAD)]


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))


def _encode_whole(documents: DataFrame, codec: BytePairs) -> DataFrame:
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                found = [codec.encode(regex.findall(PATTERN, t)) for t in texts(batch)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _id_lists(found)], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def text_chunks(documents: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of every text: row (a number per document row), doc_id, chunk, last, text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (text,) = texts(batch.slice(at, 1))
                starts = range(0, len(text), chunk)
                for start in starts:
                    part = [start // chunk, start == starts[-1], text[start : start + chunk + overlap]]
                    columns = [pa.array([v]) for v in part]
                    head = [batch.column(c).slice(at, 1) for c in ("row", "doc_id")]
                    yield pa.RecordBatch.from_arrays(head + columns, names=["row", "doc_id", "chunk", "last", "text"])

    numbered = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(cut, f"row long, doc_id {kind}, chunk long, last boolean, text string")


def seams(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For every chunk but a text's first the first boundary it shares with its predecessor: row, chunk, seam.

    ``seam`` counts characters from the chunk's start; it is null where both find no common one.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, number, last, text in zip(*(batch.column(c).to_pylist() for c in ("row", "chunk", "last", "text"))):
                ends = [0, *boundaries(text, last)]
                head = ends[: bisect_left(ends, overlap)]
                tail = [e - chunk for e in ends[bisect_left(ends, chunk) :]]
                yield pa.RecordBatch.from_pydict(
                    {"row": [row], "chunk": [number], "head": pa.array([head], pa.list_(pa.int64())),
                     "tail": pa.array([tail], pa.list_(pa.int64()))}
                )

    marked = stored(chunks.mapInArrow(mark, "row long, chunk long, head array<long>, tail array<long>"), "chunk_boundaries")
    before = marked.select("row", (F.col("chunk") + 1).alias("chunk"), "tail")
    return marked.select("row", "chunk", "head").join(before, ["row", "chunk"]).select(
        "row", "chunk", F.array_min(F.array_intersect("head", "tail")).alias("seam")
    )


def _encode_long(documents: DataFrame, codec: BytePairs, chunk: int, overlap: int) -> DataFrame:
    """Encode texts chunk by chunk; one with a piece longer than the overlap may lack a seam and is encoded as a whole."""
    chunks = stored(text_chunks(documents, chunk, overlap), "text_chunks")
    found = stored(seams(chunks, chunk, overlap), "chunk_seams")
    unsure = found.where("seam IS NULL").select("row").distinct()
    start = found.select("row", "chunk", F.col("seam").alias("start"))
    end = found.select("row", (F.col("chunk") - 1).alias("chunk"), (F.col("seam") + chunk).alias("end"))
    placed = chunks.join(unsure, "row", "left_anti").join(start, ["row", "chunk"], "left").join(end, ["row", "chunk"], "left")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, start, end in zip(*(batch.column(c).to_pylist() for c in ("text", "start", "end"))):
                pieces = regex.findall(PATTERN, text[start or 0 :])
                ends = list(accumulate(map(len, pieces)))
                found.append(codec.encode(pieces if end is None else pieces[: bisect_right(ends, end - (start or 0))]))
            columns = [batch.column(c) for c in ("row", "doc_id", "chunk")]
            yield pa.RecordBatch.from_arrays([*columns, _id_lists(found)], names=["row", "doc_id", "chunk", "ids"])

    stitched = (
        placed.mapInArrow(encode, f"row long, doc_id {kind}, chunk long, ids array<int>")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
        .select("doc_id", F.flatten("parts.ids").alias("ids"))
    )
    own = F.struct("chunk", F.substring("text", 1, chunk).alias("text"))
    whole = (
        chunks.join(unsure, "row", "left_semi")
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(own)).alias("parts"))
        .select("doc_id", F.array_join("parts.text", "").alias("text"))
    )
    return stitched.union(_encode_whole(whole, codec))


def encode_texts(documents: DataFrame, vocabulary: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text, without special tokens: doc_id, ids.

    ``vocabulary`` is the path of a rank file that the driver can read; its
    ranks, a table of fixed size, go to the tasks.  A null text counts as
    empty, which has no tokens.  Null and repeated doc_ids keep a row each.
    """
    codec = BytePairs(read_ranks(vocabulary))
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    return _encode_whole(documents.where(~long), codec).union(_encode_long(documents.where(long), codec, chunk, overlap))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens' bytes, one after the other."""
    ranks = read_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id = pa.array(tokens, pa.binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                # Tokens taken one after the other lie side by side in one buffer: the texts' bytes.
                taken = of_id.take(batch.column("ids").flatten())
                starts = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1]
                ends = np.cumsum([0, *pc.list_value_length(batch.column("ids")).to_pylist()])
                buffers = [None, pa.py_buffer(starts[ends].tobytes()), taken.buffers()[2]]
                decoded = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")


def encode_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of their decoding: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Uses the vocabulary ``byte_bpe_50k.tiktoken`` of the folder named by TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
