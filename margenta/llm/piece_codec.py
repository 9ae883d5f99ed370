"""Encode texts into word pieces and decode them again, by the unigram model.

Of all ways to cut a text into pieces, encoding takes the one with the highest
sum of log scores (Viterbi), looking pieces up in a double-array trie.  Spaces
are part of the pieces that follow them.  Characters without a piece fall back
to their bytes, so decoding always gives back the exact text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from margenta.llm.common import read_table, texts

#: The marker that vocabularies write for a space.
MARKER = "▁"
#: Encoded words that a worker remembers.
REMEMBERED = 300_000
#: Words up to this many bytes are cut many at a time; longer ones, which are rare, one by one.
SHORT = 40


def read_pieces(path: str) -> tuple[list[str], list[float]]:
    """Pieces of a vocabulary file and their log scores, minus infinity for pieces that never stand for text.

    Files of merge vocabularies hold ranks instead of log scores, as negative
    whole numbers (very low ones for pieces that no merge makes).  Those pieces get the logarithm of their share by
    Zipf's law, under which a piece's frequency is in inverse proportion to its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: max(model.get_score(i), -float(len(usable))) for i in usable}
    if all(score.is_integer() for score in scores.values()):
        total = sum(1 / n for n in range(2, len(scores) + 2))
        scores = {i: -math.log((2 - score) * total) for i, score in scores.items()}
    return [model.id_to_piece(i) for i in ids], [scores.get(i, -math.inf) for i in ids]


class DoubleArrayTrie:
    """A trie over bytes in two arrays: from state s, byte b leads to t = base[s] + b if check[t] is s."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        size = 1 << 12
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        # Single children fill the gaps from `free` on; siblings are placed from where the last ones fitted.
        free, fitted, queue = 256, 256, [(0, tree)]
        for state, node in queue:
            self.value[state] = node.pop(-1, -1)
            if not node:
                continue
            while self.check[free] >= 0:
                free += 1
            least = min(node)
            at = free if len(node) == 1 else fitted
            while at + 256 >= len(self.check) or any(self.check[at - least + b] >= 0 for b in node):
                if at + 256 >= len(self.check):
                    for cells, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                        cells.extend([empty] * len(cells))
                else:
                    at += 1
            fitted = fitted if len(node) == 1 else at
            self.base[state] = at - least
            for byte, below in node.items():
                self.check[at - least + byte] = state
                queue.append((at - least + byte, below))


class PieceCodec:
    """Encodes and decodes with pieces and their log scores; ``<0x00>`` to ``<0xFF>`` stand for single bytes."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.bytes_of = [p.replace(MARKER, " ").encode() for p in pieces]
        self.byte_ids = [pieces.index(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        known = {self.bytes_of[i]: i for i, s in enumerate(scores) if s > -math.inf and pieces[i]}
        self.trie, self.scores = DoubleArrayTrie(known), scores
        #: A character without a piece costs more than any piece.
        self.unknown = min((s for s in scores if s > -math.inf), default=0.0) - 10
        # Where no piece has a space after another character, no piece crosses from a word into the next space.
        inner = any(re.search("[^ ] ", p.replace(MARKER, " ")) for p in pieces)
        self.words = re.compile(b".+" if inner else b" *[^ ]+| +", re.DOTALL)
        kinds = (np.int64, np.int64, np.int32, np.float64)
        self.arrays = [np.array(a, k) for a, k in zip((self.trie.base, self.trie.check, self.trie.value, scores), kinds)]
        self.memory: dict[bytes, bytes] = {}

    def best_cut(self, data: bytes) -> list[int]:
        """Ids of the cut of ``data`` with the highest score; of equal ones, the one found first."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(data)
        back, piece = [0] * (size + 1), [-1] * (size + 1)
        best = [0.0] + [-math.inf] * size
        for start in range(size):
            so_far = best[start]
            if so_far == -math.inf:
                continue
            first = data[start]
            character = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, single = 0, False
            for end in range(start, size):
                after = base[state] + data[end]
                if check[after] != state or not after:
                    break
                state = after
                found = value[state]
                if found >= 0:
                    single = single or end + 1 == character
                    score = so_far + scores[found]
                    if score > best[end + 1]:
                        best[end + 1], back[end + 1], piece[end + 1] = score, start, found
            if not single and so_far + self.unknown > best[character]:
                best[character], back[character], piece[character] = so_far + self.unknown, start, -1
        ids: list[int] = []
        at = size
        while at:
            start = back[at]
            ids += [piece[at]] if piece[at] >= 0 else [self.byte_ids[b] for b in reversed(data[start:at])]
            at = start
        return ids[::-1]

    def best_cuts(self, words: list[bytes]) -> list[bytes]:
        """The best cuts of many short words at once, each as the bytes of 32-bit ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=0))
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        base, check, value, scores = self.arrays
        best = np.full((width + 1, len(words)), -np.inf)
        back, piece = np.zeros(best.shape, np.int16), np.full(best.shape, -1, np.int32)
        best[0] = 0
        for start in range(width):
            rows = np.flatnonzero((best[start] > -np.inf) & (lengths > start))
            first = data[rows, start]
            character = start + 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
            open_rows, open_ends, alone = rows, character, np.ones(len(words), bool)
            state = np.zeros(len(rows), np.int64)
            for end in range(start, width):
                after = base[state] + data[rows, end]
                on = (check[after] == state) & (after > 0) & (lengths[rows] > end)
                rows, state, character = rows[on], after[on], character[on]
                if not len(rows):
                    break
                found = value[state]
                whole = found >= 0
                alone[rows[whole & (character == end + 1)]] = False
                score = best[start, rows] + scores[found]
                better = whole & (score > best[end + 1, rows])
                at = rows[better]
                best[end + 1, at], back[end + 1, at], piece[end + 1, at] = score[better], start, found[better]
            lone = alone[open_rows]
            rows, ends = open_rows[lone], open_ends[lone]
            score = best[start, rows] + self.unknown
            better = score > best[ends, rows]
            rows, ends = rows[better], ends[better]
            best[ends, rows], back[ends, rows], piece[ends, rows] = score[better], start, -1
        cuts = []
        for word, starts, pieces in zip(words, back.T.tolist(), piece.T.tolist()):
            ids, at = [], len(word)
            while at:
                start = starts[at]
                ids += [pieces[at]] if pieces[at] >= 0 else [self.byte_ids[b] for b in reversed(word[start:at])]
                at = start
            cuts.append(array("i", ids[::-1]).tobytes())
        return cuts

    def encode(self, all_texts: list[str]) -> list[np.ndarray]:
        """Piece ids of texts, each read as if a space stood before it; none for an empty text."""
        memory = self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        cut = [self.words.findall(b" " + t.encode()) if t else [] for t in all_texts]
        new = sorted({w for words in cut for w in words if w not in memory}, key=len)
        short = bisect_right(new, SHORT, key=len)
        for at in range(0, short, 8192):
            part = new[at : min(at + 8192, short)]
            memory.update(zip(part, self.best_cuts(part)))
        long = {w: array("i", self.best_cut(w)).tobytes() for w in new[short:]}
        return [np.frombuffer(b"".join([memory.get(w) or long[w] for w in words]), np.int32) for words in cut]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document row: doc_id, n_pieces, piece_ids, and whether decoding them gave back the text.

    ``vocabulary`` is the path of a SentencePiece file that the driver can
    read; its pieces, a table of fixed size, go to the tasks.  A null text
    counts as empty, which has no pieces.
    """
    codec = PieceCodec(*read_pieces(vocabulary))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                all_texts = texts(batch)
                found = codec.encode(all_texts)
                same = [codec.decode(ids.tolist()) == t for ids, t in zip(found, all_texts)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), ids, pa.array(same)],
                    names=["doc_id", "n_pieces", "piece_ids", "decodes_back"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_pieces long, piece_ids array<int>, decodes_back boolean"
    )


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole text with the vocabulary ``piece_bpe_32k.model`` of the folder named by TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, folder, "documents"), vocabulary)
