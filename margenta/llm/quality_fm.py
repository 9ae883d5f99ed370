"""Text quality scores from a factorisation machine over hashed words and structure statistics.

A factorisation machine scores a feature vector x with a bias, a weight per
feature and a low-rank weight for every pair of features:

    w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

The pair term equals half of ``sum_f (sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2``,
so a document is scored in time linear in its features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, texts

#: Buckets that words are hashed into; the structure statistics follow them.
BUCKETS = 1024
#: Structure statistics of a text, each scaled to about 0..1.
STATISTICS = (
    "log length", "letters", "upper case", "digits", "spaces", "line breaks", "punctuation", "symbols",
    "mean word length", "distinct words", "repeated lines", "declared length differs",
)
#: At most so many labelled rows are used for fitting; more labels leave the model's quality unchanged.
FIT_ROWS = 6000
#: Scores from here on mean good quality.
THRESHOLD = 0.3

_LETTER, _UPPER, _DIGIT, _SPACE, _BREAK, _POINT, _SYMBOL = range(7)
_KINDS = np.full(256, _SYMBOL)
_KINDS[[b for b in range(256) if chr(b).islower() and b < 128 or b >= 128]] = _LETTER
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _UPPER
_KINDS[list(b"0123456789")] = _DIGIT
_KINDS[list(b" \t\r\v\f")] = _SPACE
_KINDS[ord("\n")] = _BREAK
_KINDS[list(b".,;:!?'\"()-")] = _POINT


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted machine: bias, one weight per feature, and the features' factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of the rows of ``x``, by the sum-of-squares identity."""
        pairs = 0.5 * ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def features(text: str, declared: int | None) -> np.ndarray:
    """Feature vector of one whole text: hashed word shares, then the structure statistics.

    An empty text has only zero features, so its score is the model's bias.
    """
    x = np.zeros(BUCKETS + len(STATISTICS), np.float32)
    data = text.encode()
    if not data:
        return x
    words = data.split()
    counts = Counter(words)
    if words:
        buckets = np.fromiter((crc32(w) % BUCKETS for w in counts), np.int64, len(counts))
        shares = np.bincount(buckets, np.fromiter(counts.values(), np.float64, len(counts)), BUCKETS)
        x[:BUCKETS] = np.sqrt(shares / len(words))
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7) / len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    x[BUCKETS:] = [
        np.log1p(len(data)) / 12,
        *kinds[:_SPACE],
        kinds[_SPACE],
        min(1, 10 * kinds[_BREAK]),
        kinds[_POINT],
        min(1, 4 * kinds[_SYMBOL]),
        min(1, len(data) / max(1, len(words)) / 20),
        len(counts) / max(1, len(words)),
        1 - len(set(lines)) / max(1, len(lines)),
        float(declared is not None and declared != len(text)),
    ]
    return x


def fit(x: np.ndarray, good: np.ndarray, rank: int = 8, steps: int = 300, rate: float = 0.03) -> QualityModel:
    """Fit a machine to feature rows and 0/1 labels by logistic loss with Adam steps over all rows.

    Without rows of both labels the model gives every text the share of good
    labels (0.5 without any label).
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    bias = float(np.log(share / (1 - share)))
    size = x.shape[1]
    if not 0 < good.sum() < len(good):
        return QualityModel(bias, np.zeros(size, np.float32), np.zeros((size, rank), np.float32))
    draw = np.random.default_rng(0)
    values = [np.array([bias]), np.zeros(size), draw.normal(0, 0.05, (size, rank))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    squares = x**2
    for step in range(1, steps + 1):
        model = QualityModel(float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))
        off = ((model.scores(x) - good) / len(good)).astype(np.float32)
        sums = x @ model.factors
        slopes = [
            np.array([off.sum()]),
            x.T @ off + 1e-5 * values[1],
            x.T @ (off[:, None] * sums) - (squares.T @ off)[:, None] * model.factors + 1e-5 * values[2],
        ]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of ids that no model may learn from; null ids are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth, chosen by a hash of their id.

    Rows with a null id, text or label are not learned from.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where(~held_out() & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
    )
    length = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    sample = documents.select("doc_id", "text", length.cast("long").alias("n_chars")).where("text IS NOT NULL")

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_chars").to_pylist()
            packed = [features(t, n).astype(np.float16).tobytes() for t, n in zip(texts(batch), lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), batch.column("quality")], names=["features", "quality"]
            )

    # The chosen labels are at most `rows` narrow rows, so this side may always be broadcast.
    found = (
        sample.join(F.broadcast(chosen), "doc_id")
        .select("text", "n_chars", F.col("quality").cast("int"))
        .mapInArrow(to_rows, "features binary, quality int")
        .toArrow()
    )
    size = BUCKETS + len(STATISTICS)
    packed = b"".join(sorted(f + bytes([q]) for f, q in zip(found["features"].to_pylist(), found["quality"].to_pylist())))
    table = np.frombuffer(packed, np.dtype([("x", np.float16, size), ("good", np.uint8)]))
    return fit(table["x"].astype(np.float32), table["good"].astype(np.float32))


def _scores(model: QualityModel, batch: pa.RecordBatch) -> np.ndarray:
    lengths = batch.column("n_chars").to_pylist() if "n_chars" in batch.schema.names else [None] * batch.num_rows
    found, all_texts = [np.zeros(0)], texts(batch)
    for at in range(0, batch.num_rows, 512):
        part = zip(all_texts[at : at + 512], lengths[at : at + 512])
        found.append(model.scores(np.stack([features(t, n) for t, n in part])))
    return np.concatenate(found).astype(np.float64)


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on)."""
    length = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(_scores(model, batch), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", "text", length.cast("long").alias("n_chars"))
        .mapInArrow(score, f"doc_id {kind}, score double")
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )


def keep_good_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, all columns, whose score reaches the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch) >= THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted to the labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    return quality_scores(documents, fit_quality_model(documents, read_table(spark, folder, "labels")))
