"""Quality rules for texts: structure counts, and divergence from how a language usually looks.

A document's histograms of character classes and of a language's commonest
words are compared with the averages over all documents of that language by
the Jensen-Shannon distance, which is 0 for equal histograms and 1 for
histograms without anything in common.  Word lists, symbol soup, shouting and
spun text lie far from their language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, texts

#: The commonest words of each language that texts can be compared with.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in is it that for was on are as with be by this at from an".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas ce".split(),
}
#: Distances above these mean that a text does not read like its language.  Word shares of a short text
#: scatter, so one over the square root of its words is added to the latter.  For short texts that is more than
#: the distance of a text without any common word, which is why such texts fail by themselves.
MOST_CLASS_DISTANCE = 0.27
MOST_WORD_DISTANCE = 0.2
#: Texts with fewer words are too short for their histograms to say anything.
LEAST_WORDS = 40

_VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
_PLACE = {w.encode(): i for i, w in enumerate(_VOCABULARY)}
_OTHER = len(_VOCABULARY)
#: Character classes: lower case, upper case, digit, white space, punctuation, symbol, beyond ASCII.
_CLASSES = 7
_CLASS_OF = np.full(256, 5)
for _kind, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:!?'\"()-")
):
    _CLASS_OF[list(_members)] = _kind
_CLASS_OF[128:192] = _CLASSES  # continues a character: not counted
_CLASS_OF[192:] = 6
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def histograms(data: bytes, words: list[bytes]) -> np.ndarray:
    """Shares of the character classes, then of the common words and all others."""
    found = np.zeros(_CLASSES + _OTHER + 1)
    classes = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=_CLASSES)[:_CLASSES]
    found[:_CLASSES] = classes / max(1, classes.sum())
    for word, count in Counter(words).items():
        found[_CLASSES + _PLACE.get(word, _OTHER)] += count
    found[_CLASSES:] /= max(1, len(words))
    return found


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> float:
        some = a > 0
        return float((a[some] * np.log2(a[some] / middle[some])).sum())

    return float(np.sqrt(max(0.0, (divergence(p) + divergence(q)) / 2)))


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window found twice or more in the text, its first occurrence included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)).astype(np.uint64)
    hashes = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        hashes = (hashes ^ ids[i : len(hashes) + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    order = np.sort(hashes)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def structure(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    data = text.encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return (
        len(words),
        len(text) - int(counts[_SPACES].sum()),
        int(counts[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def language_references(documents: DataFrame) -> dict[str, np.ndarray]:
    """Average histograms of all documents of each known language with enough words.

    One row of sums per language and task is what reaches the total.
    """
    size = _CLASSES + _OTHER + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {lang: np.zeros(size + 1) for lang in COMMON_WORDS}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
                data = text.encode()
                words = data.split()
                if len(words) >= LEAST_WORDS:
                    totals[lang] += np.append(histograms(data, words), 1)
        rows = [(lang, i, x) for lang, total in totals.items() for i, x in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "bin", "total"])

    found = (
        documents.select("lang", "text")
        .where(F.col("lang").isin(list(COMMON_WORDS)))
        .mapInArrow(sums, "lang string, bin long, total double")
        .groupBy("lang", "bin")
        .agg(F.sum("total").alias("total"))
        .toPandas()
    )
    totals = {lang: g.sort_values("bin")["total"].to_numpy() for lang, g in found.groupby("lang")}
    return {lang: t[:-1] / t[-1] for lang, t in totals.items() if t[-1]}


def distances(text_histograms: np.ndarray, reference: np.ndarray) -> tuple[float, float]:
    """Distances of the character classes and of the common words."""
    cut = _CLASSES
    return js_distance(text_histograms[:cut], reference[:cut]), js_distance(text_histograms[cut:], reference[cut:])


def quality_rules(documents: DataFrame, references: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Per document row: doc_id, the structure counts, base_failed, kept, and both distances.

    A text fails at once with fewer than 10 words, or with more than a fifth
    of its words in repeated five-word windows.  Others are kept unless they
    are far from every known language, or hold no common word of any; the
    nearest counts, so it does no harm if ``lang`` is null or another of these.  Texts below LEAST_WORDS
    words have null distances and are kept, as are texts labelled with any other language, which
    nothing here can judge.  A null text counts
    as empty; null and repeated doc_ids give a row each.
    """
    if references is None:
        references = language_references(documents)
    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(texts(batch), batch.column("lang").to_pylist()):
                found = structure(text)
                near = (None, None, False)
                if found[0] >= LEAST_WORDS and references and (lang is None or lang in COMMON_WORDS):
                    data = text.encode()
                    shape = histograms(data, data.split())
                    nearest = min((distances(shape, r) for r in references.values()), key=lambda d: d[0] + d[1])
                    near = (*nearest, not shape[_CLASSES:-1].any())
                rows.append((*found, *near))
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                names=["doc_id", *counts, "class_distance", "word_distance", "no_common_word"],
            )

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    usual = ~F.col("no_common_word") & (F.coalesce("class_distance", F.lit(0.0)) <= MOST_CLASS_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE + 1 / F.sqrt("n_words")
    )
    return (
        documents.select("doc_id", "lang", "text")
        .mapInArrow(
            judge,
            f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, "
            "class_distance double, word_distance double, no_common_word boolean",
        )
        .select("doc_id", *counts, failed.alias("base_failed"), (~failed & usual).alias("kept"), "class_distance", "word_distance")
    )


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every whole text by the rules."""
    return quality_rules(read_table(spark, folder, "documents"))
