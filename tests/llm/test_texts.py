"""Operators that look at one text at a time: secrets, quality rules and scores, encoding."""

import math
import os
import random
import re

import numpy as np
import pytest

from margenta.llm import language_rules, piece_codec, quality_fm, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, **columns):
    """Rows numbered from 0, with a column whose name the operators use for their results."""
    rows = [(i, t, columns.get("lang", "en"), "web", None if t is None else len(t), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_secret_spans_equal_plain_expressions():
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]

    # Made-up fragments that add up to things that look like credentials.
    parts = ["password", "Token", "API_KEY", "secret", ":", "=", " ", '"', "'", "abc", "12345678", "AKIA", "ABCD1234",
             "deadbeef", "0123456789abcdef", "é", "\n", "-", "_", "x"]
    scanner = secret_scan.Scanner(secret_scan.RULES)
    draw = random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        found = [s for s in secret_scan.secret_spans(text, scanner) if s[0] in ("assign", "access", "hex")]
        assert found == plain(text), text


def test_redaction_keeps_rows_and_other_text(spark):
    # The token is made up for this test.
    docs = documents(spark, ["é token = abcdefgh1234 end", None, "", "clean"])
    rows = {r.doc_id: r for r in secret_scan.redact_documents(docs).collect()}
    assert rows[0].text == "é [assign] end" and rows[0].n_chars == len(rows[0].text)
    assert [rows[i].text for i in (1, 2, 3)] == [None, "", "clean"] and rows[3].score == "own"
    scanned = {r.doc_id: r for r in secret_scan.scan_documents(docs).collect()}
    assert scanned[0].spans == "assign:2:22" and scanned[1].spans == scanned[2].spans == ""
    assert secret_scan.scan_documents(docs.limit(0)).count() == 0


def test_structure_counts():
    text = "a b c d e\nx #1 a b c d e\na b c d e\n\n"
    assert language_rules.structure(text) == (17, 18, 1, 1, 15)
    assert language_rules.structure("") == (0, 0, 0, 0, 0)
    assert language_rules.structure("é é ü") == (2, 4, 0, 0, 0)


def test_structure_equals_plain_counts():
    draw = random.Random(17)
    parts = ["a", "b", "cd", "é#", "$x", "\u00a0", " ", " ", "\t", "\n", "\n", "\r", "a b a b a b", "one line\n"]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(0, 60)))
        assert language_rules.structure(text) == plain(text)


def test_encoded_documents_decode_back(spark):
    frame = documents(spark, [None, "", " ", "a  b\n\n c", "Größe ▁ 🙂 \u0000", "word " * 100_000])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_codec.encode_documents(frame, path).orderBy("doc_id").collect()
    assert all(r.decodes_back and r.n_pieces == len(r.piece_ids) for r in rows)
    assert [r.n_pieces for r in rows[:2]] == [0, 0] and rows[5].n_pieces >= 100_000
    assert piece_codec.encode_documents(frame.limit(0), path).count() == 0


def test_js_distance_bounds():
    assert language_rules.js_distance(np.array([1.0, 0]), np.array([0, 1.0])) == pytest.approx(1)
    assert language_rules.js_distance(np.array([0.3, 0.7]), np.array([0.3, 0.7])) == 0


def test_quality_rules_keep_prose_and_drop_symbols(spark):
    draw = random.Random(2)
    words = language_rules.COMMON_WORDS["en"] + ["house", "river", "green", "walked", "seldom", "paper", "window"] * 3
    prose = [" ".join(draw.choices(words, k=200)) for _ in range(20)]
    junk = " ".join(w.upper() + "$$$###" for w in draw.choices(words, k=200))
    rows = language_rules.quality_rules(documents(spark, [*prose, junk, None, "too short"])).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:20]) and not any(r.kept for r in rows[20:])
    assert [r.base_failed for r in rows[20:]] == [False, True, True]
    assert language_rules.quality_rules(documents(spark, ["a"]).limit(0)).count() == 0


def test_short_word_lists_are_dropped_and_short_prose_stays(spark):
    draw = random.Random(3)
    others = [a + b for a in ("river", "paper", "green", "stone", "window") for b in ("ed", "ing", "s", "ly", "er", "man", "side", "way", "ful", "less")]
    mixed = language_rules.COMMON_WORDS["en"] + others * 2
    prose = [" ".join(draw.choices(mixed, k=n)) for n in [200] * 30 + [40, 45, 50, 55, 60] * 4]
    lists = [" ".join(draw.sample(others, n)) for n in (40, 45, 50)]
    rows = language_rules.quality_rules(documents(spark, [*prose, *lists])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * len(prose) + [False] * len(lists)


def test_machine_scores_equal_the_sum_over_pairs():
    draw = np.random.default_rng(0)
    model = quality_fm.QualityModel(0.3, draw.normal(size=6), draw.normal(size=(6, 3)))
    x = draw.normal(size=6)
    total = 0.3 + model.weights @ x + sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i + 1, 6)
    )
    assert model.scores(x[None])[0] == pytest.approx(1 / (1 + math.exp(-total)))


def test_quality_scores_separate_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = quality_fm.quality_scores_job(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.93


def test_quality_scores_without_labels(spark):
    docs = documents(spark, ["some text", None, ""])
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_fm.quality_scores(docs, quality_fm.fit_quality_model(docs, none)).collect()
    assert [r.score for r in rows] == [0.5] * 3


@pytest.fixture(scope="module")
def codec():
    pieces = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁", "▁a", "a", "b", "ab", "▁ab", "ba", "é", "bab", "▁▁"]
    draw = random.Random(4)
    return pieces, piece_codec.PieceCodec(pieces, [-math.inf] * 257 + [-draw.uniform(1, 5) for _ in pieces[257:]])


def test_encoding_has_the_best_score_and_decodes_back(codec):
    pieces, coder = codec
    scores = {p.replace("▁", " "): s for p, s in zip(pieces, coder.scores) if s > -math.inf}
    draw = random.Random(5)
    for _ in range(500):
        text = "".join(draw.choices("aabb  é▁\nx", k=draw.randint(0, 60)))
        ids = coder.encode([text])[0].tolist()
        assert coder.decode(ids) == text
        best = [0.0]
        whole = " " + text if text else ""
        for end in range(1, len(whole) + 1):
            ways = [best[s] + scores[whole[s:end]] for s in range(max(0, end - 3), end) if whole[s:end] in scores]
            alone = [] if whole[end - 1] in scores else [best[end - 1] + coder.unknown]
            best.append(max(ways + alone))
        missing = sum(c not in scores for c in whole)
        assert sum(coder.scores[i] for i in ids if i > 256) + missing * coder.unknown == pytest.approx(best[-1])


def test_long_words_are_cut_like_short_ones(codec):
    words = [("ab" * n + "é" * (n % 3)).encode() for n in range(1, 12)]
    assert [np.frombuffer(c, np.int32).tolist() for c in codec[1].best_cuts(words)] == [codec[1].best_cut(w) for w in words]
