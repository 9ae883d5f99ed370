"""Operators that compare documents with each other, against brute force on small made-up rows."""

import base64
import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
import zstandard

from margenta.llm import overlap_join, repeated_bytes, sharding, source_mix, vector_tiles, warc_archive
from margenta.llm.components import components


def documents(spark, texts, sources=None):
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, s, "own") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


def near_texts(seed):
    """Texts with exact copies, near copies, shared passages, and nothing."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(draw.choices(words, k=40))
    texts = [None, "", "  ", "one", "ONE", "two words"]
    for n in (6, 30, 60, 200):
        base = draw.choices(words, k=n)
        for edits in (0, 0, 1, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(n)] = draw.choice(words)
            texts.append(" ".join(copy))
        texts.append(shared + " " + " ".join(draw.choices(words, k=n)))
    return texts


def smallest_reachable(count, linked):
    labels = list(range(count))
    while True:
        new = [min([labels[i], *(labels[j] for j in range(count) if linked(i, j))]) for i in range(count)]
        if new == labels:
            return labels
        labels = new


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40 + i) for i in range(8)] + [(7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 40 for i in [*range(40, 48), 50]}


def test_linked_documents_equal_brute_force(spark, monkeypatch):
    texts = near_texts(1)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())

    def linked(i, j):
        return bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])

    want = smallest_reachable(len(texts), linked)
    rows = overlap_join.link_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == want
    links = [sum(i != j and linked(i, j) for j in range(len(texts))) for i in range(len(texts))]
    assert [r.n_links for r in rows] == links
    monkeypatch.setattr(overlap_join, "CHUNK", 300)
    rows = overlap_join.link_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_links) for r in rows] == list(zip(want, links))
    kept = overlap_join.keep_one_of_each_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, c in enumerate(want) if i == c]
    assert kept.columns == ["doc_id", "text", "source", "key"]


def test_search_finds_sets_with_long_and_short_lists():
    draw = np.random.default_rng(3)
    common = np.arange(60)
    sets = [np.unique(np.append(common[: draw.integers(40, 60)], draw.integers(100, 9000, 8))).astype(np.uint64) for _ in range(200)]
    lists = overlap_join.InvertedLists(sets)
    for query in sets[:40]:
        want = [i for i, s in enumerate(sets) if 4 * len(np.intersect1d(query, s)) >= 3 * len(np.union1d(query, s))]
        assert lists.search(query).tolist() == want


def without_repeats(texts):
    """n_bytes, n_removed, n_spans and kept_sha256 of each text, by looking up every window of 100 bytes."""
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return want


def test_removed_repeats_equal_brute_force(spark):
    draw = random.Random(6)
    parts = ["".join(draw.choices("abcdé ", k=draw.randint(60, 260))) for _ in range(8)]
    texts = [None, "", "x" * 350, "short"] + ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(25)]
    rows = repeated_bytes.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == without_repeats(texts)


def test_rows_with_shared_or_missing_ids_are_compared(spark):
    draw = random.Random(11)
    passages = ["".join(draw.choices("abcdefgh ", k=150)) for _ in range(4)]
    a, b, c, d = passages
    rows = [(5, a), (5, a), (2, b + c), (9, c), (None, d), (None, d), (None, a), (-1, b), (7, None)]
    found = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed) for r in found)
    assert removed == [
        (False, -1, 150, 0), (False, 2, 300, 150), (False, 5, 150, 0), (False, 5, 150, 150), (False, 7, 0, 0),
        (False, 9, 150, 150), (True, 0, 150, 0), (True, 0, 150, 150), (True, 0, 150, 150),
    ]


def test_common_passage_is_merged_in_bounded_pieces(spark, monkeypatch):
    draw = random.Random(10)
    passage = "".join(draw.choices("abcdefgh ", k=300))
    starts, ends = (["".join(draw.choices("abcdefgh ", k=80)) for _ in range(600)] for _ in range(2))
    texts = [a + passage + b for a, b in zip(starts, ends)] + [draw.choice(starts) + passage[:60] for _ in range(50)]
    merge, most = repeated_bytes._partial_repeats, 8192

    def bounded(table):
        assert sum(map(len, table["stretch"].to_pylist())) < 3 * most
        return merge(table)

    monkeypatch.setattr(repeated_bytes, "_MOST", most, raising=False)
    monkeypatch.setattr(repeated_bytes, "_partial_repeats", bounded)
    rows = repeated_bytes.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == without_repeats(texts)


@pytest.mark.parametrize("tile, most", [(2048, 1 << 21), (16, 1 << 21), (16, 64)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, tile, most):
    draw = np.random.default_rng(7)
    base = draw.normal(size=(12, 16))
    close = base[draw.integers(0, 12, 60)] + draw.normal(size=(60, 16)) * 0.12
    vectors = [[float(np.float32(x)) for x in v] for v in close] + [[0.0] * 16, None, [float("nan")] * 16, [1.0, 0.0]]
    vectors += [vectors[0], vectors[0]]
    units = [np.array(v) / np.linalg.norm(v) if v and 0 < np.linalg.norm(v) < np.inf else None for v in vectors]

    def linked(i, j):
        a, b = units[i], units[j]
        return i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9

    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    monkeypatch.setattr(vector_tiles, "TILE", tile)
    monkeypatch.setattr(vector_tiles, "MOST_COMPONENTS", most)
    rows = vector_tiles.near_vectors(frame).orderBy("vec_id").collect()
    count = len(vectors)
    assert [r.n_links for r in rows] == [sum(linked(i, j) for j in range(count)) for i in range(count)]
    assert [r.component_id for r in rows] == smallest_reachable(count, linked)


def test_shards_are_even_and_slots_gapless(spark):
    draw = random.Random(8)
    texts = ["copied text"] * 900 + [" ".join(["word"] * draw.randint(0, 60)) + str(i) for i in range(1500)] + [None, ""]
    table = sharding.shard_documents(documents(spark, texts), 4).toPandas()
    sizes = table.groupby("shard")["size"].sum()
    assert len(table) == len(texts) and sizes.max() < 1.03 * sizes.min()
    plain = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    assert sorted(zip(table.doc_id, table["size"], table.text_crc32)) == plain
    for _, shard in table.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_equal_texts_stay_in_one_shard_unless_they_upset_the_balance(spark):
    draw = random.Random(12)
    texts = [" ".join(["word"] * draw.randint(20, 60)) + str(i) for i in range(3000)]
    texts += ["copied " * 40] * 100 + ["short"] * 30 + ["often copied " * 20] * 600
    table = sharding.shard_documents(documents(spark, texts), 8).orderBy("doc_id").toPandas()
    assert table.shard[3000:3100].nunique() == table.shard[3100:3130].nunique() == 1 < table.shard[3130:].nunique()
    sizes = table.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.min()


def test_mix_meets_its_targets(spark):
    draw = random.Random(9)
    sources = [draw.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(600)] + ["tiny"]
    texts = [" ".join(["word"] * draw.randint(0, 80)) for _ in sources]
    texts[0], texts[-1] = None, "just three words"
    table = source_mix.mix_sources(documents(spark, texts, sources)).toPandas()
    groups = table.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert groups.target.sum() == pytest.approx(table["size"].sum())
    assert (groups.target <= 3 * groups.index + 1e-6).all() and (table.taken <= 3 * table["size"]).all()
    assert ((groups.taken - groups.target).abs() <= 5 + 0.01 * groups.target).all()
    assert source_mix.mixed_documents(documents(spark, texts, sources)).columns == ["doc_id", "text", "source", "key"]


def test_small_sources_meet_their_targets_with_long_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOTS", 4096)
    draw = random.Random(13)
    sources = ["a", "b"] * 400 + ["small"] * 5 + ["tiny"]
    texts = [" ".join(["word"] * draw.randint(50, 150)) for _ in range(800)] + ["seven words make up this short text"] * 5 + ["two words"]
    table = source_mix.mix_sources(documents(spark, texts, sources)).toPandas()
    groups = table.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((groups.taken - groups.target).abs() <= 1 + 0.01 * groups.target).all()
    assert (table.taken <= 3 * table["size"]).all()


def test_mix_follows_its_schedule(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOTS", 4096)
    draw = random.Random(14)
    sources = ["a", "b"] * 300 + ["c"] * 40
    texts = [" ".join(["word"] * draw.randint(0, 90)) for _ in sources]
    frame = documents(spark, texts, sources)
    place = {r.doc_id: r.h for r in frame.selectExpr("doc_id", "xxhash64(doc_id, 'mix') AS h").collect()}
    rows = source_mix.mix_sources(frame).collect()
    size, target, length, order = {}, {}, {}, {}
    for r in rows:
        size[sources[r.doc_id]], target[sources[r.doc_id]] = r.source_size, r.target
    for s in size:
        length[s] = max(1, min(-(-sum(size.values()) // 4096), int(target[s] // 1024)))
        own = sorted((i for i in place if sources[i] == s), key=lambda i: (place[i] % 64, place[i]))
        order[s] = [i for i in own for _ in range(len(texts[i].split()))]
    slots = {s: target[s] / length[s] for s in size}
    turns, taken = dict.fromkeys(size, 0), dict.fromkeys(place, 0)

    def take(s):
        if turns[s] < round(slots[s]):
            start = turns[s] * length[s] % (-(-size[s] // length[s]) * length[s])
            for i in order[s][start : start + length[s]]:
                taken[i] += 1
            turns[s] += 1

    for n in range(int(np.ceil(sum(slots.values())))):
        point = (n + 0.5) * 0.6180339887498949 % 1 * sum(slots.values())
        for s in sorted(size):
            if point < slots[s]:
                take(s)
                break
            point -= slots[s]
    for s in size:
        while turns[s] < round(slots[s]):
            take(s)
    assert {r.doc_id: r.taken for r in rows} == taken


def test_mix_of_documents_with_clashing_or_no_rows(spark):
    names = ["_id", "_size", "_times", "size", "times", "taken", "document", "col", "length"]
    frame = documents(spark, ["one two", "three", None, "three"]).selectExpr("*", *(f"doc_id AS `{n}`" for n in names))
    mixed = source_mix.mixed_documents(frame)
    assert mixed.columns == frame.columns
    assert sorted(r["_id"] for r in mixed.collect()) == [0, 1, 3]
    assert source_mix.mix_sources(frame.limit(0)).collect() == source_mix.mixed_documents(frame.limit(0)).collect() == []


def test_archives_give_back_every_page(spark, tmp_path):
    html = [None, "", "<p>é</p>" * 50, "<p>other</p>" * 90, "<p>é</p>" * 50, ""]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = warc_archive.archive_pages(pages, f"file://{tmp_path}/archives").orderBy("page_id").collect()
    assert [r.refers_to for r in rows] == [None, 0, None, None, 2, 0]
    assert [r.payload_bytes for r in rows] == [len((h or "").encode()) for h in html]
    assert [r.html for r in rows if r.record_type == "response"] == ["", html[2], html[3]]


def test_archived_pages_equal_plain_rules(spark, tmp_path):
    draw = random.Random(21)
    html = [draw.choice([None, "", "<p>\u00fc</p>", "<b>x</b>" * draw.randint(1, 4), "long " * 60_000]) for _ in range(60)]
    ids = draw.sample(range(1000), 60)
    frame = spark.createDataFrame(list(zip(ids, html)), "page_id long, html string").selectExpr("page_id", "'http://x.example/' AS url", "html")
    first = {}
    for i, h in sorted(zip(ids, html)):
        first.setdefault(h or "", i)
    rows = {r.page_id: r for r in warc_archive.archive_pages(frame, f"file://{tmp_path}/archives").collect()}
    assert len(rows) == 60
    for i, h in zip(ids, html):
        data, origin = (h or "").encode(), first[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected = ("response", None) if origin == i else ("revisit", origin)
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to) == (len(data), digest, *expected)
    assert warc_archive.archive_pages(frame.limit(0), f"file://{tmp_path}/none").count() == 0


def test_archive_reader_refuses_damaged_records(tmp_path):
    good = warc_archive.record(1, "http://x.example/", b"payload", None, "2026-01-01T00:00:00Z")
    assert warc_archive.parsed(good)[0]["WARC-Type"] == "response"
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"WARC-Date", b"Other")):
        with pytest.raises(ValueError):
            warc_archive.parsed(bad)
    path = tmp_path / "cut.warc.zst"
    dictionary = os.urandom(500)
    frame = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress(good)
    start = warc_archive.DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary
    path.write_bytes(start + frame + frame[:-5])
    with path.open("rb") as file:
        records = warc_archive.read_records(file, 64)
        assert next(records) == good
        with pytest.raises(ValueError):
            next(records)
