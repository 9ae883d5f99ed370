"""Remove passages of 100 bytes and more that occurred before, by merging Burrows-Wheeler transforms.

Every 100-byte window is anchored at the smallest hash of its 32-byte strings,
so equal windows have equal anchors.  Stretches of text around an anchor that
are equal as a whole need no further look: all but the first are repeats.
Where an anchor has different stretches, their partial repeats are found in a
suffix order.  Each shard of stretches is sorted on its own; the shards' orders
are then merged without sorting again, by refining how their transforms
interleave, one character deeper in every round.  After 100 rounds, suffixes
that are still together share 100 bytes.  An anchor with very many different
stretches is merged in pieces of bounded size; the earliest of equal windows
is then found across its pieces by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margenta.llm.common import read_table, stored

#: Shortest passage that counts as a repeat, and length of the strings that anchor it.
WINDOW, ANCHOR = 100, 32
#: Texts are looked at in pieces of this size, so that positions fit beside the hash in 64 bits.
_PIECE = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)
#: Bytes of text handled at once by a task, and by one shard of a merge.
_CHUNK, _SHARD = 8 << 20, 1 << 16
#: An anchor with more bytes of different stretches than this is merged in pieces of about this size.
_MOST = 1 << 20
#: So many different stretches of an anchor are compared as a whole per chunk; the others only by their parts.
_WHOLE = 64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - width + step], values[width - step :]) if width > step else values


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: anchor hash, hash of the stretch, its start and end."""
    found: list[tuple] = []
    for base in range(0, max(0, len(data) - WINDOW + 1), _PIECE):
        piece = data[base : base + _PIECE + WINDOW - 1]
        hashes = (np.frombuffer(piece, np.uint8) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        step = 1
        while step < ANCHOR:
            hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:]
            hashes ^= hashes >> np.uint64(32)
            step *= 2
        # The smallest hash of a window, and of equal ones the leftmost.
        keyed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_min(keyed, WINDOW - ANCHOR + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least)) + WINDOW - 1
        places = (least[starts] & _PLACE).astype(np.int64)
        offsets = (places - starts).tolist()
        names = [xxhash.xxh3_64_intdigest(piece[s:e], o) for s, e, o in zip(starts.tolist(), ends.tolist(), offsets)]
        found.append((hashes[places], np.array(names, np.uint64), starts + base, ends + base))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


_SPAN = np.dtype([("name", np.uint64), ("doc", np.int64), ("start", np.int32), ("length", np.int32), ("anchor", np.uint32)])


def _anchored(documents: DataFrame, buckets: int) -> DataFrame:
    """Stretches dealt by anchor: equal ones of a task only once, the others as repeats found already.

    ``unclear`` holds stretches known to differ from others of their anchor, with the anchor's number as ``name``.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes]]]:
        part, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = (text.as_py() or "").encode()
                if len(data) >= WINDOW:
                    part.append((doc, data))
                    size += len(data)
                if size >= _CHUNK:
                    yield part
                    part, size = [], 0
        if part:
            yield part

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            anchors, rows = [], []
            for doc, data in sorted(part):
                anchor, name, start, end = stretches(data)
                row = np.zeros(len(name), _SPAN)
                row["name"], row["doc"], row["start"], row["length"] = name, doc, start, end - start
                row["anchor"] = anchor.astype(np.uint32)
                anchors.append(anchor)
                rows.append(row)
            anchor, row = np.concatenate(anchors), np.concatenate(rows)
            _, first = np.unique(row["name"], return_index=True)
            again = np.ones(len(row), bool)
            again[first] = False
            # An anchor's stretches beyond the first few skip the comparison, so that no bucket grows with a common passage.
            first = first[np.argsort(anchor[first], kind="stable")]
            begin = np.flatnonzero(np.append(True, anchor[first][1:] != anchor[first][:-1]))
            beyond = np.arange(len(first)) - np.repeat(begin, np.diff(np.append(begin, len(first)))) >= _WHOLE
            loose, first = first[beyond], first[~beyond]
            unclear = row[loose]
            unclear["name"] = ((anchor[loose] >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | unclear["anchor"]
            bucket = (anchor[first] >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            packed = [row[first[order[a:b]]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            some = [i for i, p in enumerate(packed) if p]
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": [*some, int(row["name"].sum() % np.uint64(buckets))],
                    "spans": [*(packed[i] for i in some), b""],
                    "repeats": [*([b""] * len(some)), row[again].tobytes()],
                    "unclear": [*([b""] * len(some)), unclear.tobytes()],
                }
            )

    return documents.select("doc_id", "text").mapInArrow(
        send, "bucket long, spans binary, repeats binary, unclear binary"
    )


def _compare_stretches(table: pa.Table) -> pa.Table:
    """Whole repeats, and the first of each different stretch where an anchor has several (``anchor`` not null)."""
    spans = np.frombuffer(b"".join(table["spans"].to_pylist()), _SPAN)
    known = np.frombuffer(b"".join(table["repeats"].to_pylist()), _SPAN)
    loose = np.frombuffer(b"".join(table["unclear"].to_pylist()), _SPAN)
    spans = spans[np.lexsort((spans["start"], spans["doc"], spans["name"], spans["anchor"]))]
    new_anchor = np.append(True, spans["anchor"][1:] != spans["anchor"][:-1])[: len(spans)]
    first = new_anchor | np.append(True, spans["name"][1:] != spans["name"][:-1])[: len(spans)]
    different = np.bincount(np.cumsum(new_anchor)[first], minlength=1) > 1
    unclear = first & different[np.cumsum(new_anchor)] if len(spans) else first
    repeats = np.concatenate([known, spans[~first]])
    rows = np.concatenate([repeats, loose, spans[unclear]])
    bucket = table["bucket"][0].as_py()
    anchor = (bucket << 32) | rows["anchor"].astype(np.int64)
    anchor[len(repeats) : len(repeats) + len(loose)] = loose["name"]
    return pa.table(
        {
            "doc_id": rows["doc"],
            "start": rows["start"],
            "length": rows["length"],
            "anchor": pa.array(anchor, mask=np.arange(len(rows)) < len(repeats)),
        }
    )


def shard_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of a shard's texts in order of at least their first 100 bytes: text, offset, and the byte before each.

    Texts are read as circles closed by a zero byte, so every suffix has 100
    bytes and a byte before it.  Ranks by 8 bytes give ranks by 16, and so on.
    """
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    which = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    begin, size = np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(lengths, lengths)
    offset = np.arange(len(data)) - begin
    rank, known = data.astype(np.uint64), 1
    while known < WINDOW:
        after = begin + (offset + known) % size
        if known < 8:
            rank = (rank << np.uint64(8 * known)) | rank[after]
        else:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
            rank = (rank << np.uint64(32)) | rank[after]
        known *= 2
    order = np.argsort(rank, kind="stable")
    return which[order], offset[order], data[begin + (offset - 1) % size][order]


def interleaved(transforms: list[np.ndarray], depth: int = WINDOW) -> np.ndarray:
    """Merge transforms: the merged block of each of their entries, one transform after the other; -1 for one alone.

    Entries of a block share ``depth`` characters, an even number.  Every round
    moves each entry to where the suffix that is longer by the two bytes before
    it belongs; entries of one transform never overtake each other, so no
    suffixes are compared.  A suffix alone in its block leaves the merge, as all
    longer ones that end in it are alone too.
    """
    before = np.concatenate(transforms)
    # Where an entry's longer suffix stands in its own transform.
    longer, start = np.empty(len(before), np.int64), 0
    for letters in transforms:
        longer[start + np.argsort(letters, kind="stable")] = np.arange(start, start + len(letters))
        start += len(letters)
    before = (before[longer].astype(np.uint16) << np.uint16(8)) | before
    longer = longer[longer]
    entries, block = np.arange(len(before)), np.zeros(len(before), np.int32)
    for _ in range(depth // 2):
        letters = before[entries]
        order = np.argsort(letters, kind="stable")
        entries, letters, block = longer[entries[order]], letters[order], block[order]
        starts = np.ones(len(entries) + 1, bool)
        starts[1:-1] = (letters[1:] != letters[:-1]) | (block[1:] != block[:-1])
        together = ~(starts[:-1] & starts[1:])
        entries, block = entries[together], np.cumsum(starts[:-1], dtype=np.int32)[together]
        if not len(entries):
            break
    found = np.full(len(before), -1, np.int32)
    found[entries] = block
    return found


def _partial_repeats(table: pa.Table) -> pa.Table:
    """Parts of a group's stretches that occur in an earlier one.

    In a piece of an anchor, also the first of each different window, with its
    hash as ``window``: another piece may hold an earlier one.
    """
    split = table["piece"][0].as_py() >= 0
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = table["stretch"].to_pylist()
    docs, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
    shards, size = [[]], 0
    for i, text in enumerate(texts):
        if size > _SHARD:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(text)
    sorted_shards = [shard_order([texts[i] for i in shard]) for shard in shards]
    block = interleaved([before for _, _, before in sorted_shards])
    which = np.concatenate([np.array(shard)[w] for shard, (w, _, _) in zip(shards, sorted_shards)])
    offset = np.concatenate([o for _, o, _ in sorted_shards])
    inside = offset + WINDOW <= np.fromiter(map(len, texts), np.int64, len(texts))[which]
    which, offset, block = which[inside], offset[inside], block[inside]
    place = starts[which] + offset
    order = np.lexsort((place, docs[which], block))
    alone, order = np.split(order, [np.count_nonzero(block < 0)])
    new = np.append(True, block[order][1:] != block[order][:-1])[: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    # A window can lie in several stretches of its own text: that is no repeat.
    hits = order[(docs[which[order]] != docs[which[first]]) | (place[order] != place[first])]
    hits = hits[np.lexsort((offset[hits], which[hits]))]
    w, o = which[hits], offset[hits]
    starting = np.append(True, (w[1:] != w[:-1]) | (o[1:] != o[:-1] + 1))[: len(hits)]
    runs = np.flatnonzero(starting)
    length = np.diff(np.append(runs, len(hits))) + WINDOW - 1
    firsts = np.concatenate([alone, order[new]]) if split else alone[:0]
    windows = [xxhash.xxh3_64_intdigest(texts[i][j : j + WINDOW]) for i, j in zip(which[firsts].tolist(), offset[firsts].tolist())]
    rows = np.concatenate([hits[runs], firsts])
    return pa.table(
        {
            "doc_id": docs[which[rows]],
            "start": place[rows].astype(np.int32),
            "length": np.append(length, np.full(len(firsts), WINDOW)).astype(np.int32),
            "window": pa.array(
                np.append(np.zeros(len(runs), np.uint64), np.array(windows, np.uint64)).view(np.int64),
                mask=np.arange(len(rows)) < len(runs),
            ),
        }
    )


def _with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Documents with the packed (start, length, anchor) of their spans."""
    fields = [c for c in ("start", "length", "anchor") if c in spans.columns]
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("spans"))
    return documents.join(listed, "doc_id", how)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, start, length) that lie in 100 bytes which also start earlier; they may overlap."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = "doc_id long, start int, length int"
    compared = stored(
        _anchored(documents, max(64, total // (32 << 20)))
        .groupBy("bucket")
        .applyInArrow(_compare_stretches, f"{schema}, anchor long"),
        "stretches",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data, found = text.as_py().encode(), spans.as_py()
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": [doc.as_py()] * len(found),
                        "start": pa.array([s["start"] for s in found], pa.int32()),
                        "anchor": [s["anchor"] for s in found],
                        "stretch": [data[s["start"] : s["start"] + s["length"]] for s in found],
                    }
                )

    unclear = compared.where("anchor IS NOT NULL")
    sizes = unclear.groupBy("anchor").agg(F.sum("length").alias("size"))
    large = stored(sizes.where(F.col("size") > _MOST).select("anchor", F.ceil(F.col("size") / _MOST).alias("pieces")), "anchors")
    size = unclear.agg(F.sum("length")).first()[0] or 0
    parts = _with_spans(documents, unclear, "inner").mapInArrow(
        cut, "doc_id long, start int, anchor long, stretch binary"
    )
    # At most one anchor in _MOST bytes of stretches is large: safe to broadcast.
    pieces = F.col("pieces")
    partial = stored(
        parts.join(F.broadcast(large), "anchor", "left")
        .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id", "start"), pieces), F.lit(-1)))
        .withColumn(
            "group",
            F.when(pieces.isNull(), F.pmod(F.xxhash64("anchor"), F.lit(max(64, size // (1 << 18))))).otherwise(F.col("anchor")),
        )
        .select("group", "piece", "doc_id", "start", "stretch")
        .groupBy("group", "piece")
        .applyInArrow(_partial_repeats, f"{schema}, window long"),
        "partial_repeats",
    )
    # A window has at most one row per piece of its anchor here.
    place = F.struct("doc_id", "start")
    later = (
        partial.where("window IS NOT NULL")
        .withColumn("earliest", F.min(place).over(Window.partitionBy("window")))
        .where(place > F.col("earliest"))
    )
    return (
        compared.where("anchor IS NULL")
        .drop("anchor")
        .union(partial.where("window IS NULL").drop("window"))
        .union(later.select("doc_id", "start", "length"))
    )


def _in_order(documents: DataFrame) -> DataFrame:
    """Rows with their own id as ``own_id``, and as ``doc_id`` a number that is unique and in order.

    Ids that are unique already serve as they are.  Otherwise rows are sorted
    by id, those without one last, and rows of one id by their text's hash.
    """
    rows = documents.select("doc_id", "text")
    if rows.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return rows.withColumn("own_id", F.col("doc_id"))
    # Equal rows are told apart by where they were read, so that many of them can be dealt to several tasks.
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).orderBy(
        F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "row"
    )
    numbered = ordered.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    return stored(numbered, "ordered_documents").select(F.col("place").alias("doc_id"), "text", F.col("doc_id").alias("own_id"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the bytes that stay.

    A null text counts as empty.  Order is by doc_id, rows without one last;
    rows that share theirs are in the order of their text's hash.
    """
    ordered = _in_order(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, found = (text.as_py() or "").encode(), spans.as_py() or []
                kept, at, runs, reach = [], 0, 0, -1
                for start, end in sorted((s["start"], s["start"] + s["length"]) for s in found):
                    runs += start > reach
                    if start > at:
                        kept.append(data[at:start])
                    at = reach = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), runs, sha256(left).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own_id"), *map(pa.array, columns, types)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return _with_spans(ordered, repeated_spans(ordered), "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeats(read_table(spark, folder, "documents"))
