"""Link documents whose sets of five-word shingles overlap by three quarters, and group linked ones.

The join is exact and never lists the pairs of a group:

1. A document can only have a partner if at most a quarter of its shingles are
   its own, so documents with more shingles that occur nowhere else drop out.
2. The remaining ones, equal sets once, are gathered into neighbourhoods: two
   linked sets share one of the rarest quarter of their shingles.
3. Inside a neighbourhood, T-occurrence searches over inverted lists find the
   sets that share enough shingles with a query.  Every set asks; what leaves
   the search is a number of links and one connected set for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from margenta.llm.common import read_table, stored, texts
from margenta.llm.components import components

WORDS = 5
#: Two sets link when this percentage of their union is shared.
PERCENT = 75
#: Shingles handled at once by a task.
CHUNK = 1 << 20
#: Cost of probing a long list against merging it, in the choice of how many lists are long.
_PROBE_COST = 0.01


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; of all its words, if there are fewer than five."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    window = min(WORDS, len(words))
    if not window:
        return hashes
    mixed = np.full(len(words) - window + 1, window, np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i : len(mixed) + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _half(found: np.ndarray) -> np.ndarray:
    """The shingles in the lower half of the hash range."""
    return found[: np.searchsorted(found, np.uint64(1 << 63))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Shingle sets of all texts, in lists of at most 60,000 sets and about CHUNK shingles."""
    sets, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for text in texts(batch.slice(at, 256)):
                found = shingles(text)
                if sets and (size + len(found) > CHUNK or len(sets) == 60_000):
                    yield sets
                    sets, size = [], 0
                sets.append(found)
                size += len(found)
    if sets:
        yield sets


def _set_name(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _names(found: np.ndarray) -> tuple[bytes | None, int | None]:
    name = _set_name(found) if len(found) else None
    return name, name and int.from_bytes(name[:8], "little", signed=True)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per document row its doc_id, n_shingles and n_half (those in the lower half), and names of its set, null if empty."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), len(_half(s)), *_names(s)) for s in map(shingles, texts(batch))]
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                names=["doc_id", "n_shingles", "n_half", "name", "short_name"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        name, f"doc_id {kind}, n_shingles long, n_half long, name binary, short_name long"
    )


def shared_shingles(documents: DataFrame, buckets: int) -> DataFrame:
    """Per set (by the first half of its name) at least as many as its lower-half shingles that occur in another document.

    Each task sends a shingle once, however many of its documents hold it.
    Shingles are compared by 24 bits inside a bucket, which can only raise the counts.
    """
    many = 0xFFFF

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _chunks(batches):
            names = np.array([_names(s)[1] or 0 for s in sets])
            halves = [_half(s) for s in sets]
            owners = np.repeat(np.arange(len(sets)), list(map(len, halves))).astype(np.uint16)
            found = np.concatenate(halves)
            order = np.argsort(found)
            found, owners = found[order], owners[order]
            first = np.append(True, found[1:] != found[:-1])[: len(found)]
            starts = np.flatnonzero(first)
            repeated = np.diff(np.append(starts, len(found))) > 1
            inside = np.bincount(owners[np.repeat(repeated, np.diff(np.append(starts, len(found))))], minlength=len(sets))
            found, owners = found[starts], np.where(repeated, many, owners[starts]).astype(np.uint16)
            cuts = np.searchsorted(((found >> np.uint64(31)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))
            prints = found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3]
            columns: list[list] = [[int(names[0]) % buckets], [b""], [b""], [names.tobytes()], [inside.astype(np.int64).tobytes()]]
            for bucket, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                if start < end:
                    own = owners[start:end]
                    some, short = np.unique(own[own != many], return_inverse=True)
                    packed = own.copy()
                    packed[own != many] = short
                    row = (bucket, prints[start:end].tobytes(), packed.tobytes(), names[some].tobytes(), b"")
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(dict(zip(("bucket", "prints", "owners", "names", "inside"), columns)))

    def count(table: pa.Table) -> pa.Table:
        joined = {c: table[c].to_pylist() for c in ("prints", "owners", "names", "inside")}
        prints, owners, names, totals = [], [], [], []
        offset = 0
        for p, o, n, i in zip(*joined.values()):
            own = np.frombuffer(o, np.uint16).astype(np.int64)
            wide = np.zeros((len(p) // 3, 4), np.uint8)
            wide[:, :3] = np.frombuffer(p, np.uint8).reshape(-1, 3)
            prints.append(wide.view("<u4")[:, 0])
            owners.append(np.where(own == many, -1, own + offset))
            names.append(np.frombuffer(n, np.int64))
            totals.append(np.frombuffer(i, np.int64) if i else np.zeros(len(names[-1]), np.int64))
            offset += len(names[-1])
        found, own = np.concatenate(prints), np.concatenate(owners)
        order = np.argsort(found)
        found, own = found[order], own[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        lengths = np.diff(np.append(starts, len(found)))
        hits = own[np.repeat(lengths > 1, lengths)]
        total = np.concatenate(totals) + np.bincount(hits[hits >= 0], minlength=offset)
        some = total > 0
        keys, place = np.unique(np.concatenate(names)[some], return_inverse=True)
        return pa.table({"short_name": keys, "shared": np.bincount(place, total[some], len(keys)).astype(np.int64)})

    sent = documents.select("text").mapInArrow(
        send, "bucket long, prints binary, owners binary, names binary, inside binary"
    )
    return (
        sent.groupBy("bucket").applyInArrow(count, "short_name long, shared long").groupBy("short_name").agg(F.sum("shared").alias("shared"))
    )


def overlap_needed(one: int, other: int) -> int:
    """Shingles that sets of these sizes must share to link."""
    return -(-PERCENT * (one + other) // (100 + PERCENT))


class InvertedLists:
    """For every shingle the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        held = np.concatenate(sets)
        order = np.argsort(held, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.keys, self.starts = np.unique(held[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(held))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Sets that link with ``query``, by DivideSkip.

        A linked set shares at least T shingles.  The longest L lists are set
        aside; the short rest is merged by counting, and sets in at least T - L
        of those lists are looked up in the long ones by binary search.
        """
        place = np.searchsorted(self.keys, query)
        place = place[place < len(self.keys)]
        place = place[np.isin(self.keys[place], query)]
        place = np.unique(place)
        least = -(-PERCENT * len(query) // 100)
        if len(place) < least:
            return np.zeros(0, np.int64)
        lengths = self.ends[place] - self.starts[place]
        place = place[np.argsort(lengths, kind="stable")]
        longest = int(lengths.max())
        aside = min(least - 1, int(least / (_PROBE_COST * math.log2(longest + 1) + 1)))
        lists = [self.members[self.starts[i] : self.ends[i]] for i in place]
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        shared = np.bincount(np.concatenate(short), minlength=len(self.sizes))
        found = np.flatnonzero(shared >= least - aside)
        shared = shared[found]
        for part in long:
            at = np.minimum(np.searchsorted(part, found), len(part) - 1)
            shared = shared + (part[at] == found)
        return found[(100 + PERCENT) * shared >= PERCENT * (len(query) + self.sizes[found])]


def _search_group(table: pa.Table) -> pa.Table:
    """Links within a block of sets, or between two: for every set their number and a set it is connected with."""
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    keys, copies, block = (table[c].to_numpy() for c in ("key", "copies", "block"))
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    index, queries = np.flatnonzero(block == low), np.flatnonzero(block == high)
    label, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    if len(index) and len(queries):
        lists = InvertedLists([sets[i] for i in index])
        for q in queries:
            found = index[lists.search(sets[q])]
            links[q] += copies[found].sum()
            if low != high:
                links[found] += copies[q]
            joined = np.unique(label[np.append(found, q)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return pa.table({"key": keys, "root": keys[label], "links": links})


def search_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Search all ``members`` (key, area, n, copies) within their area: key, root, links, to be summed by key.

    ``links`` counts every linked set by its copies, the set itself included.
    Small areas share a group of about CHUNK shingles.  Large ones are cut into
    blocks of that size, and every two blocks meet once.  Only keys are dealt
    out; the shingles of ``sets`` join them last.
    """
    sizes = members.groupBy("area").agg(F.sum("n").alias("size"))
    areas = stored(sizes.withColumn("blocks", F.ceil(F.col("size") / CHUNK)), "areas")
    total = areas.agg(F.sum("size")).first()[0] or 0
    shared_group = -1 - F.pmod(F.xxhash64("area"), F.lit(max(64, total // CHUNK)))
    places = (
        members.join(areas, "area")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "key",
            "copies",
            F.when(F.col("blocks") > 1, F.col("area")).otherwise(shared_group).alias("group"),
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )
    return (
        sets.select("key", "shingles")
        .join(places, "key")
        .groupBy("group", "low", "high")
        .applyInArrow(_search_group, "key long, root long, links long")
    )


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """Areas of sets (key, n, shingles) such that linked sets share one: key, area.

    Linked sets have in common one of the first n/4 + 1 shingles in any order
    of all shingles.  The order here puts the lower half of the hash range
    first, rare ones before common ones.  Shingles of a single set, the rarest,
    are counted but not sent along: they lead to no other set.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed in zip(batch.column("key").to_pylist(), batch.column("shingles").to_pylist()):
                found = np.frombuffer(packed, np.uint64)
                first = len(found) - -(-PERCENT * len(found) // 100) + 1
                half = len(_half(found))
                probes = found[: max(first, half)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(probes), key)), pa.array(probes), pa.array(np.full(len(probes), first - half))],
                    names=["key", "shingle", "beyond"],
                )

    probes = sets.select("key", "shingles").mapInArrow(probe, "key long, shingle long, beyond long")
    common = stored(
        probes.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("key").alias("leader")).where("holders > 1"),
        "common_shingles",
    )
    upper = F.col("shingle") < 0
    of_set = Window.partitionBy("key")
    links = (
        probes.join(common, "shingle")
        .withColumn("place", F.row_number().over(of_set.orderBy(upper, F.when(~upper, F.col("holders")), "shingle")))
        .withColumn("common_lower", F.count_if(~upper).over(of_set))
        # The set's own lower shingles come before all others: half - common_lower + place <= first.
        .where("place <= beyond + common_lower")
        .groupBy("key")
        .agg(F.collect_set("leader").alias("leaders"))
        # A set and all its leaders belong together: tied to the smallest leader, most links of a large group are equal.
        .select(F.explode(F.array_append("leaders", F.col("key"))).alias("key"), F.array_min("leaders").alias("leader"))
        .distinct()
    )
    return components(links).select(F.col("node").alias("key"), F.col("root").alias("area"))


def candidate_sets(documents: DataFrame, named: DataFrame) -> DataFrame:
    """Sets that may have a partner, equal ones once: key, name, n, shingles (8 bytes each, sorted).

    ``named`` is the stored result of ``shingle_sets``.  At least three
    quarters of a linked set's shingles occur in another document, so at most a
    quarter of all may be its own in half of the hash range.
    """
    total = named.agg(F.sum("n_half")).first()[0] or 0
    shared = shared_shingles(documents, max(64, total // CHUNK))
    chosen = stored(
        named.where("name IS NOT NULL")
        .groupBy("name", "short_name", "n_shingles", "n_half")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(shared, "short_name", "left")
        .where((F.col("n_half") - F.coalesce("shared", F.lit(0))) * 100 <= (100 - PERCENT) * F.col("n_shingles"))
        .select("doc_id"),
        "candidates",
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                sets = [s for s in map(shingles, texts(batch.slice(at, 256))) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(map(_set_name, sets), pa.binary()),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    names=["name", "n", "shingles"],
                )

    return stored(
        documents.select("doc_id", "text")
        .join(chosen, "doc_id", "left_semi")
        .select("text")
        .mapInArrow(pack, "name binary, n long, shingles binary")
        .withColumn("key", F.monotonically_increasing_id()),
        "candidate_sets",
    )


def link_documents(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id and n_links.

    ``component_id`` is the smallest doc_id reachable by links, and ``n_links``
    counts the other rows with a doc_id that the document is linked with.
    Texts without words, null ones included, link with nothing and are their
    own component.  Rows without doc_id take part only through equal texts that
    have one.  Repeated doc_ids are separate documents.
    """
    named = stored(shingle_sets(documents), "shingle_sets")
    sets = candidate_sets(documents, named)
    classes = named.where("name IS NOT NULL").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("copies"))
    # Equal sets can be candidates twice where doc_ids repeat: one of them stands for all copies.
    counted = sets.groupBy("name").agg(F.min("key").alias("key")).join(classes, "name").select("key", "copies")
    members = stored(
        neighbourhoods(sets).join(sets.select("key", "n"), "key").join(counted, "key", "left").fillna(0, ["copies"]),
        "neighbourhoods",
    )
    found = stored(search_links(sets, members), "found_links")
    roots = components(found.select("key", "root")).withColumnRenamed("node", "key")
    grouped = (
        sets.select("key", "name")
        .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key")
        .join(roots.select("key", "root"), "key", "left")
        .groupBy("name")
        .agg(F.min("root").alias("root"), F.max("links").alias("links"))
    )
    classes = stored(classes.join(grouped, "name", "left"), "set_roots")
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    of_class = stored(
        classes.join(smallest.where("root IS NOT NULL"), "root", "left").select(
            "name", F.coalesce("smallest", "doc_id").alias("component_id"), F.coalesce("links", "copies").alias("links")
        ),
        "set_components",
    )
    others = (F.col("links") - F.col("doc_id").isNotNull().cast("long")).alias("n_links")
    with_words = named.where("name IS NOT NULL").join(of_class, "name").select("doc_id", "n_shingles", "component_id", others)
    return with_words.union(named.where("name IS NULL").select("doc_id", "n_shingles", "doc_id", F.lit(0).cast("long")))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without those that are linked to one with a smaller doc_id.

    Of rows that repeat both doc_id and text, one stays.  Rows without doc_id
    stay, as do all texts of a doc_id if one of them does.

    The texts are joined once, with the few ids that need a decision.
    """
    marks = (
        link_documents(documents)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.every(F.col("component_id") < F.col("doc_id")).alias("dropped"), (F.count("*") > 1).alias("repeated"))
    )
    marked = stored(marks.where("dropped OR repeated"), "marked_ids")
    single = documents.join(marked.select("doc_id"), "doc_id", "left_anti")
    repeated = stored(marked.where("NOT dropped").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return single.select(*documents.columns)
    several = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(several).select(*documents.columns)


def link_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by shingle overlap."""
    return link_documents(read_table(spark, folder, "documents"))
