"""Web archives in Zstandard: one frame per record, with a shared dictionary in the leading skippable frame.

Pages are written as WARC 1.1 records.  A page whose payload equals that of a
page with a smaller id becomes a revisit record, which carries the response's
headers without its payload.
"""

from __future__ import annotations

import base64
import posixpath
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margenta.llm.common import read_table, stored
from margenta.session import run_folder

#: First bytes of the frame that holds the dictionary, and of an ordinary frame.
DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
FRAME = struct.pack("<I", 0xFD2FB528)
#: Pages that the dictionary is trained on, and its size.
SAMPLE_PAGES, DICTIONARY_BYTES = 400, 64 << 10
#: An archive is closed once it has reached this size.
ARCHIVE_BYTES = 64 << 20
_ID = "urn:x-page:"
_NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or with ``first`` a revisit record that refers to that page."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    name = "" if page_id is None else str(page_id)
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"{_ID}{name}",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first is None:
        block += payload
    else:
        headers["WARC-Refers-To"] = f"<{_ID}{first}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip(): value.strip() for name, _, value in pairs}


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record; ValueError if its version, headers or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC header")
    headers = _headers(lines)
    if missing := [name for name in _NEEDED if name not in headers]:
        raise ValueError(f"missing {', '.join(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}, the record holds {len(rest) - 4}")
    return headers, rest[:length]


def read_records(file: BinaryIO, chunk: int = 64 << 10) -> Iterator[bytes]:
    """The content of each frame of an archive, read piece by piece."""
    data, dictionary = file.read(8), None
    if data[:4] == DICTIONARY_FRAME:
        content = file.read(struct.unpack("<I", data[4:])[0])
        if content[:4] == FRAME:
            content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 30)
        data, dictionary = b"", zstandard.ZstdCompressionDict(content)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or file.read(chunk):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(chunk)):
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from at most SAMPLE_PAGES pages, chosen by a hash of their id; empty if there is too little text."""
    # Only ids are sorted; the chosen ones, at most SAMPLE_PAGES narrow rows, are safe to broadcast.
    chosen = pages.where("html IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = (
        pages.join(F.broadcast(chosen.distinct()), "page_id")
        .select("page_id", F.substring("html", 1, 10_000).alias("start"))
        .sort("page_id", "start")
    )
    starts = [r.start.encode() for r in sample.collect() if r.start]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, starts).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html, first) to archives below ``folder``; one row per archive: path, records.

    Every attempt of a task writes files of its own, and only those of finished
    tasks are listed, so a repeated task leaves no record twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=shared)
        rows = (row for batch in batches for part in _slices(batch) for row in part.to_pylist())
        row = next(rows, None)
        while row:
            path, count = posixpath.join(root, f"{uuid.uuid4().hex}.warc.zst"), 0
            with store.open_output_stream(path, compression=None) as file:
                if dictionary:
                    file.write(DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary)
                while row and file.tell() < ARCHIVE_BYTES:
                    payload = (row["html"] or "").encode()
                    file.write(writer.compress(record(row["page_id"], row["url"], payload, row["first"], date)))
                    count += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [posixpath.basename(path)], "records": [count]})

    return pages.select("page_id", "url", "html", "first").mapInArrow(write, "path string, records long")


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the listed archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to, html.

    A response's payload is checked against its length and digest.  A revisit's
    html is null; its payload's size and digest come from its headers.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]
    )

    def page(value: str | None) -> int | None:
        number = (value or "").strip("<>").removeprefix(_ID)
        return int(number) if number else None

    def row(data: bytes) -> tuple:
        headers, block = parsed(data)
        head, _, payload = block.partition(b"\r\n\r\n")
        length = int(_headers(head.split(b"\r\n")[1:])["Content-Length"])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        full = headers["WARC-Type"] == "response"
        if full and (len(payload) != length or payload_digest(payload) != digest):
            raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
        return (
            page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, digest, headers["WARC-Type"],
            page(headers.get("WARC-Refers-To")), payload.decode() if full else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows: list[tuple] = []
                with store.open_input_stream(posixpath.join(root, path), compression=None) as file:
                    for data in read_records(file):
                        rows.append(row(data))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return archives.select("path").mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string",
    )


def with_first_page(pages: DataFrame) -> DataFrame:
    """Pages with ``first``: the smallest page_id of an equal payload, null for that page itself.

    Only ids and digests are compared; of the texts, none is grouped.  Null
    and empty payloads are equal.  Pages without id are responses.
    """
    digests = stored(pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest")), "page_digests")
    firsts = stored(
        digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "first_pages",
    )
    revisits = digests.join(firsts, "digest").where("page_id > first").distinct()
    digest = F.sha1(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", "html", digest.alias("digest")).join(revisits, ["page_id", "digest"], "left")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives below ``folder`` and read them back."""
    archives = stored(write_archives(with_first_page(pages), folder, train_dictionary(pages)), "archives")
    return read_archives(archives.repartition(max(1, archives.count())), folder)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages; one row per record as read back, without its text."""
    return archive_pages(read_table(spark, folder, "pages"), run_folder(spark, "llm/warc")).drop("html", "url")
