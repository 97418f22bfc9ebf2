"""WARC archives as a table of payload chunks.

Payloads travel as rows of record identifier, chunk number and at most
``CHUNK_BYTES`` bytes, so neither writing nor reading holds a whole large record in
Python. Digests are carried on from chunk to chunk. Each write task streams its
records into a new file under the target folder and reports it in the manifest;
readers follow the manifest only, so files of lost or repeated tasks do no harm.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.shared import settle, text_or_empty
from nextword.sources.storage import fresh_location
from nextword.sources.tables import read_table

CHUNK_BYTES = 65_536
_CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk int, data binary,"
    " bytes_so_far long, digest_so_far string, last boolean"
)


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def _record(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(row['digest'])}",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + http


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    files, root = FileSystem.from_uri(folder)
    path, out, records = f"pages-{uuid4().hex}.warc.gz", None, 0
    packer = running = None
    for batch in batches:
        for row in (r for at in range(0, batch.num_rows, 64) for r in batch.slice(at, 64).to_pylist()):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{path}", compression=None)
            if row["chunk"] == 0:
                packer, running, records = zlib.compressobj(6, zlib.DEFLATED, 31), sha1(), records + 1
                out.write(packer.compress(_record(row, date)))
            out.write(packer.compress(row["data"]))
            running.update(row["data"])
            if row["chunk"] == row["last"]:
                if row["refers_to"] is None and running.digest() != row["digest"]:
                    raise ValueError(f"payload of page {row['page_id']} changed while it was written")
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{path}"], "records": pa.array([records], pa.int64())})


def write_warc(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page under ``folder``; returns the manifest ``file, records``.

    ``pages`` has ``page_id, url, html``. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest identifier is stored and the
    others become revisit records of it. A null html is an empty payload, a null URL
    is left out, and a page without identifier is never what others refer to while
    one of the equal pages has one. Rows that repeat the stored identifier are stored
    as well. An empty table gives no file; other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").alias("payload_bytes"), F.unhex(F.sha1("payload")).alias("digest"))
    shared = rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"))
    refers = F.when((F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    records = rows.join(shared, "digest", "left").select("*", refers.alias("refers_to")).withColumn(
        "last", F.when(F.col("refers_to").isNotNull(), 0).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / CHUNK_BYTES) - 1, F.lit(0))).cast("int")
    )
    chunks = records.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("chunk")).select(
        "page_id", "url", "payload_bytes", "digest", "refers_to", "last", "chunk",
        F.when(F.col("refers_to").isNotNull(), F.lit(b"")).otherwise(F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).alias("data"),
    )
    return settle(chunks.mapInArrow(partial(_write, folder=folder, date=date), "file string, records long"))


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(reference: str | None) -> int | None:
    name = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(name) if name.lstrip("-").isdigit() else None


def _chunks(stream, data: bool) -> Iterator[tuple]:
    """The chunk rows of an open, decompressed archive."""
    while stream.readline():
        head = _headers(stream)
        kind, page, refers = head["warc-type"], _page(head["warc-record-id"]), _page(head.get("warc-refers-to"))
        stream.readline()
        size = int(_headers(stream)["content-length"])
        if kind == "revisit":
            yield page, kind, refers, 0, None, size, head["warc-payload-digest"].removeprefix("sha1:"), True
        else:
            running, done, chunk = sha1(), 0, 0
            while chunk == 0 or done < size:
                part = stream.read(min(CHUNK_BYTES, size - done))
                if len(part) < min(CHUNK_BYTES, size - done):
                    raise EOFError(f"page {page} ends early")
                running.update(part)
                done += len(part)
                if data or done == size:
                    yield page, kind, refers, chunk, part if data else None, done, _base32(running.digest()), done == size
                chunk += 1
        stream.read(4)


def _read(batches: Iterator[pa.RecordBatch], data: bool) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _CHUNKS.split(",")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for files in batches:
        for uri in files.column("file").to_pylist():
            system, path = FileSystem.from_uri(uri)
            rows = []
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in _chunks(stream, data):
                    rows.append(row)
                    if len(rows) == 256:
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)


def read_warc(manifest: DataFrame, data: bool = True) -> DataFrame:
    """The chunk rows of all archives in a manifest, one file per task step.

    Returns ``page_id, record_type, refers_to, chunk, data, bytes_so_far,
    digest_so_far, last``. The last chunk's size and digest are the whole payload's.
    A revisit is one row with the size and digest of the payload it refers to. With
    ``data=False`` payload bytes are digested but only last chunks are returned.
    """
    return manifest.select("file").mapInArrow(partial(_read, data=data), _CHUNKS)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages in a new folder and list what the archives hold."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    manifest = write_warc(pages, fresh_location(spark, "warc"), "2026-01-01T00:00:00Z")
    return read_warc(manifest, data=False).select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"
    )
