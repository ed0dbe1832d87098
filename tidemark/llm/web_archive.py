"""Web archives (WARC files) of pages, written and read in parallel.

Pages become one compressed record each; a page whose payload was archived
before becomes a short revisit record that names the first.  Reading gives a
table of chunks: long payloads arrive as several rows with a digest so far, so no
task ever holds a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

CHUNK_BYTES = 1 << 20
#: Payloads shorter than this are always written out.
LEAST_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"


def _members(head: str, http: bytes, payload: bytes) -> Iterator[bytes]:
    """One record as a compressed member of its own, piece by piece."""
    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
    yield gz.compress(f"{head}Content-Length: {len(http) + len(payload)}\r\n\r\n".encode() + http)
    for at in range(0, len(payload), CHUNK_BYTES):
        yield gz.compress(payload[at : at + CHUNK_BYTES])
    yield gz.compress(b"\r\n\r\n") + gz.flush()


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """(id, url, html, digest, first): ``first`` is the page that a revisit refers to, else null.

    Of equal payloads the smallest id is archived; rows that share that id are
    each archived, and so are payloads that only pages without an id hold.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    first = rows.where(F.octet_length("html") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    return rows.join(first.drop("n"), "digest", "left").select("id", "url", "html", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))


def write_archives(records: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write planned records below ``folder``, one file per task; returns the
    table of files (``path``, ``n_records``), also kept in the folder.

    A task that runs again writes a new file; only files of finished tasks are
    listed.  ``folder`` is a path or address that every executor reaches.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for b in batches:
                for page, url, html, digest, first in zip(*(c.to_pylist() for c in b.columns)):
                    payload = html.encode("utf-8", "replace")
                    kind = "response" if first is None else "revisit"
                    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{_URN}{'' if page is None else page}>\r\nWARC-Date: {date}\r\n"
                            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha256:{digest}\r\n")
                    if first is not None:
                        head += f"WARC-Refers-To: <{_URN}{first}>\r\nWARC-Profile: {_PROFILE}\r\n"
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    for piece in _members(head, http, payload if first is None else b""):
                        out.write(piece)
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])

    listing = f"{folder}/files"
    records.select("id", "url", "html", "digest", "first").mapInArrow(run, "path string, n_records bigint").write.parquet(listing)
    return records.sparkSession.read.parquet(listing)


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Named fields up to the blank line, names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _chunks(stream: gzip.GzipFile, with_data: bool) -> Iterator[tuple]:
    """Chunk rows of all records in a stream; raises on a damaged payload."""
    while stream.readline():
        warc = _fields(stream)
        length = int(warc["content-length"])
        start = stream.tell()
        stream.readline()
        size = int(_fields(stream)["content-length"])
        left, digest, at, chunk = length - (stream.tell() - start), hashlib.sha256(), 0, 0
        page, first = (warc.get(k, "").strip("<>").removeprefix(_URN) or None for k in ("warc-record-id", "warc-refers-to"))
        told = warc["warc-payload-digest"].removeprefix("sha256:")
        if warc["warc-type"] == "revisit":
            yield page, 0, True, "revisit", first, size, told, None
        while warc["warc-type"] != "revisit":
            data = stream.read(min(CHUNK_BYTES, left))
            digest.update(data)
            left, at = left - len(data), at + len(data)
            if not data and left or not left and digest.hexdigest() != told:
                raise ValueError(f"record {page} is damaged")
            yield page, chunk, not left, "response", None, at, digest.hexdigest(), data if with_data else None
            chunk += 1
            if not left:
                break
        stream.read(4)


def read_archives(files: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk table of archive files: ``record_id``, ``chunk`` from 0, ``last``,
    ``record_type``, ``refers_to``, ``bytes`` and ``digest`` (SHA-256) of the
    payload up to this chunk, and its ``data``.  A revisit is one row with the
    size and digest of the payload that it refers to; an empty payload is one row.
    """
    names = ["record_id", "chunk", "last", "record_type", "refers_to", "bytes", "digest", "data"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for b in batches:
            for path in b.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _chunks(stream, with_data):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held >= 16 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "record_id string, chunk bigint, last boolean, record_type string, refers_to string, bytes bigint, digest string, data binary"
    paths = files.where("n_records > 0").select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell per page the size and
    digest of its payload and whether it was written or refers to another page."""
    folder = run_dir(spark, "web_archive")
    files = write_archives(plan_records(spark.read.parquet(table_path(sf_dir, "pages"))), folder)
    return read_archives(files, folder, with_data=False).where("last").select(
        F.col("record_id").cast("bigint").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
