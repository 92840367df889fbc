"""Web pages written as WARC archives and read back as tables of chunks.

A payload of any size travels as rows (record, chunk number, chunk) of bounded
size. The writer takes these rows in order and streams them into a gzip member
per record; the reader streams the archives back into the same form. Each chunk
row carries the number of payload bytes and the SHA-1 digest up to its end, so
the row of the last chunk has those of the whole payload and no step in Python
holds a whole record.

Of pages with identical payloads of at least ``MIN_SHARED`` bytes only the one
with the largest page_id is stored as a response; the others become revisit
records that refer to it.

Archives are written next to the other job outputs in the shared folder. Every
task attempt writes its own file, and only files of finished tasks are listed
in the result, so a repeated task leaves no record twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.store import stored
from transitlake.sources.workspace import new_output_dir

CHUNK_BYTES = 65_536
MIN_SHARED = 1_000
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, records long"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, payload_length long, "
    "chunk_no int, chunk binary, last boolean, bytes_so_far long, sha1_so_far string"
)
_CHUNK_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_length", pa.int64()), ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("last", pa.bool_()),
        ("bytes_so_far", pa.int64()), ("sha1_so_far", pa.string()),
    ]
)


def with_record_types(pages: DataFrame) -> DataFrame:
    """``page_id, url, raw`` of every page with ``digest``, ``n_bytes``, ``record_type`` and ``refers_to``.

    Payloads are matched by SHA-256: pages made to share a SHA-1 digest stay
    apart. A null html counts as empty. If the largest page_id is repeated, each of
    its rows is a response.
    """
    raw = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", raw.alias("raw")).select(
        "*", F.sha1("raw").alias("digest"), F.octet_length("raw").cast("long").alias("n_bytes")
    )
    named = rows.withColumn("payload_name", F.sha2("raw", 256))
    shared = named.where(F.col("n_bytes") >= MIN_SHARED).groupBy("payload_name")
    shared = shared.agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    shared = stored(shared.where("copies > 1").select("payload_name", "first_id"), "warc-shared-payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return named.join(shared, "payload_name", "left").select(
        *rows.columns,
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )


def _record_head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record, up to its payload."""
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}>"
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['n_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["n_bytes"]),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe=";/?:@&=+$,#%[]!'()*~")
    if revisit:
        fields |= {"WARC-Refers-To": name(row["refers_to"]), "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str, date: str = "2025-03-05T00:00:00Z") -> DataFrame:
    """Write the pages of ``with_record_types`` as WARC files into ``folder``; returns the list of files.

    ``folder`` is a URI or path that every executor can write to.
    """
    n_chunks = F.when(F.col("record_type") == "revisit", 1).otherwise(F.expr(f"greatest(n_bytes - 1, 0L) div {CHUNK_BYTES} + 1"))
    cut = lambda i: F.struct(
        i.alias("chunk_no"), F.substring(F.col("raw"), i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("chunk")
    )
    chunks = pages.withColumn("one", F.explode(F.transform(F.sequence(F.lit(0), n_chunks.cast("int") - 1), cut)))
    chunks = chunks.select(*[c for c in pages.columns if c != "raw"], "one.*")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, records, member = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk_no"] == 0:
                        if member:
                            _close(member)
                        member, records = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0), records + 1
                        member.write(_record_head(row, date))
                    if row["record_type"] != "revisit":
                        member.write(row["chunk"])
            if member:
                _close(member)
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records}])

    return stored(chunks.mapInArrow(write, FILES), "warc-files")


def _close(member: gzip.GzipFile) -> None:
    member.write(b"\r\n\r\n")
    member.close()


def _headers(source: BinaryIO) -> dict[str, str]:
    """Header fields up to the blank line, names in small letters."""
    fields = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def record_chunks(source: BinaryIO) -> Iterator[dict]:
    """The chunk rows of an unpacked WARC stream, in order; every record has at least one."""
    page = lambda name: int(digits) if (digits := name.strip("<>").rpartition(":")[2]) else None
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _headers(source)
        source.readline()
        http = _headers(source)
        revisit = fields["warc-type"] == "revisit"
        length = int(http["content-length"])
        row = {
            "page_id": page(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": page(fields["warc-refers-to"]) if revisit else None,
            "payload_length": length,
        }
        if revisit:
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield row | {"chunk_no": 0, "chunk": b"", "last": True, "bytes_so_far": length, "sha1_so_far": digest}
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while number == 0 or done < length:
            chunk = source.read(min(CHUNK_BYTES, length - done))
            if len(chunk) < min(CHUNK_BYTES, length - done):
                raise ValueError(f"record {fields['warc-record-id']} ends after {done + len(chunk)} of {length} bytes")
            digest.update(chunk)
            done += len(chunk)
            yield row | {
                "chunk_no": number, "chunk": chunk, "last": done == length,
                "bytes_so_far": done, "sha1_so_far": digest.hexdigest(),
            }
            number += 1


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk rows (``CHUNKS``) of all archives listed in ``files``.

    A revisit has one row, without payload, with the length and digest of the
    payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as source:
                    rows, size = [], 0
                    for row in record_chunks(source):
                        rows.append(row)
                        size += len(row["chunk"]) + 200
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    n_files = max(1, files.count())
    return files.select("path").repartition(n_files, "path").mapInArrow(read, CHUNKS)


def web_archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all ``pages`` as WARC archives, read them back, and describe every record found there."""
    pages = with_record_types(spark.read.parquet(f"{tables}/pages.parquet"))
    files = write_archives(pages, new_output_dir(spark, "warc"))
    return read_archives(files).where("last").select(
        "page_id",
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
