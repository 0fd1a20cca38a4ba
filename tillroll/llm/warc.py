"""Web pages as WARC archives, written and read in chunks.

A payload travels as rows of record id and chunk number, never as one piece
with its record, and its digest grows chunk by chunk. Repeated payloads become
revisit records that refer to the one stored copy.

Tasks write whole ``.warc.gz`` files with one gzip member per record. Each
attempt has its own file names, and only the files that Spark's committed
manifest lists belong to the archive, so a task that is run again adds nothing
twice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed, fresh_location

CHUNK_BYTES = 1 << 20
#: A file is closed by the record that brings it to this size, compressed.
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("page_id long, record_type string, refers_to long, payload_bytes long, chunk long, last boolean, "
          "payload_digest string, data binary")
_CHUNKS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("chunk", pa.int64()), ("last", pa.bool_()),
                     ("payload_digest", pa.string()), ("data", pa.binary())])


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` as chunk rows, in order and side by side, with what their record headers need.

    Of payloads that are equal and have ``least_bytes`` or more, the page with
    the largest id is stored; the others refer to it and carry no data.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("key", 
                             F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
                             .otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))))
    stored = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("key").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    repeated = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    size = F.octet_length("payload")
    cut = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / CHUNK_BYTES).cast("int")),
                      lambda i: F.substring("payload", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    return pages.join(stored, "key", "left").select(
        "page_id", "url", F.when(repeated, F.col("stored_id")).alias("refers_to"), size.cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.posexplode(F.when(repeated | (size == 0), F.array(F.lit(b""))).otherwise(cut)).alias("chunk", "data"))


def header(row: dict, date: str) -> bytes:
    """The record's header and the HTTP header that its block starts with."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    url = quote(row["url"] or f"urn:page:{row['page_id']}", safe=":/?#[]@!$&'()*+,;=%~")
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT}"]
    length = len(http) + (0 if revisit else row["payload_bytes"])
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}", "", ""]
    return ("\r\n".join(lines) + http).encode()


def write_warc(pages: DataFrame, target: str, least_bytes: int = 1000) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``; null html is empty).

    Returns the manifest: ``path`` and number of ``records`` of every archive file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, folder = opened(target)
        out, name, n, digest = None, "", 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is not None and out.tell() >= FILE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}", "records": n}])
                        out = None
                    if out is None:
                        store.create_dir(folder, recursive=True)
                        name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    member, digest, left = zlib.compressobj(4, zlib.DEFLATED, 31), hashlib.sha1(), row["payload_bytes"]
                    out.write(member.compress(header(row, date)))
                    n += 1
                digest.update(row["data"])
                left -= len(row["data"])
                out.write(member.compress(row["data"]))
                if not left or row["refers_to"] is not None:
                    if not left and digest.hexdigest() != row["payload_digest"] and row["refers_to"] is None:
                        raise ValueError(f"page {row['page_id']}: its chunks do not give its digest")
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{target}/{name}", "records": n}])

    return checkpointed(records(pages, least_bytes).mapInArrow(write, "path string, records long"))


def fields(stream) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n").decode():
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def page_id(urn: str | None) -> int | None:
    number = (urn or "").rpartition(":")[2].rstrip(">")
    return int(number) if number.lstrip("-").isdigit() else None


def chunks(stream, with_data: bool):
    """Chunk rows of all records of an uncompressed stream, holding one chunk at a time."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        head = fields(stream)
        stream.readline()
        http = fields(stream)
        revisit = head["warc-type"] == "revisit"
        row = {"page_id": page_id(head["warc-record-id"]), "record_type": head["warc-type"],
               "refers_to": page_id(head.get("warc-refers-to")), "payload_bytes": int(http["content-length"])}
        left, digest, chunk = 0 if revisit else row["payload_bytes"], hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise ValueError(f"the record of page {row['page_id']} is cut short")
            digest.update(data)
            left -= len(data)
            so_far = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else digest.hexdigest()
            yield row | {"chunk": chunk, "last": not left, "payload_digest": so_far, "data": data if with_data else None}
            chunk += 1
            if not left:
                break
        stream.read(4)


def read_warc(manifest: DataFrame, with_data: bool = True) -> DataFrame:
    """Archives as a table of chunks: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``chunk``
    (from 0), ``last``, ``payload_digest`` (SHA-1 up to this chunk; a revisit's is that of the full payload) and ``data``."""

    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = opened(path)
                with store.open_input_stream(name, compression=None, buffer_size=CHUNK_BYTES) as raw:
                    held, size = [], 0
                    for row in chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK_BYTES), with_data):
                        held.append(row)
                        size += len(row["data"] or b"") + 100
                        if size > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, CHUNKS)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in a fresh shared folder and list the records that the archives hold."""
    manifest = write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_location(spark, "warc"))
    return read_warc(manifest, with_data=False).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
