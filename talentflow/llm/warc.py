"""Web archives (WARC 1.1), written and read in parallel.

Every record is a gzip member of its own, so archives can be read from any
point.  The reader cuts files into byte ranges: a task looks for the gzip
magic in its range, accepts a place only if a WARC record header can be
decoded there, and owns the records that start inside its range, also where
they end beyond it.

Archives are opened with ``pyarrow.fs``, which knows local paths, HDFS, S3
and other stores by their address.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm.shared import settled

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
STEP = 1 << 20
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, payload_digest string, payload_bytes long, record_type string, refers_to string, " \
         "target_uri string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arrow_uri(path: str) -> str:
    """A Spark path as Arrow writes it: ``file:///x`` for ``file:/x`` and ``s3://`` for ``s3a://``."""
    scheme, colon, rest = path.partition(":")
    if not colon or not rest.startswith("/"):
        return path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def record_bytes(key: str, target: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:record:{quote(key, safe='')}>", f"WARC-Date: {DATE}"]
    if target is not None:
        head.append(f"WARC-Target-URI: {quote(target, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{quote(refers_to, safe='')}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    data = "\r\n".join(head).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """(id, digest, refers_to), one row for each different id and payload.

    Of equal payloads the one with the largest id is kept, others refer to it.
    Payloads shorter than ``least_bytes`` never refer to others; nulls are empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    hashed = settled(pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"),
                                  F.length(payload).alias("size")).distinct())
    kept = settled(hashed.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("id").alias("kept")))
    # Both sides are stored, so a payload shared by very many pages can be split over tasks.
    return (hashed.join(kept, "digest", "left")
            .select("id", "digest", F.when((F.col("size") >= least_bytes) & (F.col("id") != F.col("kept")),
                                           F.col("kept")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per row under ``folder``; returns (path, size, records) of the archives.

    Each task writes a file of its own under a new name, and only files of
    tasks that finished are returned, so repeated tasks do no harm.  Rows
    without an id are left out, as records need one; rows that repeat an id
    are records of their own.
    """
    links = with_revisits(pages, id_col, payload_col, least_bytes)
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.col(payload_col).cast("binary").alias("payload"))
            .withColumn("digest", F.sha1(F.coalesce("payload", F.lit(b""))))
            .join(links, ["id", "digest"])
            .select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, number, out = f"part-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for key, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = payload or b""
                out.write(record_bytes(key, url, payload, payload_digest(payload), refers_to))
                number += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size], "records": [number]})

    return settled(rows.mapInArrow(write, "path string, size long, records long"))


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of all archives under a folder; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
            .option("recursiveFileLookup", True).load(folder).select("path", F.col("length").alias("size")))


def _header(data: bytes) -> bytes | None:
    """The start of the member at the beginning of ``data``, if it holds a WARC record."""
    try:
        start = zlib.decompressobj(31).decompress(data, 64)
    except zlib.error:
        return None
    return start if start.startswith(b"WARC/1.") else None


def _member(file, at: int) -> tuple[bytes, int]:
    """The decompressed member at a place, and the place after it."""
    unpack, parts = zlib.decompressobj(31), []
    file.seek(at)
    while not unpack.eof:
        data = file.read(STEP)
        if not data:
            raise EOFError(f"the archive ends inside the record at byte {at}")
        parts.append(unpack.decompress(data))
        at += len(data)
    return b"".join(parts), at - len(unpack.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode().strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in lines}


def records_in_range(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """Decompressed records that start in [start, end) of an archive of ``size`` bytes."""
    at = start
    while at < end:
        file.seek(at)
        # Three more bytes, for a record whose magic begins at the end of this step.
        data = file.read(min(STEP, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += STEP
            continue
        at += found
        if at >= end:
            return
        file.seek(at)
        if _header(file.read(4096)) is None:
            at += 1
            continue
        record, at = _member(file, at)
        yield record


def _row(record: bytes) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "response":
        size, digest = len(payload), payload_digest(payload)
        if fields.get("warc-payload-digest", f"sha1:{digest}") != f"sha1:{digest}":
            raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
    else:
        size = int(_fields(http).get("content-length", 0))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "payload_digest": digest,
            "payload_bytes": size, "record_type": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": fields.get("warc-target-uri"), "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Response and revisit records of the archives in (path, size), one row each.

    Columns: record_id, payload_digest, payload_bytes, record_type, refers_to,
    target_uri and payload (null for revisits, or for all without
    ``payloads``).  Digest and length are those of the full payload; those of
    responses are computed anew and must match.  Large archives are read by
    several tasks, ``range_bytes`` each.  A truncated record is an error.
    """
    ranges = archives.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
        F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))
    schema = pa.schema([("record_id", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for record in records_in_range(file, size, start, min(size, start + range_bytes)):
                        row = _row(record)
                        if row is None:
                            continue
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # With a fixed number of partitions, small range lists are not merged into one task.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, RECORD)


def record_key(column: str) -> F.Column:
    """The id that ``write_archives`` put into a record's address."""
    return F.url_decode(F.regexp_extract(column, "^urn:record:(.*)$", 1))
