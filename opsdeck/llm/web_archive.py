"""Web archives with a two-level capture index.

Pages become WARC records, each a gzip member of its own, in files that Spark's text writer makes on any
file system.  A payload seen before is stored once: later captures are revisit records that refer to the
first.  The index sorts the captures by reversed-host key into compressed blocks and keeps one directory
line for each block.  A lookup searches the directory, then one block, by halving, and reads only the
record's own byte range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .staging import as_bytes, map_batches, staged

LEAST_SHARED_BYTES = 100
"""Shorter payloads are stored each time: a revisit record would save nothing."""

BLOCK_LINES = 3000
GAP = zlib.compress(b"", wbits=31)
"""An empty gzip member.  It separates the records of a file and adds nothing to its content."""

_FILES = {"lineSep": GAP.decode("latin-1"), "encoding": "ISO-8859-1"}
CAPTURE = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
           "file string, offset long, length long")


@dataclass
class Archive:
    """Folders of one archive: WARC files, and index blocks with their directory columns."""

    records: str
    index: str


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def address(url: str) -> str:
    """An address on one line: everything but printable ASCII is percent-encoded."""
    return quote(url, safe="".join(map(chr, range(33, 127))))


def warc_record(page: int | None, url: str, payload: bytes, digest: str, first: int | None, captured: str, offset: int) -> bytes:
    """One compressed WARC record: a response with its payload, or a revisit of an earlier page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}",
             f"WARC-Date: {captured}", f"WARC-Target-URI: {address(url)}",
             f"WARC-Payload-Digest: sha256:{digest}", f"Page-ID: {'' if page is None else page}",
             f"Payload-Length: {len(payload)}", f"Archive-Offset: {offset}", "Content-Type: application/http;msgtype=response"]
    if first is None:
        body = http + f"Content-Length: {len(payload)}\r\n\r\n".encode() + payload
    else:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(first)}", f"Refers-To-Page-ID: {first}"]
        body = http + b"\r\n"
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}"]).encode()
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed WARC record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of `pages` (page_id, url, html)."""
    payloads = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
                            as_bytes("html").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    seen = staged(payloads.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("page_id", "digest"), "payloads")
    firsts = seen.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = seen.join(firsts, "digest").where("page_id != first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0  # each task writes one file, in this order
        for batch in batches:
            members = []
            for page, url, payload, digest, first in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "first")), strict=True):
                members.append(warc_record(page, url, payload, digest, first, captured, offset))
                offset += len(members[-1]) + len(GAP)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["record"])

    (payloads.join(again, ["page_id", "digest"], "left").mapInArrow(write, "record binary")
     .select(F.col("record").cast("string")).write.options(**_FILES, maxRecordsPerFile=0, compression="none").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Captures as the archives hold them.  A response's length and digest are taken from its payload."""

    def read(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {name.split()[0]: [] for name in CAPTURE.split(", ")}
        for member, file in zip(batch.column("member").to_pylist(), batch.column("file").to_pylist(), strict=True):
            headers, payload = read_record(member)
            revisit = headers["WARC-Type"] == "revisit"
            for name, value in (("page_id", int(headers["Page-ID"]) if headers["Page-ID"] else None), ("url", headers["WARC-Target-URI"]),
                                ("record_type", headers["WARC-Type"]),
                                ("payload_bytes", int(headers["Payload-Length"]) if revisit else len(payload)),
                                ("payload_digest", headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()),
                                ("refers_to", int(headers["Refers-To-Page-ID"]) if revisit else None),
                                ("file", file), ("offset", int(headers["Archive-Offset"])), ("length", len(member))):
                out[name].append(value)
        return out

    members = spark.read.options(**_FILES).text(folder).select(F.col("value").cast("binary").alias("member"), F.col("_metadata.file_name").alias("file"))
    return map_batches(members, read, CAPTURE)


def url_key(url: str) -> str:
    """Sort key of an address: host labels from right to left, then the rest, in lower case."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.removeprefix("www.").split("."))) + port + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort captures by key into compressed blocks; each row has the block's first key for the directory."""
    fields = captures.columns

    def keys(batch: pa.RecordBatch) -> dict:
        return {"key": [url_key(u) for u in batch.column("url").to_pylist()]} | {f: batch.column(f) for f in fields}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_LINES):
                part = batch.slice(at, BLOCK_LINES)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([part.column("key")[:1], pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["first_key", "block"])

    keyed = map_batches(captures, keys, "key string, " + CAPTURE)
    (keyed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(pack, "first_key string, block binary").write.parquet(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures that the index lists."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield from pa.ipc.open_stream(block.as_buffer())

    return spark.read.parquet(folder).select("block").mapInArrow(unpack, "key string, " + CAPTURE)


def look_up(spark: SparkSession, archive: Archive, url: str) -> list[tuple[dict, dict[str, str], bytes]]:
    """Capture line, headers and payload of every record of an address.

    The directory holds one key for each BLOCK_LINES captures.
    """
    key = url_key(address(url))
    blocks = spark.read.parquet(archive.index)
    directory = [r.first_key for r in blocks.select("first_key").sort("first_key").collect()]
    first = max(0, bisect_left(directory, key) - 1)
    last = bisect_right(directory, key)
    found = []
    for row in blocks.where(F.col("first_key").isin(directory[first:last])).select("block").collect() if last else []:
        lines = pa.ipc.open_stream(bytes(row.block)).read_all()
        keys = lines["key"].to_pylist()
        for line in lines.slice(a := bisect_left(keys, key), bisect_right(keys, key) - a).to_pylist():
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{archive.records}/{line['file']}")
            stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
            try:
                stream.seek(line["offset"])
                found.append((line, *read_record(bytes(stream.readNBytes(line["length"])))))
            finally:
                stream.close()
    return found


def archive_pages(pages: DataFrame) -> Archive:
    """Write pages as WARC files, read them back and index what they hold.

    `pages` needs page_id, url and html; other columns are ignored.  Null html is an empty payload, a null url
    an empty address.  Of equal payloads of LEAST_SHARED_BYTES or more, the smallest page_id is the response;
    repeated rows of that page stay responses.  An empty table makes an archive without captures.
    """
    spark = pages.sparkSession
    archive = Archive(scratch_path(spark, "warc"), scratch_path(spark, "warc-index"))
    write_archives(pages, archive.records)
    write_index(read_archives(spark, archive.records), archive.index)
    return archive
