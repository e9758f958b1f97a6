"""Write pages as WARC files and read WARC files back, damaged ones included.

The files are WARC 1.1, gzipped with one member for each record or plain, and
written by Spark's text writer, whose line separator ends each record. The
reader checks every record; after a failure, it searches for the next valid
member or version line, goes on there and logs the bytes between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatbook.session import work_path

RECORDS_PER_FILE = 2000
DATE = "2024-01-01T00:00:00Z"

_BREAK = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "

RECORD = ("archive string, offset long, status string, skipped_bytes long, page_id long, url string, "
          "record_type string, payload_bytes long, payload_digest string, refers_to long, payload string")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a text or binary column, in upper case."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload_bytes, payload_digest, record_type and refers_to to pages (page_id, url, html).

    Of the pages with equal payloads of at least min_bytes, that with the
    smallest page_id is the response, and the others are revisits of it.
    Repeated rows of the smallest page_id are all responses. A null id comes
    after all others; a null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"),
                         payload_digest(html).alias("payload_digest"))
    first = (pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
             .drop("copies"))
    repeated = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return pages.join(first, "payload_digest", "left").select(
        "page_id", "url", F.when(~repeated, F.col("html")).alias("html"), "payload_bytes", "payload_digest",
        F.when(repeated, "revisit").otherwise("response").alias("record_type"),
        F.when(repeated, F.col("first_id")).alias("refers_to"))


def _header(name: str, value: Column | str) -> Column:
    """A header line, or null if its value is null."""
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(_BREAK))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is always zero.

    A member ends with its 32-bit length, so that byte is zero below 16 MiB; a
    larger record is followed by an empty member.
    """
    for batch in batches:
        for record in batch.column(0):
            member = gzip.compress(record.as_py().encode(), 6, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, *, date: str = DATE, records_per_file: int = RECORDS_PER_FILE,
                   compress: bool = True) -> None:
    """Write the result of mark_revisits as WARC files into a new folder."""
    record_uri = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    block = F.concat(F.lit(_HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit(_BREAK * 2),
                     F.coalesce("html", F.lit("")))
    revisit = F.col("record_type") == "revisit"
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    head = F.concat_ws(
        "", F.lit("WARC/1.1" + _BREAK), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.coalesce(record_uri(F.col("page_id")), F.lit("<urn:page:none>"))),
        _header("WARC-Date", date), _header("WARC-Target-URI", url),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, _header("WARC-Profile", _REVISIT_PROFILE)),
        F.when(revisit, _header("WARC-Refers-To", record_uri(F.col("refers_to")))),
        _header("Content-Type", "application/http;msgtype=response"),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(_BREAK))
    records, end = pages.select(F.concat(head, block).alias("value")), _BREAK * 2
    if compress:
        records = records.select(F.concat("value", F.lit(end)).alias("value")).mapInArrow(_members, "value binary")
        records, end = records.select(F.col("value").cast("string")), "\0"
    records.write.option("lineSep", end).option("maxRecordsPerFile", records_per_file).text(path)


def _id(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if re.fullmatch(r"-?\d+", digits) else None


def parse_record(data: bytes, at: int) -> tuple[int, dict] | None:
    """End and fields of the valid record that begins at `at`, else None.

    A record is valid if it has a version line, the mandatory headers and all
    of its block, ends with two line breaks, and a response's payload fits its
    length and digest.
    """
    if not _VERSION.match(data, at):
        return None
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split(_BREAK)[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    complete = {"warc-type", "warc-record-id", "warc-date"} <= headers.keys() and all(":" in line for line in lines)
    if not (complete and length.isascii() and length.isdigit()):
        return None
    end = head_end + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    http_head, _, payload = data[head_end + 4:end].partition(b"\r\n\r\n")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    size = re.search(rb"\r\nContent-Length: *(\d+)", http_head, re.I)
    kind = headers.get("warc-type")
    if kind == "response":
        if digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            return None
        if size and int(size[1]) != len(payload):
            return None
    return end + 4, {
        "page_id": _id(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"), "record_type": kind,
        "payload_bytes": int(size[1]) if size else len(payload), "payload_digest": digest or None,
        "refers_to": _id(headers.get("warc-refers-to")),
        "payload": payload.decode("utf-8", "replace") if kind == "response" else None}


def _parse_member(data: bytes, at: int) -> tuple[int, dict | None] | None:
    """End and fields of the valid gzip member at `at` that holds one valid record or nothing, else None."""
    unzip, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        while not unzip.eof and at < len(data):
            parts.append(unzip.decompress(view[at:at + (1 << 16)]))
            at = min(at + (1 << 16), len(data)) - len(unzip.unused_data)
    except zlib.error:
        return None
    record = b"".join(parts)
    parsed = parse_record(record, 0) if record else (0, None)
    return (at, parsed[1]) if unzip.eof and parsed and parsed[0] == len(record) else None


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive's bytes, and a row with status `gap` for each stretch between that is not."""
    at = gap = 0
    while at < len(data):
        parsed = _parse_member(data, at) if data.startswith(_MEMBER, at) else parse_record(data, at)
        if parsed:
            if gap < at:
                yield {"offset": gap, "status": "gap", "skipped_bytes": at - gap}
            if parsed[1]:
                yield {"offset": at, "status": "record", "skipped_bytes": 0, **parsed[1]}
            at = gap = parsed[0]
        else:
            line = _VERSION.search(data, at + 1)
            starts = [x for x in (data.find(_MEMBER, at + 1), line.start() if line else -1) if x > 0]
            at = min(starts, default=len(data))
    if gap < len(data):
        yield {"offset": gap, "status": "gap", "skipped_bytes": len(data) - gap}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all WARC files in a folder, one row each.

    Files are read whole, one for each task row, so they should stay well
    below a task's memory; write_archives bounds their records. An empty file
    gives no rows.
    """
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string())
                        for n, t in (field.split() for field in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows: list[dict] = []
                for row in salvage(content.as_py()):
                    rows.append({"archive": name.as_py(), **row})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC files, then read the records back from them."""
    path = work_path(spark, "web_archives")
    write_archives(mark_revisits(spark.read.parquet(f"{tables}/pages.parquet")), path)
    records = read_archives(spark, path).where("status = 'record'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
