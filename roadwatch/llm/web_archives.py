"""Web archives: pages as WARC records, and records assembled into captures again.

Each capture is three records: the request, the response (or a revisit, if an equal payload is
already archived) and metadata. Request and metadata name the response they belong to in
``WARC-Concurrent-To``; reading joins the records of a capture through these identifiers.

Archives are gzip-compressed WARC 1.1 files written by Spark's text writer, whose line separator
is the two line breaks that end a record. Reading goes by the records' stated lengths, so
payloads may hold any text.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import run_dir, share_package

RECORD_END = "\r\n\r\n"

#: Records per file, so that a file fits into a task's memory.
RECORDS_PER_FILE = 6000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = ("capture string, type string, url string, page_id long, refers_to long, payload_bytes long, "
           "payload_digest string, payload string")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives write it.

    Ten hexadecimal digits are eight base-32 digits; Spark writes these as 0-9 and A-V.
    """
    digits = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, headers: list[Column], content_type: str, block: Column) -> Column:
    """A record without its end: headers (null ones left out), an empty line and the block."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *headers,
             F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), block)


def write_captures(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Archive ``page_id``, ``url`` and ``html``, one capture per row, under the given capture date.

    Of rows with equal payloads of at least ``min_bytes``, those with the smallest ``page_id``
    are responses and the others revisit them, without a payload of their own. A null html is an
    empty payload. White space and control characters in a URL are percent-encoded.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), base32_sha1(html).alias("digest"),
                        F.octet_length(html).alias("bytes"))
    # Only payloads that occur again are written down and joined; Spark broadcasts them if few.
    seen = run_dir(spark, "repeated-payloads")
    (rows.where(F.col("bytes") >= min_bytes).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
     .select("digest", "first").write.parquet(seen))
    repeated = spark.read.schema("digest string, first long").parquet(seen)

    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    identifier = lambda name, part: F.concat(F.lit(f"{name}: <urn:uuid:"), "capture", F.lit(f"{part}>"))
    address = F.regexp_replace(F.url_encode(F.regexp_extract("url", r"[\x00-\x20\x7F]", 0)), r"\+", "%20")
    url = F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), F.regexp_replace("url", r"[\x00-\x20\x7F]", address)).otherwise(F.col("url"))
    common = [header("WARC-Target-URI", url), F.lit(f"WARC-Date: {date}")]
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(RECORD_END), F.when(again, "").otherwise(F.col("html")))
    path = F.coalesce(F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    records = F.array(
        _record("request", [*common, identifier("WARC-Record-ID", "-request"), identifier("WARC-Concurrent-To", "")],
                "application/http;msgtype=request", F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1" + RECORD_END))),
        _record(F.when(again, "revisit").otherwise("response"),
                [*common, identifier("WARC-Record-ID", ""), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"))], "application/http;msgtype=response", http),
        _record("metadata", [*common, identifier("WARC-Record-ID", "-metadata"), identifier("WARC-Concurrent-To", "")],
                "application/warc-fields", F.concat_ws("\r\n", header("page-id", F.col("page_id").cast("string")),
                                                       header("refers-to-page-id", F.col("refers_to").cast("string")))))
    (rows.join(repeated, "digest", "left").withColumns({"refers_to": refers_to, "capture": F.expr("uuid()")})
     .select(F.explode(records).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _parse(archive: bytes) -> Iterator[tuple]:
    """The records of one archive as rows of ``_RECORD``; digests are taken from the payloads."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        begin, at = end + 4, end + 4 + int(headers["Content-Length"]) + 4
        block, kind = archive[begin:at - 4], headers["WARC-Type"]
        capture = headers.get("WARC-Concurrent-To", headers["WARC-Record-ID"])
        page = refers = size = digest = payload = None
        if kind == "metadata":
            fields = dict(line.split(": ", 1) for line in block.decode().split("\r\n") if line)
            page, refers = (int(fields[k]) if k in fields else None for k in ("page-id", "refers-to-page-id"))
        elif kind != "request":
            head, payload = block.split(b"\r\n\r\n", 1)
            digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
            if kind == "revisit":
                size, payload = int(head.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0]), None
            elif b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"The payload of {capture} differs from its digest")
        yield capture, kind, headers.get("WARC-Target-URI"), page, refers, size, digest, payload


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` and ``metadata``, null where missing.

    ``response`` has the record's type, URL, payload size and digest and, unless ``payloads`` is
    false or the record is a revisit, the payload itself.
    """
    share_package(spark)
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One batch of records for each archive."""
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for content in batch.column("content"):
                rows = [r if payloads else (*r[:-1], None) for r in _parse(zlib.decompress(content.as_buffer(), 31))]
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    records = files.mapInArrow(parse, _RECORD)
    of = lambda kinds, *columns: F.first(F.when(F.col("type").isin(*kinds), F.struct(*columns)), ignorenulls=True)
    return records.groupBy("capture").agg(
        of(["request"], "url").alias("request"),
        of(["response", "revisit"], "type", "url", "payload_bytes", "payload_digest", "payload").alias("response"),
        of(["metadata"], "page_id", "refers_to").alias("metadata"))
