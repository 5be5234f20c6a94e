"""Web archives: write pages as WARC records, read archives back and assemble each capture.

A capture is a transaction of three records: the request, the response (or a revisit, if an equal
payload is already stored) and metadata. Request and metadata name the response in their
``WARC-Concurrent-To`` header; assembling joins them through it into one nested row.

Archives are written by Spark's text writer with the record terminator as line separator, so they
go through the output committer to any file system. Records are parsed by their declared lengths.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.working import saved
from tessera.session import fresh_location
from tessera.sources.tables import read_table

#: Payloads shorter than this are stored each time they are seen.
LEAST_REVISIT_BYTES = 100
#: Pages in one archive file at most; a file is read by one task.
RECORDS_PER_FILE = 5_000
#: Most bytes of a header line, and of the records that a task hands on at once, if they are several.
LINE_BYTES, BATCH_BYTES = 1 << 16, 4 << 20
_END = "\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def _lines(*fields: tuple[str, Column | str | None]) -> Column:
    """Header lines of the fields that are not null."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value,
                                          F.lit(_END)), F.lit("")) for name, value in fields])


def _record(kind: Column | str, record_id: Column, uri: Column, block: Column, media: str,
            *fields: tuple[str, Column | str | None]) -> Column:
    return F.concat(F.lit(f"WARC/1.1{_END}"), _lines(
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", uri), *fields, ("Content-Type", media),
        ("Content-Length", F.octet_length(block).cast("string"))), F.lit(_END), block)


def revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest``, the SHA-256 of the payload, and ``first_id``: the
    smallest page_id with an equal payload, where that is another page and the payload is long enough.

    Only digests are grouped and joined by payload, so a payload that many pages share moves no text."""
    hashed = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    small = saved(hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest"), "digests")
    firsts = small.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = small.join(firsts.drop("n"), "digest").where("page_id != first_id").distinct() \
        .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "first_id")
    return hashed.join(again, (F.col("page_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left") \
        .drop("_id", "_digest")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write gzip-compressed archives with three records a page. A null html is an empty payload, and
    null ids or urls are left out of the headers."""
    uid = lambda kind, page: F.concat(F.lit(f"<urn:{kind}:"), page.cast("string"), F.lit(">"))
    page, first, url = F.col("page_id"), F.col("first_id"), F.regexp_replace("url", r"[\r\n]+", "")
    html = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}"), _lines(
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.octet_length(html).cast("string"))), F.lit(_END))
    response = _record(
        F.when(first.isNull(), "response").otherwise("revisit"), uid("response", page), url,
        F.when(first.isNull(), F.concat(head, html)).otherwise(head), "application/http; msgtype=response",
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), ("WARC-Refers-To", uid("response", first)),
        ("WARC-Profile", F.when(first.isNotNull(),
                                F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))))
    request = _record("request", uid("request", page), url, F.concat(
        F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{_END}{_END}")),
        "application/http; msgtype=request", ("WARC-Concurrent-To", uid("response", page)))
    metadata = _record("metadata", uid("metadata", page), url, _lines(("page", page.cast("string"))),
                       "application/warc-fields", ("WARC-Concurrent-To", uid("response", page)))
    records = F.concat_ws(_END * 2, request, response, metadata)
    (revisits(pages).select(records.alias("value")).write.option("lineSep", _END * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, found, value in
            (line.partition(":") for line in lines.decode("utf-8", "replace").split(_END)) if found}


def _damaged(reason: str, fields: dict[str, str]) -> tuple:
    return fields.get("warc-record-id"), "damaged", None, None, fields.get("warc-target-uri"), None, None, None, {**fields, "error": reason}


def _record_row(fields: dict[str, str], block: bytes) -> tuple:
    size = None
    if "msgtype=response" in fields.get("content-type", ""):
        head, _, block = block.partition(b"\r\n\r\n")
        length = _fields(head).get("content-length", "")
        size = int(length) if length.isdecimal() else len(block)
    if fields.get("warc-type") != "revisit":
        size = len(block)
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to"),
            fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, size, block, fields)


def parse_records(archive: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed archive, in the order of ``RECORD_SCHEMA``, read one by one. A payload
    is the block without the HTTP header; a revisit's digest and length are those of the payload that it
    refers to.

    A record without a usable length, or cut off, gives a row of type ``damaged`` with the reason in its
    field ``error``; reading goes on at the next line that begins a record, if the file can still be read."""
    fields: dict[str, str] = {}
    try:
        while line := archive.readline(LINE_BYTES):
            if not line.startswith(b"WARC/"):
                continue
            lines = []
            while (line := archive.readline(LINE_BYTES)).strip():
                lines.append(line)
            fields = _fields(b"".join(lines))
            length = fields.get("content-length", "")
            if not length.isdecimal() or len(length) > 18:
                yield _damaged("no usable length", fields)
                continue
            block = archive.read(int(length))
            yield _record_row(fields, block) if len(block) == int(length) else _damaged("cut off", fields)
            fields = {}
    except (EOFError, OSError, zlib.error) as error:
        yield _damaged(f"unreadable: {error}", fields)


def read_archives(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per record of all archives in ``path`` whose file names match ``pattern`` (``RECORD_SCHEMA``).
    Archives may be compressed with gzip; names that begin with a dot or an underscore are left out. An
    archive is decompressed as it is read, so a task holds its file and a few megabytes of records. What
    can't be read is reported by rows of type ``damaged``, see ``parse_records``."""
    names = [part.split()[0] for part in RECORD_SCHEMA.replace("map<string,string>", "map").split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                archive = io.BytesIO(content)
                if content[:2] == b"\x1f\x8b":
                    archive = io.BufferedReader(gzip.GzipFile(fileobj=archive), LINE_BYTES)
                rows, size = [], 0
                for row in parse_records(archive):
                    rows.append(row)
                    size += len(row[7] or b"") + 1_000
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``record_id`` and the nested records ``response`` (which may be a revisit),
    ``request`` and ``metadata``, the latter two null if the archive holds none.

    The nested records have whatever other columns ``records`` has; select few to move little."""
    whole = F.struct(*[c for c in records.columns if c not in ("record_id", "concurrent_to")])
    main = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    beside = records.where(F.col("record_type").isin("request", "metadata") & F.col("concurrent_to").isNotNull()) \
        .groupBy(F.col("concurrent_to").alias("record_id")).agg(
            *[F.first(F.when(F.col("record_type") == kind, whole), ignorenulls=True).alias(kind) for kind in ("request", "metadata")])
    return main.join(beside, "record_id", "left")


def page_archive_captures(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to web archives, read them back and tell how each payload was stored."""
    path = fresh_location(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path)
    records = read_archives(spark, path).select(
        "record_id", "record_type", "concurrent_to", "refers_to", "payload_bytes",
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", F.decode("payload", "utf-8")).alias("about"))
    page = F.regexp_extract("metadata.about", r"page: (-?\d+)", 1)
    return assemble_captures(records).select(
        page.try_cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.regexp_extract("response.refers_to", r"(-?\d+)>", 1).try_cast("long").alias("refers_to"))
