"""Write web pages to WARC archives and read possibly corrupt archives."""

import gzip
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.folders import Folder
from skyledger.llm.batches import map_chunks
from skyledger.llm.warc_format import (
    MAX_MEMBER_BYTES,
    CorruptRange,
    build_record,
    recover_records,
)
from skyledger.operators.salting import broadcast_or_salted_join
from skyledger.session import materialize, scratch_tables

log = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "path string, start long, end long, gap_reason string, "
    "record_type string, fields map<string,string>, payload binary"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_BYTES_PER_BATCH = 1 << 22


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 5000,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response
    record and the others as revisit records. Rows that share that id, and rows with a null id, are
    also responses. A null URL is written as `about:blank`, spaces and control characters in URLs
    are percent-encoded, and other columns are ignored. Each record is a separate gzip member. Spark
    commits the files, so failed or duplicate task attempts leave no orphaned output.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_tables(spark) as store:
        joined = broadcast_or_salted_join(
            pages, store(originals), ["digest"], "page_id"
        )
        revisited = F.when(F.col("original") < F.col("page_id"), F.col("original"))
        joined = joined.select(
            "page_id", "url", "digest", revisited.alias("revisited"), "payload"
        )
        lines = map_chunks(joined, partial(_serialize_pages, date), "line binary")
        writer = lines.select(F.col("line").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_archive).text(
            path, "none", lineSep="\0"
        )
    folder = Folder(spark, path)
    for name in folder.names("part-*.txt"):
        if not folder.publish(name, f"{path}/{name.removesuffix('.txt')}.warc.gz"):
            raise OSError(f"could not rename {path}/{name}")


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read records and quarantined byte ranges from the plain or gzipped archives at `path`.

    Every row has a file path and a byte range. A record also has its type, its header `fields`
    keyed by lowercase name, and its `payload`; a corrupt range has only a `gap_reason`, and is also
    logged. Corruption never fails the read, and an empty file produces no rows. Each task loads one
    archive at a time, as stored on disk, so executors need enough memory for the largest.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_chunks(files, partial(_parse_entries, max_member_bytes), ENTRY_SCHEMA)


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that `read_archives` skipped, with the reason for each."""
    return entries.where("gap_reason is not null").select(
        "path", "start", "end", "gap_reason"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Index the full payload's size and digest for each response and revisit from `write_archives`.

    Returns `page_id`, `payload_bytes`, `payload_digest` (hex SHA-256), `record_type` and, for a
    revisit, the page it `refers_to`. Size and digest are computed from the payloads as read, so
    they are null for a revisit whose response is missing.
    """
    records = materialize(
        entries.where("record_type in ('response', 'revisit')").selectExpr(
            "try_cast(fields['warc-page-id'] as long) as page_id",
            "bigint(length(payload)) as payload_bytes",
            "sha2(payload, 256) as payload_digest",
            "record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) as response",
        )
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals = responses.join(revisits.select("response").distinct(), "response")
    originals = (
        originals.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved = broadcast_or_salted_join(
        revisits, materialize(originals), ["response"], "page_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def _serialize_pages(date: str, pieces: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in pieces:
        yield [
            [
                _to_gzip_line(_build_page_record(date, **page))
                for page in batch.to_pylist()
            ]
        ]


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: bytes,
    revisited: int | None,
    payload: bytes,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page} {digest.hex()}').urn}>"
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload) + b"\r\n\r\n"
    if revisited is None:
        return build_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(revisited),
    }
    return build_record(fields, http_header)


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer's line separator restores.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. For
    larger records, an empty member is appended so the output still ends in a zero byte.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_entries(
    max_member_bytes: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for batch in pieces:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in recover_records(content.as_py(), max_member_bytes):
                location = (path, entry.start, entry.end)
                if isinstance(entry, CorruptRange):
                    log.warning(
                        "%s: quarantined bytes %d to %d (%s)", *location, entry.reason
                    )
                    rows.append((*location, entry.reason, None, None, None))
                    continue
                rows.append(
                    (
                        *location,
                        None,
                        entry.fields["warc-type"],
                        entry.fields,
                        entry.payload,
                    )
                )
                if (
                    buffered_bytes := buffered_bytes + len(entry.block)
                ) >= _BYTES_PER_BATCH:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))
