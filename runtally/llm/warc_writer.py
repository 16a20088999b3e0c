"""Write pages as WARC 1.1 archives, with revisit records for duplicate payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.scratch import store
from runtally.llm.words import text_or_empty
from runtally.session import session_settings

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_UNKNOWN_URI = "about:blank"

# Upper bound on the size of a page's three records, excluding its payload and URIs.
_HEADER_BYTES = 2000
# Concurrent output writers let a task skip sorting its pages by archive.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _format_header(*lines: str | tuple[str, Column | str]) -> Column:
    """Format a start line, header fields and the closing blank line. Null fields are omitted."""
    start_line, *fields = lines
    field_lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields
    ]
    return F.concat(
        F.concat_ws(_CRLF, F.lit(start_line), *field_lines), F.lit(2 * _CRLF)
    )


def _record_id(capture_hash: Column, id_suffix: int) -> Column:
    """Derive a UUIDv8 from a capture's hash, so reruns and task retries write the same ids."""
    spans = (1, 8), (9, 4), (13, 3), (16, 3), (19, 11)
    parts = [F.substring(capture_hash, start, length) for start, length in spans]
    return F.format_string(f"<urn:uuid:%s-%s-8%s-8%s-%s{id_suffix}>", *parts)


def _with_capture_metadata(pages: DataFrame) -> DataFrame:
    # Spaces and control characters are invalid in a URI and could corrupt the header.
    uri = F.regexp_replace(
        F.coalesce("url", F.lit(_UNKNOWN_URI)), r"[\x00-\x20\x7F]", "%20"
    )
    captures = pages.select(
        "page_id", uri.alias("uri"), text_or_empty("html").alias("payload")
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    capture_key = F.concat_ws(" ", F.col("page_id").cast("string"), "uri", "digest")
    return captures.withColumn("capture", F.sha1(capture_key))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(capture, original, original_uri)`` for captures that duplicate a later page's payload."""
    candidates = store(
        pages.filter(F.octet_length("payload") >= min_bytes).drop("payload")
    )
    latest = F.max(F.struct("page_id", "capture", "uri")).alias("latest")
    originals = candidates.groupBy("digest").agg(
        latest, F.count(F.lit(1)).alias("copies")
    )
    duplicates = candidates.join(store(originals.filter(F.col("copies") > 1)), "digest")
    revisits = duplicates.filter(F.col("capture") != F.col("latest.capture"))
    references = revisits.selectExpr(
        "capture", "latest.capture AS original", "latest.uri AS original_uri"
    )
    return store(references.distinct())


def _format_capture_records(date: str) -> Column:
    """Format a page's request, response or revisit, and metadata records, without the final terminator."""
    capture_hash = F.col("capture")
    uri = F.col("uri")
    is_revisit = F.col("original").isNotNull()

    def format_record(
        kind: Column | str,
        id_suffix: int,
        content_type: str,
        block: Column,
        *fields: tuple,
    ) -> Column:
        header = _format_header(
            "WARC/1.1",
            ("WARC-Type", kind),
            ("WARC-Record-ID", _record_id(capture_hash, id_suffix)),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            *fields,
            ("Content-Type", content_type),
            ("Content-Length", F.octet_length(block)),
        )
        return F.concat(header, block)

    host, target = (
        F.regexp_extract(uri, "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), ("Host", host)
    )
    response_header = _format_header(
        "HTTP/1.1 200 OK",
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", F.octet_length("payload")),
    )
    metadata = F.concat_ws(
        "", F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_CRLF))
    )
    concurrent_to = ("WARC-Concurrent-To", _record_id(capture_hash, 0))
    return F.concat_ws(
        2 * _CRLF,
        format_record(
            "request", 1, "application/http; msgtype=request", request, concurrent_to
        ),
        format_record(
            F.when(is_revisit, "revisit").otherwise("response"),
            0,
            "application/http; msgtype=response",
            F.when(is_revisit, response_header).otherwise(
                F.concat(response_header, F.col("payload"))
            ),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(is_revisit, _record_id(F.col("original"), 0))),
            ("WARC-Refers-To-Target-URI", F.col("original_uri")),
        ),
        format_record(
            "metadata", 2, "application/warc-fields", metadata, concurrent_to
        ),
    )


def _assign_archive_name(pages_per_file: int, bytes_per_file: int) -> Column:
    """Assign each page an archive name within its task, using only its own size and row index.

    Pages are bucketed by size. An archive draws from a range of consecutive rows small enough to fit
    even if every page has the bucket's maximum size. That range shrinks 16-fold with each bucket.
    """
    uri_bytes = 4 * F.octet_length("uri") + F.octet_length(
        text_or_empty("original_uri")
    )
    size = F.octet_length("payload").cast("bigint") + uri_bytes + _HEADER_BYTES
    capacity = F.lit(1)
    for shift in reversed(range(0, pages_per_file.bit_length(), 4)):
        max_pages = pages_per_file >> shift
        capacity = F.when(size <= bytes_per_file // max_pages, max_pages).otherwise(
            capacity
        )
    row_index = F.monotonically_increasing_id() % (1 << 33)
    return F.format_string("%d-%d", capacity, F.floor(row_index / capacity))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    pages_per_file: int = 10_000,
    bytes_per_file: int = 256 << 20,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files to a new ``output_dir``.

    Each page becomes a request, a response and a metadata record with its ``page-id``, linked by
    ``WARC-Concurrent-To``. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest id is the response and the others are revisits. Finding them shuffles only digests.
    Spark's writer commits the files, so any storage works and a failed task leaves no partial output.
    Files are written to subdirectories and hold at most ``bytes_per_file`` uncompressed, or one page.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and spaces and
    control characters in a URL become ``%20``. A null ``page_id`` sorts lowest and is omitted from the
    metadata. Duplicate rows are all written, with the same record ids. Payloads may have any content
    and length, other columns are never read, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _with_capture_metadata(pages)
    joined = captures.join(
        _find_revisits(captures, min_revisit_bytes), "capture", "left"
    )
    records = joined.select(
        _format_capture_records(date),
        _assign_archive_name(pages_per_file, bytes_per_file).alias("archive"),
    )
    writer = records.write.partitionBy("archive").option(
        "zlib.compress.level", "BEST_SPEED"
    )
    with session_settings(pages.sparkSession, _UNSORTED_WRITES):
        writer.text(output_dir, compression="gzip", lineSep=2 * _CRLF)
