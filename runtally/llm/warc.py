"""Read WARC archives and assemble their records into one nested row per capture."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runtally.frames import quoted
from runtally.llm.scratch import store, store_and_count

RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, http_header string, payload binary"
)

_RESPONSE_TYPES = ("response", "revisit", "resource")
_BATCH_BYTES = 4 << 20
_DAMAGED_RECORD = (None, "damaged", [], None, None, None, None, None)


def _read_fields(stream: BinaryIO) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values: list[str] = []
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and values:
            values[-1] = f"{values[-1]} {line.lstrip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_records(content: bytes) -> Iterator[tuple]:
    """Yield one file's records. Blocks are read by Content-Length, so they may contain any bytes."""
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    in_sync = True
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
            get_field = {name: values[0] for name, values in fields.items()}.get
            length = get_field("content-length", "")
            if not length.isdecimal() or len(
                block := _read_block(stream, int(length))
            ) < int(length):
                if in_sync:
                    yield _DAMAGED_RECORD
                in_sync = False
                continue
            in_sync, http_header = True, None
            if get_field("content-type", "").lower().startswith("application/http"):
                header_bytes, _, block = block.partition(b"\r\n\r\n")
                http_header = header_bytes.decode(errors="replace")
            yield (
                get_field("warc-record-id"),
                get_field("warc-type"),
                fields.get("warc-concurrent-to", []),
                get_field("warc-refers-to"),
                get_field("warc-target-uri"),
                get_field("warc-date"),
                http_header,
                block,
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield _DAMAGED_RECORD


def read_records(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read all records of the plain or gzipped WARC files under ``path`` as :data:`RECORD_SCHEMA`.

    ``payload`` is the record's block, excluding any ``http_header``. Each task loads one compressed
    file at a time, which Spark limits to 2 GB, and decompresses it in small batches. Each corrupt
    or truncated section produces one row of type ``damaged``, and parsing resumes after it.
    With ``strict``, the job fails instead, with an error that names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for record in _parse_records(content.as_py()):
                if strict and record is _DAMAGED_RECORD:
                    raise ValueError(f"The archive {file_path} is damaged")
                rows.append(record)
                buffered_bytes += 512 + len(record[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Return ``(id, capture_id)`` for records linked to a response, directly or transitively."""
    edges = records.select(
        "id", "is_response", F.explode("concurrent_to").alias("other")
    )
    responses = records.where("is_response").select(F.col("id").alias("other"))
    pending = edges.where(~F.col("is_response")).select("id", "other")
    to_response = pending.join(responses, "other", "left_semi").select(
        "id", F.col("other").alias("capture_id")
    )
    from_response = edges.where("is_response").select("other", "id")

    def select_min_id(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("id").agg(F.min("capture_id").alias("capture_id"))

    # Breadth-first search: each iteration advances one hop and keeps only unresolved records' edges.
    resolved = frontier = store(select_min_id(to_response.union(from_response)))
    while True:
        pending, n_pending = store_and_count(pending.join(frontier, "id", "left_anti"))
        if not n_pending:
            return resolved
        frontier, n_new = store_and_count(
            select_min_id(pending.join(frontier.toDF("other", "capture_id"), "other"))
        )
        if not n_new:
            return resolved
        resolved = resolved.union(frontier)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested ``(capture_id, response, requests, metadata)`` row per capture.

    ``records`` requires ``record_id``, ``record_type`` and ``concurrent_to``. All its columns are
    nested, regardless of name; drop ``payload`` first to avoid shuffling it. A capture takes the id
    of its response, revisit or resource. Requests and metadata belong to it if ``concurrent_to``
    links them in either direction, or if they transitively reference a record that belongs to it.
    References are resolved across files using ids only, and both arrays are sorted by record id.

    A record that matches several captures is assigned to the nearest, with ties broken by smallest
    id. An unmatched record becomes its own capture, with a null ``response``. Records are
    deduplicated by id, keeping the maximum in struct order. Records of other types or with a null
    id are dropped, and empty input returns no rows.
    """
    columns = ["record_id", *[name for name in records.columns if name != "record_id"]]
    is_capture_type = F.col("record_type").isin(*_RESPONSE_TYPES, "request", "metadata")
    deduplicated = store(
        records.where(F.col("record_id").isNotNull() & is_capture_type)
        .select(
            F.col("record_id").alias("id"),
            F.struct(*map(quoted, columns)).alias("record"),
        )
        .groupBy("id")
        .agg(F.max("record").alias("record"))
    )
    type_col = F.col("record.record_type")
    deduplicated = deduplicated.withColumn(
        "is_response", type_col.isin(*_RESPONSE_TYPES)
    )
    capture_ids = _resolve_capture_ids(
        deduplicated.select("id", "is_response", "record.concurrent_to")
    )
    response_id = F.when(F.col("is_response"), F.col("id"))
    capture_id = F.coalesce(response_id, "capture_id", "id")
    assigned = deduplicated.join(capture_ids, "id", "left").withColumn(
        "capture_id", capture_id
    )

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(type_col == record_type, F.col("record")))
        )

    return assigned.groupBy("capture_id").agg(
        F.max(F.when(F.col("is_response"), F.col("record"))).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
