"""Read raw log files named ``<run_id>.log`` from a directory tree.

Spark's file readers keep every file's name and status on the driver, which soon runs out of memory
with one file per run. When Arrow can open the directory, tasks build a file listing and read from it.
Spark's readers are the fallback for Hadoop-only filesystems and glob patterns.
"""

import os
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally import filesystem
from runtally.frames import create_local_dataframe, union_all
from runtally.functions.decoding import bytes_to_latin1, latin1_to_bytes
from runtally.functions.text import split_lines
from runtally.workspace import materialize_counting

_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.log"}
# Paths that Spark's readers skip, such as files that are still being written.
_HIDDEN_PATH_PATTERN = (
    r"(?:^|/)(?:\.[^/]*|_(?!(?:common_)?metadata)[^/=]*|[^/]*\._COPYING_)\z"
)

_BLOCK_BYTES = 1 << 20
_READ_AHEAD_BYTES = 1 << 14
_BLOCKS_PER_TASK = 10_000
_ENTRIES_PER_BATCH = 10_000

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _extract_run_id(path_column: str) -> Column:
    return (
        F.regexp_extract(path_column, r"(?:^|/)(-?[0-9]+)\.log\z", 1)
        .try_cast("bigint")
        .alias("run_id")
    )


def _arrow_uri(spark: SparkSession, directory: str) -> str:
    # Hadoop leaves non-ASCII characters unescaped, but Arrow requires percent-encoding.
    return quote(unquote(filesystem.qualify_path(spark, directory)), safe="/:@")


def _task_count(spark: SparkSession, n_items: int, min_tasks: int = 1) -> int:
    return max(
        min(n_items, int(spark.conf.get("spark.sql.shuffle.partitions"))), min_tasks, 1
    )


def _list_entries(dirs: DataFrame, uri: str) -> DataFrame:
    """List ``(path, n_bytes)`` for each directory's direct children. Subdirectories have a null size."""
    schema = pa.schema({"path": pa.string(), "n_bytes": pa.int64()})
    batch_size = _ENTRIES_PER_BATCH

    def scan_directory(
        arrow_fs: fs.FileSystem, directory: str
    ) -> Iterator[tuple[str, int | None]]:
        if not isinstance(arrow_fs, fs.LocalFileSystem):
            yield from (
                (info.path, info.size)
                for info in arrow_fs.get_file_info(fs.FileSelector(directory))
            )
            return
        # Unlike Arrow, os.scandir does not load the whole directory listing into memory.
        with os.scandir(directory) as entries:
            for entry in entries:
                path = os.fsencode(entry.path).decode(errors="replace")
                if entry.is_dir():
                    yield path, None
                elif entry.is_file():
                    yield path, entry.stat().st_size

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, _ = fs.FileSystem.from_uri(uri)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entry_iter = (
            entry for path in paths for entry in scan_directory(arrow_fs, path)
        )
        while entries := list(islice(entry_iter, batch_size)):
            yield pa.record_batch(list(zip(*entries)), schema)

    listing = dirs.mapInArrow(list_directories, "path string, n_bytes bigint")
    return listing.filter(~F.col("path").rlike(_HIDDEN_PATH_PATTERN))


def list_log_files(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """List ``(run_id, path, n_bytes)`` for every log file using a distributed breadth-first traversal.

    Return None if Arrow cannot access ``log_dir`` as a directory. Callers must then use Spark's readers.
    """
    uri = _arrow_uri(spark, log_dir)
    try:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        if arrow_fs.get_file_info(root).type != fs.FileType.Directory:
            return None
    except (OSError, pa.ArrowException):
        return None

    is_dir = F.col("n_bytes").isNull()
    dirs = create_local_dataframe(spark, [[root]], "path string")
    n_dirs = 1
    level_files = []
    while n_dirs:
        entries = _list_entries(dirs.repartition(_task_count(spark, n_dirs)), uri)
        level_entries, n_dirs = materialize_counting(entries, is_dir)
        level_files.append(level_entries.filter(~is_dir))
        dirs = level_entries.filter(is_dir).select("path")
    return (
        union_all(level_files)
        .select(_extract_run_id("path"), "path", "n_bytes")
        .filter(F.col("run_id").isNotNull())
    )


def _read_blocks(listing: DataFrame, uri: str) -> DataFrame:
    """Return ``(run_id, start, content)`` per file block, with the complete lines that start in it."""
    spark = listing.sparkSession
    task_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    block_bytes = min(task_bytes, _BLOCK_BYTES)
    schema = pa.schema(
        {"run_id": pa.int64(), "start": pa.int64(), "content": pa.binary()}
    )

    def read_complete_lines(file: pa.NativeFile, start: int, n_bytes: int) -> bytes:
        def read_bytes(size: int) -> bytes:
            return file.read(min(size, n_bytes - file.tell()))

        # Read the preceding byte to check whether the block starts on a line boundary.
        file.seek(max(start - 1, 0))
        content = read_bytes(block_bytes + (start > 0))
        chunks = [content.partition(b"\n")[2] if start else content]
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            remainder, newline, _ = read_bytes(_READ_AHEAD_BYTES).partition(b"\n")
            chunks.append(remainder + newline)
        return b"".join(chunks)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for run_id, path, n_bytes, start in zip(*batch.to_pydict().values()):
                if buffered_bytes >= block_bytes:
                    yield pa.record_batch(list(zip(*buffer)), schema)
                    buffer, buffered_bytes = [], 0
                with arrow_fs.open_input_file(path) as file:
                    buffer.append(
                        (run_id, start, read_complete_lines(file, start, n_bytes))
                    )
                buffered_bytes += len(buffer[-1][-1])
            if buffer:
                yield pa.record_batch(list(zip(*buffer)), schema)

    files = listing.filter(F.col("n_bytes") > 0)
    offsets = F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(block_bytes))
    n_blocks, n_bytes = (
        total or 0
        for total in files.agg(F.sum(F.size(offsets)), F.sum("n_bytes")).first()
    )
    n_tasks = _task_count(
        spark, n_blocks, n_blocks // _BLOCKS_PER_TASK + n_bytes // task_bytes
    )
    blocks = files.select(
        "run_id", "path", "n_bytes", F.explode(offsets).alias("start")
    ).repartition(n_tasks)
    return blocks.mapInArrow(
        read_partition, "run_id bigint, start bigint, content binary"
    )


def read_log_lines(
    spark: SparkSession, log_dir: str, listing: DataFrame | None = None
) -> DataFrame:
    """Return ``(run_id, position, content)`` with the raw bytes of each line, excluding the LF.

    Files of any size are split across tasks, and ``position`` orders a run's lines. Files whose
    name is not a run ID are ignored. Without a ``listing`` from :func:`list_log_files`, Spark's
    reader is used, which strips a leading ``BYTE_ORDER_MARK``; use :func:`log_file_sizes` to detect this.
    """
    if listing is not None:
        blocks = _read_blocks(listing, _arrow_uri(spark, log_dir))
        decoded_blocks = blocks.select(
            "run_id", "start", bytes_to_latin1("content").alias("text")
        )
        lines = decoded_blocks.select(
            "run_id", "start", F.explode(split_lines(F.col("text"))).alias("line")
        )
        position = F.struct("start", F.monotonically_increasing_id())
        return lines.select(
            "run_id",
            position.alias("position"),
            latin1_to_bytes("line").alias("content"),
        )

    lines = spark.read.options(**_OPTIONS).text(log_dir, lineSep="\n")
    position = F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    )
    content = F.col("value").cast("binary").alias("content")
    run_lines = lines.select(
        _extract_run_id("_metadata.file_name"), position.alias("position"), content
    )
    return run_lines.filter(F.col("run_id").isNotNull())


def log_file_sizes(
    spark: SparkSession, log_dir: str, listing: DataFrame | None = None
) -> DataFrame:
    """Return each run's total log size as ``(run_id, n_bytes)``, including empty files. No file is opened."""
    if listing is not None:
        return listing.groupBy("run_id").agg(F.sum("n_bytes").alias("n_bytes"))

    files = spark.read.format("binaryFile").options(**_OPTIONS).load(log_dir)
    # Spark lists empty files but never scans them, so get their paths from the JVM file listing.
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    file_sizes = files.select("path", "length").union(
        DataFrame(paths_jdf, spark).withColumn("length", F.lit(0))
    )
    run_sizes = file_sizes.groupBy(_extract_run_id("path")).agg(
        F.sum("length").alias("n_bytes")
    )
    return run_sizes.filter(F.col("run_id").isNotNull())
