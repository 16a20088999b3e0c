"""Track the earliest event time in the files that a rate-limited stream has not yet read."""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.sinks.batches import AppendTable
from runtally.sources.tables import read_table

_FILES_SCHEMA = "file string"


def source_file() -> Column:
    """Return each row's source file path as a ``file`` column."""
    return F.col("_metadata.file_path").alias("file")


def _path(uri: str) -> str:
    return urlsplit(uri).path


class Backlog:
    """Tracks the earliest event time per unread file. ``times`` maps each table to its event time column.

    A file is scanned once, when first listed, and never after the stream has read it, so batch cost
    scales with new data rather than table size. Like Spark's file source, this keeps file names in
    memory. The names of processed files are also persisted in ``folder`` for restarts.
    """

    def __init__(
        self, spark: SparkSession, source: str, times: Mapping[str, Column], folder: str
    ):
        self._spark = spark
        self._source = source
        self._times = times
        self._files_read = AppendTable(spark, folder, _FILES_SCHEMA)
        self._known = {row.file for row in self._files_read.read().collect()}
        self._unread: dict[str, int] = {}

    def mark_read(self, batch_df: DataFrame, batch_id: int) -> None:
        """Mark every path in the batch's ``file`` column as read."""
        files = {
            _path(row.file) for row in batch_df.select("file").distinct().collect()
        }
        self._files_read.append(
            create_local_dataframe(self._spark, zip(files), _FILES_SCHEMA).coalesce(1),
            batch_id,
        )
        self._known |= files
        for file in files:
            self._unread.pop(file, None)

    def earliest_unread(self, since: int | None, until: int) -> int:
        """Return the earliest unread event time at or after ``since``, capped at ``until``."""
        for table, time in self._times.items():
            self._survey(table, time if since is None else F.when(time >= since, time))
        return min([until, *self._unread.values()])

    def _survey(self, table: str, time: Column) -> None:
        rows = read_table(self._spark, self._source, table)
        if new_files := set(map(_path, rows.inputFiles())) - self._known:
            self._unread |= _earliest_times(rows, time, new_files)
            self._known |= new_files


def _earliest_times(rows: DataFrame, time: Column, files: set[str]) -> dict[str, int]:
    """Return the earliest non-null ``time``, if any, for each of ``files``. The scan is pruned by file name."""
    file_names = sorted({file.rpartition("/")[2] for file in files})
    event_times = rows.filter(F.col("_metadata.file_name").isin(file_names)).select(
        source_file(), time.alias("time")
    )
    min_times = event_times.dropna().groupBy("file").min("time").collect()
    return {
        _path(file): min_time for file, min_time in min_times if _path(file) in files
    }
