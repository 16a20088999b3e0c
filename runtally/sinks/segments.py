"""A log-structured streaming table whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runtally import filesystem
from runtally.frames import create_local_dataframe

# Number of segments at one level that are compacted into a single segment at the next.
FAN_IN = 8

Merge = Callable[[DataFrame], DataFrame]


def keep_latest_by(*keys: str) -> Merge:
    """Return a merge function that deduplicates by key, keeping the row from the latest batch."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        latest = F.max_by(F.struct(*value_columns), "batch").alias("newest")
        return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")

    return merge


def _segments(n_batches: int) -> Iterator[tuple[int, int]]:
    """Yield ``(level, slot)`` for each active segment after ``n_batches`` batches, lowest level first."""
    level = 0
    while n_batches:
        n_batches, n_slots = divmod(n_batches, FAN_IN)
        yield from ((level, slot) for slot in range(n_slots))
        level += 1


class SegmentedTable:
    """A merge-on-read table stored as Parquet segments of changes.

    Each batch writes exactly one segment. Every eighth batch also compacts the previous seven, and
    so on by powers of eight, so write amplification is logarithmic. The active segments depend only
    on the batch count, and a batch never writes to a segment that was active when it started. A
    replayed batch therefore sees the same table and overwrites its own earlier attempt.
    Directories of compacted segments remain until a later batch reuses them.

    ``merge`` receives rows with their ``batch`` ID and returns the same columns. Its result must
    not depend on which rows were merged earlier. Segments are sorted by the first column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Merge):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch bigint"
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must already be merged within the batch. Every batch must call this."""
        df = changes.select(
            *self._columns, F.lit(batch_id).cast("bigint").alias("batch")
        )
        level = next(_segments(batch_id + 1))[0]
        slot = (batch_id + 1) // FAN_IN**level % FAN_IN - 1
        if level:
            segments_to_compact = [
                segment for segment in _segments(batch_id) if segment[0] < level
            ]
            df = self._merge(self._read(segments_to_compact).unionByName(df)).hint(
                "rebalance"
            )
        df.sortWithinPartitions(self._columns[0]).write.mode("overwrite").parquet(
            self._folder(level, slot)
        )
        filesystem.write_text(self._spark, f"{self._path}/_batches", str(batch_id + 1))

    def before(self, batch_id: int, key_filter: Column | None = None) -> DataFrame:
        """Read the table as it was before ``batch_id``, optionally filtered by a predicate on its keys."""
        segments = list(_segments(batch_id))
        df = self._read(segments)
        df = df if key_filter is None else df.filter(key_filter)
        return (self._merge(df) if len(segments) > 1 else df).select(self._columns)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.before(
            int(filesystem.read_text(self._spark, f"{self._path}/_batches") or 0)
        )

    def _folder(self, level: int, slot: int) -> str:
        return f"{self._path}/segment-{level}-{slot}"

    def _read(self, segments: list[tuple[int, int]]) -> DataFrame:
        if not segments:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(*segment) for segment in segments)
        )
