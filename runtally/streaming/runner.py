"""Utilities for configuring, starting and awaiting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runtally.sinks.folders import replace_table
from runtally.sinks.segments import SegmentedTable
from runtally.sources.tables import stream_table
from runtally.workspace import output_folder

_POLL_SECONDS = 1
_ID_BLOCKS = 4096
_ID_RANGES = 64


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a range filter for predicate pushdown that matches all ids in ``df`` and few others.

    Most ids in a batch are recent and clustered, with older outliers scattered below them. The ids
    are grouped into a bounded number of blocks, and the largest gaps between blocks are excluded.
    """
    for shift_bits in range(8, 64, 4):
        blocks = df.groupBy(F.shiftright(id_col, shift_bits)).agg(
            F.min(id_col), F.max(id_col)
        )
        ranges = blocks.take(_ID_BLOCKS + 1)
        if len(ranges) <= _ID_BLOCKS:
            break
    ranges = sorted((low, high) for _, low, high in ranges if low is not None)
    if not ranges:
        return F.lit(False)
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _ID_RANGES - 1]
    )
    bounds = [ranges[0][0], *chain.from_iterable(largest_gaps), ranges[-1][1]]
    return reduce(
        or_,
        [
            F.col(id_col).between(low, high)
            for low, high in zip(bounds[::2], bounds[1::2])
        ],
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause skew. In a stream, ``current_timestamp`` is the batch timestamp,
    which stays the same on replay. A row is evicted from state once the watermark passes it.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings for a streaming query.

    ``files_per_batch`` limits the size of a batch. If ``every`` is set, for example to
    ``"1 minute"``, the job polls for new files at that interval until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


class StreamJob:
    """Manage one job's streaming queries, storing their checkpoints under the job's ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        name: str,
        pace: Pace,
    ):
        self.folder = output_folder(spark, output, name)
        self._spark = spark
        self._source = source
        self._pace = pace
        self._writers: list[DataStreamWriter] = []

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a stream."""
        return stream_table(
            self._spark, self._source, table_name, self._pace.files_per_batch
        )

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` for reuse within a batch, in a staging table that the next batch overwrites.

        Unlike a cache, the table survives both executor loss and rewrites of its source tables.
        """
        return replace_table(df, self._work_table(name))

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Register ``batch_fn`` for each batch. It must be idempotent, as the last batch may be replayed."""
        self._add(
            stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn), "main"
        )

    def upsert(self, aggregates: DataFrame, table: SegmentedTable) -> None:
        """Upsert the aggregates updated by each batch into ``table``."""
        self.for_each_batch(aggregates, table.write, "update")

    def set_aside(self, stream: DataFrame, name: str) -> None:
        """Append a stream to a side output table with exactly-once semantics."""
        self._add(
            stream.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            ),
            name,
        )

    def run(self) -> None:
        """Run the queries concurrently. If one fails, stop the others and raise its error."""
        queries = []
        try:
            for writer in self._writers:
                queries.append(writer.start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _work_table(self, name: str) -> str:
        return f"{self.folder}/work/{name}"

    def _add(self, writer: DataStreamWriter, name: str) -> None:
        interval = self._pace.every
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        self._writers.append(
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
        )
