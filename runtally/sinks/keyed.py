"""Upserts into a plain Parquet table, for periodic batch loads.

Streaming jobs use :mod:`runtally.sinks.segments` instead, which avoids in-place rewrites.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runtally import filesystem
from runtally.frames import create_local_dataframe
from runtally.sinks.folders import replace_table, write_partitions
from runtally.sinks.staging import StagedWrite

SHARDS = 4096
IDS_PER_RANGE = 1 << 22

Merge = Callable[[DataFrame], DataFrame]


def id_shard(column: str) -> Column:
    """Assign shards by ID range. IDs increase over time, so each load affects only a few shards."""
    id_range = F.call_function("div", F.col(column), F.lit(IDS_PER_RANGE))
    return F.pmod(id_range, F.lit(SHARDS)).cast("int")


def list_shard_folders(
    spark: SparkSession, path: str, shards: Collection[int] | None = None
) -> list[str]:
    """List the existing directories for the given shards, or for all shards by default."""
    shard_dirs = {
        f"shard={shard}" for shard in (range(SHARDS) if shards is None else shards)
    }
    return [
        f"{path}/{name}"
        for name in sorted(shard_dirs & filesystem.children(spark, path))
    ]


def store_with_shards(
    df: DataFrame, shard: Column, path: str
) -> tuple[DataFrame, set[int]]:
    """Materialize ``df`` at ``path`` and collect its shard IDs in the same pass."""
    observation = Observation()
    stored_df = replace_table(
        df.observe(observation, F.collect_set(shard).alias("shards")), path
    )
    return stored_df, set(observation.get["shards"])


def upsert_by(*keys: str) -> Merge:
    """Return a merge function in which an incoming row replaces the existing row with the same key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*keys, "is_change")
        ]
        latest = F.max_by(F.struct(*value_columns), "is_change").alias("newest")
        return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")

    return merge


class KeyedTable:
    """A Parquet table partitioned by ``shard``, where an upsert rewrites only the affected shards.

    ``shard`` must be derived from the key; without it, every upsert rewrites the whole table. An
    interrupted upsert is applied either fully or not at all once the table is reopened. The table
    supports one writer at a time and stages data in the sibling directory ``<path>.work``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, shard: Column | None = None
    ):
        self._spark = spark
        self._path = path
        self._work = f"{path}.work"
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._shard = F.lit(0) if shard is None else shard
        self._staged = StagedWrite(spark, self._work, self._publish)
        self._staged.resume()

    def is_new(self) -> bool:
        """Return True if no upsert has completed yet."""
        return not filesystem.exists(self._spark, f"{self._work}/loaded")

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given shards without listing files in the others."""
        shard_paths = (
            [] if self.is_new() else list_shard_folders(self._spark, self._path, shards)
        )
        if not shard_paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*shard_paths)

    def upsert(self, changes: DataFrame, merge: Merge) -> None:
        """Upsert ``changes``, which must contain one row per key.

        ``merge`` receives the changes and the existing rows of the affected shards, distinguished
        by the ``is_change`` column, and returns the full new contents of those shards.
        """
        changes = changes.select(self._columns)
        if self.is_new():
            self.replace_shards(changes)
            return
        changes, shards = store_with_shards(
            changes, self._shard, f"{self._work}/changes"
        )
        if shards:
            existing_df = self.read(shards).withColumn("is_change", F.lit(False))
            self.replace_shards(
                merge(existing_df.union(changes.withColumn("is_change", F.lit(True))))
            )

    def replace_shards(self, df: DataFrame) -> None:
        """Overwrite the shards present in ``df``, which may be derived from this table."""
        df = df.select(*self._columns, self._shard.alias("shard")).hint(
            "rebalance", "shard"
        )
        if self.is_new():
            # Skip staging: there is no data to lose yet, and readers ignore the files until the marker exists.
            self._publish(df)
            filesystem.write_text(self._spark, f"{self._work}/loaded", "")
        else:
            self._staged.write(df)

    def _publish(self, df: DataFrame) -> None:
        write_partitions(df, self._path, "shard")
