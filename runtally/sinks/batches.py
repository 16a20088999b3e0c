"""Streaming micro-batch sinks that are idempotent when a batch is replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runtally import filesystem
from runtally.sinks.folders import read_folder, write_partitions


class AppendTable:
    """An append-only Parquet table, partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        marker_path = f"{self._path}/_last_batch"
        if filesystem.read_text(self._spark, marker_path) != str(batch_id):
            write_partitions(
                df.select(*self._columns, F.lit(batch_id).alias("batch")),
                self._path,
                "batch",
            )
            filesystem.write_text(self._spark, marker_path, str(batch_id))

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return read_folder(self._spark, self._path, self._schema)


class BatchStateStore:
    """State carried from one micro-batch to the next. Rows that a batch does not save are dropped.

    Batches alternate between two directories, so a replayed batch reads the same input state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """Read the state saved by the previous batch."""
        return read_folder(
            self._spark, f"{self._path}/{(batch_id - 1) % 2}", self._schema
        )

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Save the state for the next batch. Every batch must call this."""
        columns = StructType.fromDDL(self._schema).names
        df.select(columns).write.mode("overwrite").parquet(
            f"{self._path}/{batch_id % 2}"
        )
