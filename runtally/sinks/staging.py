"""Durable staging for rows that will overwrite partitions of their own source table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from runtally import filesystem


class StagedWrite:
    """Makes an in-place overwrite recoverable after an interruption.

    Spark replaces a partition by deleting it and then renaming the new one into place. A crash in
    between would lose the only copy of the data, so rows are first staged in ``folder``. A marker
    file flags them as unpublished until ``publish`` returns. ``publish`` must be idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, publish: Callable[[DataFrame], None]
    ):
        self._spark = spark
        self._rows = f"{folder}/rows"
        self._note = f"{folder}/state"
        self._publish = publish

    def write(self, df: DataFrame) -> None:
        """Stage the rows, then publish them."""
        df.write.mode("overwrite").parquet(self._rows)
        filesystem.write_text(self._spark, self._note, "unpublished")
        self._finish(self._spark.read.schema(df.schema).parquet(self._rows))

    def resume(self) -> None:
        """Complete an interrupted write, if there is one."""
        if filesystem.read_text(self._spark, self._note) == "unpublished":
            self._finish(self._spark.read.parquet(self._rows))

    def _finish(self, df: DataFrame) -> None:
        self._publish(df)
        filesystem.write_text(self._spark, self._note, "published")
