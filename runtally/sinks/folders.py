"""Read and write Parquet tables in a job's output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runtally import filesystem
from runtally.frames import create_local_dataframe


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with columns in ``schema`` order, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite the partitions present in ``df`` without repartitioning it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def truncate_partition(spark: SparkSession, partition_path: str, schema: str) -> None:
    """Remove all rows from a partition, which :func:`write_partitions` cannot do."""
    create_local_dataframe(spark, [], schema).write.mode("overwrite").parquet(
        partition_path
    )


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite the partitions present in ``df``, rebalanced to avoid small files, and read the table back."""
    write_partitions(df.hint("rebalance", *partition_columns), path, *partition_columns)
    return read_folder(df.sparkSession, path, df.schema.toDDL())
