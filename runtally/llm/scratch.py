"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from runtally.session import session_settings
from runtally.workspace import (
    materialize,
    materialize_counting,
    scratch_folder,
    scratch_scope,
)

# A step's shuffle files are never read after its table is written, so they can be cleaned up immediately.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a table that persists until the enclosing step or the application ends."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, folder)


def stored_step(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        folder = scratch_folder(spark)
        with scratch_scope(spark):
            return store(compute(*args, **kwargs), folder)

    return wrapper


def store_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` like :func:`store` and also return its row count."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize_counting(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` as a bucketed table so that later joins and aggregations on ``key`` avoid a shuffle.

    The input should already be hash partitioned by ``key`` into ``n_buckets`` partitions, which gives
    one file per bucket. The catalog entry is dropped as soon as the table has been resolved.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    table_name = f"runtally_{uuid.uuid4().hex}"
    with session_settings(spark, _STEP_SETTINGS):
        df.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", path=f"{folder}/table"
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
