"""Full and dynamic partition overwrites of existing catalog tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.functions.times import to_zoned_timestamp, timestamp_literal
from runtally.operators.joins import lookup_join, materialize_for_size_stats
from runtally.session import session_settings
from runtally.sources.catalog import TableLayout, describe_table

_UNLIMITED_FILE_RECORDS = {"spark.sql.files.maxRecordsPerFile": "0"}

# insertInto ignores the writer option of the same name, so these must be set on the session.
_DYNAMIC_OVERWRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}


def stamp_load_time(
    rows: DataFrame, column: str = "insert_ts", at: datetime | Column | None = None
) -> DataFrame:
    """Add the same load timestamp to every row, defaulting to the current UTC time.

    The timestamp is a literal, so it does not change when the DataFrame is recomputed.
    """
    if at is None:
        at = datetime.now(timezone.utc)
    return rows.withColumn(
        column, at if isinstance(at, Column) else timestamp_literal(at)
    )


def align_to_table(rows: DataFrame, target: str) -> DataFrame:
    """Select the target table's columns by name, in schema order, and drop all others.

    Inserts resolve columns by position, so call this first. A column missing from ``rows`` raises
    ``ValueError`` instead of being silently filled with nulls.
    """
    target_dtypes = rows.sparkSession.table(target).dtypes
    source_columns = {name.lower(): (name, dtype) for name, dtype in rows.dtypes}
    missing_columns = [
        name for name, _ in target_dtypes if name.lower() not in source_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The input lacks columns of {target}: {', '.join(missing_columns)}"
        )

    def align_column(name: str, target_type: str) -> Column:
        source_name, source_type = source_columns[name.lower()]
        column = F.col(quoted(source_name))
        needs_timezone = (source_type, target_type) == ("timestamp_ntz", "timestamp")
        return (to_zoned_timestamp(column) if needs_timezone else column).alias(name)

    return rows.select([align_column(name, dtype) for name, dtype in target_dtypes])


def overwrite_snapshot(
    rows: DataFrame, target: str, max_files: int | None = None
) -> None:
    """Overwrite an unpartitioned table; an empty input truncates it.

    The file count depends on data volume and is capped at ``max_files``. The input is computed in
    parallel and, with adaptive query execution, before the old files are deleted. The overwrite
    itself is not atomic: rerun it if it is interrupted.
    """
    if max_files is not None and max_files < 1:
        raise ValueError("max_files must be at least 1")
    spark = rows.sparkSession
    if describe_table(spark, target).partition_columns:
        raise ValueError(f"{target} is partitioned; use overwrite_partitions")
    rows = align_to_table(rows, target)
    if max_files == 1:
        rows = rows.repartition(1)
    elif max_files:
        rows = rows.hint("rebalance").coalesce(max_files)
    else:
        rows = rows.hint("rebalance")
    with session_settings(spark, _UNLIMITED_FILE_RECORDS):
        rows.write.insertInto(target, overwrite=True)


def check_partition_overwrite(layout: TableLayout, target: str) -> None:
    """Raise ``ValueError`` unless the table supports dynamic partition overwrite."""
    if not layout.partition_columns:
        raise ValueError(f"{target} is not partitioned; use overwrite_snapshot")
    # The table option takes precedence over the session setting.
    if layout.options.get("partitionoverwritemode", "dynamic").lower() != "dynamic":
        raise ValueError(
            f"The partitionOverwriteMode of {target} would erase its other partitions"
        )


def overwrite_partitions(rows: DataFrame, target: str, one_file: bool = False) -> None:
    """Overwrite only the partitions present in ``rows``; an empty input is a no-op.

    A large partition is written by several tasks into evenly sized files. ``one_file`` writes a
    single file per partition and is intended for small inputs. Session settings are overridden
    during the write (see :func:`runtally.session.session_settings`).
    """
    spark = rows.sparkSession
    layout = describe_table(spark, target)
    check_partition_overwrite(layout, target)
    rows = align_to_table(rows, target)
    partition_columns = [F.col(quoted(name)) for name in layout.partition_columns]
    if one_file:
        rows = rows.repartition(
            spark.sparkContext.defaultParallelism, *partition_columns
        )
    else:
        rows = rows.hint("rebalance", *partition_columns)
    with session_settings(spark, _DYNAMIC_OVERWRITE_SETTINGS | _UNLIMITED_FILE_RECORDS):
        rows.write.insertInto(target, overwrite=True)


def reload_partitions(rows: DataFrame, is_new: Column, target: str) -> None:
    """Given all ``rows`` of a table, overwrite only the partitions with a row matching ``is_new``.

    The affected partitions are computed first. Null is treated as a regular partition value.
    """
    layout = describe_table(rows.sparkSession, target)
    check_partition_overwrite(layout, target)
    partition_key = F.struct(*map(quoted, layout.partition_columns)).alias("_partition")
    columns = [quoted(name) for name in rows.columns]
    affected_partitions = materialize_for_size_stats(
        rows.filter(is_new).select(partition_key).distinct()
    )
    rows = rows.select("*", partition_key)
    overwrite_partitions(
        lookup_join(rows, affected_partitions, ["_partition"], columns, "left_semi"),
        target,
    )
