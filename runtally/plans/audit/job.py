"""The audit job: write the row counts of a list of tables to a control table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runtally.operators.counting import count_tables_with_status
from runtally.sinks.catalog import (
    align_to_table,
    check_partition_overwrite,
    overwrite_partitions,
    overwrite_snapshot,
    stamp_load_time,
)
from runtally.sources.catalog import describe_table


def audit_tables(
    spark: SparkSession,
    names: Sequence[str],
    control_table: str,
    at: datetime | None = None,
) -> DataFrame:
    """Write each table's row count to ``control_table`` and return that table.

    Each entry produces one row of ``table_name``, ``count``, ``status`` and ``insert_ts``, projected
    to the control table's schema. An unreadable table counts as 0. ``insert_ts`` is ``at``, which
    defaults to the time counting finished. The control table's partitioning determines retention:

    * unpartitioned: only this audit;
    * partitioned by ``table_name``: each table's latest count;
    * partitioned by ``insert_ts``: every audit, overwriting any with the same timestamp.

    Counting finishes before writing starts, so ``names`` may include the control table. An empty
    list or an incompatible control table raises before anything is counted or modified.
    """
    if not names:
        raise ValueError("At least one table name is required")
    layout = describe_table(spark, control_table)
    if layout.partition_columns:
        check_partition_overwrite(layout, control_table)
    align_to_table(stamp_load_time(count_tables_with_status(spark, [])), control_table)

    counts = stamp_load_time(count_tables_with_status(spark, names), at=at)
    if layout.partition_columns:
        overwrite_partitions(counts, control_table, one_file=True)
    else:
        overwrite_snapshot(counts, control_table, max_files=1)
    return spark.table(control_table)
