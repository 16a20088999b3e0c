"""Audit history as a time series of readings per table.

A *reading* is a table's row count at one audit. The control table is deduplicated to one row per
table and audit before any sorting, so the size of a window over a table's readings is bounded by
the total number of audits.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def get_readings(table_counts: DataFrame) -> DataFrame:
    """Deduplicate to one ``(table_name, insert_ts, count)`` per table and audit, keeping the max count."""
    return table_counts.groupBy("table_name", "insert_ts").agg(
        F.max("count").alias("count")
    )


def get_nonzero_readings(table_counts: DataFrame) -> DataFrame:
    """Return the nonzero readings. This also excludes failed reads, which the audit records as 0."""
    return get_readings(table_counts).filter(F.col("count") != 0)


def audit_order_window() -> WindowSpec:
    """Return a window over each table's readings, oldest first."""
    return Window.partitionBy("table_name").orderBy("insert_ts")


def with_baseline(readings: DataFrame) -> DataFrame:
    """Add ``previous_ts`` and ``previous_count`` from the table's previous nonzero reading."""
    preceding_window = audit_order_window().rowsBetween(Window.unboundedPreceding, -1)

    def baseline_value(column: str) -> Column:
        return F.last(
            F.when(F.col("count") != 0, F.col(column)), ignorenulls=True
        ).over(preceding_window)

    return readings.withColumns(
        {
            "previous_ts": baseline_value("insert_ts"),
            "previous_count": baseline_value("count"),
        }
    )


def with_streak_ids(df: DataFrame, value: Column, window: WindowSpec) -> DataFrame:
    """Add ``stretch``, a streak ID that increments whenever ``value`` differs from the previous row's."""
    changed = ~value.eqNullSafe(F.lag(value).over(window))
    return df.withColumn("stretch", changed.cast("int")).withColumn(
        "stretch", F.sum("stretch").over(window)
    )
