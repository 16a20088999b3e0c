"""Audit history as validity ranges of unchanged counts, maintained by incremental merges."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.times import timestamp_literal
from runtally.operators.readings import get_readings, with_streak_ids
from runtally.period import PERIOD_START
from runtally.sinks.keyed import KeyedTable
from runtally.sources.tables import read_table
from runtally.workspace import output_folder

_SCHEMA = (
    "table_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "last_seen timestamp_ntz, count bigint, readings bigint"
)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Drop ranges covered by an earlier range and merge adjacent ranges with the same count."""
    window = Window.partitionBy("table_name").orderBy("valid_from")
    dedup_window = Window.partitionBy("table_name").orderBy(
        "valid_from", F.desc("readings")
    )
    covered_until = F.max("last_seen").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = ranges.withColumn(
        "covered", F.col("valid_from") <= covered_until
    ).filter(~F.col("covered").eqNullSafe(True))
    return (
        with_streak_ids(deduplicated, F.col("count"), window)
        .groupBy("table_name", "stretch", "count")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("readings").alias("readings"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )


def merge_audits(
    spark: SparkSession, table_counts: DataFrame, output: str
) -> DataFrame:
    """Merge audits into ``output/count_ranges``, extending or closing open ranges, and return the table.

    Audits must be merged in chronological order. Readings within a stored range are treated as
    already merged, which makes the merge idempotent.
    """
    ranges_table = KeyedTable(spark, f"{output}/count_ranges", _SCHEMA)
    new_ranges = get_readings(table_counts).select(
        "table_name",
        F.col("insert_ts").alias("valid_from"),
        F.col("insert_ts").alias("last_seen"),
        "count",
        F.lit(1).alias("readings"),
    )
    ranges_table.replace_shards(
        _merge_ranges(ranges_table.read().drop("valid_to").unionByName(new_ranges))
    )
    return ranges_table.read()


def count_validity_ranges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    backfill_until: datetime = PERIOD_START + timedelta(weeks=2),
) -> DataFrame:
    """Return one validity range per streak of equal counts.

    A long range with a null ``valid_to`` indicates a stale table. Audits before ``backfill_until``
    are backfilled first, and later audits are merged incrementally.
    """
    output_dir = output_folder(spark, output, "count_validity_ranges")
    audits = read_table(spark, source, "table_counts")
    is_backfill = F.col("insert_ts") < timestamp_literal(backfill_until)
    merge_audits(spark, audits.filter(is_backfill), output_dir)
    return merge_audits(spark, audits.filter(~is_backfill), output_dir)
