"""Streaming audit jobs: running row counts per feed and alerts on row count drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.operators.readings import audit_order_window, get_readings, with_baseline
from runtally.sinks.batches import AppendTable, BatchStateStore
from runtally.sinks.catalog import check_partition_overwrite, overwrite_partitions
from runtally.sources.catalog import describe_table, table_scan
from runtally.streaming.runner import Pace, StreamJob

_READINGS_SCHEMA = "table_name string, insert_ts timestamp_ntz, count bigint"
_ALERTS_SCHEMA = (
    "table_name string, insert_ts timestamp_ntz, kind string, count bigint, baseline bigint, "
    "baseline_ts timestamp_ntz"
)


def stream_feed_counts(
    spark: SparkSession,
    source: str,
    control_table: str,
    output: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update and return a control table of row counts per feed, partitioned by ``table_name``.

    Running totals are kept in streaming state, so tables are never recounted and a replayed batch
    writes the same totals. Only the partitions of feeds that received rows are overwritten.
    ``insert_ts`` is the load time of the feed's latest record.
    """
    table_info = describe_table(spark, control_table)
    if table_info.partition_columns != ["table_name"]:
        raise ValueError(f"{control_table} is not partitioned by table_name")
    check_partition_overwrite(table_info, control_table)

    job = StreamJob(spark, source, output, "stream_feed_counts", pace)
    feed_counts = (
        job.read("staged_rows")
        .filter(F.col("feed") != "")
        .groupBy(F.col("feed").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("count"), F.max("loaded_at").alias("insert_ts"))
    )
    job.for_each_batch(
        feed_counts,
        lambda batch_df, _: overwrite_partitions(
            batch_df, control_table, one_file=True
        ),
        "update",
    )
    job.run()
    return table_scan(spark, control_table)


def detect_count_drops(readings: DataFrame, max_loss_percent: int) -> DataFrame:
    """Return the readings that trigger an alert, with the alert type in ``kind``.

    ``zero`` means the count changed from nonzero to zero. ``drop`` means a nonzero count is more
    than ``max_loss_percent`` below its baseline, the previous usable reading.
    """
    count = F.col("count").cast("decimal(20)")
    baseline = F.col("baseline").cast("decimal(20)")
    alert_kind = F.when((count == 0) & (F.col("last_count") != 0), "zero").when(
        (count != 0) & (count * 100 < baseline * (100 - max_loss_percent)), "drop"
    )
    return (
        with_baseline(readings)
        .withColumnsRenamed(
            {"previous_count": "baseline", "previous_ts": "baseline_ts"}
        )
        .withColumn("last_count", F.lag("count").over(audit_order_window()))
        .withColumn("kind", alert_kind)
        .filter(F.col("kind").isNotNull())
    )


def _latest_readings(readings: DataFrame) -> DataFrame:
    """Return each table's latest zero and nonzero readings, the only state that later alerts need."""
    return readings.groupBy("table_name", F.col("count") == 0).agg(
        F.max("insert_ts").alias("insert_ts"),
        F.max_by("count", "insert_ts").alias("count"),
    )


def stream_count_drops(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_loss_percent: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an alert to ``output/alerts`` when a table's row count drops sharply or becomes zero.

    Audits must arrive in chronological order and must not be split across batches. At most two
    readings per table are kept as state between batches.
    """
    job = StreamJob(spark, source, output, "stream_count_drops", pace)
    alerts_table = AppendTable(spark, f"{job.folder}/alerts", _ALERTS_SCHEMA)
    state_store = BatchStateStore(
        spark, f"{job.folder}/latest_readings", _READINGS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_readings = state_store.before(batch_id).withColumn(
            "is_new", F.lit(False)
        )
        new_readings = job.stage(get_readings(batch_df), "readings").withColumn(
            "is_new", F.lit(True)
        )
        readings = stored_readings.unionByName(new_readings)
        alerts_table.append(
            detect_count_drops(readings, max_loss_percent).filter("is_new"), batch_id
        )
        state_store.hand_on(_latest_readings(readings), batch_id)

    job.for_each_batch(job.read("table_counts"), process_batch)
    job.run()
    return alerts_table.read()
