"""Run outcomes aggregated by day and by scheduled slot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import SECOND, micros_between
from runtally.operators.medians import median_seconds
from runtally.operators.runs import with_status
from runtally.sinks.folders import replace_partitions
from runtally.sources.tables import read_table
from runtally.workspace import output_folder


def _read_runs_with_duration(
    spark: SparkSession, source: str, *task_columns: str
) -> DataFrame:
    """Read runs with ``status`` and ``duration`` (microseconds, null if unknown or negative)."""
    duration = micros_between("started_at", "ended_at")
    runs = read_table(spark, source, "task_runs").withColumn(
        "duration", F.when(duration >= 0, duration)
    )
    return with_status(runs, read_table(spark, source, "tasks"), *task_columns)


def run_outcomes_daily(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report status counts, failure rate and median successful run duration per workflow and scheduled day.

    Overwrites the affected day partitions in ``output/daily_outcomes`` and returns that table.
    """
    group_keys = ["workflow", "day"]
    status = F.col("status")
    runs = _read_runs_with_duration(spark, source, "workflow").withColumn(
        "day", F.col("scheduled_for").cast("date")
    )
    counts = runs.groupBy(*group_keys).agg(
        *[
            F.count_if(status == name).alias(f"n_{name}")
            for name in ("success", "skipped", "failed", "unknown")
        ]
    )
    medians = median_seconds(
        runs.filter(status == "success"), group_keys, F.col("duration"), "median_s"
    )
    # Deleted tasks have a null workflow, so wrap the keys in a struct for a null-safe join.
    report = (
        counts.withColumn("group", F.struct(*group_keys))
        .join(
            medians.select(F.struct(*group_keys).alias("group"), "median_s"),
            "group",
            "left",
        )
        .select(
            *counts.columns,
            F.try_divide("n_failed", F.col("n_success") + F.col("n_failed")).alias(
                "failure_rate"
            ),
            "median_s",
        )
    )
    folder = output_folder(spark, output, "run_outcomes_daily")
    return replace_partitions(report, f"{folder}/daily_outcomes", "day")


def retry_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return the final attempt's outcome and the time spent on failed attempts per task and slot."""
    is_failed = F.col("status") == "failed"
    failed_seconds = (
        F.coalesce(F.sum(F.when(is_failed, F.col("duration"))), F.lit(0)) / SECOND
    )
    return (
        _read_runs_with_duration(spark, source)
        .groupBy("task_id", "scheduled_for")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(is_failed).alias("failures"),
            F.max(F.struct("attempt", "run_id", "status")).alias("final"),
            failed_seconds.alias("lost_s"),
        )
        .select(
            "task_id",
            "scheduled_for",
            "attempts",
            "failures",
            F.col("final.run_id").alias("final_run_id"),
            "final.status",
            ((F.col("final.status") == "success") & (F.col("failures") > 0)).alias(
                "recovered"
            ),
            "lost_s",
        )
    )
