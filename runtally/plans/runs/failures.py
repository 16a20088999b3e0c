"""Diagnostics for failed runs, which return no result."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.text import normalize_message, trim_end
from runtally.functions.times import minute_bucket
from runtally.operators.joins import lookup_join, materialize_for_size_stats
from runtally.operators.matching import (
    filter_by_keyword,
    last_match,
    join_lines_to_runs,
)
from runtally.operators.ordered import with_running_aggregate
from runtally.operators.runs import failed_runs, with_status
from runtally.sources.tables import read_table, read_tables


def _read_failed_runs(spark: SparkSession, source: str) -> DataFrame:
    return failed_runs(*read_tables(spark, source, "task_runs", "tasks"))


def get_log_tails(lines: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Return each run's last ``length`` non-blank lines, trimmed, with a 1-based ``from_end`` rank.

    Spark also applies the rank limit before the shuffle, so each Spark task emits at most
    ``length`` lines per run, plus their duplicates, regardless of log size.
    """
    rank_from_end = F.dense_rank().over(
        Window.partitionBy("run_id").orderBy(F.desc("line_no"))
    )
    return (
        join_lines_to_runs(lines.select("run_id", "line_no", "line"), runs)
        .withColumn("line", trim_end("line"))
        .filter(F.col("line") != "")
        .withColumn("from_end", rank_from_end)
        .filter(F.col("from_end") <= length)
        .distinct()
    )


def failed_run_tails(spark: SparkSession, source: str, *, length: int = 5) -> DataFrame:
    """Return the log tail and exit code of each failed run."""
    failed = materialize_for_size_stats(
        _read_failed_runs(spark, source).select("run_id", "exit_code")
    )
    tails = get_log_tails(read_table(spark, source, "run_lines"), failed, length)
    return tails.select("run_id", "line_no", "from_end", "exit_code", "line")


def failure_signatures(
    spark: SparkSession, source: str, *, keyword: str = "ERROR"
) -> DataFrame:
    """Group failed runs by exit code and last error line to identify the highest-impact errors.

    Numbers in the line are masked. Runs without an error line have the signature ``''``.
    """
    error_lines = filter_by_keyword(read_table(spark, source, "run_lines"), keyword)
    signature = F.coalesce(normalize_message("output"), F.lit(""))
    return (
        _read_failed_runs(spark, source)
        .join(last_match(error_lines, ["run_id"], "line_no", keyword), "run_id", "left")
        .groupBy(signature.alias("signature"), "exit_code")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("task_id").alias("n_tasks"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def failure_streaks(
    spark: SparkSession, source: str, *, min_failures: int = 3
) -> DataFrame:
    """Find each task's streaks of consecutive failed runs and when the task recovered.

    Runs with a skipped or unknown status neither extend nor end a streak. Failures are grouped
    into streaks by the next successful run.
    """
    runs = (
        with_status(*read_tables(spark, source, "task_runs", "tasks"))
        .filter(F.col("status").isin("success", "failed"))
        .select("task_id", "started_at", "run_id", "exit_code")
    )
    order_columns = ["started_at", "run_id"]
    sort_key = F.struct(*order_columns)
    is_failed = F.col("exit_code") != 0
    runs = with_running_aggregate(
        runs,
        "recovery",
        F.min,
        F.when(~is_failed, sort_key),
        ["task_id"],
        order_columns,
        minute_bucket("started_at"),
        descending=True,
    )
    return (
        runs.filter(is_failed)
        .groupBy("task_id", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            F.count(F.lit(1)).alias("failures"),
            F.max_by("exit_code", sort_key).alias("last_exit_code"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            F.col("first.run_id").alias("first_run_id"),
            "task_id",
            "first.started_at",
            "failures",
            "last_exit_code",
            F.col("recovery.started_at").alias("recovered_at"),
        )
    )


def host_failure_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare each host's failure count with the count expected from its task mix.

    To avoid penalizing hosts that run flaky tasks, ``expected`` sums, over the host's runs, each
    task's failure rate across all hosts. ``score`` is the z-score of the failure count, or null if
    the variance is zero. Runs with a skipped or unknown status, or without a host, are excluded.
    """
    runs, tasks = read_tables(spark, source, "task_runs", "tasks")
    n_runs = F.col("runs")
    n_failures = F.col("failures")
    rate = F.col("rate")
    task_host_counts = (
        with_status(runs.filter("host IS NOT NULL"), tasks)
        .filter(F.col("status").isin("success", "failed"))
        .groupBy("task_id", "host")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("exit_code") != 0).alias("failures"),
        )
    )
    task_rates = task_host_counts.groupBy("task_id").agg(
        (F.sum(n_failures) / F.sum(n_runs)).alias("rate")
    )
    expected = F.sum(n_runs * rate)
    variance = F.sum(n_runs * rate * (1 - rate))
    return (
        lookup_join(task_host_counts, task_rates, ["task_id"], ["host"])
        .groupBy("host")
        .agg(
            F.sum(n_runs).alias("runs"),
            F.sum(n_failures).alias("failures"),
            F.round(expected, 6).alias("expected"),
            F.round(
                F.try_divide(F.sum(n_failures) - expected, F.sqrt(variance)), 6
            ).alias("score"),
        )
    )
