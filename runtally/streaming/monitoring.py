"""Streaming keyword alerts and hourly warning and error counts for log lines."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import has_keyword, trim_end
from runtally.functions.times import truncate_to_hour
from runtally.operators.matching import filter_by_keyword, join_lines_to_runs
from runtally.operators.runs import with_task
from runtally.sinks.batches import AppendTable
from runtally.sinks.segments import SegmentedTable
from runtally.sources.tables import read_tables
from runtally.streaming.matches import shipped_within, with_watermark
from runtally.streaming.runner import (
    Pace,
    StreamJob,
    deduplicate_stream,
    build_id_range_filter,
)

_ALERTS_SCHEMA = (
    "run_id bigint, line_no bigint, logged_at timestamp_ntz, task_id bigint, workflow string, "
    "line string"
)
_ALERT_KEYS_SCHEMA = "run_id bigint, line_no bigint"
_RATES_SCHEMA = "hour_start timestamp_ntz, workflow string, n_lines bigint, n_warn bigint, n_error bigint"
_COUNTERS = ("n_lines", "n_warn", "n_error")


def _lookup_run_labels(df: DataFrame, run_id_filter: Column, source: str) -> DataFrame:
    """Return ``(run_id, task_id, workflow)`` for the runs referenced in ``df``.

    The tables are reread for each batch to pick up new runs; ``run_id_filter`` limits the scan.
    """
    runs, tasks = read_tables(df.sparkSession, source, "task_runs", "tasks")
    batch_runs = runs.filter(run_id_filter).join(
        df.select("run_id").distinct(), "run_id", "left_semi"
    )
    return with_task(batch_runs.select("run_id", "task_id"), tasks, "workflow")


def stream_keyword_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "ERROR",
    pace: Pace = Pace(),
) -> DataFrame:
    """Append exactly one alert per matching line to ``output/alerts``, with its task and workflow.

    Duplicates may arrive arbitrarily late, so lines are deduplicated against the alert keys stored
    in ``output/raised`` instead of streaming state. Each batch reads only the keys in its own
    ``run_id`` ranges.
    """
    job = StreamJob(spark, source, output, "stream_keyword_alerts", pace)
    alerts_table = AppendTable(spark, f"{job.folder}/alerts", _ALERTS_SCHEMA)
    keys_table = SegmentedTable(
        spark, f"{job.folder}/raised", _ALERT_KEYS_SCHEMA, lambda keys: keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = job.stage(batch_df.distinct(), "hits")
        run_id_filter = build_id_range_filter(matches, "run_id")
        new_matches = matches.join(
            keys_table.before(batch_id, run_id_filter),
            ["run_id", "line_no"],
            "left_anti",
        )
        alerts_table.append(
            join_lines_to_runs(
                new_matches, _lookup_run_labels(matches, run_id_filter, source), "left"
            ),
            batch_id,
        )
        keys_table.write(new_matches, batch_id)

    matches = filter_by_keyword(job.read("run_lines"), keyword)
    job.for_each_batch(
        matches.select(
            "run_id", "line_no", "logged_at", trim_end("line").alias("line")
        ),
        process_batch,
    )
    job.run()
    return alerts_table.read()


def _counter_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTERS]


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "workflow").agg(
        *_counter_sums(), F.max("batch").alias("batch")
    )


def get_rates_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the table that :func:`stream_keyword_rates` writes under ``output``."""
    return SegmentedTable(
        spark, f"{output}/hourly", _RATES_SCHEMA, _merge_hourly_counts
    )


def stream_keyword_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    allowance: timedelta = timedelta(hours=1),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain line, warning and error counts per workflow and ``logged_at`` hour in ``output/hourly``.

    Only lines shipped within ``allowance`` are counted; the rest go to ``output/untimely_lines``.
    Deduplication state is evicted once an hour can receive no more on-time lines. Duplicates are
    combined before the shuffle, and lines are aggregated per run before the workflow lookup, so
    neither a heavily duplicated line nor a high-volume run causes skew.
    """
    job = StreamJob(spark, source, output, "stream_keyword_rates", pace)
    rates_table = get_rates_table(spark, job.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_counts = job.stage(
            batch_df.groupBy("run_id", "hour_start").agg(*_counter_sums()), "per_run"
        )
        enriched = run_counts.join(
            _lookup_run_labels(
                run_counts, build_id_range_filter(run_counts, "run_id"), source
            ),
            "run_id",
            "left",
        )
        rates_table.write(
            enriched.groupBy("hour_start", "workflow").agg(*_counter_sums()), batch_id
        )

    def flag_keyword(keyword: str) -> Column:
        return F.when(has_keyword(F.col("line"), keyword), 1).otherwise(0)

    lines = job.read("run_lines")
    is_on_time = shipped_within(allowance, "logged_at")
    line_counters = with_watermark(
        lines.filter(is_on_time), allowance, "logged_at"
    ).select(
        "run_id",
        "line_no",
        "event_time",
        truncate_to_hour("logged_at").alias("hour_start"),
        F.lit(1).alias("n_lines"),
        flag_keyword("WARN").alias("n_warn"),
        flag_keyword("ERROR").alias("n_error"),
    )
    job.for_each_batch(deduplicate_stream(line_counters), process_batch, "update")
    job.set_aside(lines.filter(~is_on_time), "untimely_lines")
    job.run()
    return rates_table.read()
