"""Streaming jobs that maintain each run's last keyword match and result."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import has_keyword, trim_end
from runtally.functions.times import to_zoned_timestamp, seconds_between
from runtally.operators.matching import last_match, join_lines_to_runs
from runtally.operators.runs import with_status
from runtally.sinks.segments import SegmentedTable, keep_latest_by
from runtally.sources.tables import read_table
from runtally.streaming.runner import Pace, StreamJob, build_id_range_filter

_DATED_RUN_KEY = ("run_id", "run_started_at")
_MATCHES_SCHEMA = "run_id bigint, line_no bigint, output string"
_DATED_MATCHES_SCHEMA = (
    "run_id bigint, run_started_at timestamp_ntz, line_no bigint, output string"
)
_RESULTS_SCHEMA = "run_id bigint, exit_code int, status string, output string, keyword string, line_no bigint"
_LINES_SCHEMA = "run_id bigint, line_no bigint, line string"


def get_matches_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the table that :func:`stream_last_match` writes under ``output``."""
    return SegmentedTable(
        spark, f"{output}/matches", _MATCHES_SCHEMA, keep_latest_by("run_id")
    )


def get_dated_matches_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the table that :func:`stream_last_match_expiring` writes under ``output``."""
    return SegmentedTable(
        spark,
        f"{output}/matches",
        _DATED_MATCHES_SCHEMA,
        keep_latest_by(*_DATED_RUN_KEY),
    )


def get_results_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the :func:`stream_run_results` table under ``output``, including runs without a keyword."""
    return SegmentedTable(
        spark, f"{output}/results", _RESULTS_SCHEMA, keep_latest_by("run_id")
    )


def shipped_within(allowance: timedelta, event_time_col: str) -> Column:
    """Return whether ``shipped_at`` is between 0 and ``allowance`` after ``event_time_col``; never null."""
    delay = seconds_between(event_time_col, "shipped_at")
    return F.coalesce(delay.between(0, allowance.total_seconds()), F.lit(False))


def with_watermark(
    lines: DataFrame, allowance: timedelta, event_time_col: str
) -> DataFrame:
    """Add ``event_time`` with a watermark that never drops lines shipped within ``allowance``.

    Lines must arrive in ``shipped_at`` order. The delay includes a small margin because Spark rounds
    the watermark to milliseconds and also drops rows exactly at the watermark.
    """
    delay = f"{int(allowance.total_seconds()) + 2} seconds"
    return lines.withColumn(
        "event_time", to_zoned_timestamp(event_time_col)
    ).withWatermark("event_time", delay)


def stream_last_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "RESULT",
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each run's last keyword match into ``output/matches``, regardless of arrival order.

    There is no watermark, so late lines are never dropped and state keeps one row per run indefinitely.
    """
    job = StreamJob(spark, source, output, "stream_last_match", pace)
    table = get_matches_table(spark, job.folder)
    job.upsert(last_match(job.read("run_lines"), ["run_id"], "line_no", keyword), table)
    job.run()
    return table.read()


def stream_last_match_expiring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "RESULT",
    allowance: timedelta = timedelta(hours=24),
    pace: Pace = Pace(),
) -> DataFrame:
    """Like :func:`stream_last_match`, but bound state by expiring it ``allowance`` after a run starts.

    Lines shipped outside that interval go to ``output/untimely_lines``. The event time is the run's
    start time, so a run that crosses midnight is not split. Runs evicted from state remain in the
    output table.
    """
    job = StreamJob(spark, source, output, "stream_last_match_expiring", pace)
    table = get_dated_matches_table(spark, job.folder)
    lines = job.read("run_lines")
    is_on_time = shipped_within(allowance, "run_started_at")
    watermarked = with_watermark(lines.filter(is_on_time), allowance, "run_started_at")
    job.upsert(
        last_match(watermarked, [*_DATED_RUN_KEY, "event_time"], "line_no", keyword),
        table,
    )
    job.set_aside(lines.filter(~is_on_time), "untimely_lines")
    job.run()
    return table.read()


def _merge_run_results(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge each run's stored result or exit record with its new matches, returning one row per run."""
    match_outputs = matches.select(
        "run_id", "line_no", trim_end("line").alias("output")
    )
    output = F.coalesce(F.max_by("output", "line_no"), F.lit(""))
    return (
        runs.unionByName(match_outputs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("exit_code", "status", "keyword", "line_no")
            ],
            F.when(F.max("status") == "success", output).alias("output"),
        )
    )


def _merge_buffered_lines(rows: DataFrame) -> DataFrame:
    """Merge buffered lines. A row with a null ``line_no`` is a tombstone for all lines of its run."""
    tombstones = rows.filter("line_no IS NULL")
    return rows.join(tombstones, "run_id", "left_anti").unionByName(tombstones)


def get_buffered_lines_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the table where :func:`stream_run_results` buffers lines until their exit record arrives."""
    return SegmentedTable(
        spark, f"{output}/held_lines", _LINES_SCHEMA, _merge_buffered_lines
    )


def stream_run_results(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Run the command job as a stream, updating ``output/results`` from lines and exit records.

    A run's keyword is unknown until its exit record identifies the task, so earlier lines are
    buffered in ``output/held_lines``. The task is looked up when that record arrives. Later lines
    are matched immediately and may update the stored result. Runs without a keyword are also stored,
    so that their lines are not buffered indefinitely, but are not returned. Each batch reads stored
    rows only for the runs it contains.
    """
    job = StreamJob(spark, source, output, "stream_run_results", pace)
    results_table = get_results_table(spark, job.folder)
    buffer_table = get_buffered_lines_table(spark, job.folder)
    is_pending = F.col("status").isNull()
    is_result = (F.col("status") == "success") & has_keyword(
        F.col("line"), F.col("keyword")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The runs in this batch. task_id is set only on rows that come from an exit record.
        batch_runs = job.stage(
            batch_df.select("run_id", "task_id", "exit_code").distinct(), "touched"
        )
        run_id_filter = build_id_range_filter(batch_runs, "run_id")
        exited_runs = batch_runs.filter("task_id IS NOT NULL")
        new_runs = with_status(
            exited_runs, read_table(spark, source, "tasks"), "keyword"
        )
        stored_results = results_table.before(batch_id, run_id_filter).join(
            batch_runs, "run_id", "left_semi"
        )
        runs = stored_results.unionByName(
            new_runs.drop("task_id", "skip_codes"), allowMissingColumns=True
        )

        buffered_lines = buffer_table.before(batch_id, run_id_filter).filter(
            "line_no IS NOT NULL"
        )
        flushed_lines = buffered_lines.join(exited_runs, "run_id", "left_semi")
        lines = flushed_lines.unionByName(
            batch_df.filter("line IS NOT NULL").select("run_id", "line_no", "line")
        )
        run_lookup = runs.select("run_id", "status", "keyword").distinct()
        relevant_lines = join_lines_to_runs(lines, run_lookup, "left").filter(
            is_pending | is_result
        )
        relevant_lines = job.stage(
            relevant_lines.select(*lines.columns, "status"), "relevant_lines"
        )
        results_table.write(
            _merge_run_results(runs, relevant_lines.filter(~is_pending)), batch_id
        )
        tombstones = flushed_lines.select("run_id").distinct()
        buffer_table.write(
            relevant_lines.filter(is_pending).unionByName(
                tombstones, allowMissingColumns=True
            ),
            batch_id,
        )

    lines = job.read("run_lines").select("run_id", "line_no", "line")
    exit_records = job.read("task_runs").select("run_id", "task_id", "exit_code")
    job.for_each_batch(
        lines.unionByName(exit_records, allowMissingColumns=True), process_batch
    )
    job.run()
    return results_table.read().filter("keyword IS NOT NULL").drop("keyword", "line_no")
