"""Propagation of task results and failures to downstream tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.outcomes import is_poke_terminal
from runtally.operators.graph import find_nearest_sources, find_reachable_nodes
from runtally.operators.joins import lookup_join
from runtally.operators.matching import with_result_line
from runtally.operators.ordered import as_of_join
from runtally.operators.runs import failed_runs, successful_runs
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize


def _get_failed_last_runs(
    runs: DataFrame, tasks: DataFrame, *period_columns: str
) -> DataFrame:
    """Return the last run per task and optional ``period_columns``, if that run failed."""
    last_run = F.max(F.struct("started_at", "run_id", "exit_code")).alias("last")
    last_runs = (
        runs.groupBy("task_id", *period_columns)
        .agg(last_run)
        .select("task_id", *period_columns, "last.*")
    )
    return failed_runs(last_runs, tasks)


def results_for_downstream(spark: SparkSession, source: str) -> DataFrame:
    """For each run, return the latest result of every upstream task as of the run's start.

    ``source_run_id`` and ``output`` are null if no result existed yet, which is always true of sensors.
    """
    runs, tasks, lines = read_tables(spark, source, "task_runs", "tasks", "run_lines")
    task_links = (
        read_table(spark, source, "task_links")
        .filter("task_id != upstream_id")
        .distinct()
    )
    dependencies = lookup_join(
        runs.select("run_id", "task_id", "started_at"),
        task_links,
        ["task_id"],
        ["run_id"],
    )
    finished_runs = successful_runs(runs.filter("ended_at IS NOT NULL"), tasks)
    results = materialize(
        with_result_line(finished_runs, tasks, lines).select(
            F.col("task_id").alias("upstream_id"),
            "ended_at",
            F.col("run_id").alias("source_run_id"),
            "output",
        )
    )
    upstream_results = as_of_join(
        dependencies.drop("task_id"), results, ["upstream_id"], "started_at", "ended_at"
    )
    return upstream_results.select("run_id", "upstream_id", "source_run_id", "output")


def failure_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return every task downstream of a task whose latest finished run failed, with its hop count."""
    tasks = read_table(spark, source, "tasks")
    finished_runs = read_table(spark, source, "task_runs").filter(
        "exit_code IS NOT NULL"
    )
    failed_tasks = _get_failed_last_runs(finished_runs, tasks).select(
        F.col("task_id").alias("origin")
    )
    task_links = read_table(spark, source, "task_links").select(
        "upstream_id", "task_id"
    )
    downstream = find_reachable_nodes(
        failed_tasks, task_links.toDF("origin", "node")
    ).toDF("failing_id", "task_id", "hops")
    enriched = lookup_join(
        downstream,
        tasks.select("task_id", "workflow"),
        ["task_id"],
        ["failing_id"],
        "left",
    )
    return enriched.select("failing_id", "task_id", "hops", "workflow")


def stuck_wait_causes(spark: SparkSession, source: str) -> DataFrame:
    """For each wait without a terminal poke, find the nearest upstream task that failed on the same day.

    A task counts as failed if its last run scheduled for that day failed. Ties are broken by lowest
    task ID. Causes are propagated downstream from the failed tasks. Each task keeps its two nearest
    causes per day, since one may be itself, so the cost scales with tasks and days rather than with
    pairs of tasks.
    """
    waits, pokes, runs, tasks = read_tables(
        spark, source, "waits", "pokes", "task_runs", "tasks"
    )
    day = F.col("scheduled_for").cast("date").alias("day")
    resolved_wait_ids = pokes.filter(is_poke_terminal()).select("wait_id").distinct()
    stuck_waits = materialize(
        waits.join(resolved_wait_ids, "wait_id", "left_anti").select(
            "wait_id", F.col("task_id").alias("node"), day
        )
    )
    failures = _get_failed_last_runs(runs.withColumn("day", day), tasks, "day").select(
        F.col("task_id").alias("source"), "day", F.col("run_id").alias("cause_run_id")
    )
    failures = materialize(
        lookup_join(
            failures,
            stuck_waits.select("day").distinct(),
            ["day"],
            ["source"],
            "left_semi",
        )
    )

    edges = (
        read_table(spark, source, "task_links")
        .select("upstream_id", "task_id")
        .toDF("origin", "node")
    )
    upstream_failures = find_nearest_sources(failures, edges, "day", keep=2).filter(
        F.col("source") != F.col("node")
    )
    causes = (
        lookup_join(upstream_failures, failures, ["source", "day"], ["node"])
        .groupBy("node", "day")
        .agg(
            F.min(
                F.struct("hops", F.col("source").alias("cause_id"), "cause_run_id")
            ).alias("cause")
        )
    )
    return lookup_join(
        stuck_waits, causes, ["node", "day"], ["wait_id"], "left"
    ).select("wait_id", "cause.cause_id", "cause.hops", "cause.cause_run_id")
