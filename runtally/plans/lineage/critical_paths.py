"""Critical path analysis of workflow runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import seconds_between
from runtally.operators.joins import lookup_join
from runtally.operators.readiness import with_decision
from runtally.sources.tables import read_tables
from runtally.workspace import materialize, materialize_counting

_STAGE_KEY = ["scheduled_for", "task_id"]


def _build_stages(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest start and latest end of runs and resolved waits, per scheduled time and known task."""
    runs, waits, pokes, tasks = read_tables(
        spark, source, "task_runs", "waits", "pokes", "tasks"
    )
    wait_outcomes = with_decision(waits, pokes).withColumnRenamed(
        "decided_at", "ended_at"
    )
    span_columns = [*_STAGE_KEY, "started_at", "ended_at"]
    spans = (
        runs.select(span_columns)
        .union(wait_outcomes.select(span_columns))
        .filter("ended_at >= started_at")
    )
    stages = spans.groupBy(*_STAGE_KEY).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    return lookup_join(
        stages, tasks.select("task_id", "workflow"), ["task_id"], ["scheduled_for"]
    )


def _last_finished_task(task_column: str, end_column: str) -> Column:
    """Build an aggregate that selects the last task to finish, breaking ties by lowest task ID."""
    return F.max_by(task_column, F.struct(end_column, F.bitwise_not(task_column)))


def _find_predecessors(stages: DataFrame, task_links: DataFrame) -> DataFrame:
    """For each stage, find the last upstream stage to end before it did (``previous``, ``previous_end``)."""
    upstream = stages.selectExpr(
        "workflow", "scheduled_for", "task_id AS upstream_id", "ended_at AS end"
    )
    dependencies = lookup_join(
        stages, task_links.distinct(), ["task_id"], ["scheduled_for"]
    )
    candidates = lookup_join(
        dependencies,
        upstream,
        ["workflow", "scheduled_for", "upstream_id"],
        ["task_id"],
    )
    return (
        candidates.filter(F.col("end") < F.col("ended_at"))
        .groupBy(*_STAGE_KEY)
        .agg(
            _last_finished_task("upstream_id", "end").alias("previous"),
            F.max("end").alias("previous_end"),
        )
    )


def workflow_critical_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the critical path of waits and commands for each workflow and scheduled time.

    Step 1 is the last task to finish. Each later step is the last upstream task in the same workflow
    run to finish before the current one did. ``idle_s`` is the time from that predecessor's end to
    the current step's start, and is negative if they overlapped. Paths are built by pointer jumping,
    so the number of iterations is logarithmic in their depth.
    """
    stages = materialize(_build_stages(spark, source))
    predecessors = materialize(
        _find_predecessors(stages, *read_tables(spark, source, "task_links"))
    )
    last_tasks = stages.groupBy("workflow", "scheduled_for")
    last_tasks = last_tasks.agg(
        _last_finished_task("task_id", "ended_at").alias("task_id")
    )
    steps = materialize(last_tasks.select(*_STAGE_KEY, F.lit(1).alias("step")))

    jumps = predecessors.drop("previous_end")
    stride = 1
    while True:
        next_steps = steps.join(jumps, _STAGE_KEY).select(
            "scheduled_for", "previous", F.col("step") + stride
        )
        next_steps, n_next_steps = materialize_counting(next_steps.toDF(*steps.columns))
        steps = steps.union(next_steps)
        if not n_next_steps:
            break
        next_jumps = jumps.toDF("scheduled_for", "previous", "beyond")
        doubled_jumps = lookup_join(
            jumps, next_jumps, ["scheduled_for", "previous"], ["task_id"]
        )
        jumps = materialize(
            doubled_jumps.select(*_STAGE_KEY, F.col("beyond").alias("previous"))
        )
        stride = 2 * stride

    idle_seconds = seconds_between("previous_end", "started_at").alias("idle_s")
    step_details = steps.join(stages, _STAGE_KEY).join(predecessors, _STAGE_KEY, "left")
    return step_details.select(
        "workflow",
        "scheduled_for",
        "step",
        "task_id",
        "started_at",
        "ended_at",
        idle_seconds,
    )
