"""Sensor jobs that classify each wait as ready, in error or still waiting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.outcomes import is_poke_terminal
from runtally.functions.times import add_seconds, timestamp_literal
from runtally.operators.joins import lookup_join
from runtally.operators.ordered import as_of_join, aggregate_as_of
from runtally.operators.readiness import get_wait_states, with_decision
from runtally.operators.readings import audit_order_window, get_nonzero_readings
from runtally.operators.runs import with_task
from runtally.period import PERIOD_END
from runtally.sinks.folders import replace_table
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize, output_folder


def read_waits_with_task(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Read waits joined to their sensor task's ``column``, dropping unmatched waits and null values."""
    tasks = read_table(spark, source, "tasks").select("task_id", column).dropna()
    return lookup_join(
        read_table(spark, source, "waits"), tasks, ["task_id"], ["wait_id"]
    )


def wait_readiness(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive each poked wait's state from its first ready or fatal poke and overwrite ``output/states``."""
    states = get_wait_states(read_table(spark, source, "pokes"), "error_type")
    return replace_table(
        states, f"{output_folder(spark, output, 'wait_readiness')}/states"
    )


def wait_deadlines(
    spark: SparkSession, source: str, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Classify each wait as ``ready``, ``error``, ``timed_out`` or ``waiting``, applying its timeout.

    Pokes after the deadline are ignored. ``closed_at`` is the terminal poke's time or the deadline.
    """
    deadline = F.col("deadline")
    as_of_ts = timestamp_literal(as_of)
    waits = read_table(spark, source, "waits").select(
        "wait_id", add_seconds("started_at", "timeout_s").alias("deadline")
    )
    terminal_pokes = read_table(spark, source, "pokes").filter(
        is_poke_terminal() & (F.col("poked_at") <= as_of_ts)
    )
    on_time_pokes = lookup_join(terminal_pokes, waits, ["wait_id"], ["poke_no"]).filter(
        deadline.isNull() | (F.col("poked_at") <= deadline)
    )
    is_timed_out = (F.col("state") == "waiting") & (deadline <= as_of_ts)
    return with_decision(waits, on_time_pokes).select(
        "wait_id",
        F.when(is_timed_out, "timed_out").otherwise(F.col("state")).alias("state"),
        F.when(is_timed_out, deadline)
        .otherwise(F.col("decided_at"))
        .alias("closed_at"),
    )


def readiness_from_counts(spark: SparkSession, source: str) -> DataFrame:
    """Derive wait states from audited row counts: ready once the table has grown since the wait began.

    A lower count indicates data loss and is an error. A zero or unchanged count means still waiting.
    Only changes in the nonzero count matter, so an as-of join finds the baseline at the start of
    each wait, and the next change determines its state.
    """
    audits = read_table(spark, source, "table_counts")
    window = audit_order_window()
    initial_counts = audits.select(
        "table_name",
        timestamp_literal(datetime.min).alias("insert_ts"),
        F.lit(0).alias("count"),
    ).distinct()
    changes = (
        get_nonzero_readings(audits)
        .unionByName(initial_counts)
        .withColumn("changed", ~F.col("count").eqNullSafe(F.lag("count").over(window)))
        .filter("changed")
        .select(
            "table_name",
            "insert_ts",
            F.col("count").alias("baseline"),
            F.lead("insert_ts").over(window).alias("decided_at"),
            F.lead("count").over(window).alias("count"),
        )
    )
    waits = read_waits_with_task(spark, source, "table_name").select(
        "wait_id", "table_name", "started_at"
    )
    count = F.col("count")
    baseline = F.col("baseline")
    state = (
        F.when(count > baseline, "ready")
        .when(count < baseline, "error")
        .otherwise("waiting")
    )
    return (
        as_of_join(waits, changes, ["table_name"], "started_at", "insert_ts")
        .filter(baseline.isNotNull())
        .select("wait_id", "baseline", state.alias("state"), "decided_at", "count")
    )


def runs_before_ready(spark: SparkSession, source: str) -> DataFrame:
    """Return runs that started before all sensor waits (``gates``) for their workflow and slot were ready.

    To avoid joining runs to individual gates, early runs are filtered on the slot's ``all_ready_at``.
    A running count of ready gates then gives the number that had passed when each run started.
    """
    slot_keys = ["workflow", "scheduled_for"]
    gates = materialize(
        with_decision(
            read_waits_with_task(spark, source, "workflow"),
            read_table(spark, source, "pokes"),
        )
        .withColumn("ready_at", F.when(F.col("state") == "ready", F.col("decided_at")))
        .select(*slot_keys, "ready_at")
    )
    slots = gates.groupBy(*slot_keys).agg(
        F.count(F.lit(1)).alias("gates"),
        F.when(F.bool_and(F.col("ready_at").isNotNull()), F.max("ready_at")).alias(
            "all_ready_at"
        ),
    )
    runs = with_task(
        *read_tables(spark, source, "task_runs", "tasks"), "workflow", how="inner"
    )
    early_runs = lookup_join(
        runs.select("run_id", "started_at", *slot_keys), slots, slot_keys, ["run_id"]
    ).filter("all_ready_at IS NULL OR all_ready_at > started_at")
    ready_gates = gates.filter(F.col("ready_at").isNotNull())
    run_counts = aggregate_as_of(
        early_runs,
        ready_gates,
        slot_keys,
        "started_at",
        "ready_at",
        F.sum,
        F.lit(1),
        "passed",
    )
    not_passed = F.col("gates") - F.coalesce("passed", F.lit(0))
    return run_counts.select(
        "run_id", "gates", not_passed.alias("not_passed"), "all_ready_at"
    )
