"""Schedule adherence, missed slots and overlapping runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import (
    MINUTE,
    SECOND,
    add_micros,
    micros_between,
    minute_bucket,
    timestamp_literal,
    seconds_between,
)
from runtally.operators.joins import lookup_join
from runtally.operators.ordered import with_running_aggregate
from runtally.period import PERIOD_END, PERIOD_START
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize

_SLOTS_PER_BLOCK = 1024


def _generate_due_slots(
    periods: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Generate ``(task_id, slot)`` for each schedule period's slots in ``[start, end)``.

    The first slot in range is computed directly, without generating earlier ones. Slots are
    repartitioned in blocks before being exploded, since a few periods can expand to many rows.
    """
    step = F.when(
        F.col("every_minutes") > 0, F.col("every_minutes").cast("bigint") * MINUTE
    )
    lower_bound = F.greatest("first_slot", timestamp_literal(start))
    first_due = add_micros(
        lower_bound, F.pmod(micros_between(lower_bound, "first_slot"), step)
    )
    span = micros_between(first_due, F.least("ends_at", timestamp_literal(end)))
    last_index = F.when(span > 0, F.call_function("div", span - 1, step))
    blocks = periods.select(
        "task_id",
        first_due.alias("first"),
        step.alias("step"),
        last_index.alias("last"),
    )
    blocks = blocks.withColumn(
        "block", F.explode(F.sequence(F.lit(0), "last", F.lit(_SLOTS_PER_BLOCK)))
    )
    n_partitions = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_indices = F.sequence(
        "block", F.least(F.col("block") + (_SLOTS_PER_BLOCK - 1), "last")
    )
    return (
        blocks.repartition(n_partitions, "task_id", "first", "block")
        .withColumn("number", F.explode(slot_indices))
        .select(
            "task_id",
            add_micros("first", F.col("number") * F.col("step")).alias("slot"),
        )
    )


def schedule_adherence(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END
) -> DataFrame:
    """Count due and missed slots per task and day, based on the declared schedules.

    Also detects tasks that stopped running or never ran. Each slot in ``[start, end)`` counts once,
    even if several periods declare it. A slot is served if it has any run or wait, regardless of
    outcome. ``n_unscheduled`` counts slots that were served but not due. A period with no interval,
    or one that ends before it starts, has no due slots.
    """
    periods, runs, waits = read_tables(
        spark, source, "task_schedules", "task_runs", "waits"
    )
    served_slots = runs.select("task_id", "scheduled_for").union(
        waits.select("task_id", "scheduled_for")
    )
    slot = F.col("slot")
    is_due = F.col("is_due")
    is_served = F.col("is_served")
    served_slots = served_slots.toDF("task_id", "slot").filter(
        (slot >= timestamp_literal(start)) & (slot < timestamp_literal(end))
    )
    slots = (
        _generate_due_slots(periods, start, end)
        .withColumn("declared", F.lit(True))
        .union(served_slots.withColumn("declared", F.lit(False)))
        .groupBy("task_id", "slot")
        .agg(
            F.bool_or("declared").alias("is_due"),
            F.bool_or(~F.col("declared")).alias("is_served"),
        )
    )
    return slots.groupBy("task_id", slot.cast("date").alias("day")).agg(
        F.count_if(is_due).alias("n_due"),
        F.count_if(~is_served).alias("n_missed"),
        F.count_if(~is_due).alias("n_unscheduled"),
        F.min(F.when(~is_served, slot)).alias("first_missed"),
        F.max(F.when(~is_served, slot)).alias("last_missed"),
    )


def missed_slots(
    spark: SparkSession, source: str, *, min_evidence: int = 3
) -> DataFrame:
    """Find ranges of consecutive slots in which a task never ran and so recorded no failure.

    ``interval_s`` is inferred as the most frequent gap between a task's slots (the shortest on a
    tie) and must occur at least ``min_evidence`` times. Only gaps between two runs are detected;
    for tasks with declared schedules, :func:`schedule_adherence` also finds the other missed slots.
    """
    slots = (
        read_table(spark, source, "task_runs")
        .select("task_id", "scheduled_for")
        .distinct()
    )
    slot = F.col("scheduled_for")
    order_columns = ["scheduled_for"]
    slots = with_running_aggregate(
        slots,
        "previous",
        F.max,
        slot,
        ["task_id"],
        order_columns,
        minute_bucket(slot),
        inclusive=False,
    )
    gaps = materialize(
        slots.filter("previous IS NOT NULL").select(
            "task_id", "previous", micros_between("previous", slot).alias("step")
        )
    )
    intervals = (
        gaps.groupBy("task_id", "step")
        .count()
        .filter(F.col("count") >= min_evidence)
        .groupBy("task_id")
        .agg(F.min_by("step", F.struct(-F.col("count"), "step")).alias("interval"))
    )
    interval = F.col("interval")
    n_missed = F.call_function("div", F.col("step") - 1, interval)
    return (
        lookup_join(gaps, intervals, ["task_id"], ["previous"])
        .filter(n_missed > 0)
        .select(
            "task_id",
            add_micros("previous", interval).alias("first_missed"),
            add_micros("previous", interval * n_missed).alias("last_missed"),
            n_missed.alias("missed"),
            (interval / SECOND).alias("interval_s"),
        )
    )


def overlapping_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find runs that started before an earlier run of the same task ended, risking a duplicate load.

    ``other_run_id`` is the earlier run that ended last, ``overlap_s`` seconds after this run
    started. A run with no end time never overlaps later runs, since it may have crashed long before.
    """
    runs = read_table(spark, source, "task_runs")
    runs = with_running_aggregate(
        runs.select("run_id", "task_id", "started_at", "ended_at"),
        "other",
        F.max,
        F.when(F.col("ended_at").isNotNull(), F.struct("ended_at", "run_id")),
        ["task_id"],
        ["started_at", "run_id"],
        minute_bucket("started_at"),
        inclusive=False,
    )
    return runs.filter("other.ended_at > started_at").select(
        "run_id",
        "task_id",
        "started_at",
        F.col("other.run_id").alias("other_run_id"),
        seconds_between("started_at", "other.ended_at").alias("overlap_s"),
    )
