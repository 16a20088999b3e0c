"""Approximate distinct counts and frequent messages in logs, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import normalize_message
from runtally.operators.runs import with_task
from runtally.sinks.folders import replace_partitions
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import output_folder

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# This many counters bound the frequency error to 0.022% of the total line count.
_TRACKED_MESSAGES = 10_000
_MERGE_TASKS = 512


def estimate_distinct_lines(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct line estimates per workflow and day, per workflow and overall."""
    level = F.when(F.grouping("workflow") == 1, "all").when(
        F.grouping("day") == 1, "workflow"
    )
    return (
        daily_sketches.rollup("workflow", "day")
        .agg(
            level.otherwise("day").alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_lines"),
        )
        .select("level", "workflow", "day", "distinct_lines")
    )


def approx_distinct_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each workflow's distinct line count, per shipping day and overall.

    Writes daily HyperLogLog sketches to ``output/daily_sketches``, which
    :func:`estimate_distinct_lines` can merge for any period. Line text is never shuffled.
    """
    # Hash the lines first because the sketch ignores empty strings.
    run_sketches = (
        read_table(spark, source, "run_lines")
        .filter(F.col("line").isNotNull())
        .groupBy("run_id", F.col("shipped_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("line"), _HLL_BITS).alias("sketch"))
    )
    runs = with_task(*read_tables(spark, source, "task_runs", "tasks"), "workflow")
    daily_sketches = (
        run_sketches.join(runs, "run_id", "left")
        .groupBy("workflow", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    folder = output_folder(spark, output, "approx_distinct_lines")
    return estimate_distinct_lines(
        replace_partitions(daily_sketches, f"{folder}/daily_sketches", "day")
    )


def approx_frequent_messages(
    spark: SparkSession, source: str, *, share: float = 0.0045
) -> DataFrame:
    """Find messages, with numbers masked, estimated to make up at least ``share`` of all lines.

    Redeliveries are counted because they add to log volume. Each Spark task builds a frequent-items
    sketch, so the long tail of rare messages is never shuffled. Sketches are merged in two stages.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(
            "share must be from 0.001 to 1, to stay well above the sketch's error"
        )
    sketches = (
        read_table(spark, source, "run_lines")
        .filter(F.col("line").isNotNull())
        .select(
            normalize_message("line").alias("message"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(message, {_TRACKED_MESSAGES})").alias(
                "sketch"
            ),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    # Group by a constant: a global aggregate would run on empty input, which the sketch merge cannot handle.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_MESSAGES})").alias("sketch"),
        F.sum("lines").alias("lines"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")
    return (
        merged.select("lines", F.inline(top_k))
        .filter(F.col("count") >= share * F.col("lines"))
        .select(F.col("item").alias("message"), F.col("count").alias("estimate"))
    )
