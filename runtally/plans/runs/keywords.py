"""Result line parsing and keyword match checks for successful runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import trim_end
from runtally.operators.matching import find_run_matches, with_result_line
from runtally.operators.runs import successful_runs
from runtally.sources.tables import read_tables


def result_fields(spark: SparkSession, source: str) -> DataFrame:
    """Parse the ``name=value`` pairs in each result line, adding ``number`` for integer values.

    Fields are separated by spaces. If a name repeats, its last value is kept.
    """
    runs, tasks, lines = read_tables(spark, source, "task_runs", "tasks", "run_lines")
    results = with_result_line(successful_runs(runs, tasks), tasks, lines)
    field, value = F.col("field"), F.col("value")
    return (
        results.select(
            "run_id", F.posexplode(F.split("output", " ")).alias("place", "field")
        )
        .filter(field.rlike(r"\A[A-Za-z_]+="))
        .groupBy("run_id", F.substring_index(field, "=", 1).alias("name"))
        .agg(F.max_by(F.substr(field, F.instr(field, "=") + 1), "place").alias("value"))
        .withColumn(
            "number",
            F.when(value.rlike(r"\A-?[0-9]{1,18}\z"), value.try_cast("bigint")),
        )
    )


def keyword_health(spark: SparkSession, source: str) -> DataFrame:
    """Count each task's successful runs whose logs have zero, one or multiple distinct result lines.

    Runs without log lines are excluded. A run without a match still succeeds, so a misconfigured
    keyword fails silently. ``case_only`` counts runs that match only when ASCII case is ignored.
    """
    runs, tasks, lines = read_tables(spark, source, "task_runs", "tasks", "run_lines")
    runs = successful_runs(runs, tasks).select("run_id", "task_id", "keyword")
    # Compare results by 64-bit hash to avoid sorting or shuffling text.
    trimmed = trim_end("line")
    hashes_equal = F.col("agree")
    result_hash = F.when(trimmed.contains(F.col("keyword")), F.xxhash64(trimmed)).alias(
        "result"
    )
    matches = (
        find_run_matches(lines, runs, tasks, any_case=True)
        .select("run_id", "keyword", result_hash)
        .groupBy("run_id", "keyword")
        .agg(
            (F.min("result") == F.max("result")).alias("agree"),
            F.lit(True).alias("in_any_case"),
        )
    )
    return (
        runs.join(lines.select("run_id").distinct(), "run_id", "left_semi")
        .join(matches, ["run_id", "keyword"], "left")
        .groupBy("task_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(hashes_equal.isNull()).alias("no_match"),
            F.count_if(hashes_equal.isNull() & F.col("in_any_case")).alias("case_only"),
            F.count_if(hashes_equal).alias("one_value"),
            F.count_if(~hashes_equal).alias("many_values"),
        )
    )
