"""Idempotent ingestion of shipped log lines into tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runtally import filesystem
from runtally.functions.text import trim_end
from runtally.functions.times import timestamp_literal
from runtally.operators.matching import last_match, join_lines_to_runs
from runtally.period import PERIOD_END
from runtally.sinks.folders import truncate_partition, read_folder, write_partitions
from runtally.sinks.keyed import KeyedTable, id_shard
from runtally.sources.tables import read_checked_table, read_table
from runtally.workspace import output_folder

_LINES_SCHEMA = (
    "run_id bigint, line_no bigint, task_id bigint, run_day date, line string, copies bigint, "
    "reason string"
)
_RESULTS_SCHEMA = (
    "run_id bigint, line_no bigint, output string, first_load int, changed_load int"
)

DAILY_CUTOFFS = tuple(PERIOD_END - timedelta(days=days) for days in (3, 2, 1))


def ingest_run_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write trimmed, deduplicated log lines partitioned by run date and return all stored lines.

    Valid lines go to ``output/lines/table=clean``, and lines flagged ``unknown_run`` or ``no_text``
    go to ``output/lines/table=quarantine``, in a single write. A load overwrites the dates it covers
    in both tables, so a line is removed from quarantine once its run is known.
    """
    lines = read_checked_table(spark, source, "run_lines").select(
        "run_id",
        "line_no",
        F.col("run_started_at").cast("date").alias("run_day"),
        "line",
    )
    runs = read_checked_table(spark, source, "task_runs").select("run_id", "task_id")
    quarantine_reason = F.when(F.col("task_id").isNull(), "unknown_run").when(
        F.col("line").isNull(), "no_text"
    )
    observation = Observation()
    rows = (
        join_lines_to_runs(lines, runs, "left")
        .groupBy(
            "run_id", "line_no", "task_id", "run_day", trim_end("line").alias("line")
        )
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("reason", quarantine_reason)
        .withColumn(
            "table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
        )
        .hint("rebalance", "table", "run_day")
        .observe(
            observation, F.collect_set(F.struct("table", "run_day")).alias("partitions")
        )
    )
    path = f"{output_folder(spark, output, 'ingest_run_lines')}/lines"
    write_partitions(rows, path, "table", "run_day")

    written_partitions = {
        tuple(partition) for partition in observation.get["partitions"]
    }
    affected_partitions = {
        (table, day)
        for _, day in written_partitions
        for table in ("clean", "quarantine")
    }
    for table, day in affected_partitions - written_partitions:
        stale_path = f"{path}/table={table}/run_day={day}"
        if filesystem.exists(spark, stale_path):
            truncate_partition(
                spark, stale_path, rows.drop("table", "run_day").schema.toDDL()
            )
    return read_folder(spark, path, _LINES_SCHEMA)


def _keep_last_result(rows: DataFrame) -> DataFrame:
    """Keep the result with the highest line number per run, breaking ties by earliest load."""
    sort_key = F.struct("line_no", -F.col("changed_load"))
    last_result = F.max_by(F.struct("line_no", "output", "changed_load"), sort_key)
    return (
        rows.groupBy("run_id")
        .agg(last_result.alias("best"), F.min("first_load").alias("first_load"))
        .select("run_id", "best.*", "first_load")
    )


def merge_load(
    spark: SparkSession,
    lines: DataFrame,
    load_id: int,
    output: str,
    keyword: str = "RESULT",
) -> DataFrame:
    """Upsert the results of one numbered load into ``output/last_results`` and return that table.

    Reads only the load and the stored results of its runs. The merge is idempotent and can be
    retried after an interruption.
    """
    results_table = KeyedTable(
        spark, f"{output}/last_results", _RESULTS_SCHEMA, id_shard("run_id")
    )
    updates = last_match(lines, ["run_id"], "line_no", keyword).withColumns(
        {
            "first_load": F.lit(load_id),
            "changed_load": F.when(F.col("line_no").isNotNull(), load_id),
        }
    )
    results_table.upsert(updates, _keep_last_result)
    return results_table.read()


def merge_late_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "RESULT",
    cuts: Sequence[datetime] = DAILY_CUTOFFS,
) -> DataFrame:
    """Return each run's last keyword line, merging incremental loads split at ``cuts`` by ``shipped_at``.

    ``first_load`` is the load in which the run first appeared, and ``changed_load`` is the load that
    delivered the selected line.
    """
    output_dir = output_folder(spark, output, "merge_late_lines")
    lines = read_table(spark, source, "run_lines")
    shipped_at = F.col("shipped_at")
    for load_id, (start, end) in enumerate(zip([None, *cuts], [*cuts, None]), 1):
        batch = lines.filter(shipped_at >= timestamp_literal(start)) if start else lines
        batch = batch.filter(shipped_at < timestamp_literal(end)) if end else batch
        results = merge_load(spark, batch, load_id, output_dir, keyword)
    return results
