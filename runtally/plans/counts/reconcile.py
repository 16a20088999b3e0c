"""Reconciliation of audited counts against source tables and the row counts reported by loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.operators.graph import resolve_roots
from runtally.operators.joins import lookup_join
from runtally.operators.matching import filter_by_keyword
from runtally.operators.ordered import as_of_join
from runtally.operators.readings import get_nonzero_readings, with_baseline
from runtally.operators.runs import with_status
from runtally.session import session_settings
from runtally.sources.tables import read_table
from runtally.workspace import materialize


def _get_paired_readings(
    table_counts: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nonzero readings of the replicas (with ``source_name``) and of their sources.

    The history is shuffled once by table name, and that partitioning is reused to filter out other
    tables, aggregate the readings and join the source names. The shuffle hash join only builds a
    hash table of each partition's names and avoids a sort.
    """
    source_names = pairs.select(F.col("source_name").alias("table_name")).distinct()
    table_names = materialize(
        pairs.unionByName(source_names, allowMissingColumns=True)
    ).hint("shuffle_hash")
    readings = get_nonzero_readings(
        table_counts.join(table_names, "table_name", "left_semi")
    )
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    with session_settings(
        pairs.sparkSession, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        paired_readings = materialize(readings.join(table_names, "table_name"))
    is_replica = F.col("source_name").isNotNull()
    return paired_readings.filter(is_replica), paired_readings.filter(~is_replica).drop(
        "source_name"
    )


def copy_count_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Return the audits in which a replica and its source had different nonzero counts.

    ``in_step_at`` is the latest earlier audit at which the source had the replica's current count.
    If it is set, replication lag is the likely cause; otherwise the replica has lost or gained rows.
    """
    table_counts = read_table(spark, source, "table_counts")
    pairs = (
        read_table(spark, source, "catalog_tables")
        .filter(F.col("copy_of").isNotNull())
        .select("table_name", F.col("copy_of").alias("source_name"))
    )
    replica_readings, source_readings = _get_paired_readings(table_counts, pairs)
    source_counts = source_readings.toDF("source_name", "insert_ts", "source_count")
    paired_counts = lookup_join(
        replica_readings, source_counts, ["source_name", "insert_ts"], ["table_name"]
    )
    mismatches = materialize(
        paired_counts.filter(F.col("count") != F.col("source_count"))
    )
    # Collects at most one timestamp per audit, regardless of how many replicas a source has.
    source_history = (
        source_readings.toDF("source_name", "insert_ts", "count")
        .join(
            mismatches.select("source_name", "count").distinct(),
            ["source_name", "count"],
            "left_semi",
        )
        .groupBy("source_name", "count")
        .agg(F.collect_list("insert_ts").alias("held_at"))
    )
    last_match_ts = F.array_max(F.filter("held_at", lambda ts: ts < F.col("insert_ts")))
    return lookup_join(
        mismatches, source_history, ["source_name", "count"], ["table_name"], "left"
    ).select(
        "table_name",
        "insert_ts",
        "source_name",
        "count",
        "source_count",
        (F.col("count") - F.col("source_count")).alias("difference"),
        last_match_ts.alias("in_step_at"),
    )


def copy_origin_counts(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each replica to the origin of its replication chain and compare their latest nonzero counts."""
    catalog = read_table(spark, source, "catalog_tables").select(
        "table_name", "copy_of"
    )
    lineage = resolve_roots(catalog.toDF("node", "parent")).toDF(
        "table_name", "state", "origin", "hops"
    )
    latest_counts = (
        get_nonzero_readings(read_table(spark, source, "table_counts"))
        .groupBy("table_name")
        .agg(F.max_by("count", "insert_ts").alias("count"))
    )
    origin_counts = latest_counts.toDF("origin", "origin_count")
    return (
        lookup_join(lineage, origin_counts, ["origin"], ["table_name"], "left")
        .join(latest_counts, "table_name", "left")
        .select(*lineage.columns, "count", "origin_count")
        .withColumn("behind", F.col("origin_count") - F.col("count"))
    )


def _extract_reported_counts(lines: DataFrame) -> DataFrame:
    """Parse ``rows=N`` from each run's last ``rows=`` line into ``(run_id, number)``, with null if invalid."""
    last_line = F.max_by("line", "line_no")
    value_text = F.substr(last_line, F.instr(last_line, "rows=") + len("rows="))
    reported_count = F.regexp_extract(
        value_text, r"\A([0-9]{1,12})(?: |\z)", 1
    ).try_cast("bigint")
    return (
        filter_by_keyword(lines, "rows=")
        .groupBy("run_id")
        .agg(reported_count.alias("number"))
    )


def reported_vs_audited_rows(spark: SparkSession, source: str) -> DataFrame:
    """Compare audited growth with the row counts reported by loads, per target table and audit.

    A load is a successful run of a command for that table that ended since the previous nonzero
    reading. ``difference`` is null if any of those loads did not report a row count.
    """
    commands = read_table(spark, source, "tasks").filter(
        (F.col("kind") == "command") & F.col("table_name").isNotNull()
    )
    intervals = (
        with_baseline(get_nonzero_readings(read_table(spark, source, "table_counts")))
        .filter(F.col("previous_ts").isNotNull())
        .join(commands.select("table_name").distinct(), "table_name", "left_semi")
        .withColumn("audited", F.col("count") - F.col("previous_count"))
    )
    finished_runs = read_table(spark, source, "task_runs").filter(
        "exit_code = 0 AND ended_at IS NOT NULL"
    )
    loads = (
        with_status(finished_runs, commands, "table_name")
        .filter("status = 'success' AND table_name IS NOT NULL")
        .select("run_id", "table_name", "ended_at")
    )
    bounds = intervals.select("table_name", "previous_ts", "insert_ts")
    load_totals = (
        as_of_join(
            loads, bounds, ["table_name"], "ended_at", "previous_ts", inclusive=False
        )
        .filter("ended_at <= insert_ts")
        .join(
            _extract_reported_counts(read_table(spark, source, "run_lines")),
            "run_id",
            "left",
        )
        .groupBy("table_name", "insert_ts")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.count_if(F.col("number").isNull()).alias("unreported"),
            F.sum("number").alias("reported"),
        )
    )
    return (
        intervals.select("table_name", "insert_ts", "audited")
        .join(load_totals, ["table_name", "insert_ts"], "left")
        .fillna(0, ["loads", "unreported", "reported"])
        .withColumn(
            "difference",
            F.when(F.col("unreported") == 0, F.col("audited") - F.col("reported")),
        )
    )
