"""Incremental audit of date-partitioned tables that recounts only changed partitions."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally import filesystem
from runtally.frames import create_local_dataframe, quoted, union_all
from runtally.session import map_concurrently
from runtally.sinks.catalog import stamp_load_time
from runtally.sinks.keyed import KeyedTable, upsert_by
from runtally.sources.catalog import describe_table, table_scan
from runtally.workspace import materialize

# Tables are listed and counted in batches of this size to bound the size of the query plan.
TABLES_PER_PASS = 64

_KEY = ("table_name", "load_date")
_SCHEMA = "table_name string, load_date date, count bigint, insert_ts timestamp_ntz, fingerprint bigint"
_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint"
_DATE_PARTITION_PATTERN = "/load_date=([^/]*)/[^/]*$"


def _list_data_files(spark: SparkSession, table: str, qualified_name: str) -> DataFrame:
    """List data files with a hash of their path, size and modification time, without opening them."""
    layout = describe_table(spark, qualified_name)
    if layout.partition_columns != ["load_date"]:
        raise ValueError(f"{qualified_name} is not partitioned by load_date")
    if filesystem.exists(spark, layout.location):
        files = spark.read.format("binaryFile").load(
            layout.location, recursiveFileLookup=True
        )
    else:
        files = create_local_dataframe(spark, [], _FILES_SCHEMA)
    return files.select(
        F.lit(table).alias("table_name"),
        F.regexp_extract("path", _DATE_PARTITION_PATTERN, 1)
        .try_cast("date")
        .alias("load_date"),
        F.xxhash64("path", "length", "modificationTime").alias("now"),
    )


def _aggregate_in_passes(
    spark: SparkSession, scan: Callable, tables: Sequence, agg_expr: Column
) -> DataFrame:
    """Compute ``agg_expr`` per partition over each table's ``scan``, materializing each batch."""
    batch_results = []
    for start in range(0, len(tables), TABLES_PER_PASS):
        scans = map_concurrently(spark, scan, tables[start : start + TABLES_PER_PASS])
        batch_results.append(materialize(union_all(scans).groupBy(*_KEY).agg(agg_expr)))
    return union_all(batch_results)


def _find_changed_partitions(files: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return partitions whose files changed since the last count; deleted ones have a null fingerprint."""
    previous_fingerprints = stored_counts.select(
        *_KEY, F.col("fingerprint").alias("before")
    )
    return (
        files.unionByName(previous_fingerprints, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(F.bit_xor("now").alias("fingerprint"), F.max("before").alias("before"))
        .filter(~F.col("fingerprint").eqNullSafe(F.col("before")))
        .drop("before")
    )


def _recount(
    spark: SparkSession,
    qualified_names: Mapping[str, str],
    changed_partitions: DataFrame,
) -> DataFrame | None:
    """Count rows in the changed partitions, filtering by date so that all others are pruned."""
    load_date = F.col("load_date")

    def scan_changed_partitions(change: tuple[str, str, bool]) -> DataFrame:
        table, dates, has_null_date = change
        is_changed = F.expr(f"load_date IN ({dates or 'NULL'})") | (
            load_date.isNull() & F.lit(has_null_date)
        )
        df = table_scan(spark, qualified_names[table]).filter(is_changed)
        return df.select(F.lit(table).alias("table_name"), load_date)

    date_literal = F.concat(F.lit("DATE '"), load_date.cast("string"), F.lit("'"))
    changes_by_table = changed_partitions.groupBy("table_name").agg(
        F.concat_ws(", ", F.collect_list(date_literal)), F.bool_or(load_date.isNull())
    )
    if not (changes := changes_by_table.collect()):
        return None
    return (
        _aggregate_in_passes(
            spark, scan_changed_partitions, changes, F.count(F.lit(1)).alias("count")
        )
        .unionByName(changed_partitions, allowMissingColumns=True)
        .groupBy(*_KEY)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
            F.max("fingerprint").alias("fingerprint"),
        )
    )


def audit_partitions(
    spark: SparkSession,
    database: str,
    tables: Sequence[str],
    output: str,
    at: datetime | None = None,
) -> DataFrame:
    """Upsert row counts per table and ``load_date`` into ``output`` and return the nonzero ones.

    A partition is recounted, and timestamped with ``at``, if any of its files was added, removed or
    modified since its last count. Files are listed before rows are counted, so a file that arrives
    in between triggers another recount on the next run. A null date is treated as a regular
    partition. The control table is compared and updated once, regardless of the number of tables.
    """
    control_table = KeyedTable(spark, f"{output}/partition_counts", _SCHEMA)
    qualified_names = {table: f"{database}.{quoted(table)}" for table in tables}
    if qualified_names:
        fingerprint = F.bit_xor("now").alias("now")
        files = _aggregate_in_passes(
            spark,
            lambda table: _list_data_files(spark, table, qualified_names[table]),
            list(qualified_names),
            fingerprint,
        )
        requested_tables = create_local_dataframe(
            spark, ([table] for table in qualified_names), "table_name string"
        )
        stored_counts = control_table.read().join(
            requested_tables, "table_name", "left_semi"
        )
        counts = _recount(
            spark,
            qualified_names,
            materialize(_find_changed_partitions(files, stored_counts)),
        )
        if counts is not None:
            control_table.upsert(stamp_load_time(counts, at=at), upsert_by(*_KEY))
    return control_table.read().filter(F.col("count") > 0).drop("fingerprint")
