"""Row-level reconciliation of a replica against its source.

Detects missing, duplicated and modified rows, even when the row counts match. A single scan of both
tables sums row fingerprints by group, shuffling only a few aggregates per group. Only groups whose
counts or checksums differ are reread and compared row by row, so the additional cost scales with the
mismatched groups. The probability of a checksum collision hiding a difference is about 2**-64.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.functions.equality import to_comparable, fingerprint
from runtally.operators.counting import STRICT_READS
from runtally.operators.joins import lookup_join, materialize_for_size_stats
from runtally.session import session_settings
from runtally.sinks.catalog import overwrite_snapshot
from runtally.sources.catalog import table_scan
from runtally.workspace import materialize

_COUNT_COLUMNS = ("source_count", "replica_count")


def _get_column_types(df: DataFrame) -> dict[str, str]:
    return {name.lower(): dtype for name, dtype in df.dtypes}


def _union_source_and_replica(
    source: DataFrame, replica: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union both tables as ``(key, value, row, in_source)``, with the group key and value normalized for comparison."""
    normalized = {
        field.name: to_comparable(F.col("row")[field.name], field.dataType)
        for field in source.schema
    }
    value = F.struct(*[column.alias(name) for name, column in normalized.items()])
    row = F.struct(*[F.col(quoted(name)).alias(name) for name in source.columns]).alias(
        "row"
    )
    combined = source.select(row, F.lit(True).alias("in_source")).union(
        replica.select(row, F.lit(False))
    )
    # Struct fields are compared null-safely. With no grouping columns, all rows form a single group.
    key = (
        F.struct(*[F.col("value")[name].alias(name) for name in by]) if by else F.lit(0)
    )
    return combined.withColumn("value", value).withColumn("key", key)


def _count_aggregates() -> list[Column]:
    return [
        F.count_if("in_source").alias(_COUNT_COLUMNS[0]),
        F.count_if(~F.col("in_source")).alias(_COUNT_COLUMNS[1]),
    ]


def _group_totals(combined: DataFrame) -> DataFrame:
    """Count source and replica rows per group, setting ``is_suspect`` if counts or checksums differ."""
    row_hash = fingerprint(F.col("value"), combined.schema["value"].dataType).cast(
        "decimal(20, 0)"
    )
    checksum_diff = F.sum(F.when(F.col("in_source"), row_hash).otherwise(-row_hash))
    totals = combined.groupBy("key").agg(
        *_count_aggregates(), (checksum_diff != 0).alias("is_suspect")
    )
    return totals.withColumn(
        "is_suspect", F.expr("is_suspect OR source_count != replica_count")
    )


def _find_mismatched_rows(combined: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``key``, ``row`` and both counts for rows whose number of occurrences differs between the tables."""
    suspect_keys = materialize_for_size_stats(totals.filter("is_suspect").select("key"))
    dtypes = dict(combined.dtypes)
    # Most rows need no normalization, so reuse the value column to avoid shuffling the data twice.
    row = F.col("value") if dtypes["value"] == dtypes["row"] else F.any_value("row")
    grouped = lookup_join(
        combined, suspect_keys, ["key"], ["value"], "left_semi"
    ).groupBy("key", "value")
    return (
        grouped.agg(row.alias("row"), *_count_aggregates())
        .filter("source_count != replica_count")
        .drop("value")
    )


def reconcile_tables(
    spark: SparkSession,
    source_table: str,
    replica_table: str,
    by: Sequence[str],
    differences_table: str,
) -> DataFrame:
    """Compare a replica with its source row by row and return a summary grouped by the ``by`` columns.

    Each group reports ``source_count``, ``replica_count``, the replica's missing (``n_missing``) and
    extra (``n_extra``) rows including duplicates, and a ``verdict``: ``equal``, ``count_differs``,
    or ``content_differs`` if only the counts match. A modified row counts as one missing and one
    extra. Comparisons are null-safe, and strings must match exactly.

    Mismatched rows are written to ``differences_table`` with their occurrence count on each side.
    That table is created if missing and overwritten otherwise. Columns are matched by name. Raises
    ``ValueError`` before writing anything if column names or types differ between the tables, or
    if ``differences_table`` has an incompatible schema.
    """
    source = table_scan(spark, source_table)
    replica = table_scan(spark, replica_table)
    if schema_diff := sorted(
        {
            name
            for name, _ in _get_column_types(source).items()
            ^ _get_column_types(replica).items()
        }
    ):
        raise ValueError(
            f"{source_table} and {replica_table} differ in the columns {', '.join(schema_diff)}"
        )
    if _get_column_types(source).keys() & _COUNT_COLUMNS:
        raise ValueError(f"No column may be named {' or '.join(_COUNT_COLUMNS)}")
    is_new_table = not spark.catalog.tableExists(differences_table)
    expected_types = _get_column_types(source) | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    if (
        not is_new_table
        and _get_column_types(spark.table(differences_table)) != expected_types
    ):
        raise ValueError(
            f"{differences_table} is not a table of differences for {source_table}"
        )

    combined = _union_source_and_replica(source, replica, by)
    with session_settings(spark, STRICT_READS):
        totals = materialize(_group_totals(combined))
        mismatches = materialize(_find_mismatched_rows(combined, totals))
    if is_new_table:
        mismatches.select("row.*", *_COUNT_COLUMNS).write.saveAsTable(
            differences_table, format="parquet"
        )
    else:
        overwrite_snapshot(
            mismatches.select("row.*", *_COUNT_COLUMNS), differences_table
        )

    mismatch_counts = mismatches.groupBy("key").agg(
        F.expr("sum(greatest(source_count - replica_count, 0)) AS n_missing"),
        F.expr("sum(greatest(replica_count - source_count, 0)) AS n_extra"),
    )
    verdict = (
        F.when(F.col("source_count") != F.col("replica_count"), "count_differs")
        .when(F.col("n_missing") > 0, "content_differs")
        .otherwise("equal")
    )
    report = totals.join(mismatch_counts, "key", "left").fillna(
        0, ["n_missing", "n_extra"]
    )
    group_columns = [F.col("key")[name].alias(name) for name in by]
    return report.select(
        *group_columns,
        *_COUNT_COLUMNS,
        "n_missing",
        "n_extra",
        verdict.alias("verdict"),
    )
