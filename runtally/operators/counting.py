"""Exact row counts of catalog tables.

Counts read no columns. Tables are batched into union plans whose branches Spark runs
concurrently, and only one count per table is collected to the driver.
"""

from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe, union_all
from runtally.session import map_concurrently, session_settings
from runtally.sources.catalog import table_scan

# Planning time is superlinear in the number of branches, so long lists are split into concurrent plans.
TABLES_PER_PLAN = 16
MAX_CONCURRENT_PLANS = 4

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_NOT_FOUND_ERRORS = ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")

# Ignoring corrupt or missing files would silently undercount a table.
STRICT_READS = {
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
}


class UnreadableTableError(RuntimeError):
    """Raised when some tables cannot be counted; ``names`` lists them."""

    def __init__(self, names: Sequence[str]):
        super().__init__("Cannot read " + ", ".join(map(repr, names)))
        self.names = list(names)


def count_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a lazy ``(table_name, count)`` for one table, counting duplicate and all-null rows."""
    return table_scan(spark, name).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("count")
    )


def try_each(
    spark: SparkSession, call: Callable[[str], object], names: Sequence[str]
) -> dict:
    """Run ``call`` on the names concurrently, mapping each name to its result or Spark error."""

    def try_call(name: str):
        try:
            return call(name)
        except _SPARK_ERRORS as error:
            return error

    return dict(zip(names, map_concurrently(spark, try_call, names)))


def _count_group(
    spark: SparkSession, names: Sequence[str]
) -> dict[str, int | Exception]:
    results = try_each(spark, lambda name: count_table(spark, name), names)
    plans = {
        name: plan for name, plan in results.items() if isinstance(plan, DataFrame)
    }
    if not plans:
        return results
    try:
        return results | dict(union_all(list(plans.values())).collect())
    except _SPARK_ERRORS:
        # One corrupt file fails the whole union, so retry each table to isolate the failure.
        return results | try_each(
            spark, lambda name: plans[name].collect()[0][1], list(plans)
        )


def _count(spark: SparkSession, names: Sequence[str]) -> dict[str, int | Exception]:
    if isinstance(names, str):
        raise TypeError("names must be a list of table names")
    unique_names = list(dict.fromkeys(names))
    starts = range(0, len(unique_names), TABLES_PER_PLAN)
    groups = [unique_names[start : start + TABLES_PER_PLAN] for start in starts]
    with session_settings(spark, STRICT_READS):
        group_results = map_concurrently(
            spark, partial(_count_group, spark), groups, MAX_CONCURRENT_PLANS
        )
    return {name: result for group in group_results for name, result in group.items()}


def count_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return ``(table_name, count)`` for each name, or raise :class:`UnreadableTableError` if any fails."""
    results = _count(spark, names)
    failed = [name for name, result in results.items() if isinstance(result, Exception)]
    if failed:
        raise UnreadableTableError(failed) from results[failed[0]]
    rows = [(name, results[name]) for name in names]
    return create_local_dataframe(spark, rows, "table_name string, count bigint")


def count_tables_with_status(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return ``(table_name, count, status)`` for each name, isolating failures per table.

    ``status`` is ``ok``, ``missing`` for an unknown table or database, or ``error`` for a
    malformed name or unreadable data. The count is 0 for ``missing`` and ``error``.
    """

    def to_row(name: str, result: int | Exception) -> tuple:
        if not isinstance(result, Exception):
            return name, result, "ok"
        is_missing = (
            isinstance(result, AnalysisException)
            and result.getCondition() in _NOT_FOUND_ERRORS
        )
        return name, 0, "missing" if is_missing else "error"

    results = _count(spark, names)
    rows = [to_row(name, results[name]) for name in names]
    return create_local_dataframe(
        spark, rows, "table_name string, count bigint, status string"
    )
