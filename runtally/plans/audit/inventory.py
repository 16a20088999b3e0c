"""Read-only inspection of a source's tables through the catalog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runtally.operators.counting import count_tables, count_table
from runtally.period import PERIOD_END
from runtally.sinks.catalog import stamp_load_time
from runtally.sources.catalog import table_scan
from runtally.sources.schemas import SCHEMAS
from runtally.sources.tables import tables_as_views

# The warehouse tables to count by default.
WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def table_contents(
    spark: SparkSession, source: str, *, table: str = "table_counts"
) -> DataFrame:
    """Return all rows of the named table, which defaults to the control table."""
    with tables_as_views(spark, source, [table]):
        return table_scan(spark, table)


def table_size(
    spark: SparkSession, source: str, *, table: str = "run_lines"
) -> DataFrame:
    """Return the exact row count of one table."""
    with tables_as_views(spark, source, [table]):
        return count_table(spark, table)


def warehouse_sizes(
    spark: SparkSession, source: str, *, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return each table's exact row count. An unreadable table raises instead of counting as 0."""
    with tables_as_views(spark, source, set(tables)):
        return count_tables(spark, tables)


def platform_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts of the platform tables, all timestamped with the time counting finished."""
    return stamp_load_time(warehouse_sizes(spark, source, tables=list(SCHEMAS)))


def closing_sizes(
    spark: SparkSession, source: str, *, at: datetime = PERIOD_END
) -> DataFrame:
    """Return :func:`platform_sizes` for a completed period, timestamped with the period's end."""
    return stamp_load_time(platform_sizes(spark, source), at=at)
