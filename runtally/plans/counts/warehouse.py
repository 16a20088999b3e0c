"""Audit coverage and growth reports for the tables in the warehouse catalog."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import ascii_lower
from runtally.functions.times import timestamp_literal
from runtally.operators.readings import get_nonzero_readings
from runtally.period import PERIOD_END
from runtally.sources.tables import read_table


def audit_coverage(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = PERIOD_END,
    overdue_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Report the audit state of each catalog table, along with audited names missing from the catalog.

    Audited names are free-form input, so matching ignores ASCII case. ``state`` is ``unlisted``,
    ``dropped``, ``never``, ``overdue`` or ``current``.
    """
    catalog = read_table(spark, source, "catalog_tables").select(
        "table_name", "dropped_at", ascii_lower("table_name").alias("folded")
    )
    audits = (
        read_table(spark, source, "table_counts")
        .filter(F.col("insert_ts") <= timestamp_literal(as_of))
        .select("table_name", "insert_ts")
        .distinct()
        .withColumn("folded", ascii_lower("table_name"))
    )
    aggregates = [
        F.count_distinct("insert_ts").alias("audits"),
        F.max("insert_ts").alias("last_audit"),
    ]

    state = (
        F.when(F.col("dropped_at") <= timestamp_literal(as_of), "dropped")
        .when(F.col("audits").isNull(), "never")
        .when(F.col("last_audit") < timestamp_literal(as_of - overdue_after), "overdue")
        .otherwise("current")
    )
    catalog_coverage = catalog.join(
        audits.groupBy("folded").agg(*aggregates), "folded", "left"
    ).select(
        "table_name",
        F.coalesce("audits", F.lit(0)).alias("audits"),
        "last_audit",
        state.alias("state"),
    )
    unmatched_audits = (
        audits.groupBy("table_name", "folded")
        .agg(*aggregates)
        .join(catalog, "folded", "left_anti")
        .select("table_name", "audits", "last_audit", F.lit("unlisted").alias("state"))
    )
    return catalog_coverage.unionByName(unmatched_audits)


def database_growth(
    spark: SparkSession, source: str, *, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Report week-over-week row growth per team, per database and for the whole warehouse.

    A table's row count is its latest nonzero reading, or 0 if it has none or has been dropped.
    """
    cutoffs = {
        "rows_now": timestamp_literal(as_of),
        "rows_before": timestamp_literal(as_of - timedelta(weeks=1)),
    }

    def latest_count_before(cutoff: Column) -> Column:
        return F.max_by(
            "count", F.when(F.col("insert_ts") < cutoff, F.col("insert_ts"))
        )

    def zero_if_dropped(name: str) -> Column:
        return (
            F.when(F.col("dropped_at") < cutoffs[name], 0)
            .otherwise(F.col(name))
            .alias(name)
        )

    def aggregate_level(df: DataFrame, level: str, *keys: str) -> DataFrame:
        totals = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_tables", *cutoffs)
        ]
        return df.groupBy(*keys).agg(F.lit(level).alias("level"), *totals)

    row_counts = (
        get_nonzero_readings(read_table(spark, source, "table_counts"))
        .groupBy("table_name")
        .agg(
            *[
                latest_count_before(cutoff).alias(name)
                for name, cutoff in cutoffs.items()
            ]
        )
    )
    tables = (
        read_table(spark, source, "catalog_tables")
        .join(row_counts, "table_name", "left")
        .select(
            "db_name",
            "team",
            F.lit(1).alias("n_tables"),
            *map(zero_if_dropped, cutoffs),
        )
    )
    # rollup() would omit the grand total row for an empty catalog. The levels share one shuffle.
    team_totals = aggregate_level(tables, "team", "db_name", "team")
    return (
        team_totals.unionByName(
            aggregate_level(team_totals, "database", "db_name"),
            allowMissingColumns=True,
        )
        .unionByName(aggregate_level(team_totals, "all"), allowMissingColumns=True)
        .select("level", "db_name", "team", "n_tables", *cutoffs)
        .withColumn("growth", F.col("rows_now") - F.col("rows_before"))
    )
