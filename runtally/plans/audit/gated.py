"""Row counts of daily feed deliveries, gated on sensor readiness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.operators.joins import lookup_join
from runtally.operators.readiness import with_decision
from runtally.sinks.keyed import KeyedTable, upsert_by
from runtally.sources.tables import read_table
from runtally.workspace import materialize, output_folder

_DELIVERY_KEY = ["feed", "load_date"]
_SCHEMA = "feed string, load_date date, wait_id bigint, count bigint"


def audit_when_ready(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one row per feed and date that a sensor waited for, with the row count if it is ready.

    The most recently started wait determines a delivery's state. Counts of ready deliveries are
    upserted into ``output/delivery_counts``; the others stay null, so a partial delivery is never
    recorded.
    """
    row_counts = materialize(
        read_table(spark, source, "staged_rows").groupBy(*_DELIVERY_KEY).count()
    )
    sensors = lookup_join(
        read_table(spark, source, "tasks").select(
            "task_id", F.col("table_name").alias("feed")
        ),
        row_counts.select("feed").distinct(),
        ["feed"],
        spread_by=["task_id"],
    )
    latest_waits = (
        lookup_join(
            read_table(spark, source, "waits"), sensors, ["task_id"], ["wait_id"]
        )
        .groupBy("feed", F.col("scheduled_for").cast("date").alias("load_date"))
        .agg(F.max(F.struct("started_at", "wait_id"))["wait_id"].alias("wait_id"))
    )
    is_ready = F.col("state") == "ready"
    deliveries = materialize(
        with_decision(latest_waits, read_table(spark, source, "pokes"))
        .join(row_counts, _DELIVERY_KEY, "left")
        .select(
            *_DELIVERY_KEY,
            "wait_id",
            "state",
            F.when(is_ready, F.coalesce("count", F.lit(0))).alias("count"),
        )
    )
    folder = output_folder(spark, output, "audit_when_ready")
    control_table = KeyedTable(spark, f"{folder}/delivery_counts", _SCHEMA)
    control_table.upsert(deliveries.filter(is_ready), upsert_by(*_DELIVERY_KEY))
    return deliveries
