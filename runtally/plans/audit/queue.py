"""Batch processing of the audit request queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.functions.text import ascii_lower
from runtally.operators.counting import count_tables_with_status
from runtally.operators.joins import lookup_join
from runtally.sinks.keyed import KeyedTable, id_shard, upsert_by
from runtally.workspace import materialize_counting

REQUESTS_PER_PASS = 10_000

_COUNTS_SCHEMA = "request_id bigint, position int, table_name string, count bigint, insert_ts timestamp_ntz"
_LEDGER_SCHEMA = "request_id bigint, status string"


def _count_entries(
    spark: SparkSession, requests: DataFrame, database: str
) -> DataFrame:
    """Count each distinct requested table once and join the counts back to the request entries."""
    entries = (
        requests.select("request_id", "requested_at", F.posexplode("table_names"))
        .filter(F.col("col").isNotNull())
        .select(
            "request_id",
            (F.col("pos") + 1).alias("position"),
            F.col("col").alias("table_name"),
            F.col("requested_at").alias("insert_ts"),
            ascii_lower("col").alias("table"),
        )
    )
    # Entries are matched against SHOW TABLES and never parsed, so they cannot reference another database.
    catalog_tables = (
        spark.sql("SHOW TABLES IN IDENTIFIER(:database)", args={"database": database})
        .filter(~F.col("isTemporary"))
        .select(ascii_lower("tableName").alias("table"))
    )
    requested_tables = catalog_tables.join(
        entries.select("table").distinct(), "table", "left_semi"
    ).collect()
    counts = count_tables_with_status(
        spark, [f"{database}.{quoted(row.table)}" for row in requested_tables]
    ).select(F.regexp_extract("table_name", r"`([^`]*)`$", 1).alias("table"), "count")
    entry_counts = lookup_join(
        entries, counts, ["table"], ["request_id", "position"], "left"
    )
    return entry_counts.withColumn("count", F.coalesce("count", F.lit(0)))


def work_request_queue(
    spark: SparkSession,
    requests: DataFrame,
    database: str,
    output: str,
    requests_per_pass: int = REQUESTS_PER_PASS,
) -> DataFrame:
    """Audit the ``database`` tables listed in each pending request and return all stored counts.

    Upserts one row per request and list entry into ``output/counts``, using the request's timestamp.
    Entries that match no table (ignoring ASCII case) get a count of 0. Each request is then marked
    ``done`` in ``output/requests``, or ``rejected`` if its list is empty. Requests are processed in
    batches, oldest first. After an interruption, those without a status are reprocessed and
    overwrite their own rows.
    """
    counts_table = KeyedTable(
        spark, f"{output}/counts", _COUNTS_SCHEMA, id_shard("request_id")
    )
    ledger_table = KeyedTable(
        spark, f"{output}/requests", _LEDGER_SCHEMA, id_shard("request_id")
    )
    status = F.when(F.size("table_names") == 0, "rejected").otherwise("done")

    batch_size = requests_per_pass
    while batch_size == requests_per_pass:
        pending = requests.join(ledger_table.read(), "request_id", "left_anti")
        oldest_pending = pending.orderBy("requested_at", "request_id").limit(
            requests_per_pass
        )
        batch, batch_size = materialize_counting(oldest_pending)
        if batch_size:
            entry_counts = _count_entries(spark, batch, database)
            counts_table.upsert(entry_counts, upsert_by("request_id", "position"))
            ledger_table.upsert(
                batch.withColumn("status", status), upsert_by("request_id")
            )
    return counts_table.read()
