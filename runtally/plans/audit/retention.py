"""Retention of old audits in a control table partitioned by ``insert_ts``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.functions.times import timestamp_literal
from runtally.sinks.catalog import check_partition_overwrite, overwrite_partitions
from runtally.sinks.staging import StagedWrite
from runtally.sources.catalog import describe_table, table_scan
from runtally.workspace import materialize


def select_weekly_audits(audits: DataFrame) -> DataFrame:
    """Select one row per table and week (starting Monday).

    Prefers nonzero counts, then the latest timestamp, then the largest count.
    """
    day = F.col("insert_ts").cast("date")
    sort_key = F.struct(F.col("count") != 0, "insert_ts", "count")
    return (
        audits.groupBy("table_name", F.date_sub(day, F.weekday(day)))
        .agg(F.max_by(F.struct(*audits.columns), sort_key).alias("kept"))
        .select("kept.*")
    )


def _drop_audits(
    spark: SparkSession, table: str, stamps: list[str], is_managed: bool
) -> None:
    partition_specs = [f"PARTITION (insert_ts = '{timestamp}')" for timestamp in stamps]
    if not is_managed:
        # Truncate first: external tables keep a dropped partition's files, and a table repair would restore them.
        data_columns = ", ".join(
            map(quoted, spark.table(table).drop("insert_ts").columns)
        )
        for partition_spec in partition_specs:
            spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:table) {partition_spec} SELECT {data_columns} FROM {{none}}",
                args={"table": table},
                none=spark.createDataFrame([], spark.table(table).schema),
            )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {', '.join(partition_specs)}",
        args={"table": table},
    )


def thin_history(
    spark: SparkSession, control_table: str, keep_from: datetime
) -> DataFrame:
    """Downsample audits before ``keep_from`` with :func:`select_weekly_audits` and return the table.

    Only partitions that lose rows are rewritten, and those left empty are dropped. Retained rows are
    first staged in a hidden directory under the table location. After an interruption, a rerun from
    any application restores them and then selects the same rows from the remaining data.
    """
    layout = describe_table(spark, control_table)
    if layout.partition_columns != ["insert_ts"]:
        raise ValueError(f"{control_table} is not partitioned by insert_ts")
    check_partition_overwrite(layout, control_table)
    staged_write = StagedWrite(
        spark,
        f"{layout.location}/_retention",
        lambda df: overwrite_partitions(df, control_table),
    )
    staged_write.resume()

    old_audits = table_scan(spark, control_table).filter(
        F.col("insert_ts") < timestamp_literal(keep_from)
    )
    retained_audits = materialize(select_weekly_audits(old_audits))
    partition_value = F.col("insert_ts").cast("string")
    # Compare the stored and retained row counts of each audit partition.
    affected_partitions = (
        old_audits.select(partition_value.alias("stamp"), F.lit(False).alias("stays"))
        .union(retained_audits.select(partition_value, F.lit(True)))
        .groupBy("stamp")
        .agg(
            F.count_if("stays").alias("kept"),
            F.count_if(~F.col("stays")).alias("stored"),
        )
        .filter("kept < stored")
        .collect()
    )
    if partitions_to_rewrite := [row.stamp for row in affected_partitions if row.kept]:
        staged_write.write(
            retained_audits.filter(partition_value.isin(partitions_to_rewrite))
        )
    if partitions_to_drop := [row.stamp for row in affected_partitions if not row.kept]:
        _drop_audits(spark, control_table, partitions_to_drop, layout.is_managed)
    return table_scan(spark, control_table)
