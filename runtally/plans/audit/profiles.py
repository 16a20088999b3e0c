"""Column profiling to detect the all-null columns, duplicate keys and skew that row counts miss."""

from collections.abc import Sequence
from datetime import datetime
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from runtally.frames import create_local_dataframe, union_all
from runtally.functions.equality import to_comparable
from runtally.operators.counting import STRICT_READS, try_each
from runtally.session import session_settings
from runtally.sinks.catalog import (
    align_to_table,
    check_partition_overwrite,
    overwrite_partitions,
    stamp_load_time,
)
from runtally.sources.catalog import describe_table, table_scan

PROFILE_SCHEMA = (
    "table_name string, position int, column_name string, count bigint, "
    "n_null bigint, n_distinct bigint, top_count bigint"
)

# During aggregation, distinct values use about 20x their stored or shuffled size in memory.
BYTES_PER_TASK = 8 << 20

_DIGEST_BYTES = 32
_MAX_FOOTERS_READ = 4


def _compact_shuffle_value(field: StructField) -> Column:
    """Return a column's compact shuffle key, hashing long string and binary values with SHA-256."""
    if not isinstance(field.dataType, (StringType, BinaryType)):
        return to_comparable(F.col(field.name), field.dataType).alias(field.name)
    content = F.col(field.name).cast("binary")
    digest = F.unhex(F.sha2(content, 256))
    return (
        F.when(F.length(content) < _DIGEST_BYTES, content)
        .otherwise(digest)
        .alias(field.name)
    )


def column_profiles(df: DataFrame, num_scans: int = 1) -> DataFrame:
    """Return ``(position, count, n_null, n_distinct, top_count)`` for each column.

    Positions are 1-based, and empty input produces no rows. Columns are assigned round-robin to
    ``num_scans`` scans, each of which reads only its own columns. Rows are unpivoted into one cell
    per column, with a slot per data type, and equal cells are pre-aggregated before the shuffle.
    """
    renamed = df.toDF(*[f"column_{position}" for position in range(len(df.columns))])
    values = renamed.select(*map(_compact_shuffle_value, renamed.schema))
    data_types = dict.fromkeys(field.dataType for field in values.schema)
    slot_types = {f"slot_{index}": dtype for index, dtype in enumerate(data_types)}

    def build_cell(position: int, field: StructField) -> Column:
        value = F.col(field.name)
        slot_values = {
            slot: value if dtype == field.dataType else F.lit(None)
            for slot, dtype in slot_types.items()
        }
        cell_fields = {"position": F.lit(position), **slot_values}
        return F.struct(*[expr.alias(name) for name, expr in cell_fields.items()])

    row_cells = [build_cell(*column) for column in enumerate(values.schema, 1)]
    cells_by_scan = [
        row_cells[scan_index::num_scans] for scan_index in range(num_scans)
    ]
    cells = union_all(
        [values.select(F.inline(F.array(*scan_cells))) for scan_cells in cells_by_scan]
    )
    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_types))
    return (
        cells.groupBy(cells.columns)
        .count()
        .withColumn("is_null", is_null)
        .groupBy("position")
        .agg(
            F.sum("count").alias("count"),
            F.expr("sum(IF(is_null, count, 0)) AS n_null"),
            F.expr("count_if(NOT is_null) AS n_distinct"),
            F.expr("max(IF(is_null, 0, count)) AS top_count"),
        )
    )


def _task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap the session's target file and shuffle partition sizes at BYTES_PER_TASK."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return {
        key: str(min(parse_bytes(spark.conf.get(key)), BYTES_PER_TASK))
        for key in conf_keys
    }


def _shuffle_partition_settings(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> dict[str, str]:
    """Return settings for at least one shuffle partition per input partition of the largest table.

    Each shuffle partition then receives about as many values as one scan task held. Adaptive query
    execution coalesces the partitions of smaller tables.
    """

    def count_input_partitions(name: str) -> int:
        scans = tables[name]._jdf.queryExecution().sparkPlan().collectLeaves()
        return sum(
            scans.apply(index).execute().getNumPartitions()
            for index in range(scans.size())
        )

    counts = [
        n
        for n in try_each(spark, count_input_partitions, list(tables)).values()
        if isinstance(n, int)
    ]
    default_count = spark._jsparkSession.sessionState().conf().numShufflePartitions()
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max([default_count, *counts])
        )
    }


def _estimate_scan_count(table: DataFrame) -> int:
    """Estimate how many scans to split the columns across so each task reads about BYTES_PER_TASK.

    A task reads all rows of a Parquet row group, so a large row group can only be split by column.
    Only the first few files are sampled. Other formats and computed views use a single scan.
    """
    if not table._jdf.queryExecution().optimizedPlan().children().isEmpty():
        return 1
    jvm = table.sparkSession._jvm
    conf = table.sparkSession._jsparkSession.sessionState().newHadoopConf()
    try:
        files = islice(table._jdf.inputFiles(), _MAX_FOOTERS_READ)
        paths = [
            jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in files
        ]
        footers = [
            jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, path)
            for path in paths
        ]
    except (Py4JJavaError, PySparkException):
        return 1
    sizes = [
        row_group.getCompressedSize()
        for footer in footers
        for row_group in footer.getBlocks()
    ]
    return max(1, min(max(sizes, default=0) // BYTES_PER_TASK, len(table.columns)))


def profile_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Profile the distinct tables concurrently, returning one PROFILE_SCHEMA row per top-level column.

    An unreadable table produces one row with position and count 0 and nulls for the rest. Larger
    tables get more tasks rather than larger tasks, so that the aggregation does not spill to disk.
    """
    if isinstance(names, str):
        raise TypeError("names must be a list of table names")

    def profile_table(name: str) -> list[tuple]:
        table = tables[name]
        profiles = column_profiles(table, _estimate_scan_count(table))
        column_stats = {position: stats for position, *stats in profiles.collect()}
        return [
            (name, position, column, *column_stats.get(position, [0] * 4))
            for position, column in enumerate(table.columns, 1)
        ]

    with session_settings(spark, STRICT_READS | _task_size_settings(spark)):
        results = try_each(
            spark, lambda name: table_scan(spark, name), list(dict.fromkeys(names))
        )
        tables = {
            name: table
            for name, table in results.items()
            if isinstance(table, DataFrame)
        }
        with session_settings(spark, _shuffle_partition_settings(spark, tables)):
            results |= try_each(spark, profile_table, list(tables))
    rows = []
    for name, result in results.items():
        rows += (
            [(name, 0, None, 0, None, None, None)]
            if isinstance(result, Exception)
            else result
        )
    return create_local_dataframe(spark, rows, PROFILE_SCHEMA)


def audit_columns(
    spark: SparkSession,
    names: Sequence[str],
    control_table: str,
    at: datetime | None = None,
) -> DataFrame:
    """Profile every column of the tables, write the profiles to ``control_table`` and return that table.

    A profile contains the row count (``count``), null count (``n_null``), distinct non-null count
    (``n_distinct``) and frequency of the most common non-null value (``top_count``). All metrics
    are exact and include duplicate rows. An unreadable table is recorded at ``position`` 0 and does
    not affect the others.

    ``insert_ts`` is ``at``, which defaults to the time profiling finished. It must be the control
    table's only partition column, so that an audit overwrites only rows with the same timestamp.
    An empty list or an incompatible control table raises before anything is read or modified.
    """
    if not names:
        raise ValueError("At least one table name is required")
    layout = describe_table(spark, control_table)
    if [name.lower() for name in layout.partition_columns] != ["insert_ts"]:
        raise ValueError(f"{control_table} must be partitioned by insert_ts alone")
    check_partition_overwrite(layout, control_table)
    align_to_table(stamp_load_time(profile_tables(spark, [])), control_table)

    overwrite_partitions(
        stamp_load_time(profile_tables(spark, names), at=at),
        control_table,
        one_file=True,
    )
    return spark.table(control_table)
