"""Test overwrites and upserts: data preservation, validation and crash recovery."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from runtally import filesystem, workspace
from runtally.frames import create_local_dataframe
from runtally.session import session_settings
from runtally.sinks import keyed, segments
from runtally.sinks.batches import AppendTable
from runtally.sinks.catalog import (
    align_to_table,
    overwrite_partitions,
    overwrite_snapshot,
    reload_partitions,
    stamp_load_time,
)
from runtally.sinks.keyed import KeyedTable, id_shard, upsert_by
from runtally.sinks.segments import SegmentedTable, keep_latest_by
from runtally.sources.catalog import describe_table
from runtally.workspace import materialize, scratch_folder, scratch_scope
from tests.support import create_table, list_parquet_files, sorted_rows

TABLE_SCHEMA = "value int, day string"
SEED_ROWS = [(0, None), (1, "a"), (2, "b")]
OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def list_table_files(spark, table):
    return list_parquet_files(describe_table(spark, table).location)


def test_load_timestamp_is_constant_across_rows_and_actions(spark):
    default_ts_df = (
        stamp_load_time(spark.range(100).repartition(4)).select("insert_ts").distinct()
    )
    assert len(sorted_rows(default_ts_df)) == 1 and sorted_rows(
        default_ts_df
    ) == sorted_rows(default_ts_df)
    explicit_ts_df = stamp_load_time(
        spark.range(1), "at", datetime(2025, 4, 1, 0, 0, 0, 9)
    )
    assert sorted_rows(explicit_ts_df) == [(0, datetime(2025, 4, 1, 0, 0, 0, 9))]


def test_columns_are_matched_by_name(spark, database):
    target = create_table(spark, f"{database}.t", "`a.b` int, c int")
    df = create_local_dataframe(spark, [(1, 2, 3)], "extra int, C int, `a.b` int")
    assert align_to_table(df, target).first().asDict() == {"a.b": 3, "c": 2}
    with pytest.raises(ValueError, match="lacks columns .*: c"):
        align_to_table(df.drop("C"), target)


@pytest.mark.parametrize("max_files", [1, 3])
def test_overwrite_snapshot_respects_max_files(spark, database, max_files):
    target = create_table(spark, f"{database}.t", TABLE_SCHEMA, SEED_ROWS)
    df = spark.range(0, 5000, 1, 8).select(
        F.lit("x").alias("day"), F.col("id").alias("value")
    )
    small_files_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with session_settings(spark, small_files_conf):
        overwrite_snapshot(df, target, max_files)
    assert sorted_rows(spark.table(target)) == [(value, "x") for value in range(5000)]
    assert len(list_table_files(spark, target)) <= max_files


def test_empty_input_truncates_snapshot_but_preserves_partitions(spark, database):
    snapshot_table = create_table(spark, f"{database}.whole", TABLE_SCHEMA, SEED_ROWS)
    partitioned_table = create_table(
        spark, f"{database}.parts", TABLE_SCHEMA, SEED_ROWS, "day"
    )
    overwrite_snapshot(create_local_dataframe(spark, [], TABLE_SCHEMA), snapshot_table)
    overwrite_partitions(
        create_local_dataframe(spark, [], TABLE_SCHEMA), partitioned_table
    )
    assert (
        sorted_rows(spark.table(snapshot_table)),
        sorted_rows(spark.table(partitioned_table)),
    ) == ([], SEED_ROWS)


def test_reload_does_not_rewrite_unaffected_partitions(spark, database):
    target = create_table(spark, f"{database}.t", TABLE_SCHEMA, SEED_ROWS, "day")
    unaffected_files = [
        name for name in list_table_files(spark, target) if name.startswith("day=a")
    ]
    df = create_local_dataframe(
        spark,
        [(5, None), (6, None), (7, "a"), (8, "b"), (8, "b"), (9, "c")],
        TABLE_SCHEMA,
    )
    for _ in range(2):
        reload_partitions(df.repartition(4), F.col("value").isin(6, 8, 9), target)
    assert sorted_rows(spark.table(target)) == [
        (1, "a"),
        (5, None),
        (6, None),
        (8, "b"),
        (8, "b"),
        (9, "c"),
    ]
    assert (
        set(unaffected_files) < set(list_table_files(spark, target))
        and len(list_table_files(spark, target)) == 4
    )


def test_overwrite_rejects_incompatible_targets(spark, database):
    snapshot_table = create_table(spark, f"{database}.whole", TABLE_SCHEMA, SEED_ROWS)
    partitioned_table = create_table(
        spark, f"{database}.parts", TABLE_SCHEMA, SEED_ROWS, "day"
    )
    static_mode_option = "partitionOverwriteMode 'STATIC'"
    static_mode_table = create_table(
        spark,
        f"{database}.static",
        TABLE_SCHEMA,
        SEED_ROWS,
        "day",
        options=static_mode_option,
    )
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT * FROM {snapshot_table}")
    df = create_local_dataframe(spark, [(9, "a")], TABLE_SCHEMA)
    for write, input_df, target in [
        (overwrite_snapshot, df, partitioned_table),
        (overwrite_snapshot, df, f"{database}.seen"),
        (overwrite_snapshot, df.drop("day"), snapshot_table),
        (overwrite_partitions, df, snapshot_table),
        (overwrite_partitions, df, static_mode_table),
        (overwrite_partitions, df.drop("value"), partitioned_table),
    ]:
        with pytest.raises(ValueError):
            write(input_df, target)
        assert sorted_rows(spark.table(target)) == SEED_ROWS


@pytest.mark.parametrize("write", [overwrite_snapshot, overwrite_partitions])
def test_input_failure_preserves_target_rows_and_session_settings(
    spark, database, write
):
    partition_col = "day" if write is overwrite_partitions else None
    target = create_table(
        spark, f"{database}.t", TABLE_SCHEMA, SEED_ROWS, partition_col
    )
    failing_df = spark.range(4).select(
        F.expr("CAST(1 / (id - 2) AS INT) AS value"), F.lit("a").alias("day")
    )
    with session_settings(spark, {OVERWRITE_MODE_KEY: "static"}):
        original_conf = spark.conf.getAll
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            write(failing_df, target)
        assert spark.conf.getAll == original_conf
    assert sorted_rows(spark.table(target)) == SEED_ROWS


ID_RANGE_SIZE = keyed.IDS_PER_RANGE


def open_table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), "id bigint, text string", id_shard("id")
    )


def upsert(spark, table, rows):
    table.upsert(
        create_local_dataframe(spark, rows, "id bigint, text string"), upsert_by("id")
    )


def test_upsert_rewrites_only_affected_shards(spark, tmp_path):
    table = open_table(spark, tmp_path)
    upsert(spark, table, [(1, "a"), (ID_RANGE_SIZE, "b"), (ID_RANGE_SIZE + 1, "c")])
    first_shard_files = list_parquet_files(tmp_path / "table" / "shard=0")
    upsert(spark, table, [(ID_RANGE_SIZE, None), (2 * ID_RANGE_SIZE, "d")])
    upsert(spark, table, [])
    assert sorted_rows(table.read()) == [
        (1, "a"),
        (ID_RANGE_SIZE, None),
        (ID_RANGE_SIZE + 1, "c"),
        (2 * ID_RANGE_SIZE, "d"),
    ]
    assert list_parquet_files(tmp_path / "table" / "shard=0") == first_shard_files


def test_upsert_interrupted_during_publish_is_completed_on_open(
    spark, tmp_path, monkeypatch
):
    upsert(spark, open_table(spark, tmp_path), [(1, "a"), (2, "b")])

    def fail_between_delete_and_rename(df, path, *_):
        df.drop("shard").limit(0).write.parquet(f"{path}/shard=0", mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed, "write_partitions", fail_between_delete_and_rename)
        upsert(spark, open_table(spark, tmp_path), [(2, "c")])
    assert sorted_rows(open_table(spark, tmp_path).read()) == [(1, "a"), (2, "c")]


def _make_stub_session(master, checkpoint_dir):
    """Return a SparkSession stub with only the attributes needed to resolve the shared directory."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(0), 0)
    table.append(spark.range(3), 1)
    table.append(spark.range(0), 1)
    table.append(spark.range(3, 5), 2)
    assert sorted_rows(table.read()) == [(0,), (1,), (2,), (3,), (4,)]


def test_segments_are_compacted_and_replay_reads_same_prior_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "FAN_IN", 2)
    table = SegmentedTable(
        spark, str(tmp_path), "id bigint, value bigint", keep_latest_by("id")
    )
    expected = {}
    for batch_id in range(7):
        table.write(
            create_local_dataframe(
                spark, [(batch_id % 3, -1)], "id bigint, value bigint"
            ),
            batch_id,
        )
        assert dict(sorted_rows(table.before(batch_id))) == expected
        table.write(
            create_local_dataframe(
                spark, [(batch_id % 3, batch_id)], "id bigint, value bigint"
            ),
            batch_id,
        )
        expected[batch_id % 3] = batch_id
    assert dict(sorted_rows(table.read())) == expected
    assert sorted_rows(table.before(7, F.col("id") == 1)) == [(1, 4)]
    assert len(list(tmp_path.glob("segment-*"))) == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    path = workspace.new_folder(_make_stub_session("yarn", "hdfs:///shared/"), "x")
    assert path.startswith("hdfs:///shared/runtally/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_make_stub_session("yarn", None))


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    outer_dir = scratch_folder(spark)
    with pytest.raises(InterruptedError), scratch_scope(spark):
        scoped_df = materialize(spark.range(2))
        result = materialize(scoped_df, outer_dir)
        scoped_files = scoped_df.inputFiles()
        raise InterruptedError
    assert scoped_files and not any(
        filesystem.exists(spark, file) for file in scoped_files
    )
    assert (outer_df.count(), result.count()) == (1, 2)
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
