"""Tests for table row counts and the three control table partition layouts."""

from datetime import date, datetime, timedelta, timezone

import pytest

from runtally.frames import create_local_dataframe
from runtally.operators import counting
from runtally.operators.counting import (
    UnreadableTableError,
    count_tables,
    count_tables_with_status,
)
from runtally.plans.audit import retention
from runtally.plans.audit.deliveries import feed_deliveries
from runtally.plans.audit.inventory import platform_sizes
from runtally.plans.audit.job import audit_tables
from runtally.plans.audit.partitions import audit_partitions
from runtally.plans.audit.publishing import publish_deliveries
from runtally.plans.audit.queue import work_request_queue
from runtally.session import session_settings
from runtally.sinks.keyed import KeyedTable
from runtally.sources.catalog import describe_table
from runtally.sources.schemas import SCHEMAS
from runtally.sources.tables import read_table
from tests.support import create_table, list_parquet_files, sorted_rows

CONTROL_SCHEMA = SCHEMAS["table_counts"]
OLD = datetime(2025, 1, 1)
NEW = datetime(2025, 2, 1, 0, 0, 0, 5)
NEWER = datetime(2025, 3, 1)


@pytest.fixture
def tables(spark, database, tmp_path):
    """Create ``three`` (3 rows), ``empty`` and ``broken`` (corrupt), and make their database current."""
    schema = "id bigint, note string"
    create_table(spark, f"{database}.three", schema, [(1, "a"), (1, "a"), (None, None)])
    create_table(spark, f"{database}.empty", schema)
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up to be corrupt")
    create_table(spark, f"{database}.broken", schema, location=tmp_path / "broken")
    spark.catalog.setCurrentDatabase(database)
    yield
    spark.catalog.setCurrentDatabase("default")


def control_rows(df):
    return sorted_rows(df.select("table_name", "insert_ts", "count"))


def test_returns_count_and_status_for_each_table_name(
    spark, database, tables, monkeypatch
):
    monkeypatch.setattr(counting, "TABLES_PER_PLAN", 4)
    names = ["three", "broken", "THREE", f"{database}.three", "empty"]
    names += ["gone", "no_db.three", "a b;", "", "three"]
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        counts = count_tables_with_status(spark, names)
        assert spark.conf.get("spark.sql.files.ignoreCorruptFiles") == "true"
    assert [tuple(row) for row in counts.collect()] == [
        ("three", 3, "ok"),
        ("broken", 0, "error"),
        ("THREE", 3, "ok"),
        (f"{database}.three", 3, "ok"),
        ("empty", 0, "ok"),
        ("gone", 0, "missing"),
        ("no_db.three", 0, "missing"),
        ("a b;", 0, "error"),
        ("", 0, "error"),
        ("three", 3, "ok"),
    ]


def test_strict_count_error_lists_unreadable_tables(spark, tables):
    counts = count_tables(spark, ["three", "empty", "three"])
    assert sorted_rows(counts) == [("empty", 0), ("three", 3), ("three", 3)]
    assert count_tables(spark, []).dtypes == [
        ("table_name", "string"),
        ("count", "bigint"),
    ]
    with pytest.raises(UnreadableTableError, match="'broken', 'gone'"):
        count_tables(spark, ["three", "broken", "gone"])


def test_long_table_list_is_counted_in_batches(spark, tables, monkeypatch):
    monkeypatch.setattr("runtally.operators.counting.TABLES_PER_PLAN", 2)
    counts = count_tables_with_status(
        spark, ["three", "broken", "empty", "gone", "THREE"]
    ).drop("table_name")
    assert sorted_rows(counts) == [
        (0, "error"),
        (0, "missing"),
        (0, "ok"),
        (3, "ok"),
        (3, "ok"),
    ]


def test_counts_include_externally_added_files(spark, tables):
    assert count_tables(spark, ["three"]).first()["count"] == 3
    spark.range(1).write.parquet(describe_table(spark, "three").location, mode="append")
    assert count_tables(spark, ["three"]).first()["count"] == 4


def test_snapshot_table_keeps_only_latest_audit_and_can_audit_itself(spark, tables):
    create_table(spark, "control", CONTROL_SCHEMA, [(OLD, 1, "a"), (OLD, 2, "b")])
    result = audit_tables(spark, ["three", "broken", "control"], "control", NEW)
    assert control_rows(result) == [
        ("broken", NEW, 0),
        ("control", NEW, 2),
        ("three", NEW, 3),
    ]
    assert len(list_parquet_files(describe_table(spark, "control").location)) == 1


def test_partitioning_by_table_name_keeps_latest_count_per_table(spark, tables):
    create_table(
        spark,
        "control",
        CONTROL_SCHEMA,
        [(OLD, 1, "a"), (OLD, 2, "three")],
        partition="table_name",
    )
    for _ in range(2):
        result = audit_tables(spark, ["three", "empty", "three"], "control", NEW)
    assert control_rows(result) == [
        ("a", OLD, 1),
        ("empty", NEW, 0),
        ("three", NEW, 3),
        ("three", NEW, 3),
    ]
    assert len(list_parquet_files(describe_table(spark, "control").location)) == 3


def test_partitioning_by_timestamp_keeps_history_and_rerun_overwrites_partition(
    spark, tables
):
    create_table(
        spark, "control", CONTROL_SCHEMA, [(OLD, 1, "a")], partition="insert_ts"
    )
    audit_tables(spark, ["gone", "three"], "control", NEW)
    audit_tables(spark, ["empty", "three"], "control", NEW)
    result = audit_tables(spark, ["three"], "control", NEWER)
    assert control_rows(result) == [
        ("a", OLD, 1),
        ("empty", NEW, 0),
        ("three", NEW, 3),
        ("three", NEWER, 3),
    ]
    assert len(list_parquet_files(describe_table(spark, "control").location)) == 3


def test_timestamp_defaults_to_now_in_any_timezone_and_status_can_be_stored(
    spark, tables, as_if_large
):
    create_table(spark, "control", "STATUS string, insert_ts timestamp")
    before = datetime.now(timezone.utc)
    (_, first_ts), (status, second_ts) = sorted_rows(
        audit_tables(spark, ["three", "gone"], "control")
    )
    assert status == "ok" and before <= first_ts == second_ts <= datetime.now(
        timezone.utc
    )


def test_invalid_arguments_leave_control_table_unchanged(spark, tables):
    create_table(spark, "control", CONTROL_SCHEMA, [(OLD, 1, "a")])
    create_table(
        spark, "wide", f"{CONTROL_SCHEMA}, owner string", [(OLD, 1, "a", "me")]
    )
    with pytest.raises(ValueError, match="At least one"):
        audit_tables(spark, [], "control")
    with pytest.raises(ValueError, match="owner"):
        audit_tables(spark, ["three"], "wide")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        audit_tables(spark, ["three"], "gone")
    assert (
        control_rows(spark.table("control"))
        == control_rows(spark.table("wide"))
        == [("a", OLD, 1)]
    )


def test_only_changed_partitions_are_recounted(spark, database, tmp_path):
    schema = "id int, load_date date"
    day1 = date(2025, 3, 3)
    day2 = date(2025, 3, 4)
    create_table(
        spark,
        f"{database}.a",
        schema,
        [(1, day1), (2, day2), (3, None)],
        partition="load_date",
    )
    create_table(
        spark, f"{database}.b", schema, [(1, day1), (1, day2)], partition="load_date"
    )
    create_table(spark, f"{database}.c", schema, partition="load_date")

    def run_audit(audit_ts):
        return sorted_rows(
            audit_partitions(spark, database, ["a", "b", "c"], str(tmp_path), audit_ts)
        )

    assert [row[2:] for row in run_audit(OLD)] == [(1, OLD)] * 5
    spark.sql(f"INSERT INTO {database}.a VALUES (4, NULL), (4, DATE '{day2}')")
    spark.sql(f"INSERT INTO {database}.c VALUES (5, DATE '{day1}')")
    spark.sql(f"ALTER TABLE {database}.b DROP PARTITION (load_date = '{day2}')")
    expected = [
        ("a", None, 2, NEW),
        ("a", day1, 1, OLD),
        ("a", day2, 2, NEW),
        ("b", day1, 1, OLD),
    ]
    assert run_audit(NEW) == run_audit(NEWER) == [*expected, ("c", day1, 1, NEW)]


def test_request_queue_resumes_after_interruption(
    spark, database, tables, tmp_path, monkeypatch
):
    requests = create_local_dataframe(
        spark,
        [
            (1, OLD, ["three", None, "THREE", "`three`"]),
            (2, OLD, []),
            (3, OLD, ["broken", "three"]),
            (4, NEW, [""]),
        ],
        SCHEMAS["audit_requests"],
    )
    original_upsert, calls = KeyedTable.upsert, []

    def fail_before_second_ledger_upsert(table, *args):
        calls.append(table)
        if len(calls) == 4:
            raise InterruptedError
        original_upsert(table, *args)

    monkeypatch.setattr(KeyedTable, "upsert", fail_before_second_ledger_upsert)
    with pytest.raises(InterruptedError):
        work_request_queue(
            spark, requests, database, str(tmp_path), requests_per_pass=2
        )
    spark.sql("INSERT INTO three VALUES (2, 'b')")
    assert sorted_rows(
        work_request_queue(
            spark, requests, database, str(tmp_path), requests_per_pass=2
        )
    ) == [
        (1, 1, "three", 3, OLD),
        (1, 3, "THREE", 3, OLD),
        (1, 4, "`three`", 0, OLD),
        (3, 1, "broken", 0, OLD),
        (3, 2, "three", 4, OLD),
        (4, 1, "", 0, NEW),
    ]
    ledger = spark.read.parquet(str(tmp_path / "requests")).drop("shard")
    assert sorted_rows(ledger) == [
        (1, "done"),
        (2, "rejected"),
        (3, "done"),
        (4, "done"),
    ]


def _march_timestamp(day):
    return datetime(2025, 3, day, 6, 0, 0, 7)


HISTORY = [
    (_march_timestamp(3), 5, "a"),
    (_march_timestamp(4), 6, "a"),
    (_march_timestamp(4), 7, "a"),
    (_march_timestamp(4), 0, "b"),
    (_march_timestamp(9), 0, "a"),
    (_march_timestamp(9), 0, "b"),
    (_march_timestamp(10), 8, "a"),
    (_march_timestamp(24), 9, "a"),
    (_march_timestamp(24), 9, "a"),
]
EXPECTED_PRUNED_ROWS = sorted(
    (name, insert_ts, count) for insert_ts, count, name in [HISTORY[2], *HISTORY[5:]]
)


@pytest.mark.parametrize("external", [False, True])
def test_retention_rewrites_only_affected_partitions(
    spark, database, tmp_path, external
):
    table = f"{database}.control"
    create_table(
        spark,
        table,
        CONTROL_SCHEMA,
        HISTORY,
        "insert_ts",
        tmp_path / "control" if external else None,
    )
    location = describe_table(spark, table).location
    unaffected_files = {
        name
        for name in list_parquet_files(location)
        if "03-10" in name or "03-24" in name
    }

    assert (
        control_rows(retention.thin_history(spark, table, datetime(2025, 3, 24)))
        == EXPECTED_PRUNED_ROWS
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 4
    files = list_parquet_files(location)
    assert unaffected_files <= set(files)
    spark.catalog.recoverPartitions(table)
    assert (
        control_rows(retention.thin_history(spark, table, datetime(2025, 3, 24)))
        == EXPECTED_PRUNED_ROWS
    )
    assert list_parquet_files(location) == files


def test_retention_recovers_partition_after_interrupted_overwrite(
    spark, database, monkeypatch, tmp_path
):
    table = f"{database}.control"
    create_table(spark, table, CONTROL_SCHEMA, HISTORY, "insert_ts")

    def fail_between_delete_and_rename(*_):
        spark.sql(
            f"ALTER TABLE {table} DROP PARTITION (insert_ts = '{_march_timestamp(4)}')"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "overwrite_partitions", fail_between_delete_and_rename)
        retention.thin_history(spark, table, datetime(2025, 3, 24))
    # A restarted application may use a different shared directory than the interrupted one.
    monkeypatch.setattr("runtally.workspace.shared_folder", lambda _: str(tmp_path))
    assert (
        control_rows(retention.thin_history(spark, table, datetime(2025, 3, 24)))
        == EXPECTED_PRUNED_ROWS
    )


def test_delivery_counts_sum_to_staged_row_count(spark, data_dir):
    source = str(data_dir / "sf0.01")
    feed_totals = feed_deliveries(spark, source).groupBy("feed").sum("n_rows")
    assert sorted_rows(feed_totals) == sorted_rows(
        read_table(spark, source, "staged_rows").groupBy("feed").count()
    )


def test_platform_sizes_uses_current_timestamp_and_preserves_temp_views(
    spark, awkward_source
):
    spark.range(3).createOrReplaceTempView("waits")
    spark.catalog.dropTempView("pokes")
    timestamps = {
        row.insert_ts for row in platform_sizes(spark, awkward_source).collect()
    }
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert abs(now - timestamps.pop()) < timedelta(hours=1) and not timestamps
    assert spark.table("waits").count() == 3 and not spark.catalog.tableExists("pokes")
    spark.catalog.dropTempView("waits")


def test_duplicated_delivery_is_unpublished_on_next_run(spark, database):
    schema = "feed string, record_id bigint, load_date date"
    tables = [
        create_table(spark, f"{database}.published", schema, partition="load_date"),
        create_table(spark, f"{database}.quarantine", f"{schema}, verdict string"),
        create_table(
            spark, f"{database}.verdicts", "feed string, load_date date, verdict string"
        ),
    ]
    rows = [
        ("a", record_id, date(2025, 3, day))
        for day in (1, 2, 3, 4)
        for record_id in (1, 2)
    ] + [("a", 9, None)]

    def publish(rows):
        report = publish_deliveries(
            create_local_dataframe(spark, rows, schema), *tables
        )
        return [row[2:] for row in sorted_rows(report)]

    unchanged_results = [(1, None, "undated", 0, 1), *[(2, None, "passed", 2, 0)] * 3]
    assert publish(rows) == [*unchanged_results, (2, 2.0, "passed", 2, 0)]
    assert publish(rows + rows[6:8]) == [
        *unchanged_results,
        (4, 2.0, "too_large", 0, 4),
    ]
    assert spark.table(tables[0]).count() == 6 and spark.table(tables[2]).count() == 5


def test_control_table_is_written_once_across_batches(
    spark, database, tmp_path, monkeypatch
):
    for name in "abc":
        create_table(
            spark,
            f"{database}.{name}",
            "id int, load_date date",
            [(1, None)],
            "load_date",
        )
    writes = []
    original_replace_shards = KeyedTable.replace_shards
    monkeypatch.setattr("runtally.plans.audit.partitions.TABLES_PER_PASS", 1)
    monkeypatch.setattr(
        KeyedTable,
        "replace_shards",
        lambda *args: writes.append(original_replace_shards(*args)),
    )
    counts = audit_partitions(spark, database, list("abc"), str(tmp_path), OLD)
    assert (
        sorted_rows(counts) == [(name, None, 1, OLD) for name in "abc"]
        and len(writes) == 1
    )
