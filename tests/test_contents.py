"""Tests for column profiling and source-to-replica reconciliation."""

import random
import re
from collections import Counter
from datetime import datetime

import pytest

from runtally.cli import main
from runtally.plans.audit import profiles
from runtally.plans.audit.profiles import (
    PROFILE_SCHEMA,
    audit_columns,
    column_profiles,
    profile_tables,
)
from runtally.plans.audit.replicas import reconcile_tables
from tests.support import create_table, sorted_rows

NOON = datetime(2025, 3, 9, 12)
EVENING = datetime(2025, 3, 9, 18)
CONTROL_SCHEMA = f"{PROFILE_SCHEMA}, insert_ts timestamp_ntz"


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr("runtally.cli.build_session", lambda hive: spark)


@pytest.mark.parametrize("scans", [1, 2, 9])
def test_values_of_every_type_are_compared_exactly(spark, scans):
    # In each column the first two values are equal, the third differs and the fourth is null.
    columns = [
        ("0.0D", "-0.0D", "double('nan')"),
        ("array(double('nan'), -0.0D)", "array(double('nan'), 0.0D)", "array()"),
        ("array(1, NULL)", "array(1, NULL)", "array(NULL, 1)"),
        ("''", "''", "' '"),
        ("'a' COLLATE UTF8_LCASE", "'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        (
            "binary(repeat('x', 99))",
            "binary(repeat('x', 99))",
            "unhex(sha2(repeat('x', 99), 256))",
        ),
        ("map(1, 'a', 2, NULL)", "map(2, NULL, 1, 'a')", "map(1, 'a')"),
        (
            "named_struct('a.b', 1)",
            "named_struct('a.b', 1)",
            "named_struct('a.b', NULL)",
        ),
        ("parse_json('[1, 2]')", "parse_json('[1,2]')", "parse_json('null')"),
    ]
    select_exprs = [
        f"get(array({', '.join(values)}), INT(id)) AS count" for values in columns
    ]
    df = spark.range(4).selectExpr(*select_exprs)
    assert sorted_rows(column_profiles(df, scans)) == [
        (position, 4, 1, 2, 2) for position in range(1, 10)
    ]


@pytest.mark.parametrize("scans", [1, 7])
def test_distinguishes_nulls_from_empty_values_in_duplicate_rows(spark, scans):
    columns = [
        "NULL",
        "STRING(NULL)",
        "''",
        "array()",
        "array(NULL)",
        "struct(NULL)",
        "nullif(id % 2, 1)",
    ]
    assert sorted_rows(column_profiles(spark.range(4).selectExpr(*columns), scans)) == [
        *[(position, 4, 4, 0, 0) for position in (1, 2)],
        *[(position, 4, 0, 1, 4) for position in (3, 4, 5, 6)],
        (7, 4, 2, 1, 2),
    ]


def test_column_audit_handles_unreadable_tables_and_overwrites_only_its_partition(
    spark, database, tmp_path
):
    control_table = create_table(
        spark, f"{database}.control", CONTROL_SCHEMA, partition="insert_ts"
    )
    populated = create_table(
        spark,
        f"{database}.full",
        "id int, note string",
        [(1, None), (1, None), (2, None)],
    )
    empty = create_table(spark, f"{database}.empty", "id int")
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_text("not parquet")
    corrupt = create_table(spark, f"{database}.broken", "id int", location=tmp_path)

    main(
        [
            "audit_columns",
            "-t",
            "gone",
            "--control-table",
            control_table,
            "--at",
            NOON.isoformat(),
        ]
    )
    audit_columns(spark, ["replaced"], control_table, EVENING)
    assert sorted_rows(
        audit_columns(
            spark, [populated, empty, corrupt, populated], control_table, EVENING
        )
    ) == [
        ("gone", 0, None, 0, None, None, None, NOON),
        (corrupt, 0, None, 0, None, None, None, EVENING),
        (empty, 1, "id", 0, 0, 0, 0, EVENING),
        (populated, 1, "id", 3, 0, 2, 2, EVENING),
        (populated, 2, "note", 3, 3, 0, 0, EVENING),
    ]
    with pytest.raises(ValueError, match="partitioned by insert_ts"):
        audit_columns(
            spark, [populated], create_table(spark, f"{database}.flat", CONTROL_SCHEMA)
        )


@pytest.fixture
def last_plan(monkeypatch):
    """Lower ``BYTES_PER_TASK`` and return a function that gets the last profiled table's physical plan."""
    profile_dfs = []

    def capture_profiles(*args):
        profile_dfs.append(column_profiles(*args))
        return profile_dfs[-1]

    monkeypatch.setattr(profiles, "column_profiles", capture_profiles)
    monkeypatch.setattr(profiles, "BYTES_PER_TASK", 8000)
    return lambda: profile_dfs[-1]._jdf.queryExecution().executedPlan().toString()


def test_profiling_shuffle_partitions_scale_with_table_size(spark, database, last_plan):
    original_conf = spark.conf.getAll

    def count_shuffle_partitions(n_rows):
        name = f"{database}.rows_{n_rows}"
        spark.range(n_rows).selectExpr("xxhash64(id) AS key").coalesce(
            1
        ).write.saveAsTable(name)
        assert sorted_rows(profile_tables(spark, [name])) == [
            (name, 1, "key", n_rows, 0, n_rows, 1)
        ]
        return int(
            re.search(
                r"hashpartitioning\(position#\d+, slot_0#\w+, (\d+)\)", last_plan()
            )[1]
        )

    assert count_shuffle_partitions(10) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert (
        count_shuffle_partitions(20_000) >= 20
        and count_shuffle_partitions(60_000) >= 60
    )
    assert spark.conf.getAll == original_conf


def test_scans_are_split_by_column_only_for_large_row_groups(
    spark, database, last_plan
):
    def get_scan_columns(name, n_rows):
        stats = profile_tables(spark, [f"{database}.{name}"]).drop(
            "table_name", "column_name"
        )
        assert sorted_rows(stats) == [
            (1, n_rows, 0, n_rows, 1),
            (2, n_rows, n_rows // 2, 1, n_rows // 2),
        ]
        return set(
            re.findall(
                r"FileScan \w+ [\w.]+\[(.*?)\]", re.sub(r"#\w+", "", last_plan())
            )
        )

    df = spark.range(10_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS a", "nullif(id % 2, 1) AS b"
    )
    df.write.saveAsTable(f"{database}.large")
    df.limit(10).write.saveAsTable(f"{database}.small")
    df.write.saveAsTable(f"{database}.text", format="json")
    spark.sql(
        f"CREATE VIEW {database}.computed AS SELECT DISTINCT * FROM {database}.large"
    )
    assert get_scan_columns("large", 10_000) == {"a", "b"}
    assert (
        get_scan_columns("small", 10)
        == get_scan_columns("text", 10_000)
        == get_scan_columns("computed", 10_000)
        == {"a,b"}
    )


def test_reconciliation_matches_brute_force_row_counts(spark, database, as_if_large):
    rng = random.Random(0)
    texts = [None, "", "a", "A"]
    source_rows = [
        (key, rng.choice(texts), rng.choice(texts)) for key in [None, 1, 2, 3, 4] * 30
    ]
    # Key 1 is unchanged, 2 is duplicated, 3 is missing, 5 is new, and the rest have their string columns swapped.
    replica_rows = (
        [row for row in source_rows if row[0] == 1]
        + [row for row in source_rows if row[0] == 2] * 2
        + [(5, "", "")]
    )
    replica_rows += [
        (key, second, first) for key, first, second in source_rows if key in (None, 4)
    ]
    source = create_table(
        spark, f"{database}.source", "key int, row string, `a.b` string", source_rows
    )
    column_reversed_rows = [row[::-1] for row in replica_rows]
    replica = create_table(
        spark,
        f"{database}.replica",
        "`a.b` string, ROW string, key int",
        column_reversed_rows,
    )

    source_rows, replica_rows, diff_table = (
        Counter(source_rows),
        Counter(replica_rows),
        f"{database}.differences",
    )
    statuses = {None: "content_differs", 1: "equal", 4: "content_differs"}
    expected = []
    for key in (None, 1, 2, 3, 4, 5):
        multisets = (
            source_rows,
            replica_rows,
            source_rows - replica_rows,
            replica_rows - source_rows,
        )
        counts = [
            sum(n for row, n in multiset.items() if row[0] == key)
            for multiset in multisets
        ]
        expected.append((key, *counts, statuses.get(key, "count_differs")))
    main(["reconcile", source, replica, "--differences", diff_table])
    assert (
        sorted_rows(reconcile_tables(spark, source, replica, ["key"], diff_table))
        == expected
    )
    expected_diffs = [
        (*row, source_rows[row], replica_rows[row])
        for row in source_rows | replica_rows
        if source_rows[row] != replica_rows[row]
    ]
    assert Counter(sorted_rows(spark.table(diff_table))) == Counter(expected_diffs)

    assert sorted_rows(reconcile_tables(spark, source, source, [], diff_table)) == [
        (150, 150, 0, 0, "equal")
    ]
    assert spark.table(diff_table).isEmpty()


def test_reconciliation_detects_moved_array_null_and_ignores_map_order(spark, database):
    schema = "id int, items array<int>, tags map<int, int>"
    source_rows = [(1, [1, None], [(1, 1)]), (2, [], [(1, 1), (2, 2)])]
    replica_rows = [(1, [None, 1], [(1, 1)]), (2, [], [(2, 2), (1, 1)])]
    source = create_table(spark, f"{database}.source", schema, source_rows)
    replica = create_table(spark, f"{database}.replica", schema, replica_rows)
    report = reconcile_tables(spark, source, replica, ["id"], f"{database}.differences")
    assert sorted_rows(report) == [
        (1, 1, 1, 1, 1, "content_differs"),
        (2, 1, 1, 0, 0, "equal"),
    ]
    diff_rows = (
        spark.table(f"{database}.differences").orderBy("replica_count").collect()
    )
    assert diff_rows == [(1, [1, None], {1: 1}, 1, 0), (1, [None, 1], {1: 1}, 0, 1)]


def test_reconciliation_rejects_schema_mismatch_and_invalid_diff_table(spark, database):
    source = create_table(spark, f"{database}.source", "id int, a int", [(1, 1)])
    mismatched_table = create_table(spark, f"{database}.other", "id bigint, b int")
    with pytest.raises(ValueError, match="columns a, b, id"):
        reconcile_tables(
            spark, source, mismatched_table, ["id"], f"{database}.differences"
        )
    with pytest.raises(ValueError, match="not a table of differences"):
        reconcile_tables(spark, source, source, ["id"], source)
    assert sorted_rows(spark.table(source)) == [(1, 1)]
