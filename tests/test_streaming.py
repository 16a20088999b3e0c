"""Streaming jobs produce the same tables regardless of batching, restarts and replays."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from runtally.sources.catalog import describe_table
from runtally.sources.schemas import SCHEMAS
from runtally.streaming import backlog
from runtally.streaming.counts import stream_count_drops, stream_feed_counts
from runtally.streaming.lines import stream_log_lines
from runtally.streaming.matches import (
    get_buffered_lines_table,
    stream_last_match,
    stream_last_match_expiring,
    stream_run_results,
)
from runtally.streaming.monitoring import stream_keyword_alerts, stream_keyword_rates
from runtally.streaming.runner import Pace, StreamJob, build_id_range_filter
from runtally.streaming.sensors import stream_readiness, stream_wait_timeouts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_records,
    assert_matches_reference_sql,
    create_table,
    list_parquet_files,
    sorted_rows,
    write_tables,
)

NOON = datetime(2025, 3, 9, 12)
NUM_BATCHES = 4

# Streaming source tables for each job, mapped to the column they must be ordered by, if any.
STREAMS = {
    stream_last_match: {"run_lines": None},
    stream_last_match_expiring: {"run_lines": "shipped_at"},
    stream_run_results: {"run_lines": None, "task_runs": None},
    stream_log_lines: {"output_chunks": None},
    stream_keyword_alerts: {"run_lines": None},
    stream_keyword_rates: {"run_lines": "shipped_at"},
    stream_readiness: {"pokes": None},
    stream_wait_timeouts: {"waits": "started_at", "pokes": "poked_at"},
    stream_count_drops: {"table_counts": "insert_ts"},
}


def split_into_batches(tables, order_columns, keep_ties_together):
    """Merge the source rows in sorted or random order and split them into roughly equal batches."""
    rows = [(table, row) for table in order_columns for row in tables[table]]
    random.Random(1).shuffle(rows)
    if all(order_columns.values()):
        rows.sort(key=lambda item: item[1][order_columns[item[0]]])
    boundaries = [len(rows) * i // NUM_BATCHES for i in range(NUM_BATCHES + 1)]
    if keep_ties_together:
        timestamps = [row[order_columns[table]] for table, row in rows]
        boundaries[1:-1] = [
            timestamps.index(timestamps[boundary]) for boundary in boundaries[1:-1]
        ]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def run_and_fail_before_commit(monkeypatch, run_stream):
    """Fail a micro-batch after its writes complete, so that it is replayed on restart."""
    original_for_each_batch = StreamJob.for_each_batch

    def failing_for_each_batch(job, stream_df, write_batch, *mode):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        original_for_each_batch(job, stream_df, write_then_fail, *mode)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StreamJob, "for_each_batch", failing_for_each_batch)
        run_stream()


def count_state_rows(spark, output):
    return (
        spark.read.format("statestore")
        .load(str(output / "checkpoints" / "main"))
        .count()
    )


def make_line_record(run_id, line_no, started_at, shipped_at, text):
    timestamps = {
        "run_started_at": started_at,
        "logged_at": started_at,
        "shipped_at": shipped_at,
    }
    return {"run_id": run_id, "line_no": line_no, "line": text, **timestamps}


@pytest.mark.parametrize(
    ("job", "allowance"),
    [
        (stream_last_match_expiring, timedelta(hours=24)),
        (stream_keyword_rates, timedelta(hours=1)),
    ],
    ids=["matches", "rates"],
)
def test_state_is_retained_for_exactly_the_allowed_lateness(
    spark, tmp_path, job, allowance
):
    source = write_tables(tmp_path / "source")
    output = tmp_path / "output"
    cutoff = NOON + allowance

    def append_and_run(*lines):
        append_records(source, "run_lines", list(lines))
        return job(spark, source, str(output))

    append_and_run(
        make_line_record(1, 1, NOON, NOON, "RESULT 1"),
        make_line_record(2, 1, cutoff, cutoff, "x"),
    )
    append_and_run(make_line_record(1, 2, NOON, cutoff, "RESULT 2"))
    later = cutoff + 2 * allowance
    late_record = make_line_record(
        1, 3, NOON, cutoff + timedelta(microseconds=1), "RESULT 3"
    )
    result_df = append_and_run(late_record, make_line_record(3, 1, later, later, "x"))
    assert_matches_reference_sql(result_df, job, source)
    assert count_state_rows(spark, output) == 1
    assert sorted_rows(
        spark.read.parquet(str(output / "untimely_lines")).select("line")
    ) == [("RESULT 3",)]


def test_duplicate_lines_count_once_and_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    source = write_tables(tmp_path / "source")
    output = str(tmp_path / "output")
    original_for_each_batch = StreamJob.for_each_batch

    def for_each_batch_with_explain(job, stream_df, *args):
        stream_df.explain()
        original_for_each_batch(job, stream_df, *args)

    monkeypatch.setattr(StreamJob, "for_each_batch", for_each_batch_with_explain)
    duplicates = [make_line_record(1, 1, NOON, NOON, "ERROR again")] * 5000
    for lines in (
        duplicates,
        [*duplicates, make_line_record(1, 2, NOON, NOON, "WARN once")],
        duplicates,
    ):
        append_records(source, "run_lines", lines)
    result_df = stream_keyword_rates(
        spark, source, output, pace=Pace(files_per_batch=1)
    )
    assert sorted_rows(result_df.select("n_lines", "n_warn", "n_error")) == [(2, 1, 1)]
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[-1]


def test_lines_are_emitted_before_the_run_ends(spark, tmp_path):
    source = write_tables(tmp_path / "source")

    def append_and_run(chunk_no, content, is_last=False):
        chunk = {
            "run_id": 1,
            "chunk_no": chunk_no,
            "content": content,
            "is_last": is_last,
        }
        append_records(source, "output_chunks", [chunk])
        return [
            text
            for _, _, text in sorted_rows(
                stream_log_lines(spark, source, str(tmp_path / "output"))
            )
        ]

    assert append_and_run(1, b"a\ncaf\xc3") == ["a"]
    assert append_and_run(3, b"c", is_last=True) == ["a"]
    assert append_and_run(2, b"\xa9\nb") == ["a", "café", "bc"]
    assert append_and_run(1, b"a\ncaf\xc3") == ["a", "café", "bc"]


def test_buffered_lines_are_released_when_their_run_arrives(spark, tmp_path):
    source = write_tables(tmp_path / "source", tasks=[{"task_id": 1, "keyword": "R"}])

    def append_and_run(table, *rows):
        append_records(source, table, list(rows))
        return sorted_rows(stream_run_results(spark, source, str(tmp_path)))

    def get_buffered_run_ids():
        return sorted_rows(
            get_buffered_lines_table(spark, str(tmp_path))
            .read()
            .filter("line_no IS NOT NULL")
            .select("run_id")
        )

    assert (
        append_and_run(
            "run_lines",
            make_line_record(1, 1, NOON, NOON, "R1"),
            make_line_record(2, 1, NOON, NOON, "R"),
        )
        == []
    )
    assert append_and_run("task_runs", {"run_id": 1, "task_id": 1, "exit_code": 0}) == [
        (1, 0, "success", "R1")
    ]
    assert get_buffered_run_ids() == [(2,)]
    assert append_and_run("run_lines", make_line_record(1, 2, NOON, NOON, "R2")) == [
        (1, 0, "success", "R2")
    ]
    assert append_and_run(
        "task_runs", {"run_id": 2, "task_id": 404, "exit_code": 0}
    ) == [(1, 0, "success", "R2")]
    assert get_buffered_run_ids() == []


@pytest.mark.parametrize("n_keywords", [3, 70])
def test_task_can_be_defined_after_its_lines_arrive(spark, tmp_path, n_keywords):
    tasks = [
        {"task_id": task_id, "keyword": f"K{task_id}"} for task_id in range(n_keywords)
    ]
    source = write_tables(
        tmp_path / "source",
        tasks=tasks,
        run_lines=[make_line_record(1, 1, NOON, NOON, "NEW rows=5")],
    )
    stream_run_results(spark, source, str(tmp_path))
    append_records(source, "tasks", [{"task_id": 99, "keyword": "NEW"}])
    append_records(source, "task_runs", [{"run_id": 1, "task_id": 99, "exit_code": 0}])
    assert sorted_rows(stream_run_results(spark, source, str(tmp_path))) == [
        (1, 0, "success", "NEW rows=5")
    ]


def test_single_row_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    lines = [
        make_line_record(run_id, 1, NOON, NOON, "RESULT old") for run_id in range(5000)
    ]
    source = write_tables(tmp_path / "source", run_lines=lines)
    table_path = tmp_path / "matches"
    stream_last_match(spark, source, str(tmp_path))
    files_before = set(list_parquet_files(table_path))
    append_records(
        source, "run_lines", [make_line_record(7, 2, NOON, NOON, "RESULT new")]
    )
    result_df = stream_last_match(spark, source, str(tmp_path))
    assert result_df.count() == 5000 and sorted_rows(
        result_df.filter("line_no = 2")
    ) == [(7, 2, "RESULT new")]
    new_files = [
        str(table_path / name)
        for name in set(list_parquet_files(table_path)) - files_before
    ]
    assert (
        files_before < set(list_parquet_files(table_path))
        and spark.read.parquet(*new_files).count() == 1
    )


def test_id_range_filter_skips_gaps_between_late_and_new_ids(spark):
    expected_ids = {5, 400_000, *range(999_990, 1_000_000)}
    range_filter = build_id_range_filter(
        spark.range(10**6).filter(f"id IN {tuple(expected_ids)}"), "id"
    )
    assert {
        row.id for row in spark.range(10**6).filter(range_filter).collect()
    } == expected_ids


def add_files_in_order(source, table, *batches):
    """Add files with increasing modification times, so that a stream reads them in the given order."""
    for index, rows in enumerate(batches):
        append_records(source, table, rows)
        latest_file = max((source / f"{table}.parquet").iterdir(), key=os.path.getmtime)
        os.utime(latest_file, (1e9 + index, 1e9 + index))


def test_waits_read_before_their_pokes_raise_no_alert(spark, tmp_path):
    start_times = {1: NOON, 2: NOON + timedelta(hours=1)}
    waits = [
        {"wait_id": wait_id, "task_id": 7, "started_at": ts, "timeout_s": 600}
        for wait_id, ts in start_times.items()
    ]
    poke_batches = [
        [
            {
                "wait_id": 1,
                "poke_no": poke_no,
                "poked_at": NOON + timedelta(seconds=seconds),
                "exit_code": exit_code,
            }
        ]
        for poke_no, seconds, exit_code in [(1, 10, 1), (2, 70, 0)]
    ]
    add_files_in_order(tmp_path, "waits", waits)
    add_files_in_order(tmp_path, "pokes", *poke_batches)
    assert stream_wait_timeouts(
        spark, str(tmp_path), pace=Pace(files_per_batch=1)
    ).isEmpty()


def test_unevenly_split_backlogs_produce_same_alerts_as_single_batch(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    for table, boundaries in {
        "waits": (0, 2, 5, None),
        "pokes": (0, -40, -3, -1, None),
    }.items():
        rows = sorted(
            tables[table], key=lambda row: row[STREAMS[stream_wait_timeouts][table]]
        )
        add_files_in_order(
            tmp_path,
            table,
            *[rows[start:end] for start, end in zip(boundaries, boundaries[1:])],
        )
    result_df = stream_wait_timeouts(spark, str(tmp_path), pace=Pace(files_per_batch=1))
    assert_matches_reference_sql(result_df, stream_wait_timeouts, str(tmp_path))


def test_backlog_is_scanned_once_and_processed_files_are_skipped(
    spark, tmp_path, monkeypatch
):
    scanned_files = []
    original_earliest_times = backlog._earliest_times
    source = tmp_path / "two words é"

    def spy_earliest_times(df, time_column, files):
        earliest_times = original_earliest_times(df, time_column, files)
        scanned_files.extend(earliest_times)
        return earliest_times

    def make_poke_batches(*poke_numbers):
        return [
            [{"wait_id": 1, "poke_no": n, "poked_at": NOON + timedelta(minutes=n)}]
            for n in poke_numbers
        ]

    monkeypatch.setattr(backlog, "_earliest_times", spy_earliest_times)
    add_files_in_order(
        source,
        "waits",
        [{"wait_id": 1, "task_id": 7, "started_at": NOON, "timeout_s": 300}],
    )
    add_files_in_order(source, "pokes", *make_poke_batches(1, 2, 3))
    assert stream_wait_timeouts(spark, str(source), str(tmp_path / "output")).isEmpty()
    # Corrupt the processed files so that any attempt to read them again fails.
    for file in source.glob("*/*.parquet"):
        file.write_text("not parquet")
        os.utime(file, (1e9, 1e9))
    add_files_in_order(source, "pokes", *make_poke_batches(4, 5, 6))
    alerts_df = stream_wait_timeouts(
        spark, str(source), str(tmp_path / "output"), pace=Pace(files_per_batch=1)
    )
    assert sorted_rows(alerts_df) == [(1, 7, NOON + timedelta(minutes=5), 5)]
    assert len(scanned_files) == len(set(scanned_files)) == 2


def test_timeout_fires_only_after_event_time_passes_the_deadline(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    deadline = NOON + timedelta(seconds=60)

    def append_and_run(table, *rows):
        append_records(source, table, list(rows))
        return sorted_rows(
            stream_wait_timeouts(spark, source, str(tmp_path / "output"))
        )

    def make_poke(wait_id, poked_at, exit_code=1):
        return {
            "wait_id": wait_id,
            "poke_no": 1,
            "poked_at": poked_at,
            "exit_code": exit_code,
        }

    assert append_and_run("pokes", make_poke(1, NOON)) == []
    waits = [
        {"wait_id": wait_id, "task_id": 7, "started_at": NOON, "timeout_s": 60}
        for wait_id in (1, 2, 3)
    ]
    assert append_and_run("waits", *waits) == []
    assert append_and_run("pokes", make_poke(1, NOON), make_poke(9, deadline)) == []
    assert append_and_run(
        "pokes",
        make_poke(2, deadline, 0),
        make_poke(8, deadline + timedelta(microseconds=1)),
    ) == [
        (1, 7, deadline, 1),
        (3, 7, deadline, 0),
    ]
    open_waits_df = spark.read.parquet(str(tmp_path / "output" / "open_waits" / "1"))
    assert open_waits_df.filter("deadline IS NOT NULL").isEmpty()


def test_feed_counts_rewrite_only_changed_partitions_and_are_idempotent(
    spark, database, tmp_path, monkeypatch
):
    seed_rows = [(NOON, 7, "retired"), (NOON, 9, "a")]
    control_table = create_table(
        spark, f"{database}.control", SCHEMAS["table_counts"], seed_rows, "table_name"
    )
    source = write_tables(tmp_path / "source")
    later = NOON + timedelta(days=1)

    def run_stream():
        return stream_feed_counts(
            spark, source, control_table, str(tmp_path / "output")
        )

    def list_partition_b_files():
        return [
            name
            for name in list_parquet_files(
                describe_table(spark, control_table).location
            )
            if "=b/" in name
        ]

    append_records(
        source,
        "staged_rows",
        [{"feed": feed, "loaded_at": later} for feed in ("a", "a", "b", "")],
    )
    run_stream()
    files_before = list_partition_b_files()
    append_records(source, "staged_rows", [{"feed": "a", "loaded_at": NOON}])
    run_and_fail_before_commit(monkeypatch, run_stream)
    assert sorted_rows(run_stream()) == [
        (NOON, 7, "retired"),
        (later, 1, "b"),
        (later, 3, "a"),
    ]
    assert list_partition_b_files() == files_before
