"""Test the persisted output of batch jobs, including after reruns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.plans.audit.gated import audit_when_ready
from runtally.plans.counts.ranges import count_validity_ranges, merge_audits
from runtally.plans.logs.loading import ingest_run_lines, merge_late_lines, merge_load
from runtally.plans.logs.output import log_lines_from_chunks
from runtally.plans.runs.outcomes import run_outcomes_daily
from runtally.plans.runs.results import (
    results_from_log_files,
    run_results_from_any_store,
    run_results_from_chunks,
    run_results_from_lines,
    run_results_from_outputs,
    run_results_in_any_codec,
)
from runtally.plans.waits.states import wait_readiness
from runtally.session import session_settings
from runtally.sources.log_files import list_log_files
from runtally.sources.schemas import SCHEMAS
from runtally.sources.tables import read_table
from tests.support import assert_matches_reference_sql, sorted_rows, write_tables

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


def test_invalid_runs_are_quarantined_with_reason(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        tasks=[{"task_id": 1, "keyword": "R"}, {"task_id": 2}],
        task_runs=[
            {"run_id": run_id, "task_id": run_id, "exit_code": 0}
            for run_id in (1, 2, 3)
        ],
        run_outputs=[
            {"run_id": run_id, "content": b"R\xff \nx"} for run_id in (1, 2, 3, 4)
        ],
        output_chunks=[{"run_id": 1, "chunk_no": 2, "content": b"x", "is_last": True}],
    )
    expected_rejects = [
        (2, 2, "no_keyword"),
        (3, 3, "unknown_task"),
        (4, None, "unknown_run"),
    ]
    assert sorted_rows(run_results_from_outputs(spark, source, str(tmp_path))) == [
        (1, 1, 0, "success", "R\\xff")
    ]
    assert sorted_rows(read_parquet(spark, tmp_path / "set_aside")) == expected_rejects
    assert sorted_rows(run_results_from_lines(spark, source, str(tmp_path))) == [
        (1, 1, 0, "success", "")
    ]
    assert (
        sorted_rows(read_parquet(spark, tmp_path / "set_aside")) == expected_rejects[:2]
    )
    assert sorted_rows(run_results_from_chunks(spark, source, str(tmp_path))) == []
    assert sorted_rows(read_parquet(spark, tmp_path / "set_aside")) == [
        (1, 1, "missing_chunks")
    ]
    assert sorted_rows(log_lines_from_chunks(spark, source, str(tmp_path))) == []
    assert sorted_rows(read_parquet(spark, tmp_path / "incomplete_runs")) == [
        (1, "missing_chunks")
    ]


def test_run_results_prefer_most_reliable_store(spark, tmp_path):
    source = write_tables(
        tmp_path,
        tasks=[{"task_id": 1, "keyword": "R"}],
        task_runs=[
            {"run_id": run_id, "task_id": 1, "exit_code": 0} for run_id in (1, 2, 3, 4)
        ],
        run_outputs=[
            {"run_id": 1, "content": b"no result"},
            {"run_id": 2, "content": None},
        ],
        output_chunks=[
            {
                "run_id": run_id,
                "chunk_no": 1,
                "content": b"R chunk",
                "is_last": run_id < 3,
            }
            for run_id in (1, 2, 3)
        ],
        run_lines=[
            {"run_id": run_id, "line_no": 1, "line": "R line"} for run_id in (1, 2, 3)
        ],
    )
    results = run_results_from_any_store(spark, source).select(
        "run_id", "store", "output"
    )
    expected = [
        (1, "captured", ""),
        (2, "chunks", "R chunk"),
        (3, "lines", "R line"),
        (4, None, ""),
    ]
    assert sorted_rows(results) == expected


def test_only_ready_deliveries_are_recorded(spark, awkward_source, tmp_path):
    deliveries = audit_when_ready(spark, awkward_source, str(tmp_path))
    recorded_rows = sorted_rows(
        read_parquet(spark, tmp_path / "delivery_counts").drop("shard")
    )
    assert recorded_rows and recorded_rows == sorted_rows(
        deliveries.filter("state = 'ready'").drop("state")
    )


def test_reingested_line_is_released_from_quarantine_once_run_is_known(spark, tmp_path):
    def ingest_batch(batch_name, lines, run_ids):
        lines = [
            {"run_id": run_id, "line_no": 1, "run_started_at": day, "line": "x "}
            for run_id, day in lines
        ]
        known_runs = [{"run_id": run_id, "task_id": 7} for run_id in run_ids]
        source = write_tables(
            tmp_path / batch_name, run_lines=lines, task_runs=known_runs
        )
        return sorted_rows(
            ingest_run_lines(spark, source, str(tmp_path)).select("run_id", "reason")
        )

    assert ingest_batch("first", [(1, MONDAY), (2, TUESDAY)], []) == [
        (1, "unknown_run"),
        (2, "unknown_run"),
    ]
    assert ingest_batch("second", [(2, TUESDAY)], [1, 2]) == [
        (1, "unknown_run"),
        (2, None),
    ]
    clean_df = read_parquet(spark, tmp_path / "lines" / "table=clean")
    assert sorted_rows(clean_df) == [(2, 1, 7, "x", 1, None, TUESDAY.date())]


def test_ingest_run_lines_rejects_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("'7' AS run_id").write.parquet(
        str(tmp_path / "run_lines.parquet")
    )
    with pytest.raises(
        ValueError, match="run_id is string, not bigint; line_no is absent"
    ):
        ingest_run_lines(spark, str(tmp_path), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_daily_report_preserves_days_absent_from_input(spark, tmp_path):
    def run_report(batch_name, runs):
        runs = [
            {"run_id": 1, "task_id": 1, "scheduled_for": day, "exit_code": code}
            for day, code in runs
        ]
        source = write_tables(tmp_path / batch_name, task_runs=runs)
        report_df = run_outcomes_daily(spark, source, str(tmp_path))
        return sorted_rows(report_df.select("day", "n_success", "n_failed"))

    run_report("first", [(MONDAY, 1), (TUESDAY, 1)])
    assert run_report("second", [(TUESDAY, 0)]) == [
        (date(2025, 3, 3), 0, 1),
        (date(2025, 3, 4), 1, 0),
    ]


def test_late_line_with_lower_line_number_does_not_change_result(spark, tmp_path):
    def merge_batch(load_id, rows):
        lines = create_local_dataframe(
            spark, rows, "run_id bigint, line_no bigint, line string"
        )
        return sorted_rows(merge_load(spark, lines, load_id, str(tmp_path)))

    merge_batch(1, [(1, 5, "RESULT a"), (2, 1, "none")])
    assert merge_batch(
        2, [(1, 4, "RESULT b"), (1, 5, "RESULT a"), (2, 2, "RESULT c")]
    ) == [
        (1, 5, "RESULT a", 1, 1),
        (2, 2, "RESULT c", 1, 2),
    ]


def test_incrementally_merged_ranges_match_full_load(spark, awkward_source, tmp_path):
    audits = read_table(spark, awkward_source, "table_counts")
    for cutoff in ("2025-03-09 02:00:01", "2025-03-24", "2026-01-01"):
        ranges = merge_audits(
            spark, audits.filter(F.col("insert_ts") < cutoff), str(tmp_path)
        )
    assert_matches_reference_sql(ranges, count_validity_ranges, awkward_source)


@pytest.mark.parametrize("bytes_per_task", [1_000_000, 4000])
def test_log_files_are_read_as_raw_bytes(spark, tmp_path, bytes_per_task):
    # Synthetic malformed log output.
    files = {
        "a/1.log": b"RESULT 1\n" * 5000 + b"RESULT \xff\r\nRESULT 9%\rdone \n\nend",
        "a/b c/2.log": b"",
        "3.log": b"RESULT 3\n",
        "4.log": b"RESULT 4",
        "6.log": b"\xef\xbb\xbfRESULT a\n" + b"filler\n" * 5000,
        "7.log": b"\xef\xbb\xbf",
        "8.log": b"\xef\xbb\xbfRESULT a\nRESULT b",
        "notes.log": b"RESULT",
        "5.txt": b"RESULT",
    }
    for name, content in files.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(content)
    runs = create_local_dataframe(
        spark, [(1, 0), (2, 0), (3, 99), (9, 0)], "run_id bigint, exit_code int"
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_task)}
    ):
        log_dir = str(tmp_path / "logs")
        results = results_from_log_files(runs, log_dir, "RESULT", "utf-8", [99])
    assert sorted_rows(results) == [
        (1, 5004, "RESULT 9%\rdone", 0, "success", "RESULT 9%\rdone"),
        (2, 0, "", 0, "success", ""),
        (3, 1, "RESULT 3", 99, "skipped", None),
        (4, 1, "RESULT 4", None, "unknown", None),
        (6, 5001, "\ufeffRESULT a", None, "unknown", None),
        (7, 1, "", None, "unknown", None),
        (8, 2, "RESULT b", None, "unknown", None),
    ]


def write_files(base_dir, files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def test_log_files_are_not_listed_on_the_driver(spark, tmp_path):
    log_dir = write_files(
        tmp_path,
        {f"{n % 3}/{n % 2}/{n}.log": b"RESULT\n" * (n % 4) for n in range(600)},
    )
    runs = create_local_dataframe(spark, [], "run_id bigint, exit_code int")
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    results = results_from_log_files(runs, log_dir, "RESULT")
    assert sorted_rows(results.select("run_id", "n_lines")) == [
        (n, n % 4) for n in range(600)
    ]
    assert files_discovered.getCount() - initial_count < 100


@pytest.mark.parametrize("bytes_per_task", [1_000_000, 5])
def test_log_file_results_match_on_local_and_hadoop_only_filesystems(
    spark, tmp_path, bytes_per_task
):
    # Synthetic malformed log output, with lines ending before, on and after the 5-byte split boundaries.
    files = {
        f"a/{n}.log": b"x" * n + b"\n\nR \xc3\xa9\xff" + b"y" * n + b"\n" * (n % 3)
        for n in range(12)
    }
    files |= {
        "é %41/_day=1/-20.log": b"\xef\xbb\xbfR",
        "21.log/22.log": b"",
        "23.log": b"\n",
    }
    files |= {
        name: b"R"
        for name in ("_temporary/30.log", ".old/31.log", "_32.log", "33.log.1")
    }
    local_dir = write_files(tmp_path / "all logs é", files)
    mount_table = f"logs{bytes_per_task}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    runs = create_local_dataframe(spark, [], "run_id bigint, exit_code int")
    expected = [(n, 3 + (n % 3 == 2), "R é\\xff" + "y" * n) for n in range(12)]
    for log_dir in (local_dir, f"viewfs://{mount_table}/in/all logs é"):
        assert (list_log_files(spark, log_dir) is not None) == (log_dir == local_dir)
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_task)}
        ):
            results = results_from_log_files(runs, log_dir, "R").select(
                "run_id", "n_lines", "last_match"
            )
        assert sorted_rows(results) == [
            (-20, 1, "\ufeffR"),
            *expected,
            (22, 0, ""),
            (23, 1, ""),
        ]


def test_line_spanning_multiple_splits_is_read_once_in_full(spark, tmp_path):
    line = "R " + "é" * 50_000
    log_dir = write_files(
        tmp_path, {"1.log": f"a\n{line}\nb".encode(), "2.log": line.encode()}
    )
    runs = create_local_dataframe(spark, [], "run_id bigint, exit_code int")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9999"}):
        results = results_from_log_files(runs, log_dir, "R").select(
            "run_id", "n_lines", "last_match"
        )
    assert sorted_rows(results) == [(1, 3, line), (2, 1, line)]


def test_empty_log_directory_returns_no_results(spark, tmp_path):
    runs = create_local_dataframe(spark, [(1, 0)], "run_id bigint, exit_code int")
    assert results_from_log_files(runs, str(tmp_path), "RESULT").isEmpty()


def test_codec_with_non_ascii_newline_is_rejected_before_reading(spark, tmp_path):
    runs = create_local_dataframe(spark, [], SCHEMAS["task_runs"])
    with pytest.raises(ValueError, match="0A"):
        results_from_log_files(runs, str(tmp_path / "absent"), "RESULT", "utf-16-le")


def test_codec_is_applied_per_task_and_unknown_codec_fails_only_its_runs(
    spark, tmp_path
):
    # Synthetic output containing bytes that some codecs cannot decode.
    content = b"R \xe9\x81\xc3\xa9 \nend"
    cases = [
        ("UTF8", content, 2, "success", "R \\xe9\\x81é"),
        (None, content, 2, "success", "R \\xe9\\x81é"),
        ("Windows-1252", content, 1, "success", "R é\\x81Ã©"),
        ("ascii", content, 4, "success", "R \\xe9\\x81\\xc3\\xa9"),
        ("KOI8-R", b"R \xc4\xc1", 0, "success", "R да"),
        ("no-such-codec", content, None, "error", None),
        ("no-such-codec", b"\n", None, "error", None),
        ("base64", content, None, "error", None),
        ("no-such-codec", b"", 0, "success", ""),
        ("no-such-codec", None, 0, "success", ""),
    ]
    source = write_tables(
        tmp_path,
        tasks=[
            {"task_id": n, "keyword": "R", "encoding": case[0]}
            for n, case in enumerate(cases)
        ],
        task_runs=[
            {"run_id": n, "task_id": n, "exit_code": 0} for n in range(len(cases) + 1)
        ],
        run_outputs=[
            {"run_id": n, "content": case[1]}
            for n, case in enumerate([*cases, cases[0]])
        ],
    )
    expected = [(n, case[0], *case[2:]) for n, case in enumerate(cases)]
    assert sorted_rows(run_results_in_any_codec(spark, source)) == expected


def test_missing_keyword_is_rejected_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="keyword"):
        results_from_log_files(
            create_local_dataframe(spark, [], SCHEMAS["task_runs"]),
            str(tmp_path / "absent"),
            None,
        )
