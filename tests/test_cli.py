"""Tests that the CLI passes the correct arguments to each job."""

from datetime import datetime

import pytest

from runtally.cli import build_parser, main
from runtally.jobs import JOBS
from runtally.sources.schemas import SCHEMAS
from runtally.streaming.sensors import get_states_table
from tests.support import create_table, sorted_rows, write_tables

NOON = datetime(2025, 3, 9, 12)


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr("runtally.cli.build_session", lambda hive: spark)


def test_audit_writes_control_table(spark, database, capsys):
    control_table = create_table(spark, f"{database}.control", SCHEMAS["table_counts"])
    table = create_table(spark, f"{database}.two", "id int", [[1], [None]])
    main(
        [
            "audit",
            "-t",
            table,
            "gone",
            "--control-table",
            control_table,
            "--at",
            "2025-03-09T12:00",
        ]
    )
    assert sorted_rows(spark.table(control_table)) == [
        (NOON, 0, "gone"),
        (NOON, 2, table),
    ]
    assert "gone" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [[], ["audit"], ["audit", "--tables"], ["log_gaps"]]
)
def test_missing_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_a_command_with_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "--source" in capsys.readouterr().out


def test_report_job_applies_options_and_writes_output(spark, tmp_path):
    lines = [
        {"run_id": 1, "line_no": line_no, "line": text}
        for line_no, text in enumerate("abc")
    ]
    source = write_tables(tmp_path / "source", run_lines=lines)
    main(
        [
            "watch_list_hits",
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--keywords",
            "a",
            "c",
        ]
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert sorted_rows(report.select("line_no", "keyword")) == [(0, "a"), (2, "c")]


def test_readiness_stream_accepts_files_per_batch_and_catalog_source(
    spark, database, tmp_path
):
    pokes = [(1, 1, NOON, 1, None), (1, 2, NOON, 0, None)]
    create_table(spark, f"{database}.pokes", SCHEMAS["pokes"], pokes)
    source = f"catalog:{database}"
    main(
        [
            "stream_readiness",
            "--source",
            source,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    states = get_states_table(spark, str(tmp_path)).read()
    assert sorted_rows(states) == [(1, "ready", 2, NOON)]


def test_timeout_stream_accepts_files_per_batch_and_catalog_source(
    spark, database, tmp_path
):
    create_table(spark, f"{database}.waits", SCHEMAS["waits"], [(1, 7, NOON, NOON, 60)])
    create_table(
        spark,
        f"{database}.pokes",
        SCHEMAS["pokes"],
        [(2, 1, NOON.replace(hour=13), 1, None)] * 2,
    )
    options = [
        "--source",
        f"catalog:{database}",
        "--output",
        str(tmp_path),
        "--files-per-batch",
        "1",
    ]
    main(["stream_wait_timeouts", *options])
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "timeouts")).select("wait_id", "n_pokes")
    ) == [(1, 0)]


def test_log_files_accepts_keyword_encoding_and_skip_codes(spark, tmp_path):
    runs = [{"run_id": 1, "exit_code": 0}, {"run_id": 2, "exit_code": 7}]
    source = write_tables(tmp_path / "source", task_runs=runs)
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    for run in runs:
        (log_dir / f"{run['run_id']}.log").write_bytes(
            "café 1\nother\n".encode("latin-1")
        )
    options = ["--keyword", "café", "--encoding", "latin-1", "--skip-codes", "7"]
    main(
        [
            "log_files",
            str(log_dir),
            "--source",
            source,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    results = spark.read.parquet(str(tmp_path / "results")).select(
        "run_id", "status", "output"
    )
    assert sorted_rows(results) == [(1, "success", "café 1"), (2, "skipped", None)]
