"""Tests that approximate aggregates match exact results within their documented error bounds."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from runtally.plans.logs.volume import (
    approx_distinct_lines,
    approx_frequent_messages,
    estimate_distinct_lines,
)
from runtally.plans.waits.costs import approx_wait_quantiles
from tests.support import sorted_rows, write_tables

MONDAY = datetime(2025, 3, 3)


def test_distinct_lines_per_day_workflow_and_overall(spark, tmp_path):
    rng = random.Random(1)
    # Run 3 has no matching task and run 4 is not in task_runs, so both count under the null workflow.
    workflows = {1: "busy", 2: "quiet", 3: None, 4: None}
    log_rows = [
        (1, rng.randrange(3), f"line {rng.randrange(30_000)}") for _ in range(60_000)
    ]
    log_rows += [
        (2, 0, ""),
        (2, 1, None),
        (2, 2, "a"),
        (2, 2, "a "),
        (2, 2, "A"),
        (3, 0, "a"),
        (4, 0, "b"),
    ]
    source = write_tables(
        tmp_path / "source",
        tasks=[
            {"task_id": task_id, "workflow": workflows[task_id]} for task_id in (1, 2)
        ],
        task_runs=[{"run_id": run_id, "task_id": run_id} for run_id in (1, 2, 3)],
        run_lines=[
            {"run_id": run_id, "shipped_at": MONDAY + timedelta(days=day), "line": text}
            for run_id, day, text in log_rows
        ],
    )
    distinct_lines = defaultdict(set)
    for run_id, day, text in log_rows:
        if text is not None:
            distinct_lines["day", workflows[run_id], date(2025, 3, 3 + day)].add(text)
            distinct_lines["workflow", workflows[run_id], None].add(text)
            distinct_lines["all", None, None].add(text)

    estimates = {
        row[:3]: row[3]
        for row in sorted_rows(approx_distinct_lines(spark, source, str(tmp_path)))
    }
    assert estimates == pytest.approx(
        {group: len(lines) for group, lines in distinct_lines.items()}, rel=0.03
    )

    first_day_sketches = spark.read.parquet(str(tmp_path / "daily_sketches")).filter(
        "day = '2025-03-03'"
    )
    assert ("workflow", None, None, 2) in sorted_rows(
        estimate_distinct_lines(first_day_sketches)
    )


def test_finds_frequent_messages_in_long_tail_distribution(spark, tmp_path):
    rng = random.Random(1)
    lines = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(40_000)]
    lines += [f"read {rng.randrange(999)} rows \t" for _ in range(20_000)]
    lines += [" "] * 320 + ["just too rare"] * 235 + [None] * 50_000
    rng.shuffle(lines)
    source = write_tables(tmp_path, run_lines=[{"line": line} for line in lines])
    exact_counts = Counter(
        re.sub("[0-9]+", "#", line.rstrip()) for line in lines if line is not None
    )

    estimates = dict(sorted_rows(approx_frequent_messages(spark, source)))
    expected = {message: exact_counts[message] for message in ("read # rows", "")}
    assert estimates == pytest.approx(expected, abs=0.001 * exact_counts.total())


def test_wait_quantile_rank_error_is_within_one_percent(spark, tmp_path):
    rng = random.Random(1)
    durations = {
        "many": [round(rng.expovariate(0.01) - 5, 6) for _ in range(9000)],
        "one": [1.5],
    }
    task_durations = [
        (task_id, duration)
        for task_id, name in enumerate(durations)
        for duration in durations[name]
    ]
    task_durations += [(2, 7.0), (3, 7.0)]
    pokes = [
        {
            "wait_id": wait_id,
            "poke_no": 2,
            "poked_at": MONDAY + timedelta(seconds=duration),
            "exit_code": 0,
        }
        for wait_id, (_, duration) in enumerate(task_durations)
    ]
    fatal_first_poke = {
        "wait_id": 0,
        "poke_no": 1,
        "poked_at": MONDAY,
        "error_type": "OSError",
    }
    source = write_tables(
        tmp_path,
        tasks=[
            {"task_id": task_id, "table_name": name}
            for task_id, name in enumerate([*durations, None])
        ],
        waits=[
            {"wait_id": wait_id, "task_id": task_id, "started_at": MONDAY}
            for wait_id, (task_id, _) in enumerate(task_durations)
        ],
        pokes=[*pokes, *pokes[:50], fatal_first_poke],
    )
    del durations["many"][0]

    result = sorted_rows(approx_wait_quantiles(spark, source))
    assert [row[:2] for row in result] == [("many", 8999), ("one", 1)]
    for name, n_waits, *estimates in result:
        sorted_durations = sorted(durations[name])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n_waits), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n_waits), n_waits)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


@pytest.mark.parametrize(
    "job", [approx_distinct_lines, approx_frequent_messages, approx_wait_quantiles]
)
def test_empty_input_returns_no_estimates(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()
