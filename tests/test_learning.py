"""Tests for ML jobs against ground truth, brute-force results and held-out data. All logs are synthetic."""

import math
import random
import statistics
import time
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from runtally.frames import create_local_dataframe
from runtally.jobs import LEARNING_JOBS
from runtally.learning.anomalies import unusual_run_logs
from runtally.learning.causes import cluster_failed_runs, merge_clusters
from runtally.learning.forecast import forecast_table_counts
from runtally.learning.outcomes import infer_run_failure, extract_run_terms, score_runs
from runtally.learning.similarity import find_most_similar_earlier_runs
from runtally.learning.templates import mine_log_templates
from runtally.learning.wait_times import predict_wait_time
from tests.support import run_duckdb_query, sorted_rows, write_tables

PAST = datetime(2025, 3, 3)
RECENT = datetime(2025, 3, 25)
NOUNS = ["fares", "meters", "valves", "berths", "trips", "gates"]
FAULT_TEMPLATES = {
    "disk": ["ERROR no space left on device {n}", "WARN volume {n} is nearly full"],
    "network": ["ERROR connection to port {n} refused", "WARN retrying in {n} s"],
    "schema": ["ERROR column number {n} has the wrong type"],
}


def generate_normal_log(rng):
    lines = ["INFO job started", f"INFO opened /drop/piece-{rng.randrange(99)}.csv"]
    lines += [
        f"INFO read {rng.randrange(999)} records" for _ in range(rng.randrange(3, 6))
    ]
    return lines + [f"INFO checked all {rng.choice(NOUNS)} without trouble"]


def generate_failure_log(rng, fault):
    return generate_normal_log(rng) + [
        line.format(n=rng.randrange(99)) for line in FAULT_TEMPLATES[fault]
    ]


def write_logs(directory, logs):
    """Write source tables from ``(exit_code, started_at, lines)`` per run, adding duplicate and null lines."""
    lines = [
        {"run_id": run_id, "line_no": line_no, "line": line}
        for run_id, (_, _, log) in enumerate(logs)
        for line_no, line in enumerate([*log, None], 1)
    ]
    return write_tables(
        directory,
        tasks=[{"task_id": 0, "skip_codes": [99]}],
        task_runs=[
            {
                "run_id": run_id,
                "task_id": run_id % 2,
                "exit_code": exit_code,
                "started_at": started_at,
            }
            for run_id, (exit_code, started_at, _) in enumerate(logs)
        ],
        run_lines=lines + lines[::7],
    )


@pytest.mark.parametrize("job", LEARNING_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


def test_forecasts_capture_weekly_seasonality_and_ignore_outliers_and_future_data(
    spark, tmp_path
):
    def get_expected_count(day):
        return 1000 + 100 * sum(1 for prior_day in range(day) if prior_day % 7 < 5)

    series = {
        "weekdays": [get_expected_count(day) for day in range(21)] + [7] * 7,
        "faulty": [1000 + 10 * day for day in range(21)],
        "still": [5] * 21,
        "young": [0] * 17 + [1, 2, 3, 4],
    }
    series["faulty"][4], series["faulty"][9] = 0, 2 * series["faulty"][9]
    counts = [
        {
            "table_name": name,
            "insert_ts": PAST + timedelta(days=day, hours=6),
            "count": count,
        }
        for name, history in series.items()
        for day, count in enumerate(history)
    ]
    source = write_tables(tmp_path, table_counts=counts + counts[:9])

    forecasts = {
        row[:2]: row[3] for row in sorted_rows(forecast_table_counts(spark, source))
    }
    forecast_dates = {day: date(2025, 3, 3 + day) for day in range(21, 28)}
    assert {name for name, _ in forecasts} == {"weekdays", "faulty", "still"}
    for day_offset, day in forecast_dates.items():
        assert forecasts["still", day] == 5
        assert forecasts["faulty", day] == pytest.approx(1000 + 10 * day_offset)
        assert forecasts["weekdays", day] == pytest.approx(
            get_expected_count(day_offset), abs=45
        )


def test_forecasts_beat_last_count_baseline_on_held_out_audits(spark, data_dir):
    source = str(data_dir / "sf0.01")
    first_daily_count_sql = """
        SELECT table_name, insert_ts::DATE, arg_min(count, insert_ts)
        FROM table_counts WHERE count > 0 GROUP BY ALL"""
    actual = {
        (name, day): count
        for name, day, count in sorted_rows(
            run_duckdb_query(source, first_daily_count_sql)
        )
    }
    error_ratios = [
        abs(forecast - actual[name, day]) / abs(last_count - actual[name, day])
        for name, day, last_count, forecast in sorted_rows(
            forecast_table_counts(spark, source)
        )
        if actual.get((name, day), last_count) != last_count
    ]
    assert len(error_ratios) > 100 and statistics.median(error_ratios) <= 0.45


def test_wait_times_are_predicted_per_sensor_without_data_leakage(spark, tmp_path):
    # (task ID, timeout, start, seconds until ready); the last historical wait resolves after the training cutoff.
    history = (
        [(1, 600, PAST, 100)] * 20
        + [(2, 9000, PAST, 3000)] * 20
        + [(1, 600, PAST, 3e6)]
    )
    history += [
        (1, 600, RECENT, 9999),
        (2, 9000, RECENT, None),
        (3, 9000, RECENT, -5),
        (4, None, RECENT, 1),
    ]
    source = write_tables(
        tmp_path / "source",
        waits=[
            {
                "wait_id": wait_id,
                "task_id": task_id,
                "timeout_s": timeout,
                "started_at": start,
            }
            for wait_id, (task_id, timeout, start, _) in enumerate(history)
        ],
        pokes=[
            {
                "wait_id": wait_id,
                "poke_no": 1,
                "poked_at": start + timedelta(seconds=duration),
                "exit_code": 0,
            }
            for wait_id, (_, _, start, duration) in enumerate(history)
            if duration is not None
        ],
    )
    _, predicted, actual = zip(
        *sorted_rows(predict_wait_time(spark, source, str(tmp_path)))
    )
    assert actual == (9999, None, -5, 1)
    assert predicted[:3] == pytest.approx((100, 3000, 3000), rel=0.05)
    assert 100 < predicted[3] < 3000


def test_saved_model_predicts_failures_from_held_out_logs(spark, tmp_path):
    rng = random.Random(1)
    logs = [
        (
            (1, start, generate_failure_log(rng, rng.choice(list(FAULT_TEMPLATES))))
            if i % 5 == 0
            else (0, start, generate_normal_log(rng))
        )
        for start in (PAST, RECENT)
        for i in range(100)
    ]
    logs += [
        (None, PAST, generate_failure_log(rng, "disk")),
        (None, PAST, ["", "42"]),
        (1, RECENT, []),
    ]
    predictions = sorted_rows(
        infer_run_failure(spark, write_logs(tmp_path / "source", logs), str(tmp_path))
    )

    assert [run_id for run_id, _, _ in predictions] == list(range(100, 202))
    assert all((p_failed > 0.5) == failed for _, p_failed, failed in predictions[:100])
    (_, p_unlabeled_failure, missing_label), (_, p_no_words, _) = predictions[100:]
    assert missing_label is None and p_unlabeled_failure > 0.5 and 0 <= p_no_words <= 1
    rescore_df = create_local_dataframe(
        spark, [(0, line) for line in logs[200][2]], "run_id bigint, line string"
    )
    assert (
        score_runs(extract_run_terms(rescore_df), str(tmp_path / "model"))
        .first()
        .p_failed
        == p_unlabeled_failure
    )


def test_similarity_search_approximates_exact_nearest_neighbors(spark):
    rng = random.Random(1)
    common_messages = [f"common {n}" for n in range(6)]
    rare_messages = [f"kind {n}" for n in range(60)]
    message_sets = [
        {
            *rng.sample(common_messages, rng.randrange(2, 7)),
            *rng.sample(rare_messages, rng.randrange(5)),
            f"own {run_id}",
        }
        for run_id in range(600)
    ]
    message_sets += [{"nothing in common"}]
    earlier_sets = message_sets[:500]
    messages = [
        (run_id, run_id >= 500, message)
        for run_id, message_set in enumerate(message_sets)
        for message in message_set
    ]
    messages = create_local_dataframe(
        spark, messages, "run_id bigint, is_recent boolean, message string"
    )

    def jaccard(left, right):
        return len(left & right) / len(left | right)

    *matched, unmatched = sorted_rows(find_most_similar_earlier_runs(messages))
    assert unmatched == (600, None, None) and len(matched) == 100
    assert all(
        score == jaccard(message_sets[run_id], earlier_sets[neighbor_id])
        for run_id, neighbor_id, score in matched
    )
    similarity_gaps = [
        max(jaccard(message_sets[run_id], other) for other in earlier_sets) - score
        for run_id, _, score in matched
    ]
    assert sum(gap <= 0.1 for gap in similarity_gaps) >= 95


def test_template_mining_recovers_known_templates_and_counts(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    logs = [
        (
            0,
            PAST,
            generate_normal_log(rng) + [f"RESULT rows={run_id} batch=a{run_id:x}f"],
        )
        for run_id in range(60)
    ]
    logs += [(0, PAST, ["\x1b[32mINFO job started\x1b[0m \r", " ", "é" * 30_000])]
    templates = {
        row[0]: row[1:5]
        for row in sorted_rows(mine_log_templates(spark, write_logs(tmp_path, logs)))
    }

    n_read_lines = sum(
        line.startswith("INFO read") for _, _, log in logs for line in log
    )
    assert templates == {
        "INFO job started": (0, 61, 61, "started"),
        "INFO opened <*>": (1, 60, 60, "opened"),
        "INFO read <*> records": (1, n_read_lines, 60, "records"),
        "INFO checked all <*> without trouble": (1, 60, 60, "without"),
        "RESULT rows=<*> batch=<*>": (2, 60, 60, "batch="),
        "é" * 30_000: (0, 1, 1, "é" * 30_000),
        "": (0, 1, 1, None),
    }


def test_keywords_are_scored_as_substrings_and_may_be_phrases(spark, tmp_path):
    lines = ["ok", "step took 5 s", "WARN step has run", "WARN run has step 1", "ok"]
    templates = mine_log_templates(spark, write_logs(tmp_path, [(0, PAST, lines)]))
    keywords = {
        row.template: (row.keyword, row.keyword_precision)
        for row in templates.collect()
    }
    assert keywords["ok"] == ("ok", pytest.approx(2 / 3))
    assert keywords["WARN step has run"] == ("WARN step has run", 1.0)


def test_keyword_precision_matches_brute_force_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    lines = run_duckdb_query(
        source,
        "SELECT DISTINCT run_id, line_no, line FROM run_lines WHERE line IS NOT NULL",
    )
    lines = lines["line"].to_pylist()
    for row in (
        mine_log_templates(spark, source).filter("keyword IS NOT NULL").collect()
    ):
        n_matches = sum(row.keyword in line for line in lines)
        assert row.keyword_precision == pytest.approx(
            row.keyword_recall * row.n_lines / n_matches
        )


def test_fifty_failure_causes_produce_fifty_clusters(spark, tmp_path):
    rng = random.Random(2)
    causes = [[f"{''.join(rng.choices('abcdefgh', k=9))} broke"] for _ in range(50)]
    logs = [(1, PAST, generate_normal_log(rng) + cause) for cause in causes * 3] + [
        (0, PAST, generate_normal_log(rng))
    ] * 50
    cluster_ids = [
        row[3]
        for row in sorted_rows(cluster_failed_runs(spark, write_logs(tmp_path, logs)))
    ]
    assert len(set(cluster_ids)) == 50 and cluster_ids == cluster_ids[:50] * 3


@pytest.mark.parametrize("seed", range(5))
def test_merge_clusters_matches_brute_force_agglomerative_clustering(seed):
    rng = np.random.default_rng(seed)
    centroids = rng.random((30, 20)) ** 12
    sizes = rng.integers(0, 9, 30)
    groups = [[index] for index in np.flatnonzero(sizes)]

    def cosine_similarity(pair):
        first, second = (sizes[group] @ centroids[group] for group in pair)
        return first @ second / np.linalg.norm(first) / np.linalg.norm(second)

    while (
        cosine_similarity(pair := max(combinations(groups, 2), key=cosine_similarity))
        >= 0.4
    ):
        groups = [
            *[group for group in groups if group not in pair],
            sorted(pair[0] + pair[1]),
        ]
    cluster_ids = np.array(merge_clusters(centroids, sizes.tolist(), 0.4))
    actual_groups = [
        np.flatnonzero(cluster_ids == cluster_id).tolist()
        for cluster_id in range(1, cluster_ids.max() + 1)
    ]
    assert sorted(actual_groups) == sorted(groups) and 2 < len(groups) < 20


def test_merges_1024_clusters_within_five_seconds():
    rng = np.random.default_rng(0)
    cause_vectors = rng.random((128, 4000)) < 0.002
    centroids = np.tile(cause_vectors, (8, 1)) + 0.001 * rng.random((1024, 4000))
    start = time.thread_time()
    assert merge_clusters(centroids, [1] * 1024, 0.4) == list(range(1, 129)) * 8
    assert time.thread_time() - start < 5


def test_wait_time_predictions_beat_median_baseline_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    training_median_sql = """
        SELECT median(epoch(decided_at - started_at)) FROM waits JOIN (
            SELECT wait_id, arg_min(poked_at, poke_no) AS decided_at,
                   arg_min(error_type IS NULL, poke_no) AS ready
            FROM pokes WHERE exit_code = 0 OR error_type IS NOT NULL GROUP BY wait_id
        ) USING (wait_id) WHERE ready AND greatest(started_at, decided_at) < TIMESTAMP '2025-03-24'
    """
    [(median,)] = sorted_rows(run_duckdb_query(source, training_median_sql))
    labeled_rows = (
        predict_wait_time(spark, source).filter("actual_s IS NOT NULL").collect()
    )
    total_abs_error = sum(abs(row.predicted_s - row.actual_s) for row in labeled_rows)
    assert len(labeled_rows) >= 100 and total_abs_error <= 0.92 * sum(
        abs(median - row.actual_s) for row in labeled_rows
    )


def test_failure_predictions_meet_auc_and_brier_score_thresholds_on_sample_data(
    spark, data_dir
):
    labeled_rows = (
        infer_run_failure(spark, str(data_dir / "sf0.01"))
        .filter("failed IS NOT NULL")
        .collect()
    )
    positives, negatives = (
        [row.p_failed for row in labeled_rows if row.failed == label]
        for label in (True, False)
    )
    assert statistics.mean(a > b for a in positives for b in negatives) >= 0.93
    # The held-out failure rate is the best constant prediction, so use it as the baseline.
    base_rate = len(positives) / len(labeled_rows)
    assert statistics.mean(
        (row.p_failed - row.failed) ** 2 for row in labeled_rows
    ) <= 0.4 * base_rate * (1 - base_rate)


def test_failed_runs_are_clustered_by_injected_fault(spark, tmp_path):
    rng = random.Random(1)
    faults = ["disk"] * 40 + ["network"] * 25 + ["schema"] * 15
    logs = [(1, PAST, generate_failure_log(rng, fault)) for fault in faults] + [
        (137, PAST, [])
    ] * 6
    logs += [(0, PAST, generate_normal_log(rng)) for _ in range(80)] + [
        (99, PAST, []),
        (None, PAST, []),
    ]
    clustered_runs = sorted_rows(cluster_failed_runs(spark, write_logs(tmp_path, logs)))

    assert [row[3] for row in clustered_runs] == [1] * 40 + [2] * 25 + [3] * 15 + [
        4
    ] * 6
    causes = {
        cluster_id: (size, cause) for _, _, _, cluster_id, size, cause in clustered_runs
    }
    assert causes[3] == (15, "ERROR column number <*> has the wrong type")
    assert causes[4] == (6, "exit code 137")


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = random.Random(1)
    logs = [(0, PAST, generate_normal_log(rng)) for _ in range(200)]
    logs += [
        (
            0,
            PAST,
            generate_normal_log(rng)
            + ["WARN input was empty", "WARN wrote the defaults instead"],
        ),
        (0, PAST, generate_normal_log(rng)[1:]),
        (0, PAST, generate_normal_log(rng) + ["INFO read 1 records"] * 400),
        (1, PAST, generate_failure_log(rng, "disk")),
    ]
    anomalies = {
        row.run_id: row
        for row in unusual_run_logs(spark, write_logs(tmp_path, logs)).collect()
    }

    assert set(anomalies) == {200, 201, 202}
    assert anomalies[200].unexpected.startswith("WARN")
    assert anomalies[201].missing == "INFO job started"
    assert anomalies[202].n_lines > 40 * anomalies[202].usual_lines
    assert all(math.isfinite(row.score) for row in anomalies.values())
