"""Test the physical plan properties that performance at scale depends on."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.operators import graph, matching
from runtally.operators.joins import fits_broadcast, lookup_join
from runtally.operators.matching import with_result_line
from runtally.operators.runs import successful_runs
from runtally.plans.audit.inventory import table_size
from runtally.plans.audit.profiles import column_profiles
from runtally.plans.counts import reconcile
from runtally.plans.counts.reconcile import copy_count_mismatches
from runtally.plans.logs import gaps
from runtally.plans.logs.gaps import find_missing_ranges
from runtally.plans.logs.output import captured_lines
from runtally.plans.logs.search import last_keyword_lines, watch_list_hits
from runtally.plans.runs.failures import failed_run_tails
from runtally.plans.runs.keywords import keyword_health, result_fields
from runtally.session import session_settings
from runtally.sources.tables import read_table, read_tables
from tests.support import assert_matches_reference_sql, sorted_rows, write_tables


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_arguments(plan_text):
    return re.findall(r"\) Exchange\n.*\nArguments: (.*)", plan_text)


def get_shuffled_columns(plan_text):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)


def test_row_count_reads_no_columns(spark, awkward_source, plan):
    assert "ReadSchema: struct<>" in plan(table_size(spark, awkward_source))


def test_column_profiles_scan_once_and_group_only_by_position_and_value(
    spark, awkward_source, plan
):
    plan_text = plan(column_profiles(read_table(spark, awkward_source, "run_outputs")))
    grouping_keys = {
        tuple(re.findall(r"(\w+)#", line))
        for line in re.findall(r"Keys \[\d+\]: .*", plan_text)
    }
    assert grouping_keys == {("position", "slot_0", "slot_1"), ("position",)}
    assert plan_text.count("ReadSchema") == 1


def test_gap_detection_prunes_line_text(spark, awkward_source, plan):
    plan_text = plan(
        find_missing_ranges(read_table(spark, awkward_source, "run_lines"))
    )
    assert set(re.findall("ReadSchema: (.*)", plan_text)) == {
        "struct<run_id:bigint,line_no:bigint>"
    }


def test_keyword_filters_are_pushed_down_to_single_scan(spark, awkward_source, plan):
    plan_text = plan(watch_list_hits(spark, awkward_source, keywords=["ERROR", "WARN"]))
    assert "Or(StringContains(line,ERROR),StringContains(line,WARN))" in plan_text
    assert plan_text.count("ReadSchema") == 1


def test_last_match_is_partially_aggregated_before_single_shuffle(
    spark, awkward_source, plan
):
    plan_text = plan(last_keyword_lines(spark, awkward_source))
    assert "partial_max_by" in plan_text and len(get_shuffle_arguments(plan_text)) == 1


def test_lines_are_aggregated_before_joining_runs(
    spark, awkward_source, as_if_large, plan
):
    runs, tasks, lines = read_tables(
        spark, awkward_source, "task_runs", "tasks", "run_lines"
    )
    plan_text = plan(with_result_line(successful_runs(runs, tasks), tasks, lines))
    assert "partial_max_by" in plan_text and not any(
        "line#" in columns for columns in get_shuffled_columns(plan_text)
    )


def test_skew_join_splits_duplicate_lines_despite_downstream_aggregation(
    spark, as_if_large, plan
):
    skewed_run_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    lines = spark.range(30_000).select(
        skewed_run_id.alias("run_id"), F.lit(1).alias("line_no"), "id"
    )
    joined = matching.join_lines_to_runs(lines, spark.range(30_000).toDF("run_id"))
    totals = joined.groupBy("run_id", "line_no").agg(F.sum("id"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        assert len(totals.collect()) == 20_001
    assert "skew=true" in plan(totals)


def test_failed_run_tails_applies_group_limit_before_single_shuffle(
    spark, awkward_source, plan
):
    plan_text = plan(failed_run_tails(spark, awkward_source))
    assert (
        re.search(r"Exchange \(\d+\)\n\W+WindowGroupLimit", plan_text)
        and len(get_shuffle_arguments(plan_text)) == 1
    )
    assert re.search(r"dense_rank\(line_no#\d+L\), 5, Partial", plan_text)


def test_run_silences_detects_gaps_without_reading_line_text(
    spark, awkward_source, monkeypatch, plan
):
    materialized_plans = []
    materialize = gaps.materialize
    monkeypatch.setattr(
        gaps,
        "materialize",
        lambda df: materialized_plans.append(plan(df)) or materialize(df),
    )
    final_plan = plan(gaps.run_silences(spark, awkward_source))
    assert len(materialized_plans) == 1 and "line:string" not in materialized_plans[0]
    assert (
        re.search(r"Exchange \(\d+\)\n\W+HashAggregate", final_plan)
        and len(get_shuffle_arguments(final_plan)) == 1
    )


@pytest.fixture
def reconciled(monkeypatch):
    """Capture the DataFrames that count reconciliation materializes, executing each under the active settings."""
    captured_dfs = []
    materialize = reconcile.materialize

    def capture_and_materialize(df):
        df.collect()
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(reconcile, "materialize", capture_and_materialize)
    return captured_dfs


def create_table_counts_source(source_dir, copy_pairs, counts):
    """Write source tables from ``(table_name, copy_of)`` pairs and ``(table_name, day, count)`` rows."""
    catalog = [{"table_name": name, "copy_of": copy_of} for name, copy_of in copy_pairs]
    history = [
        {
            "table_name": name,
            "insert_ts": day and datetime(2025, 3, day),
            "count": count,
        }
        for name, day, count in counts
    ]
    return write_tables(source_dir, catalog_tables=catalog, table_counts=history)


def test_count_history_is_shuffled_once_and_filtered_to_paired_tables(
    spark, tmp_path, reconciled, plan
):
    counts = [
        (name, 1, len(name)) for name in ("copy", "source", "other", "unlisted")
    ] * 2
    source = create_table_counts_source(
        tmp_path, [("copy", "source"), ("other", None)], counts
    )
    result = copy_count_mismatches(spark, source)
    [history_df] = [
        df for df in (*reconciled, result) if "table_counts.parquet" in plan(df)
    ]
    assert sorted_rows(history_df.select("table_name")) == [("copy",), ("source",)]
    plan_text = plan(history_df.select("*"))
    [history_shuffle] = [
        args
        for args, columns in zip(
            get_shuffle_arguments(plan_text), get_shuffled_columns(plan_text)
        )
        if "insert_ts" in columns
    ]
    assert re.match(r"hashpartitioning\(table_name#\d+, \d+\)", history_shuffle)


def test_skew_join_splits_hot_table_name_in_count_history(
    spark, tmp_path, reconciled, plan
):
    counts = [
        (f"table_{n}" if n % 3 else "source", 1 + n % 2, n) for n in range(30_000)
    ] + [("copy", 2, 7)]
    source = create_table_counts_source(tmp_path, [("copy", "source")], counts)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        assert_matches_reference_sql(
            copy_count_mismatches(spark, source), copy_count_mismatches, source
        )
    assert any(
        "skew=true" in plan_text and "table_counts.parquet" in plan_text
        for plan_text in map(plan, reconciled)
    )


def test_copy_count_mismatches_handles_nulls_duplicates_and_cycles(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    table_names = [None, "", "a", "A", "b", "c", "d", "unlisted"]
    copy_pairs = [
        ("a", "b"),
        ("a", "b"),
        ("a", "c"),
        ("b", "a"),
        ("c", "c"),
        ("d", "unlisted"),
        ("", "b"),
    ]
    copy_pairs += [
        (None, "a"),
        ("A", ""),
        ("b", None),
        ("never_counted", "a"),
        ("c", "never_counted"),
    ]
    days = [None, *range(1, 25)]
    table_sizes = [None, -1, 0, 1, 2, 3]
    counts = [
        (rng.choice(table_names), rng.choice(days), rng.choice(table_sizes))
        for _ in range(400)
    ]
    source = create_table_counts_source(tmp_path, copy_pairs, counts)
    result = copy_count_mismatches(spark, source)
    assert result.count() > 50
    assert_matches_reference_sql(result, copy_count_mismatches, source)


def test_output_is_scanned_once_when_encodings_are_broadcast(
    spark, awkward_source, plan
):
    plan_text = plan(captured_lines(spark, awkward_source))
    assert len(
        re.findall(r"ReadSchema: .*content", plan_text)
    ) == 1 and not get_shuffle_arguments(plan_text)


def test_ascii_output_is_never_shuffled(spark, awkward_source, as_if_large, plan):
    plan_text = plan(captured_lines(spark, awkward_source))
    assert (
        sum("content#" in columns for columns in get_shuffled_columns(plan_text)) == 1
    )
    assert re.search(r"Filter\n.*\nCondition : .*NOT \(octet_length", plan_text)


def test_exploded_lookup_from_small_file_gets_no_broadcast_hint(spark, awkward_source):
    tasks, runs = read_tables(spark, awkward_source, "tasks", "task_runs")
    exploded = tasks.select(
        "task_id", F.explode(F.sequence(F.lit(1), F.lit(10**6))).alias("attempt")
    )
    assert fits_broadcast(tasks) and not fits_broadcast(exploded)
    joined = lookup_join(runs, exploded, ["task_id", "attempt"], ["run_id"])
    hinted_nodes = re.findall(
        r"ResolvedHint.*\n.*", joined._jdf.queryExecution().analyzed().toString()
    )
    assert all("_slices" in node for node in hinted_nodes)


@pytest.mark.parametrize("job", [result_fields, keyword_health])
def test_fallback_plan_matches_reference_when_max_keywords_is_exceeded(
    spark, awkward_source, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(matching, "MAX_KEYWORDS", 2)
    assert_matches_reference_sql(job(spark, awkward_source), job, awkward_source)


def test_label_count_grows_linearly_with_chain_length(spark, monkeypatch):
    def measure_peak_row_count(length):
        row_counts = []
        materialize_counting = graph.materialize_counting

        def materialize_and_record_count(df, *condition):
            materialized_df, count = materialize_counting(df, *condition)
            row_counts.append(materialized_df.count())
            return materialized_df, count

        edges = create_local_dataframe(
            spark, [(node, node + 1) for node in range(length)], "origin int, node int"
        )
        with monkeypatch.context() as patch:
            patch.setattr(graph, "materialize_counting", materialize_and_record_count)
            sources = create_local_dataframe(
                spark, [(0, 1), (1, 1)], "source int, day int"
            )
            nearest_sources = graph.find_nearest_sources(sources, edges, "day", keep=2)
        last_node_sources = nearest_sources.filter(F.col("node") == length).select(
            "source", "hops"
        )
        assert sorted_rows(last_node_sources) == [(0, length), (1, length - 1)]
        assert len(row_counts) < 25
        return max(row_counts)

    assert measure_peak_row_count(800) <= 4 * measure_peak_row_count(200) + 10
