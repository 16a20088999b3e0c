"""Test the shared operators against brute-force reference implementations."""

import random
import statistics
from collections import deque
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.functions.times import (
    truncate_to_hour,
    to_epoch_micros,
    timestamp_literal,
    seconds_between,
)
from runtally.operators import graph
from runtally.operators.joins import fits_broadcast, lookup_join
from runtally.operators.medians import median_seconds
from runtally.operators.ordered import (
    as_of_join,
    with_running_aggregate,
    with_neighbour,
)
from runtally.operators.readiness import resolve_readiness
from runtally.operators.runs import with_run_outcome
from runtally.session import session_settings
from tests.support import sorted_rows


def test_run_outcome(spark):
    runs = create_local_dataframe(
        spark,
        [(1, 0, "x"), (2, 0, None), (3, 99, "x"), (4, -15, "x"), (5, None, "x")],
        "run_id int, exit_code int, output string",
    )

    def get_outcomes(skip_codes):
        return [
            row[1:]
            for row in sorted_rows(
                with_run_outcome(runs, skip_codes=skip_codes).drop("exit_code")
            )
        ]

    success = [("x", "success"), ("", "success")]
    others = [(None, "failed"), (None, "unknown")]
    assert get_outcomes([99]) == [*success, (None, "skipped"), *others]
    assert get_outcomes([]) == [*success, (None, "failed"), *others]
    assert get_outcomes([0]) == [
        (None, "skipped"),
        (None, "skipped"),
        (None, "failed"),
        *others,
    ]


def test_readiness_uses_first_ready_or_fatal_observation(spark):
    waiting = (False, False)
    ready = (True, False)
    fatal = (False, True)
    series = {
        "a": [waiting, waiting, ready],
        "b": [waiting, (None, None)],
        "c": [waiting, fatal, ready],
        "d": [ready, fatal],
    }
    series |= {"e": [(True, True)], "f": [(None, True)], "g": [(True, None)]}
    rows = [
        (key, seq, *flags)
        for key, observations in series.items()
        for seq, flags in enumerate(observations, 1)
    ]
    df = create_local_dataframe(
        spark, rows[::-1], "key string, seq int, ready boolean, fatal boolean"
    )
    assert sorted_rows(
        resolve_readiness(df, ["key"], "seq", F.col("ready"), F.col("fatal"))
    ) == [
        ("a", "ready", 3),
        ("b", "waiting", None),
        ("c", "error", 2),
        ("d", "ready", 1),
        ("e", "error", 1),
        ("f", "error", 1),
        ("g", "ready", 1),
    ]
    assert sorted_rows(
        resolve_readiness(df.filter("key = 'c'"), ["key"], "seq", F.col("ready"))
    ) == [("c", "ready", 3)]


def test_time_functions_ignore_session_time_zone(spark, as_if_large):
    dst_gap_ts = timestamp_literal(datetime(2025, 3, 9, 2, 30, 0, 1))
    earlier_ts = timestamp_literal(
        datetime(2025, 3, 9, 3, 30, tzinfo=timezone(timedelta(hours=2)))
    )
    result = spark.range(1).select(
        truncate_to_hour(dst_gap_ts),
        seconds_between(earlier_ts, dst_gap_ts),
        to_epoch_micros(dst_gap_ts),
    )
    assert sorted_rows(result) == [
        (datetime(2025, 3, 9, 2), 3600.000001, 1741487400000001)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    rng = random.Random(1)
    facts = [
        (rng.choice([0, 0, 1, None, rng.randrange(30)]), row % 150)
        for row in range(300)
    ]
    facts = create_local_dataframe(spark, facts, "key int, row int")
    lookup = create_local_dataframe(
        spark,
        [(key % 20, key) for key in range(25)] + [(None, -1)],
        "key int, value int",
    )
    assert not fits_broadcast(lookup)
    joined = lookup_join(facts, lookup, ["key"], ["row"], how)
    assert sorted_rows(joined) == sorted_rows(facts.join(lookup, "key", how))


@pytest.mark.parametrize(("key", "how"), [(0, "inner"), (None, "left")])
def test_lookup_join_distributes_hot_key_across_partitions(
    spark, as_if_large, key, how
):
    facts = create_local_dataframe(
        spark, [(key, row) for row in range(3000)], "key bigint, id int"
    )
    lookup = spark.range(10).toDF("key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(facts, lookup, ["key"], ["id"], how)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 750


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("descending", [True, False])
def test_running_sum_accumulates_across_blocks(spark, inclusive, descending):
    rng = random.Random(2)
    rows = [
        (key, n, rng.choice([None, None, 1, 5]))
        for key in "ab"
        for n in rng.sample(range(-40, 60), 50)
    ]
    df = create_local_dataframe(spark, rows, "key string, n int, value int")
    block = F.shiftright("n", 2)
    result = with_running_aggregate(
        df, "sum", F.sum, F.col("value"), ["key"], ["n"], block, inclusive, descending
    )

    def compute_expected_sum(key, n):
        sign = -1 if descending else 1
        values = [
            v for k, m, v in rows if k == key and v and sign * m < sign * n + inclusive
        ]
        return sum(values) if values else None

    assert sorted_rows(result.drop("value")) == sorted(
        (key, n, compute_expected_sum(key, n)) for key, n, _ in rows
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_latest_event(spark, inclusive):
    rng = random.Random(3)

    def generate_rows(count):
        timestamps = [
            datetime(2025, 3, 3) + timedelta(seconds=40 * rng.randrange(15))
            for _ in range(count)
        ]
        return [(rng.choice("abc"), ts, row_id) for row_id, ts in enumerate(timestamps)]

    rows = generate_rows(60)
    events = generate_rows(25)
    joined = as_of_join(
        create_local_dataframe(spark, rows, "key string, at timestamp_ntz, row int"),
        create_local_dataframe(
            spark, events, "key string, since timestamp_ntz, event int"
        ),
        ["key"],
        "at",
        "since",
        inclusive,
    )

    def get_latest_event(key, ts):
        prior_events = [
            e[1:]
            for e in events
            if e[0] == key and (e[1] <= ts if inclusive else e[1] < ts)
        ]
        return max(prior_events, default=(None, None))[1]

    assert sorted_rows(joined.select("row", "event")) == [
        (row_id, get_latest_event(key, ts)) for key, ts, row_id in rows
    ]


def test_with_neighbour_deduplicates_and_returns_null_at_gaps(spark):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 2, None),
        (1, 3, "c"),
        (1, 5, "e"),
        (2, 4, "x"),
    ]
    df = create_local_dataframe(spark, rows, "key int, n int, text string")
    assert sorted_rows(with_neighbour(df, "next", F.col("n") * 10, "key", "n", 1)) == [
        (1, 1, "a", 20),
        (1, 2, None, 30),
        (1, 3, "c", None),
        (1, 5, "e", None),
        (2, 4, "x", None),
    ]


def test_medians_are_exact(spark):
    rng = random.Random(4)
    boundary_values = [0, 5, -(2**22), 2**22 - 1, 2**22]
    groups = {
        key: [
            rng.choice([*boundary_values, rng.randrange(-(10**8), 10**8)])
            for _ in range(size)
        ]
        for key, size in zip([None, *range(39)], [*range(1, 39), 500, 501])
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    df = create_local_dataframe(spark, rows, "key int, value bigint")
    medians = median_seconds(df, ["key"], F.col("value"), "median")
    assert dict(sorted_rows(medians)) == {
        key: statistics.median(values) / 1e6 for key, values in groups.items()
    }


def _breadth_first_search(origins, edges):
    reachable = []
    for origin in origins:
        hops, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for target in [
                dst for src, dst in edges if src == node and dst not in hops
            ]:
                hops[target] = hops[node] + 1
                queue.append(target)
        reachable += [
            (origin, node, distance) for node, distance in hops.items() if distance
        ]
    return sorted(reachable)


@pytest.mark.parametrize(("length", "shortcuts"), [(150, 2_000_000), (12, 100), (4, 0)])
def test_find_reachable_nodes_handles_chains_hubs_and_cycles(
    spark, monkeypatch, length, shortcuts
):
    monkeypatch.setattr(graph, "MIN_SHORTCUTS", shortcuts)
    monkeypatch.setattr(graph, "SHORTCUTS_PER_LINK", 0)
    edges = [(node, node + 1) for node in range(length)] + [
        (1, -node) for node in range(1, 9)
    ]
    edges += [(length, 2), (3, 3), (0, 1), (-4, 3), (900, 901)]
    origins = [0, 3, -1, 777]
    result = graph.find_reachable_nodes(
        create_local_dataframe(
            spark, [[origin] for origin in origins + origins], "origin bigint"
        ),
        create_local_dataframe(spark, edges, "origin bigint, node bigint"),
    )
    assert sorted_rows(result) == _breadth_first_search(origins, edges)


def test_resolve_roots_handles_long_broken_and_cyclic_chains(spark):
    nodes = [(0, None)] + [(node, node - 1) for node in range(1, 300)]
    nodes += [
        (400, 999),
        (401, 400),
        (500, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (603, 600),
    ]
    expected = [(node, "resolved", 0, node) for node in range(1, 300)]
    expected += [(node, "broken", None, None) for node in (400, 401)]
    expected += [(node, "cycle", None, None) for node in (500, 600, 601, 602, 603)]
    assert (
        sorted_rows(
            graph.resolve_roots(
                create_local_dataframe(spark, nodes, "node int, parent int")
            )
        )
        == expected
    )
