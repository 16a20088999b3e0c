"""Test connected components, pivots and tile assignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from runtally.frames import create_local_dataframe
from runtally.llm.buckets import assign_tiles
from runtally.llm.components import connected_components
from tests.llm.support import components
from tests.support import sorted_rows


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(60)] + [
        (5000, node) for node in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(-90, -1), 2)) for _ in range(50)] * 2
    result = connected_components(
        create_local_dataframe(
            spark, [*edges, (77, 77), (None, 88)], "a bigint, b bigint"
        )
    )
    assert dict(sorted_rows(result)) == components(edges)


def test_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    members = [(1, node, node % 3 == 0, 0.1) for node in range(60)] + [
        (2, 7, True, 0.1),
        (2, 8, True, 0.1),
    ]
    tiled = assign_tiles(
        create_local_dataframe(
            spark, members, "bucket bigint, node bigint, settled boolean, load double"
        )
    )
    rows_by_tile = defaultdict(list)
    pair_counts = Counter()
    for row in tiled.collect():
        rows_by_tile[row.bucket, row.low, row.high].append(row)
    for (_, low, high), rows in rows_by_tile.items():
        pairs = combinations(sorted(rows, key=lambda row: row.node), 2)
        pair_counts.update(
            (a.node, b.node) for a, b in pairs if low == high or a.slice != b.slice
        )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(60), 2) if a % 3 or b % 3
    )
    assert max(map(len, rows_by_tile.values())) < 35
