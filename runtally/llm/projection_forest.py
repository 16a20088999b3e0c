"""A forest of random-projection spill trees that assigns nearby unit vectors to a common leaf."""

import math
from dataclasses import dataclass

import numpy as np

from runtally.llm.batches import mix64

# Nodes draw their split direction from a pool, so tree size scales with depth rather than leaf count.
_POOL_SIZE = 16


def _normal_tail_probability(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _separation_probability(distance: float, spill: float) -> float:
    """Return an upper bound on the probability that one split separates two vectors.

    Both arguments are in units of the data's spread. The difference between the two projections is
    normally distributed, and the split threshold must fall between them with at least the spill
    margin on each side.
    """
    density = 1 / math.sqrt(2 * math.pi)
    z = 2 * spill / distance
    return min(
        0.5,
        density
        * 2
        * distance
        * (density * math.exp(-z * z / 2) - z * _normal_tail_probability(z)),
    )


@dataclass(frozen=True)
class Forest:
    """A forest in which each node splits on a random hyperplane through ``centre``.

    A vector within ``margin`` of the hyperplane spills into both children, at most ``max_spills``
    times in a tree. ``places`` is the expected number of leaves per vector across all trees.
    """

    centre: np.ndarray
    margin: float
    trees: int
    depth: int
    seed: int
    places: float
    max_spills: float = math.inf

    @classmethod
    def plan(
        cls,
        centre: np.ndarray,
        n_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
        max_spills: float = math.inf,
    ) -> "Forest":
        """Return the cheapest forest in which similar unit vectors share a leaf with probability ``recall``.

        Greater depth gives smaller leaves but requires more trees. Each leaf assignment is assumed to
        cost as much as ``leaf_size`` comparisons, so leaves end up at roughly that size.
        """
        spread = math.sqrt(max(1 - centre @ centre, 1e-12))
        collision_prob = 1 - _separation_probability(
            math.sqrt(max(2 - 2 * threshold, 1e-12)) / spread, spill
        )
        fanout = 2 - 2 * _normal_tail_probability(spill)

        def count_required_trees(depth: int) -> int:
            miss_prob = 1 - collision_prob**depth
            return (
                max(1, math.ceil(math.log(1 - recall) / math.log(miss_prob)))
                if miss_prob > 0
                else 1
            )

        def estimate_cost(depth: int) -> float:
            return (
                count_required_trees(depth)
                * fanout**depth
                * (n_vectors * (fanout / 2) ** depth + leaf_size)
            )

        depth = min(range(n_vectors.bit_length() + 1), key=estimate_cost)
        leaves_per_vector = count_required_trees(depth) * fanout**depth
        return cls(
            centre,
            spill * spread,
            count_required_trees(depth),
            depth,
            seed,
            leaves_per_vector,
            max_spills,
        )

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, leaf)`` assignments for unit vectors, sorted by row.

        A leaf id is a 64-bit hash of the path from the root.
        """
        centred = vectors - self.centre
        rows_by_tree, leaves_by_tree = [], []
        for tree in range(self.trees):
            rng = np.random.default_rng([self.seed, tree])
            rows, spills = np.arange(len(vectors)), np.zeros(len(vectors), np.int8)
            nodes = np.full(len(vectors), rng.integers(1 << 63), np.uint64)
            for _ in range(self.depth):
                projections = centred @ rng.standard_normal(
                    (len(self.centre), _POOL_SIZE)
                )
                node_projections = projections[
                    rows, (nodes % _POOL_SIZE).astype(np.int64)
                ]
                should_spill = (np.abs(node_projections) <= self.margin) & (
                    spills < self.max_spills
                )
                left, right = should_spill | (node_projections < 0), should_spill | (
                    node_projections >= 0
                )
                rows, spills = (
                    np.concatenate([arr[left], arr[right]])
                    for arr in (rows, spills + should_spill)
                )
                nodes = mix64(np.concatenate([nodes[left] + 1, nodes[right] + 2]))
            rows_by_tree.append(rows)
            leaves_by_tree.append(nodes)
        rows, leaves = np.concatenate(rows_by_tree), np.concatenate(
            leaves_by_tree
        ).view(np.int64)
        order = np.lexsort((leaves, rows))
        return rows[order], leaves[order]
