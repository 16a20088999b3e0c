"""Gradient-boosted trees with logistic loss, trained and scored entirely in Spark SQL.

Each tree level takes one aggregation that sums gradients and Hessians by leaf, feature and bin.
Only these histograms are collected to the driver to choose splits. A model is one SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.scratch import store

NUM_BINS = 32
L2_PENALTY = 1.0
MIN_GAIN = 1.0
MAX_STEP = 4.0

_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class BoostedTrees:
    """SQL terms that sum to the log-odds of label 1: an intercept and one CASE expression per tree."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return 1 / (1 + F.exp(-F.expr(" + ".join(self.terms))))


def _tree_to_sql(
    splits: dict[int, tuple[str, float]], leaves: dict[int, str], node: int = 1
) -> str:
    """Render a tree as a SQL expression. The children of node n are 2n and 2n + 1."""
    if node not in splits:
        return leaves.get(node, str(node))
    feature, threshold = splits[node]
    left, right = (
        _tree_to_sql(splits, leaves, child) for child in (2 * node, 2 * node + 1)
    )
    return f"CASE WHEN {feature} <= {threshold!r}D THEN {left} ELSE {right} END"


def _leaf_score(gradient: float, hessian: float) -> float:
    return gradient**2 / (hessian + L2_PENALTY)


def _leaf_weight(gradient: float, hessian: float) -> float:
    return max(-MAX_STEP, min(MAX_STEP, -gradient / (hessian + L2_PENALTY)))


def _grow_tree(
    binned: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    depth: int,
    rate: float,
) -> str | None:
    """Fit the next tree and return its SQL, or ``None`` if no split's gain exceeds ``MIN_GAIN``."""
    p, n = F.col("p"), F.col("n")
    gradients = binned.withColumn("p", model.probability()).withColumns(
        {"slope": n * p - F.col("positives"), "curvature": n * p * (1 - p)}
    )
    splits: dict[int, tuple[str, float]] = {}
    node_stats: dict[int, tuple[float, float]] = {}
    for level in range(depth):
        exploded = gradients.select(
            F.expr(_tree_to_sql(splits, {})).alias("node"),
            "slope",
            "curvature",
            F.posexplode(F.array(*features)),
        )
        # Round the sums so that they do not depend on summation order.
        sum_exprs = [F.round(F.sum(name), 6) for name in ("slope", "curvature")]
        histograms = defaultdict(list)
        for node, feature, *bin_stats in sorted(
            exploded.groupBy("node", "pos", "col").agg(*sum_exprs).collect()
        ):
            if node >> level:
                histograms[node, features[feature]].append(bin_stats)

        best_gains: dict[int, float] = {}
        for (node, feature), bins in histograms.items():
            gradient = sum(stats[1] for stats in bins)
            hessian = sum(stats[2] for stats in bins)
            left = (0.0, 0.0)
            for edge, *bin_stats in bins[:-1]:
                left = (left[0] + bin_stats[0], left[1] + bin_stats[1])
                right = (gradient - left[0], hessian - left[1])
                gain = (
                    _leaf_score(*left)
                    + _leaf_score(*right)
                    - _leaf_score(gradient, hessian)
                )
                if gain > best_gains.get(node, MIN_GAIN):
                    best_gains[node], splits[node] = gain, (feature, edge)
                    node_stats[2 * node], node_stats[2 * node + 1] = left, right
        if not best_gains:
            break

    weights = {node: _leaf_weight(*stats) for node, stats in node_stats.items()}
    return (
        _tree_to_sql(
            splits, {node: f"{rate * weight!r}D" for node, weight in weights.items()}
        )
        if splits
        else None
    )


def fit_trees(
    examples: DataFrame, features: Sequence[str], trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Train a classifier for the boolean ``label`` column of ``examples``.

    Features must be non-null numeric columns whose names need no quoting. Boosting stops early when
    no split has enough gain. Without positive examples, the predicted probability is near 0.
    """
    fractions = [i / NUM_BINS for i in range(1, NUM_BINS)]
    quantiles = [
        F.percentile_approx(F.col(name).cast("double"), fractions, 1_000_000)
        for name in features
    ]
    n_rows, n_positive, *bin_edges = examples.agg(
        F.count(F.lit(1)), F.count_if("label"), *quantiles
    ).first()
    model = BoostedTrees(
        (f"{math.log((n_positive + 0.01) / (n_rows - n_positive + 1))!r}D",)
    )
    if n_positive in (0, n_rows):
        return model

    # Replace each value with its bin's upper edge, which preserves comparisons against any edge.
    def bin_feature(name: str, edges: list[float]) -> Column:
        cases = " ".join(
            f"WHEN {name} <= {edge!r}D THEN {edge!r}D" for edge in sorted(set(edges))
        )
        return F.expr(f"CASE {cases} ELSE DOUBLE('Infinity') END").alias(name)

    binned = examples.groupBy(*map(bin_feature, features, bin_edges))
    binned = binned.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("label").alias("positives")
    )
    binned = store(binned.coalesce(math.ceil(n_rows / _ROWS_PER_TASK)))
    for _ in range(trees):
        tree = _grow_tree(binned, features, model, depth, rate)
        if tree is None:
            break
        model = BoostedTrees((*model.terms, tree))
    return model
