"""Cycle-safe graph traversal to any depth in few iterations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runtally.frames import union_all
from runtally.operators.joins import lookup_join
from runtally.workspace import materialize, materialize_counting

# Shortcuts may add this many paths per edge, or MIN_SHORTCUTS in total if that is larger.
SHORTCUTS_PER_LINK = 8
MIN_SHORTCUTS = 2_000_000


def _extend_paths(paths: DataFrame, depth: int, steps: DataFrame) -> DataFrame:
    """Extend the paths of length ``depth`` by one of ``steps`` and return the new shortest paths."""
    frontier = paths.filter(F.col("hops") == depth).select(
        "origin", F.col("node").alias("via")
    )
    outgoing = steps.select(F.col("origin").alias("via"), "node", "hops")
    return (
        lookup_join(outgoing, frontier, ["via"], spread_by=["node"])
        .filter(F.col("origin") != F.col("node"))
        .groupBy("origin", "node")
        .agg((F.min("hops") + depth).alias("hops"))
        .join(paths, ["origin", "node"], "left_anti")
    )


def _estimate_doubling_cost(paths: DataFrame, depth: int) -> float:
    """Return the join cardinality of ``_extend_paths(paths, depth, paths)`` without running the join."""
    incoming = paths.filter(F.col("hops") == depth).select(
        "node", F.lit(True).alias("arrives")
    )
    outgoing = paths.select(
        F.col("origin").alias("node"), F.lit(False).alias("arrives")
    )
    is_incoming = F.col("arrives")
    cardinality = F.count_if(is_incoming).cast("double") * F.count_if(~is_incoming)
    per_node = incoming.union(outgoing).groupBy("node").agg(cardinality.alias("joined"))
    return per_node.agg(F.sum("joined")).first()[0] or 0.0


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    """Return the distinct edges as one-hop paths, excluding self-loops."""
    distinct_edges = (
        edges.filter(F.col("origin") != F.col("node"))
        .select("origin", "node")
        .distinct()
    )
    return distinct_edges.withColumn("hops", F.lit(1))


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(origin, node, hops)`` for all nodes reachable from each origin, excluding itself.

    ``origins`` has the column ``origin``, and ``edges`` are directed from ``origin`` to ``node``.
    ``hops`` is the shortest path length. Plain breadth-first search would need one iteration per
    edge of the longest path. Instead, all short paths are first self-joined, doubling their length
    per iteration, while the join cardinality stays within a budget proportional to the graph. The
    search then continues from the origins only, in strides of that length.
    """
    steps, n_edges = materialize_counting(_one_hop_paths(edges))
    budget = max(MIN_SHORTCUTS, SHORTCUTS_PER_LINK * n_edges)

    stride, frontier_size = 1, n_edges
    while frontier_size and (cost := _estimate_doubling_cost(steps, stride)) <= budget:
        new_paths, frontier_size = materialize_counting(
            _extend_paths(steps, stride, steps), F.col("hops") == 2 * stride
        )
        steps = steps.union(new_paths)
        stride = 2 * stride
        budget = budget - cost

    paths = lookup_join(
        steps, origins.distinct(), ["origin"], spread_by=["node"], how="left_semi"
    )
    if frontier_size:
        paths = materialize(paths)
    depth = stride
    while frontier_size:
        new_paths, frontier_size = materialize_counting(
            _extend_paths(paths, depth, steps), F.col("hops") == depth + stride
        )
        paths = paths.union(new_paths)
        depth = depth + stride
    return paths


def _with_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return the edges plus up to two incoming shortcuts per node for each length 2, 4, 8 and so on."""

    def keep_two_per_node(paths: DataFrame) -> DataFrame:
        origins = F.array_distinct(F.array(F.min("origin"), F.max("origin")))
        selected = paths.groupBy("node", "hops").agg(origins.alias("ends"))
        return selected.select(F.explode("ends").alias("origin"), "node", "hops")

    edges, n_edges = materialize_counting(_one_hop_paths(edges))
    levels = [edges]
    for _ in range(1, n_edges.bit_length()):
        prefixes = (
            levels[-1] if len(levels) > 1 else materialize(keep_two_per_node(edges))
        )
        prefixes = prefixes.toDF("origin", "via", "first")
        joined = lookup_join(
            levels[-1].toDF("via", "node", "hops"), prefixes, ["via"], ["node"]
        )
        doubled = joined.filter(F.col("origin") != F.col("node")).withColumn(
            "hops", 2 * F.col("hops")
        )
        shortcuts, n_shortcuts = materialize_counting(keep_two_per_node(doubled))
        if not n_shortcuts:
            break
        levels.append(shortcuts)
    return union_all(levels)


def find_nearest_sources(
    sources: DataFrame, edges: DataFrame, group_col: str, keep: int
) -> DataFrame:
    """Return ``(node, group_col, source, hops)`` for each node's ``keep`` nearest sources per group.

    ``sources`` has ``source`` and ``group_col``, and ``edges`` are directed from ``origin`` to ``node``.
    A source is 0 hops from itself, and ties are broken by lowest source. Each iteration propagates
    only new labels along the edges and retains at most ``keep`` per node and group. Shortcut edges are
    real paths, so they never underestimate a distance; they let n hops take log2(n) iterations.
    """
    steps = _with_shortcut_edges(edges).toDF("node", "next", "length")
    is_new = F.col("is_new")
    seeds = sources.select(
        F.col("source").alias("node"), group_col, "source", F.lit(0).alias("hops")
    )
    labels, n_new = materialize_counting(seeds.withColumn("is_new", F.lit(True)))
    rank = F.row_number().over(
        Window.partitionBy("node", group_col).orderBy("hops", "source")
    )
    while n_new:
        candidates = lookup_join(
            steps, labels.filter(is_new), ["node"], ["next"]
        ).select("next", group_col, "source", F.col("hops") + F.col("length"), "is_new")
        # Encode as 2 * hops + is_new, so a candidate replaces a label only if it is strictly closer.
        best = F.min(2 * F.col("hops").cast("bigint") + is_new.cast("int")).alias(
            "best"
        )
        existing = labels.withColumn("is_new", F.lit(False))
        merged = (
            existing.union(candidates).groupBy("node", group_col, "source").agg(best)
        )
        merged = merged.selectExpr(
            "* EXCEPT (best)", "INT(best DIV 2) AS hops", "best % 2 = 1 AS is_new"
        )
        nearest = (
            merged.withColumn("rank", rank).filter(F.col("rank") <= keep).drop("rank")
        )
        labels, n_new = materialize_counting(nearest, is_new)
    return labels.drop("is_new")


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, state, root, hops)`` by following ``parent`` from every non-root ``node``.

    ``state`` is ``resolved`` if the chain ends at a node without a parent, ``broken`` if it
    references a missing node, and ``cycle`` if it never ends. ``root`` and ``hops`` are null unless
    it is resolved. Uses pointer jumping, so a chain of n edges takes about log2(n) iterations.
    """
    parents = nodes.select(
        F.col("node").alias("end"), F.col("parent").isNull().alias("is_root")
    )
    children = nodes.filter(F.col("parent").isNotNull()).select(
        "node", F.col("parent").alias("end")
    )
    state = F.when(F.col("is_root"), "resolved").when(
        F.col("is_root").isNull(), "broken"
    )
    is_pending = F.col("state").isNull()
    chains, n_pending = materialize_counting(
        lookup_join(children, parents, ["end"], spread_by=["node"], how="left").select(
            "node", "end", F.lit(1).cast("bigint").alias("hops"), state.alias("state")
        ),
        is_pending,
    )

    # Each iteration completes at least one pending acyclic chain, so no progress means only cycles remain.
    prev_n_pending = None
    while n_pending not in (0, prev_n_pending):
        ancestors = chains.toDF("end", "next_end", "next_hops", "state")
        extended = lookup_join(
            chains.filter(is_pending).drop("state"),
            ancestors,
            ["end"],
            spread_by=["node"],
        ).select("node", "next_end", F.col("hops") + F.col("next_hops"), "state")
        prev_n_pending = n_pending
        chains, n_pending = materialize_counting(
            chains.filter(~is_pending).union(extended), is_pending
        )

    is_resolved = F.col("state") == "resolved"
    return chains.select(
        "node",
        F.coalesce("state", F.lit("cycle")).alias("state"),
        F.when(is_resolved, F.col("end")).alias("root"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )
