"""Connected components by iterative graph contraction, using only DataFrame operations.

Each iteration maps every node to a leader, the node with the smallest hash among itself and its
neighbours, and rewrites the edges to connect leaders. Hashing randomizes the order, so even a path
graph shrinks by a constant fraction per iteration. High-degree nodes only appear as keys in partial
aggregations and in joins of two materialized tables, where adaptive query execution (AQE) splits
skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.llm.scratch import store, store_and_count


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame) -> DataFrame:
    min_hash_node = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader")).alias("leader")
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """Return ``(node, group)``, labelling each connected component with an arbitrary member.

    ``edges`` has two bigint columns and is undirected. Self-loops and edges with a null endpoint
    are ignored.
    """
    edges, n_edges = store_and_count(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings = [] if n_edges else [_select_leaders(edges)]
    while n_edges:
        leaders = store(_select_leaders(edges))
        leader_mappings.append(leaders)
        for column in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(column, "leader"), column)
                .drop(column)
                .withColumnRenamed("leader", column)
            )
        edges, n_edges = store_and_count(_normalize_edges(edges))

    groups = leader_mappings.pop().toDF("node", "group")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(groups.toDF("leader", "group"), "leader", "left")
        groups = joined.select("node", F.coalesce("group", "leader").alias("group"))
    return store(groups)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)``, using each component's minimum node id. See :func:`connected_groups`."""
    groups = connected_groups(edges)
    component_ids = store(
        groups.groupBy("group").agg(F.min("node").alias("component_id"))
    )
    return groups.join(component_ids, "group").select("node", "component_id")
