"""Generate candidate pairs within hash buckets, avoiding all-pairs comparison in hot buckets.

Every member is first compared with one *pivot*. Members that match are connected through the pivot
and need no comparison with each other, so a cluster of near-duplicates costs one comparison per
member. Only the non-matching *outliers* are then compared with the whole bucket, in *tiles* of
bounded size. No candidate is dropped, and the connected components equal the all-pairs result.

Hot buckets only appear in partial aggregations and in joins of narrow, materialized tables, where
adaptive query execution (AQE) splits skewed partitions. Only DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.llm.scratch import store

TILE_COLUMNS = ("bucket", "low", "high")


def with_pivots(members: DataFrame) -> DataFrame:
    """Add ``size`` and ``pivot`` to ``(bucket, node, ...)`` rows, dropping singleton buckets.

    The pivot is the member with the largest total bucket size, which in a cluster of edited copies
    is the original. All rows for a node are processed in a single task.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    candidates = members.join(store(sizes.filter(F.col("size") > 1)), "bucket")
    candidates = store(
        candidates.withColumn("reach", F.sum("size").over(Window.partitionBy("node")))
    )
    pivots = candidates.groupBy("bucket").agg(
        F.max_by("node", F.struct("reach", "node")).alias("pivot")
    )
    return store(candidates.drop("reach").join(store(pivots), "bucket"))


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct ``(pivot, node)`` pairs to compare first."""
    return (
        members.filter(F.col("node") != F.col("pivot"))
        .select("pivot", "node")
        .distinct()
    )


def outlier_tiles(
    members: DataFrame, matched_pairs: DataFrame, load: Column
) -> DataFrame:
    """Return the tiles left to compare, given the matched pivot pairs. See :func:`assign_tiles`."""
    non_pivots = members.filter((F.col("node") != F.col("pivot")) & (F.col("size") > 2))
    flagged = non_pivots.join(
        matched_pairs.withColumn("settled", F.lit(True)), ["pivot", "node"], "left"
    )
    is_settled = F.col("settled").isNotNull().alias("settled")
    return assign_tiles(
        store(flagged.select("bucket", "node", is_settled, load.alias("load")))
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate ``(bucket, node, settled, load, ...)`` rows across tiles ``(bucket, low, high)``.

    Each bucket is hash-partitioned into slices with a total ``load`` of about 1. A tile contains
    slices ``low`` and ``high``, which may be equal, and ``slice`` identifies the row's own slice.
    Any two members of a bucket are paired in exactly one tile, unless both are ``settled``.
    """
    is_settled = F.col("settled")
    load = F.least(F.col("load"), F.lit(1.0))
    bucket_stats = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"),
        F.ceil(F.sum(F.when(~is_settled, load))).alias("open_slices"),
        F.ceil(F.sum(F.when(is_settled, load).otherwise(0.0))).alias("settled_slices"),
    )
    bucket_stats = store(
        bucket_stats.filter((F.col("members") > 1) & (F.col("open_slices") > 0))
    )

    n_open = F.col("open_slices")
    n_settled = F.col("settled_slices")
    node_hash = F.xxhash64("node")
    slice_id = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    max_paired_slice = F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    sliced = members.join(bucket_stats, "bucket").withColumn("slice", slice_id)
    return sliced.withColumn(
        "faced", F.explode(F.sequence(F.lit(0), max_paired_slice))
    ).select(
        *[column for column in members.columns if column != "load"],
        "slice",
        F.least("slice", "faced").alias("low"),
        F.greatest("slice", "faced").alias("high"),
    )
