"""Find near-duplicate embeddings using a forest of random-projection spill trees.

Identical vectors are deduplicated first. Each distinct vector is routed through every tree, and only
its compact code is shuffled to its leaves. The codes filter out vectors with no near neighbour,
usually the majority. The remaining candidates are routed through a smaller forest as full vectors
and compared by exact cosine similarity.

Large leaves are processed in tiles of bounded size. A pair is counted only in its first shared leaf,
so link counts are exact without materializing the edge list: a tile returns each vector's count and
one link that preserves the tile's connected components. Leaves are processed in passes, keeping the
shuffle data on disk to a small multiple of the table size regardless of the number of trees.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm import buckets, vector_codes
from runtally.llm.batches import WeightedSets, shared_weight
from runtally.llm.components import connected_components
from runtally.llm.projection_forest import Forest
from runtally.llm.scratch import shuffle_partitions, store, store_and_count

VECTORS_PER_SLICE = 1024

# Approximate number of codes or full vectors shuffled in one pass, per distinct input vector.
CODES_PER_PASS = 24
VECTORS_PER_PASS = 3

_ROUTING_BATCH_SIZE = 2048


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized float64 rows, zero-padded to ``dim`` dimensions."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _mean_direction(vectors: DataFrame) -> np.ndarray:
    """Compute the mean of the L2-normalized vectors, using one partial sum per batch."""
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _normalize_vectors(batch["embedding"], dim).sum(axis=0)
            yield pa.record_batch(
                {"axis": np.arange(dim), "total": total, "n": np.full(dim, len(batch))}
            )

    sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "axis long, total double, n long"
    )
    # Round the mean so that it does not depend on summation order.
    means = sums.groupBy("axis").agg(F.round(F.sum("total") / F.sum("n"), 6)).collect()
    return np.array([mean for _, mean in sorted(means)])


def _iter_batches(vectors: pa.Array) -> Iterator[pa.Array]:
    return (
        vectors[start : start + _ROUTING_BATCH_SIZE]
        for start in range(0, len(vectors), _ROUTING_BATCH_SIZE)
    )


def _assign_leaves(forest: Forest) -> Column:
    """Return the ordered leaf ids for ``embedding``. Vectors of different dimensions never share a leaf."""

    @F.arrow_udf("array<long>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        leaf_lists = [pa.array([], pa.list_(pa.int64()))]
        for batch in _iter_batches(vectors):
            rows, leaf_ids = forest.leaves(
                _normalize_vectors(batch, len(forest.centre))
            )
            leaf_ids += pc.list_value_length(batch).to_numpy()[rows]
            leaf_lists.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(rows, np.arange(len(batch) + 1)), leaf_ids
                )
            )
        return pa.concat_arrays(leaf_lists)

    return find_leaves("embedding").alias("leaves")


def _encode_embedding(dim: int) -> Column:
    @F.arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        encoded = (
            vector_codes.encode(_normalize_vectors(batch, dim))
            for batch in _iter_batches(vectors)
        )
        return pa.array(
            [code.tobytes() for codes in encoded for code in codes], pa.binary()
        )

    return encode_vectors("embedding").alias("code")


def _map_tiles(
    members: DataFrame, estimated_passes: float, compare: Callable, schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile of ``(bucket, node, ...)`` rows, processing a subset of leaves per pass."""
    members = members.withColumns(
        {"settled": F.lit(False), "load": F.lit(1 / VECTORS_PER_SLICE)}
    )
    n_passes = max(1, math.ceil(estimated_passes))

    def run_pass(pass_index: int) -> DataFrame:
        tiles = buckets.assign_tiles(
            members.filter(F.pmod("bucket", F.lit(n_passes)) == pass_index)
        ).drop("settled")
        partitioned = tiles.repartition(
            shuffle_partitions(members), *buckets.TILE_COLUMNS
        )
        return store(
            partitioned.groupBy(*buckets.TILE_COLUMNS).applyInArrow(
                lambda tile: compare(tile), schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two slices, and whether they are the same slice."""
    slices = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(slices == low), np.flatnonzero(slices == high), low == high


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes whose codes indicate a possible match within the tile."""
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    left, right, is_same_slice = _split_tile(tile)
    is_candidate = vector_codes.may_be_similar(codes[left], codes[right], threshold)
    if is_same_slice:
        np.fill_diagonal(is_candidate, False)
    rows = np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    return pa.table({"node": tile["node"].to_numpy()[rows]})


def _find_candidates(vectors: DataFrame, forest: Forest, threshold: float) -> DataFrame:
    """Return the rows of ``vectors`` that share a leaf with a potential near-duplicate."""
    routed = store(
        vectors.select(
            "node", _encode_embedding(len(forest.centre)), _assign_leaves(forest)
        )
    )
    members = routed.select(F.explode("leaves").alias("bucket"), "node", "code")
    screen = partial(_screen_tile, threshold=threshold)
    nodes = store(
        _map_tiles(
            members, forest.places / CODES_PER_PASS, screen, "node long"
        ).distinct()
    )
    return vectors.join(nodes, "node", "left_semi")


def _shares_earlier_leaf(
    tile: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return whether each pair of rows shares a leaf that precedes the tile's leaf."""

    def get_earlier_leaves(rows: np.ndarray) -> tuple[WeightedSets, np.ndarray]:
        rows, inverse = np.unique(rows, return_inverse=True)
        leaf_lists = tile["earlier"].take(rows).combine_chunks()
        leaves = leaf_lists.flatten().to_numpy()
        return (
            WeightedSets(leaf_lists.offsets.to_numpy(), leaves, np.ones(len(leaves))),
            inverse,
        )

    (left, left_index), (right, right_index) = get_earlier_leaves(
        left_rows
    ), get_earlier_leaves(right_rows)
    return shared_weight(left, right)[left_index, right_index] > 0


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's count of newly linked rows and a representative of its component."""
    vectors = tile["embedding"].combine_chunks()
    normalized = _normalize_vectors(vectors, len(vectors[0]))
    left, right, is_same_slice = _split_tile(tile)
    is_similar = normalized[left] @ normalized[right].T >= threshold
    i, j = np.nonzero(np.triu(is_similar, 1) if is_same_slice else is_similar)
    src, dst = left[i], right[j]
    if len(src):
        is_new = ~_shares_earlier_leaf(tile, src, dst)
        src, dst = src[is_new], dst[is_new]

    endpoints = np.concatenate([src, dst])
    neighbours = np.concatenate([dst, src])
    n_links = np.bincount(
        endpoints, tile["copies"].to_numpy()[neighbours], len(tile)
    ).astype(np.int64)
    labels = np.arange(len(tile))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[endpoints], labels[neighbours])
        labels = labels[labels]
    linked = np.flatnonzero(n_links)
    nodes = tile["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[linked],
            "n_links": n_links[linked],
            "other": nodes[labels[linked]],
        }
    )


def _find_links(
    candidates: DataFrame, forest: Forest, threshold: float, fraction: float
) -> DataFrame:
    """Run :func:`_compare_tile` on all leaves. ``fraction`` is the ratio of candidates to distinct vectors."""
    routed = store(
        candidates.select("node", "copies", "embedding", _assign_leaves(forest))
    )
    members = routed.select(
        "*", F.posexplode("leaves").alias("place", "bucket")
    ).select(
        "bucket",
        "node",
        "copies",
        "embedding",
        F.slice("leaves", 1, F.col("place")).alias("earlier"),
    )
    compare = partial(_compare_tile, threshold=threshold)
    estimated_passes = forest.places * fraction / VECTORS_PER_PASS
    return _map_tiles(
        members, estimated_passes, compare, "node long, n_links long, other long"
    )


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 256,
    spill: float = 0.1,
    seed: int = 0,
    max_spills: float = 6,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)`` for each vector in ``vectors`` (``vec_id``, ``embedding``).

    Only pairs with a double-precision cosine similarity of at least ``threshold`` are linked. The
    forests are sized to find a pair exactly at the threshold with probability ``recall``; more
    similar pairs are almost always found. ``spill`` is the overlap of a split, in standard deviations.
    A vector at the centroid lies in every overlap, so each vector is limited to ``max_spills`` spills
    per tree. The ``recall`` guarantee covers vectors within that limit, or all vectors with ``math.inf``.
    ``n_links`` counts direct links, and ``component_id`` is the minimum id in the connected component.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other. Identical vectors, detected by a
    128-bit hash, are always linked. Rows with a null id are ignored, and duplicate ids keep the
    greatest vector. Other columns are never read, and an empty input produces no rows.
    """
    keyed = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    ).dropna(subset="vec_id")
    hashes = [
        F.xxhash64(F.lit(salt), "embedding").alias(f"half_{salt}") for salt in range(2)
    ]
    content_hash = F.when(_is_valid_vector(F.col("embedding")), F.struct(*hashes))
    unique_by_id = keyed.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    hashed = store(unique_by_id.withColumn("content", content_hash))
    distinct, n = store_and_count(
        hashed.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.min_by("embedding", "vec_id").alias("embedding"),
        )
    )
    centroid = _mean_direction(distinct)

    # A link must be found in both forests, so each gets half of the allowed false-negative rate.
    def plan_forest(size: int) -> Forest:
        return Forest.plan(
            centroid,
            size,
            threshold,
            (1 + recall) / 2,
            leaf_size,
            spill,
            seed,
            max_spills,
        )

    candidates, n_candidates = store_and_count(
        _find_candidates(distinct.drop("content"), plan_forest(n), threshold)
    )
    links = _find_links(
        candidates, plan_forest(n_candidates), threshold, n_candidates / max(n, 1)
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select("node", "other"))
    duplicate_stats = store(
        distinct.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "content",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return hashed.join(duplicate_stats, "content", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
