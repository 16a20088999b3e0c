"""Compress vectors to a few bytes each with product quantization (Jégou et al., 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its subspace's codebook. Codebooks are trained with k-means on all vectors. All arithmetic
uses integers (:mod:`runtally.llm.exact_products`), so codes do not depend on partitioning or task
retries.

Each k-means iteration is a single scan. A task emits one partial sum per codebook component,
regardless of cluster size, and Spark aggregates those sums. Vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.documents import passthrough_struct
from runtally.llm.exact_products import exact_matmul, find_nearest
from runtally.llm.scratch import store

# Each centroid index must fit in one byte of the code.
MAX_CENTROIDS = 256

_DISTANCES_AT_ONCE = 1 << 18


def _split_subvectors(vectors: pa.Array, n_parts: int, sub_dim: int) -> np.ndarray:
    """Zero-pad and split integer vectors into an array of shape ``(n_parts, n_vectors, sub_dim)``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), n_parts * sub_dim), np.int64)
    matrix[np.arange(n_parts * sub_dim) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ascontiguousarray(
        matrix.reshape(len(vectors), n_parts, sub_dim).swapaxes(0, 1)
    )


def _iter_subvector_batches(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield :func:`_split_subvectors` output in small batches to limit the memory used by distances."""
    n_parts, n_entries, sub_dim = centroids.shape
    batch_size = 1 + _DISTANCES_AT_ONCE // (1 + n_parts * n_entries)
    for start in range(0, len(vectors), batch_size):
        yield _split_subvectors(vectors[start : start + batch_size], n_parts, sub_dim)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape ``(n_parts, n_entries, sub_dim)``."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Hash the comma-joined components to identify which codebooks a set of codes belongs to."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vector: Column) -> Column:
        """Encode an integer vector as ``code`` (one byte per subvector) and ``error`` (squared distance).

        Ties go to the lowest centroid index. The error is null if it overflows a bigint.
        """
        centroids = self.entries

        @F.arrow_udf("code binary, error bigint")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            codes, errors = [], []
            for subvectors in _iter_subvector_batches(vectors, centroids):
                centroid_ids, distances = find_nearest(subvectors, centroids)
                codes += map(bytes, centroid_ids.T.tolist())
                errors += distances.sum(axis=0, dtype=object).tolist()
            int64_errors = pa.array(
                [error if error < 1 << 63 else None for error in errors], pa.int64()
            )
            return pa.StructArray.from_arrays(
                [pa.array(codes, pa.binary()), int64_errors], ["code", "error"]
            )

        return encode_batch(vector)

    def decode(self, code: Column) -> Column:
        """Reconstruct an integer vector from its code. A null code decodes to null."""
        centroids = self.entries

        @F.arrow_udf("array<bigint>")
        def decode_batch(codes: pa.Array) -> pa.Array:
            n_parts, _, sub_dim = centroids.shape
            centroid_ids = np.frombuffer(
                b"".join(codes.fill_null(bytes(n_parts)).to_pylist()), np.uint8
            )
            values = centroids[
                np.arange(n_parts), centroid_ids.reshape(-1, n_parts)
            ].ravel()
            offsets = np.arange(len(codes) + 1) * n_parts * sub_dim
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return decode_batch(code)


class CompressionResult(NamedTuple):
    """A DataFrame of codes and the codebooks needed to decode them."""

    codes: DataFrame
    codebooks: Codebooks


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each centroid to the floored mean of its assigned subvectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, object)
        counts = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for subvectors in _iter_subvector_batches(batch["vector"], centroids):
                assigned = (
                    find_nearest(subvectors, centroids)[0][:, None, :]
                    == np.arange(centroids.shape[1])[:, None]
                )
                totals += exact_matmul(assigned.astype(np.int64), subvectors).astype(
                    object
                )
                counts += assigned.sum(axis=-1, keepdims=True)
        used_indices = np.flatnonzero(counts)
        total = pa.array(totals.ravel()[used_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"place": used_indices, "total": total, "n": counts.ravel()[used_indices]}
        )

    sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "place long, total decimal(38, 0), n long"
    )
    updated = centroids.copy()
    for flat_index, total, n in (
        sums.groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    ):
        updated.flat[flat_index] = int(total) // n
    return updated


def fit_codebooks(
    vectors: DataFrame, n_parts: int, n_entries: int, max_iter: int
) -> Codebooks:
    """Train codebooks on all ``vectors`` (``vec_id``, ``vector`` of bigints).

    Centroids are initialized from the vectors with the smallest ids. Centroids of empty clusters are
    left unchanged. Only the codebooks are collected to the driver.
    """
    if n_parts < 1 or not 1 <= n_entries <= MAX_CENTROIDS:
        raise ValueError(
            f"There must be at least one part, and from 1 to {MAX_CENTROIDS} entries"
        )
    max_dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    seed_vectors = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(n_entries)
        .select("vector")
    )
    centroids = _split_subvectors(
        seed_vectors.toArrow()["vector"].combine_chunks(),
        n_parts,
        -(-max_dim // n_parts),
    )
    for _ in range(max_iter):
        previous = centroids
        centroids = _update_centroids(vectors, centroids)
        if np.array_equal(previous, centroids):
            break
    return Codebooks(centroids)


def compress_vectors(
    embeddings: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    max_iter: int = 6,
    scale: int = 4096,
) -> CompressionResult:
    """Train codebooks on ``embeddings`` (``vec_id``, ``embedding``) and encode every vector.

    Each component x is quantized to ``floor(scale * x)``, clamped to the bigint range. The output has
    the remaining columns of ``embeddings``, followed by ``code`` and ``error`` from
    :meth:`Codebooks.encode`. Existing columns with those names are replaced.

    Rows are dropped if the vector is null or has a null or non-finite component. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. With fewer vectors than
    ``n_entries``, there is one centroid per vector. Rows are not deduplicated. During initialization,
    null ids sort last and ties are broken by vector. Empty input produces no codes and empty
    codebooks.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = store(
        embeddings.filter(is_finite).select(
            "vec_id",
            passthrough_struct(embeddings, "embedding", "code", "error").alias(
                "others"
            ),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
                "vector"
            ),
        )
    )
    codebooks = fit_codebooks(vectors, n_parts, n_entries, max_iter)
    encoded = vectors.withColumn("encoded", codebooks.encode(F.col("vector")))
    return CompressionResult(encoded.select("others.*", "encoded.*"), codebooks)
