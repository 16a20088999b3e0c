import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm import product_quantization
from runtally.llm.exact_products import exact_matmul, find_nearest
from runtally.llm.product_quantization import compress_vectors
from runtally.llm.queries import compressed_embeddings
from tests.llm.support import CLASHING_COLUMNS, with_clashing_columns
from tests.support import run_duckdb_query, sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def nearest_centroid(subvector, codebook):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in codebook
    ]
    return distances.index(min(distances)), min(distances)


def reference_quantize(rows):
    """Compute the expected ``compressed_embeddings`` rows using pure Python integer arithmetic."""
    valid_rows = sorted(
        (vec_id, [math.floor(4096 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    subvector_dim, centroids, subspace_matches = len(valid_rows[0][1]) // 8, [], []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        subvectors = [
            vector[start : start + subvector_dim] for _, vector, _ in valid_rows
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [
                nearest_centroid(subvector, codebook)[0] for subvector in subvectors
            ]
            for cluster_id in set(assignments):
                members = [
                    subvector
                    for subvector, assignment in zip(subvectors, assignments)
                    if assignment == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        centroids += codebook
        subspace_matches.append(
            [nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    digest = hashlib.sha256(
        ",".join(str(x) for centroid in centroids for x in centroid).encode()
    ).hexdigest()
    error_by_label, encoded_rows = Counter(), []
    for (vec_id, _, label), matches in zip(valid_rows, zip(*subspace_matches)):
        code, distances = zip(*matches)
        error_by_label[label] += sum(distances)
        encoded_rows.append((vec_id, bytes(code).hex(), sum(distances), label))
    return [(*row, error_by_label[label], digest) for *row, label in encoded_rows]


@pytest.mark.parametrize("bits", [0, 12, 24, 25, 29, 40, 63])
@pytest.mark.parametrize("terms", [1, 8, 1000])
def test_matmul_is_exact_across_magnitudes(bits, terms):
    left, right = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits, (2, 3, 4, terms)
    )
    left[0, 0], right[0, 0], right[0, 1] = -(2**bits), -(2**bits), 2**bits - 1
    right = right.swapaxes(1, 2)
    assert (
        exact_matmul(left, right).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


@pytest.mark.parametrize("far", [0, 2**28, 2**40, 2**62])
def test_finds_first_nearest_centroid_beyond_float_precision(far):
    rng = np.random.default_rng(0)
    points = far + rng.integers(3, size=(200, 8))
    centroids = far + rng.integers(3, size=(16, 8))
    expected = [
        nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(*find_nearest(points, centroids))) == expected


def test_compressed_embeddings_match_reference(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rows = sorted_rows(
        run_duckdb_query(source, "SELECT vec_id, embedding, label FROM embeddings")
    )
    assert sorted_rows(compressed_embeddings(spark, source)) == reference_quantize(rows)


@pytest.mark.parametrize("n_vectors, far", [(5, 0.0), (90, 0.0), (90, -1e9)])
def test_handles_invalid_vectors_ties_and_null_label_skew(
    spark, tmp_path, monkeypatch, as_if_large, n_vectors, far
):
    monkeypatch.setattr(product_quantization, "_DISTANCES_AT_ONCE", 500)
    rng = random.Random(0)
    vectors = [
        [far + rng.randint(-3, 3) / 8192 for _ in range(16)] for _ in range(n_vectors)
    ]
    rows = [
        (n, vector, rng.choice([None, None, 1, 2]))
        for n, vector in enumerate([vectors[0], *vectors])
    ]
    rows += [rows[3], (-1, None, 1)]
    rows += [
        (-n, [1.0] * 15 + [invalid_value], 1)
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf], 2)
    ]
    create_local_dataframe(spark, rows, SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert sorted_rows(
        compressed_embeddings(spark, str(tmp_path))
    ) == reference_quantize(rows)


def test_small_ragged_input_is_padded_and_decoded_losslessly(spark):
    rows = [
        (None, [1.0], 0),
        (2, [], 0),
        (1, [3.0, -0.5, 2.0], 0),
        (1, [2.0, 1e300], 0),
    ]
    embeddings = with_clashing_columns(create_local_dataframe(spark, rows, SCHEMA))
    codes, codebooks = compress_vectors(
        embeddings.selectExpr("*", "1 AS vector", "2 AS Code"), 2, scale=1
    )
    assert set(codes.columns) == {
        "vec_id",
        *CLASHING_COLUMNS,
        "vector",
        "code",
        "error",
    }
    assert sorted_rows(
        codes.select("vec_id", F.hex("code"), "error", codebooks.decode(F.col("code")))
    ) == [
        (None, "0300", 0, [1, 0, 0, 0]),
        (1, "0000", 0, [2, 2**63 - 1, 0, 0]),
        (1, "0101", 0, [3, -1, 2, 0]),
        (2, "0200", 0, [0, 0, 0, 0]),
    ]
    assert sorted_rows(
        spark.range(1).select(codebooks.decode(F.lit(None).cast("binary")))
    ) == [(None,)]


def test_error_is_null_on_bigint_overflow_and_empty_input_has_no_codes(spark):
    distant_vectors_df = create_local_dataframe(
        spark, [(1, [-1e12], 0), (2, [0.0], 0), (3, [1e12], 0)], SCHEMA
    )
    codes = compress_vectors(distant_vectors_df, n_parts=1, n_entries=1).codes
    assert sorted_rows(codes.select("vec_id", "error")) == [
        (1, None),
        (2, 0),
        (3, None),
    ]
    codes, codebooks = compress_vectors(create_local_dataframe(spark, [], SCHEMA))
    assert codes.isEmpty() and codebooks.entries.size == 0
