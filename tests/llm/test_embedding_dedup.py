import math
from dataclasses import replace

import numpy as np
import pytest

from runtally.frames import create_local_dataframe
from runtally.llm import embedding_dedup, vector_codes
from runtally.llm.embedding_dedup import link_embeddings
from runtally.llm.projection_forest import Forest
from tests.llm.support import components, with_clashing_columns
from tests.support import sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_forest_meets_planned_recall_at_threshold():
    rng = np.random.default_rng(0)
    first = normalize_vectors(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = normalize_vectors(
        noise - (noise * first).sum(axis=1, keepdims=True) * first
    )
    second = 0.95 * first + math.sqrt(1 - 0.95**2) * orthogonal
    forest = Forest.plan(
        np.zeros(64),
        10**8,
        threshold=0.95,
        recall=0.99,
        leaf_size=256,
        spill=0.1,
        seed=0,
    )
    first_leaves, second_leaves = (
        set(zip(*forest.leaves(vectors))) for vectors in (first, second)
    )
    assert forest.depth > 15
    assert len({row for row, _ in first_leaves & second_leaves}) >= 980
    assert (
        len(replace(forest, max_spills=6).leaves(np.zeros((1, 64)))[0])
        == forest.trees * 2**6
    )
    assert (
        len(replace(forest, depth=9).leaves(np.zeros((1, 64)))[0])
        == forest.trees * 2**9
    )


@pytest.mark.parametrize("threshold, n_links", [(0.5, 1), (math.nextafter(0.5, 1), 0)])
def test_similarity_threshold_is_inclusive(spark, threshold, n_links):
    vectors = create_local_dataframe(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])], SCHEMA
    )
    linked = link_embeddings(vectors, threshold, max_spills=math.inf)
    assert sorted_rows(linked) == [(1, n_links, 1), (2, n_links, 2 - n_links)]


@pytest.mark.parametrize("width", [1, 3, 64, 769])
@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.9999])
def test_code_prefilter_has_no_false_negatives(width, threshold):
    rng = np.random.default_rng(2)
    # Heavy tails produce vectors with one dominant component, which have the largest quantization error.
    first = normalize_vectors(
        np.vstack([rng.normal(size=(200, width)), rng.standard_cauchy((200, width))])
    )
    second = normalize_vectors(
        first
        + np.geomspace(1e-4, 2, 400)[:, None]
        * normalize_vectors(rng.normal(size=first.shape))
    )
    is_similar = first @ second.T >= threshold
    is_candidate = vector_codes.may_be_similar(
        vector_codes.encode(first), vector_codes.encode(second), threshold
    )
    assert is_similar.any() and is_candidate[is_similar].all()


def test_codes_are_compact_and_filter_out_unrelated_vectors():
    codes = vector_codes.encode(
        normalize_vectors(np.random.default_rng(3).normal(size=(1000, 64)))
    )
    assert codes.shape == (1000, 33)
    assert (vector_codes.may_be_similar(codes, codes, 0.95) == np.eye(1000)).all()


def test_links_and_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_SLICE", 40)
    monkeypatch.setattr(embedding_dedup, "CODES_PER_PASS", 8)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(900, 32)))
    cluster = base_vectors[0] + 0.04 * rng.normal(size=(150, 32))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            3 * base_vectors[:200] + 0.15 * rng.normal(size=(200, 32)),
            cluster[:20],
        ]
    )
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    np.fill_diagonal(is_similar, False)
    component_ids = components(np.argwhere(is_similar).tolist())
    expected = [
        (vec_id, count, component_ids.get(vec_id, vec_id))
        for vec_id, count in enumerate(is_similar.sum(axis=1).tolist())
    ]
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    assert sorted_rows(link_embeddings(df, recall=1 - 1e-7, leaf_size=32)) == expected


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 2.0])] * 2,
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0]),
    ]
    rows += [(23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0]), (None, [1.0, 2.0])]
    result = link_embeddings(
        with_clashing_columns(create_local_dataframe(spark, rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id) for vec_id in [*range(12), 23, 24]]
    assert sorted_rows(result) == sorted(
        [*singletons, (20, 2, 20), (21, 2, 20), (22, 2, 20)]
    )


def test_handles_empty_table(spark):
    assert link_embeddings(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
