"""Compare job results on sample data with reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from runtally.llm import __main__ as command_line
from runtally.llm import queries
from tests.llm.support import components, words
from tests.support import assert_matches_reference_sql, run_duckdb_query, sorted_rows


def shingles(text, width):
    tokens = words(text)
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


def test_archived_pages_match_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    assert_matches_reference_sql(
        queries.archived_pages(spark, source), queries.archived_pages, source
    )


def test_groups_only_near_duplicate_documents(spark, data_dir):
    source = str(data_dir / "sf0.01")
    texts = dict(
        sorted_rows(run_duckdb_query(source, "SELECT doc_id, text FROM documents"))
    )
    sets = {
        doc_id: shingles(text, 5) or {tuple(words(text))}
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }

    component_ids = {
        row.doc_id: row.component_id
        for row in queries.near_duplicate_groups(spark, source).collect()
    }
    assert component_ids.keys() == texts.keys()
    assert all(
        component_ids[a] == component_ids[b]
        for (a, b), score in similarity.items()
        if score >= 0.82
    )
    # Weighting raises the similarity of repetitive texts, so pairs with lower unweighted scores may also be linked.
    relaxed_components = components(
        pair for pair, score in similarity.items() if score >= 0.6
    )
    assert all(
        relaxed_components.get(doc_id, doc_id)
        == relaxed_components.get(root_id, root_id)
        for doc_id, root_id in component_ids.items()
    )


def test_flags_documents_containing_benchmark_ngrams(spark, data_dir):
    source = str(data_dir / "sf0.01")
    benchmark_items = sorted_rows(
        run_duckdb_query(source, "SELECT text FROM benchmark")
    )
    benchmark_ngrams = set().union(*(shingles(text, 13) for (text,) in benchmark_items))
    texts = sorted_rows(run_duckdb_query(source, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(shingles(text, 13)))
        for doc_id, text in texts
    ]
    assert (
        sorted_rows(
            queries.contaminated_documents(spark, source).select(
                "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_cli_writes_expected_embedding_groups(spark, data_dir, tmp_path, monkeypatch):
    source = str(data_dir / "sf0.1")
    ids, vectors = zip(
        *sorted_rows(
            run_duckdb_query(source, "SELECT vec_id, embedding FROM embeddings")
        )
    )
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    component_ids = components((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    expected = [
        (n, count, component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, count in zip(ids, adjacency.sum(axis=1))
    ]

    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        ["embedding_groups", "--source", source, "--output", str(tmp_path / "groups")]
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "groups"))) == expected
