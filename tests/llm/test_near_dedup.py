import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from runtally.llm import near_dedup
from runtally.llm.near_dedup import drop_near_duplicates, near_duplicates
from runtally.llm.probminhash import (
    probability_jaccard,
    shingle_sets,
    compute_signatures,
    similarity_bounds,
)
from tests.llm.support import (
    components,
    make_documents_df,
    replace_words,
    generate_text,
    words,
)
from tests.support import sorted_rows


def weighted_shingles(text):
    tokens = words(text)
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    """Compute probability Jaccard similarity directly from its definition."""
    union = x.keys() | y.keys()
    intersection = x.keys() & y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in union)
        for i in intersection
    )


def test_similarity_upper_bound_and_estimate_agree_with_reference():
    a = generate_text(1, 30)
    b = generate_text(2, 12)
    c = generate_text(3, 20)
    texts = [
        f"{a} {b} {b} {b} {c}",
        f"{a} {a} {b}",
        f"{c} “{b.upper()}” — {c}",
        a,
        "one two",
        "One, two!",
    ]
    sets = shingle_sets(pa.array(texts), 5)
    signatures = compute_signatures(sets, 4096)
    bounds = similarity_bounds(sets, sets)
    for i, j in combinations(range(len(texts)), 2):
        exact = similarity(weighted_shingles(texts[i]), weighted_shingles(texts[j]))
        assert probability_jaccard(sets.one(i), sets.one(j)) == pytest.approx(exact)
        assert bounds[i, j] >= exact - 1e-4
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_batch():
    texts = [generate_text(n, 3 + 40 * n) for n in range(6)]
    batch_signatures = compute_signatures(shingle_sets(pa.array(texts), 5), 144)
    for text, expected in zip(texts, batch_signatures):
        assert (
            compute_signatures(shingle_sets(pa.array([text]), 5), 144)[0] == expected
        ).all()


def test_groups_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "DOCS_PER_SLICE", 8)
    rng = random.Random(0)
    base_text = generate_text(0, 110)
    chain_text = generate_text(1, 90)
    texts = [
        replace_words(base_text, rng.sample(range(110), rng.randint(0, 4)), f"a{n}")
        for n in range(45)
    ]
    # Add a chain in which each text is similar only to its neighbours.
    texts += [replace_words(chain_text, range(0, 10 * n, 10)) for n in range(8)] + [
        generate_text(n, 60) for n in range(2, 12)
    ]
    rng.shuffle(texts)
    sets = list(map(weighted_shingles, texts))

    def is_near_duplicate(i, j):
        return len(sets[i].keys() & sets[j].keys()) >= 0.8 * len(
            sets[i].keys() | sets[j].keys()
        )

    expected = components(
        pair for pair in combinations(range(len(texts)), 2) if is_near_duplicate(*pair)
    )
    assert (
        dict(sorted_rows(near_duplicates(make_documents_df(spark, enumerate(texts)))))
        == expected
    )


def test_drop_near_duplicates_handles_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    nine_word_text = generate_text(2, 9)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "a b"),
        (5, "A, b."),
        (6, "a c"),
        (6, "a c"),
        (None, "a c"),
    ]
    # The last two rows share four of five shingles, exactly meeting the similarity threshold.
    rows += [
        (7, long_text),
        (8, replace_words(long_text, {199_999})),
        (9, nine_word_text),
        (10, nine_word_text.rsplit(" ", 1)[0]),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (4,),
        (6,),
        (6,),
        (7,),
        (9,),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert near_duplicates(make_documents_df(spark, [])).isEmpty()
