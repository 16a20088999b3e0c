import random
from itertools import combinations

import pytest

from runtally.frames import create_local_dataframe
from runtally.llm import decontamination
from runtally.llm.decontamination import (
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW_SIZE,
    find_overlaps,
)
from runtally.llm.queries import contaminated_documents
from runtally.operators.joins import lookup_join
from tests.llm.support import (
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import sorted_rows


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string")
    )


def brute_force_overlaps(docs, items):
    """Yield overlaps by comparing every window of every benchmark item with every document position."""
    for doc_id, text in docs:
        doc_words = words(text)
        for item_id, item in items:
            item_words = words(item)
            length = min(len(item_words), WINDOW_SIZE)
            max_mismatches = length * MAX_SUBSTITUTIONS // WINDOW_SIZE
            starts = {
                i
                for i in range(len(doc_words) - length + 1)
                for j in range(len(item_words) - length + 1)
                if sum(
                    a != b
                    for a, b in zip(
                        doc_words[i : i + length], item_words[j : j + length]
                    )
                )
                <= max_mismatches
            }
            if starts and length:
                yield doc_id, item_id, min(starts), max(starts) + length, len(
                    starts
                ), length


@pytest.mark.parametrize("length", range(1, WINDOW_SIZE + 1))
def test_seed_masks_are_lossless(length):
    for mismatches in combinations(
        range(length), length * MAX_SUBSTITUTIONS // WINDOW_SIZE
    ):
        assert any(
            all(
                bit == "0" or start + offset not in mismatches
                for offset, bit in enumerate(mask)
            )
            for mask in SEED_MASKS[
                max(min_length for min_length in SEED_MASKS if min_length <= length)
            ]
            for start in range(length - len(mask) + 1)
        )


@pytest.mark.parametrize("max_partners, seeds_per_pass", [(16, 50), (0, 1000)])
def test_overlaps_match_brute_force(spark, monkeypatch, max_partners, seeds_per_pass):
    monkeypatch.setattr(decontamination, "MAX_PARTNERS", max_partners)
    rng = random.Random(0)
    items = [(length, generate_text(length, length)) for length in (*range(1, 15), 30)]
    texts = []
    for n in range(300):
        item = rng.choice(items)[1]
        passage = replace_words(
            item, rng.choices(range(item.count(" ") + 1), k=rng.randint(0, 4))
        )
        prefix = generate_text(100 + n, rng.choice((0, 9)))
        suffix = generate_text(500 + n, rng.choice((0, 4)))
        texts.append(f"{prefix} {passage.title()}. {suffix}")
    docs = list(enumerate(texts))
    expected = sorted(brute_force_overlaps(docs, items))
    assert 75 < len(expected) < 250 and {row[1] for row in expected} == set(dict(items))
    overlaps = find_overlaps(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        seeds_per_pass=seeds_per_pass,
    )
    assert sorted_rows(overlaps) == expected


def test_handles_edge_cases_and_empty_tables(spark):
    item = generate_text(1, 13)
    items = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (None, item)]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (4, f"{'a ' * 200_000}{item}"),
    ]
    doc_spans = [(None, 0, 13, 1, 13), (3, 0, 13, 1, 13), (4, 200_000, 200_013, 1, 13)]
    expected = [
        (doc_id, item_id, *span) for doc_id, *span in doc_spans for item_id in (None, 1)
    ]
    assert sorted_rows(find_overlaps(make_documents_df(spark, rows), items)) == expected
    assert find_overlaps(make_documents_df(spark, []), items).isEmpty()
    assert find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()


def test_shared_prefix_does_not_cause_join_fan_out(spark, monkeypatch):
    join_row_counts = []

    def spy_lookup_join(*args):
        joined = lookup_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(decontamination, "lookup_join", spy_lookup_join)
    texts = [
        f"which of the following is the best a{n} b{n} {generate_text(n, 6)}"
        for n in range(800)
    ]
    docs = list(enumerate(texts[:400]))
    items = list(enumerate(texts[400:]))
    docs.append((400, replace_words(texts[407], {8, 11})))
    assert sorted_rows(
        find_overlaps(make_documents_df(spark, docs), make_benchmark_df(spark, items))
    ) == [(400, 7, 0, 15, 3, 13)]
    assert sum(join_row_counts) < 2 * len(docs)


def test_reports_one_item_per_shared_passage_when_every_item_is_false(
    spark, as_if_large
):
    docs = make_documents_df(
        spark, [(n, f"d{n} {generate_text(0, 13)}") for n in range(30)]
    )
    items = make_benchmark_df(
        spark, [(n, f"{generate_text(0, 13)} i{n}") for n in range(5, 45)]
    )
    overlaps = find_overlaps(docs, items, every_item=False)
    assert sorted_rows(overlaps) == [(n, 5, 1, 14, 1, 13) for n in range(30)]


def test_report_includes_short_items_and_null_ids(spark, tmp_path):
    question = "who wrote the novel pride and prejudice"
    longer_item = generate_text(1, 12)
    rows = [
        (None, f"So: {question}?"),
        (1, f"{generate_text(2, 9)} {replace_words(longer_item, {5})}"),
        (2, "who wrote it"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_benchmark_df(spark, [(1, question), (2, longer_item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = [(None, True, 1, 1, 7), (1, True, 1, 1, 12), (2, False, 0, 0, 0)]
    assert sorted_rows(contaminated_documents(spark, str(tmp_path))) == expected
