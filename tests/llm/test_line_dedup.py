import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm import line_links, shingles
from runtally.llm.line_dedup import drop_repeated_lines
from runtally.llm.queries import deduplicated_lines
from runtally.llm.simhash import (
    encode_word_feature,
    pigeonhole_blocks,
    compute_simhashes,
)
from runtally.session import session_settings
from tests.llm.support import (
    CLASHING_COLUMNS,
    components,
    make_documents_df,
    replace_words,
    generate_text,
    words,
)
from tests.support import run_duckdb_query, sorted_rows


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def bitwise_majority(hashes, n_bits):
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(n_bits)
    )


def collect_word_hashes(spark, lines, *hash_columns):
    vocabulary = create_local_dataframe(
        spark, [[word] for word in set().union(*lines)], "word string"
    )
    return {
        word: values
        for word, *values in sorted_rows(vocabulary.select("word", *hash_columns))
    }


def test_simhash_is_bitwise_majority_of_all_word_hashes(spark):
    lines = [[f"w{i}" for i in range(n)] for n in (1, 2, 6, 7, 700, 40_000)]
    word_hashes = collect_word_hashes(
        spark, lines, *[F.xxhash64("word", F.lit(half)) for half in (0, 1)]
    )
    simhashes = compute_simhashes(
        create_local_dataframe(
            spark, enumerate([*lines, []]), "n int, features array<string>"
        ),
        "n",
    )
    expected = [
        [bitwise_majority(half, 63) for half in zip(*map(word_hashes.get, line))]
        for line in lines
    ]
    assert sorted_rows(simhashes) == [(n, *halves) for n, halves in enumerate(expected)]


def test_each_block_is_bitwise_majority_of_word_subset(spark):
    lines = [sorted(set(words(generate_text(n, n)))) for n in (1, 3, 4, 7, 30, 700)] + [
        list(ascii_lowercase)
    ]
    word_features = collect_word_hashes(
        spark, lines, encode_word_feature(F.col("word"))
    )
    lines_df = create_local_dataframe(
        spark, enumerate([*lines, []]), "node int, words array<string>"
    )
    blocks_by_node = defaultdict(set)
    for node, block in sorted_rows(pigeonhole_blocks(lines_df, 0.8, 20, 20)):
        blocks_by_node[node].add(block)

    def block(features):
        return bitwise_majority([feature >> 5 for feature in features], 56)

    def truncate_by_weight(window):
        return next(
            (
                window[:n]
                for n in range(3, 8)
                if sum(feature & 31 for feature in window[:n]) >= 20
            ),
            window,
        )

    assert len(blocks_by_node) == len(lines)
    for node, line in enumerate(lines):
        line_features = [word_features[word][0] for word in line]
        ring = sorted(
            current + following * (current & 31 < 5)
            for current, following in zip(line_features, [*line_features[1:], 0])
        )
        windows = [(ring[start:] + ring[:start])[:8] for start in range(len(ring))]
        if len(line) <= 7:
            subsets = (
                [line_features, *combinations(line_features, len(line) - 1)]
                if len(line) >= 4
                else []
            )
            assert blocks_by_node[node] == {block(windows[-1]), *map(block, subsets)}
        else:
            assert blocks_by_node[node] <= {
                block(windows[-1]),
                *[block(truncate_by_weight(window)) for window in windows],
            }
            assert 10 <= len(blocks_by_node[node]) <= 35


def test_recall_for_single_word_substitutions_and_insertions(spark):
    lines = [generate_text(n, 8 + n) for n in range(100)]
    with_substitution = [
        replace_words(line, {7 * n % (8 + n)}) for n, line in enumerate(lines[:50])
    ]
    with_insertion = [line.replace(" ", " more ", 1) for line in lines[50:]]
    deduplicated = drop_repeated_lines(
        make_documents_df(
            spark, enumerate(map("\n".join, [lines, with_substitution, with_insertion]))
        )
    )
    removed = dict(sorted_rows(deduplicated.select("doc_id", "lines_removed")))
    assert removed[0] == 0 and removed[1] >= 48 and removed[2] >= 42


def test_line_deduplication_matches_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(line_links, "LINES_PER_SLICE", 3)
    base = generate_text(1, 40)
    other = generate_text(2, 30)
    # Reversing the first half preserves the line's blocks but puts it below the similarity threshold.
    half_reversed = " ".join(base.split()[19::-1] + base.split()[20:])
    lines = [replace_words(base, {n, 2 * n}, f"a{n}") for n in range(14)] + [
        base,
        base.upper() + "!",
        other,
    ]
    lines += [replace_words(half_reversed, {n}, f"b{n}") for n in range(8)]
    lines += [replace_words(other, set(range(0, 30, 3))), "Hi", "hi."]
    texts = [
        "\n".join([*lines[start::7], generate_text(100 + start, 12)])
        for start in range(7)
    ]

    distinct_lines = sorted(
        {tuple(words(line)) for text in texts for line in text.split("\n")}
    )
    edges = [
        (a, b)
        for a, b in combinations(distinct_lines, 2)
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    component_ids = components(edges)
    seen = set()
    expected = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            component_id = component_ids.get(tuple(words(line)), tuple(words(line)))
            retained_lines += [] if component_id in seen else [line]
            seen.add(component_id)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )

    result = drop_repeated_lines(make_documents_df(spark, enumerate(texts)))
    assert sorted_rows(result.select("doc_id", "text", "lines_removed")) == expected
    assert sum(removed for *_, removed in expected) > 15


def apply_random_edits(rng, line, n_edits, new_words):
    """Return the line with ``n_edits`` random word substitutions, insertions or deletions."""
    line = list(line)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(line)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        line[position : position + n_deleted] = rng.choices(new_words, k=n_inserted)
    return tuple(line)


@pytest.mark.parametrize("settings", [{}, {"similarity": 0.6}])
def test_exact_search_matches_reference_edit_similarity(spark, monkeypatch, settings):
    monkeypatch.setattr(shingles, "WORDS_PER_PASS", 2000)
    rng, lines, max_edit_ratio = (
        random.Random(0),
        [],
        1 - settings.get("similarity", 0.8),
    )
    for seed, n in enumerate([5, 9, 10, 14, 20, 20, 25, 40, 40, 100]):
        # Every other line has only three distinct words, so that its shingles repeat.
        base = tuple(
            rng.choices("abc", k=n) if seed % 2 else words(generate_text(seed, n))
        )
        max_edits = int(n * max_edit_ratio + 1e-9)
        lines += [
            base,
            *[
                apply_random_edits(rng, base, k, ["a", "new"])
                for k in (max_edits // 2, max_edits, max_edits + 2)
            ],
        ]
        # Evenly spaced substitutions and insertions are the worst case: they change the most shingles.
        lines.append(
            tuple(
                words(replace_words(generate_text(50 + seed, n), set(range(4, n, 5))))
            )
        )
        lines.append(tuple(words(generate_text(50 + seed, n))))
        lines.append(
            tuple(
                words(re.sub(r"((\w+ ){4})", r"\1more ", generate_text(70 + seed, n)))
            )
        )
        lines.append(tuple(words(generate_text(70 + seed, n))))
    component_ids = components(
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(lines), 2)
        if edit_distance(first, second)
        <= max_edit_ratio * max(len(first), len(second)) + 1e-9
    )
    expected = [(n, int(component_ids.get(n, n) != n)) for n in range(len(lines))]
    result = drop_repeated_lines(
        make_documents_df(spark, enumerate(map(" ".join, lines))),
        exact=True,
        **settings,
    )
    assert sorted_rows(result.select("doc_id", "lines_removed")) == expected
    assert 35 <= sum(removed for _, removed in expected) <= 50


def test_recall_at_threshold_is_at_least_90_percent(spark):
    rng = random.Random(0)
    lengths = (5, 10, 20, 40, 100)
    rows = []
    for doc_id in range(200 * len(lengths)):
        n = lengths[doc_id % len(lengths)]
        line = generate_text(doc_id, n)
        if doc_id % 2:
            edited = replace_words(line, rng.sample(range(n), n // 5))
        else:
            edited = " ".join(
                apply_random_edits(
                    rng, line.split(), n // 5, generate_text(doc_id + 5000, 50).split()
                )
            )
        rows.append((doc_id, f"{line}\n{edited}"))
    deduplicated = drop_repeated_lines(make_documents_df(spark, rows))
    recalls = sorted_rows(
        deduplicated.groupBy(F.col("doc_id") % len(lengths)).avg("lines_removed")
    )
    assert len(recalls) == len(lengths) and all(
        0.9 <= recall <= 1 for _, recall in recalls
    )


def similar_pairs(lines):
    """Yield all pairs with edit similarity of at least 0.8. Such lines always share a circular 5-gram."""
    lines_by_shingle = defaultdict(set)
    for line in lines:
        ring = (*line, "") * 5
        for start in range(len(line) + 1):
            lines_by_shingle[ring[start : start + 5]].add(line)
    groups = {frozenset(group) for group in lines_by_shingle.values() if len(group) > 1}
    for first, second in {
        pair for group in groups for pair in combinations(sorted(group, key=len), 2)
    }:
        max_edits = len(second) // 5
        if (Counter(second) - Counter(first)).total() <= max_edits and edit_distance(
            first, second
        ) <= max_edits:
            yield first, second


def test_fuzzy_deduplication_recall_on_sample_data(spark, data_dir):
    source = str(data_dir / "sf0.01")
    texts = sorted_rows(run_duckdb_query(source, "SELECT doc_id, text FROM documents"))
    occurrences = [
        (n, tuple(words(line)))
        for n, text in texts
        for line in text.split("\n")
        if words(line)
    ]
    lines = {line for _, line in occurrences}
    component_ids = components(similar_pairs(lines))
    seen = set()
    expected = Counter()
    for doc_id, line in occurrences:
        expected[doc_id] += component_ids.get(line, line) in seen
        seen.add(component_ids.get(line, line))

    actual = Counter(dict(sorted_rows(deduplicated_lines(spark, source).drop("text"))))
    n_exact_duplicates = len(occurrences) - len(lines)
    assert actual <= expected
    assert (
        actual.total() - n_exact_duplicates
        >= 0.98 * (expected.total() - n_exact_duplicates)
        > 100
    )


def test_comparisons_are_bounded_for_templated_lines_and_large_clusters(
    spark, monkeypatch
):
    comparison_counts = []

    def count_comparisons(find_links):
        def wrapper(*args):
            comparison_counts.append(find_links(*args[:-1], F.lit(True)).count())
            return find_links(*args)

        return wrapper

    for name in ("_pivot_links", "_tile_links"):
        monkeypatch.setattr(
            line_links, name, count_comparisons(getattr(line_links, name))
        )
    templated = [
        f"{generate_text(0, 8)} {generate_text(n, 12)}" for n in range(1, 2001)
    ]
    near_duplicates = [
        replace_words(generate_text(9000, 60), {n % 60}, f"c{n}") for n in range(2000)
    ]
    deduplicated = drop_repeated_lines(
        make_documents_df(spark, enumerate(templated + near_duplicates))
    )
    assert sorted_rows(deduplicated.filter("lines_removed = 0").select("doc_id")) == [
        (n,) for n in range(2001)
    ]
    # The limit is 0.5% of all pairs within the two groups.
    assert len(comparison_counts) == 2 and sum(comparison_counts) < 20_000


def test_hot_block_skew_handling_preserves_bucket_members(spark):
    rows = [
        (node << 40, block)
        for node in range(1, 41)
        for block in (1, 100 + node // 2, 200 + node // 2)
    ]
    blocks = create_local_dataframe(spark, rows, "node bigint, block bigint")
    expected = sorted(
        [[*range(1, 41)], *[[node, node + 1] for node in range(2, 40, 2)]]
    )
    for sample in (blocks, blocks.limit(0)):
        members = line_links.shared_buckets(blocks, sample).groupBy("bucket")
        nodes_by_bucket = dict(
            sorted_rows(
                members.agg(F.sort_array(F.collect_list(F.shiftright("node", 40))))
            )
        )
        assert sorted(nodes_by_bucket.values()) == expected and (
            1 in nodes_by_bucket
        ) == (sample is blocks)


def test_handles_edge_cases_and_rewrites_text_without_shuffle(spark, capsys):
    long_line = " ".join(f"w{n}" for n in range(40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n--\n--\nsame\nSame\n"),
        *[(4, "twice")] * 2,
        (None, "same\nown"),
    ]
    many_lines = "-\n" * 200_000 + "the end"
    rows += [
        (5, long_line),
        (6, f"one more {long_line}.\nend"),
        (7, f"same\n{many_lines}"),
    ]
    docs = make_documents_df(spark, rows).withColumn("lines_removed", F.lit("old"))
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert sorted_rows(result.select(*CLASHING_COLUMNS).distinct()) == [
        CLASHING_COLUMNS
    ]
    assert sorted_rows(result.select("doc_id", "text", "lines_removed")) == [
        (None, "own", 1),
        (1, None, 0),
        (2, "", 0),
        (3, "\n--\n--\nsame\n", 1),
        (4, "", 1),
        (4, "twice", 0),
        (5, long_line, 0),
        (6, "end", 1),
        (7, many_lines, 1),
    ]
    assert result.filter("text LIKE '%end'").count() == 2
    result.explain()
    assert "Exchange hashpartitioning(doc#" not in capsys.readouterr().out


def test_handles_empty_table(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_generated_code_fits_jit_method_size_limit(spark, tmp_path, capsys):
    spark.range(1).selectExpr("id AS node", "array('a') AS words").write.parquet(
        str(tmp_path / "lines")
    )
    lines = spark.read.parquet(str(tmp_path / "lines"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pigeonhole_blocks(lines, 0.8, 20, 20).explain("codegen")
        compute_simhashes(lines.toDF("node", "features"), "node").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7800
    )


def test_detects_all_single_edit_near_duplicates_of_short_lines(spark):
    pairs = []
    for n in range(4, 8):
        for position in range(n + 1):
            line = generate_text(len(pairs), n).split()
            pairs.append(
                (
                    " ".join(line),
                    " ".join([*line[:position], "more", *line[position:]]),
                    1,
                )
            )
        for position in range(n):
            line = generate_text(len(pairs), n)
            # Substituting one of four words gives a similarity of only 0.75, below the threshold.
            pairs.append((line, replace_words(line, {position}), int(n > 4)))
    docs = make_documents_df(
        spark, [(n, f"{line}\n{edited}") for n, (line, edited, _) in enumerate(pairs)]
    )
    removed = sorted_rows(drop_repeated_lines(docs).select("doc_id", "lines_removed"))
    assert removed == [(n, expected) for n, (*_, expected) in enumerate(pairs)]
