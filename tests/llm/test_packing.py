import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runtally.frames import create_local_dataframe
from runtally.llm.bin_completion import best_fit_decreasing, solve
from runtally.llm.packing import assemble_sequences, pack_pieces
from runtally.llm.queries import TOKENIZER, build_packing_manifest
from runtally.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns

_FRAGMENTS = [
    *"ab1é.,!' \n\r\t\x1f\x85\xa0\u2003\u3000日😀",
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name):
    path = tokenizer_file(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def brute_force_min_bins(sizes, capacity):
    """Return the minimum bin count by trying every item in every bin."""

    @cache
    def min_bins(item_index, loads):
        if item_index == len(sizes):
            return len(loads)
        placements = [
            (*loads[:i], load + sizes[item_index], *loads[i + 1 :])
            for i, load in enumerate(loads)
        ]
        candidates = [*placements, (*loads, sizes[item_index])]
        return min(
            min_bins(item_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return min_bins(0, ())


def assert_valid_packing(packing, histogram, capacity):
    packed_counts = Counter()
    for pattern, n_bins in packing:
        assert 0 < sum(size * count for size, count in pattern) <= capacity
        for size, count in pattern:
            packed_counts[size] += count * n_bins
    assert packed_counts == histogram
    return sum(n_bins for _, n_bins in packing)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer_ids(name, texts):
    encoder, tokenizer = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_small_packings_are_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        sizes = [rng.randint(rng.choice((1, 6)), 16) for _ in range(rng.randint(0, 10))]
        solution = solve(Counter(sizes), 30)
        assert (
            assert_valid_packing(solution.packing, Counter(sizes), 30)
            == solution.bins
            == brute_force_min_bins(sizes, 30)
        )
        assert solution.lower_bound <= solution.bins
        n_improved += solution.bins < assert_valid_packing(
            best_fit_decreasing(Counter(sizes), 30), Counter(sizes), 30
        )
    assert n_improved >= 3


def min_bins_by_patterns(histogram, capacity):
    """Return the minimum bin count by recursively trying every bin pattern on the remaining items."""
    candidates = product(*[range(capacity // size + 1) for size in histogram])
    patterns = [
        pattern
        for pattern in candidates
        if 0 < np.dot(pattern, list(histogram)) <= capacity
    ]

    @cache
    def min_bins(counts):
        remainders = {
            tuple(max(0, count - used) for count, used in zip(counts, pattern))
            for pattern in patterns
        }
        return 1 + min(map(min_bins, remainders - {counts})) if any(counts) else 0

    return min_bins(tuple(histogram.values()))


def test_unlimited_search_is_optimal_with_many_equal_length_pieces():
    rng, n_improved = random.Random(0), 0
    for _ in range(100):
        histogram = Counter(
            dict(zip(rng.sample(range(6, 16), 3), (rng.randint(16, 40), 17, 5)))
        )
        solution = solve(histogram, 30, max_steps=None)
        min_bins = min_bins_by_patterns(histogram, 30)
        assert (
            assert_valid_packing(solution.packing, histogram, 30)
            == solution.lower_bound
            == min_bins
        )
        n_improved += min_bins < assert_valid_packing(
            best_fit_decreasing(histogram, 30), histogram, 30
        )
    assert n_improved >= 5


def test_step_limited_search_reports_optimality_gap(spark):
    lengths = [51, 27, 26, 23, 23] * 6
    pieces = create_local_dataframe(
        spark, enumerate(lengths), "doc_id bigint, length int"
    ).selectExpr("*", "0 AS piece")
    for max_steps, n_sequences in ((0, 11), (None, 9)):
        packed_rows = pack_pieces(pieces, 100, max_steps).collect()
        assert {(row.sequence_id, row.optimality_gap) for row in packed_rows} == {
            (sequence_id, n_sequences - 9) for sequence_id in range(n_sequences)
        }


def test_solver_beats_best_fit_on_billions_of_pieces():
    histogram = Counter({51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9})
    solution = solve(histogram, 100)
    assert assert_valid_packing(solution.packing, histogram, 100) == 9 * 10**9
    assert (
        assert_valid_packing(best_fit_decreasing(histogram, 100), histogram, 100)
        == 11 * 10**9
    )
    assert (
        assert_valid_packing(solve(histogram, 100, max_steps=0).packing, histogram, 100)
        == 11 * 10**9
    )


def test_packing_manifest_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "é <|endoftext|>",
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        generate_text(0, 40_000),
    ]
    rows = [
        *enumerate(texts + [generate_text(n, 10 * n) for n in range(40)]),
        (None, "x"),
        (1, ""),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *encoders(TOKENIZER)[1].encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        stops = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id,
                piece,
                start,
                stop - start,
                zlib.crc32(np.array(ids[start:stop], "<u4")),
            ] += 1

    manifest = (
        build_packing_manifest(make_documents_df(spark, rows))
        .orderBy("offset")
        .collect()
    )
    sequence_lengths = defaultdict(int)
    assert Counter(row[:5] for row in manifest) == expected
    for row in manifest:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 1024
        and len(sequence_lengths) <= sum(sequence_lengths.values()) // 1024 + 2
    )
    assert build_packing_manifest(make_documents_df(spark, [])).isEmpty()


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(n, 3 + n) for n in range(12)]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file(),
        capacity=128,
        end_id=50256,
    )
    decoded = {}
    for sequence in assemble_sequences(
        pack_pieces(with_clashing_columns(pieces), 128)
    ).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        for doc_id, ids in zip(sequence.doc_ids, parts):
            decoded[doc_id] = encoders(TOKENIZER)[1].decode(ids.tolist())
    assert decoded == dict(enumerate(texts))


def test_invalid_piece_length_raises(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length int"
            ),
            8,
        )
