"""SimHash fingerprints of lines (Charikar, 2002).

Each bit of a fingerprint is the majority of that bit in the hashes of the words that vote on it.

Where all words vote, lines that are 0.8 similar differ in one bit of five. That makes a good filter
(:func:`simhashes`) but poor keys: a block of 32 such bits would be equal once in 1,500 times. So on
each of the blocks that lines are joined by (:func:`pigeonhole_blocks`), only a few words vote. An
edit spoils just the blocks that its word is dealt to, and a line has more blocks than its edits
are likely to spoil. Which words vote together follows from their hashes, not from their places, so
an insertion shifts nothing and a common phrase seldom makes a common block.

Votes are counted many to a bigint: those on blocks for a batch of lines at once, in numpy, and
those on whole lines on exploded rows, so that they stay in generated code.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.word_hashes import as_texts, hash_words, rehash_with_salts

MIN_BLOCK_FEATURES = 3
MAX_BLOCK_FEATURES = 8
# Unrelated lines have their short words in common, so those under this length vote with the next word.
LONG_WORD = 5
BLOCK_BITS = 56

# A ballot is a word's hash above its length. Two ballots add up to that of both words.
_LENGTH_BITS = 5
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_HASH_MASK = (1 << BLOCK_BITS) - 1 << _LENGTH_BITS
_NIBBLE_LSB_MASK = (1 << BLOCK_BITS) // 15

# Three counters of 21 bits, whose highest bit a majority carries over to.
_LANE_BITS = 21
_LANE_LSB_MASK = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS
MAX_FEATURES = (1 << _LANE_BITS - 1) - 1

SIMHASH_COLUMNS = ("simhash_0", "simhash_1")
SIMHASH_BITS = len(SIMHASH_COLUMNS) * 3 * _LANE_BITS


def encode_word_feature(word: Column) -> Column:
    """What a word votes with on a block."""
    return (
        F.xxhash64(word)
        .bitwiseAND(_HASH_MASK)
        .bitwiseOR(F.least(F.octet_length(word), F.lit(_LENGTH_MASK // 2)))
    )


def _segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes laid end to end, each item's run and its place there."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]


def _build_feature_rings(
    ring: np.ndarray, voters: np.ndarray, n_rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct voters of each ring in order, ring after ring, and the rings' sizes."""
    order = np.argsort(voters)
    keys = np.sort(ring[order] << 32 | np.arange(len(order)))
    ring = keys >> 32
    voters = voters[order[keys & 0xFFFFFFFF]]
    is_new = np.ones(len(ring), bool)
    is_new[1:] = (voters[1:] != voters[:-1]) | (ring[1:] != ring[:-1])
    return voters[is_new], np.bincount(ring[is_new], minlength=n_rings)


def _compute_block_hashes(
    voters: np.ndarray,
    sizes: np.ndarray,
    ring: np.ndarray,
    start: np.ndarray,
    block_letters: float,
) -> np.ndarray:
    """The blocks whose voters stand in ``ring`` from ``start`` on. Below start -1, one is left out."""
    size = sizes[ring]
    first = (np.cumsum(sizes) - sizes)[ring]
    seats = size - (start < -1)
    at = first + start % size
    end = first + size
    letters = np.zeros_like(at)
    n_voters = np.zeros_like(at)
    votes = np.zeros((4, len(at)), np.int64)
    for seat in range(MAX_BLOCK_FEATURES):
        is_heard = seats > seat
        if seat >= MIN_BLOCK_FEATURES:
            is_heard &= letters < block_letters
        if not is_heard.any():
            break
        cast = voters[at] * is_heard
        letters += cast & _LENGTH_MASK
        n_voters += is_heard
        for bit in range(4):
            votes[bit] += cast >> _LENGTH_BITS + bit & _NIBBLE_LSB_MASK
        at += 1
        at -= size * (at == end)
    carry = (7 - (n_voters >> 1)) * _NIBBLE_LSB_MASK
    return sum(
        (votes[bit] + carry & 8 * _NIBBLE_LSB_MASK) >> 3 - bit for bit in range(4)
    )


def _iter_line_blocks(
    n_words: np.ndarray,
    ballots: np.ndarray,
    similarity: float,
    blocks: int,
    block_letters: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lines by their place in ``n_words``, and a block for each.

    A ring holds a line's distinct voters in order. It votes once as a whole, as far as there are
    seats, and then from some of its voters on. A line with fewer of them than ``blocks`` is dealt
    again, under other hashes. Every word of a short line also votes alone, with all others or all but one.
    """
    line = np.repeat(np.arange(len(n_words)), n_words)
    n_lines = len(n_words)
    most_edits = np.floor(n_words * ((1 - similarity) / similarity) + 1e-9)
    following = np.append(ballots[1:] * (line[1:] == line[:-1]), 0)
    voters, sizes = _build_feature_rings(
        line, ballots + following * (ballots & _LENGTH_MASK < LONG_WORD), n_lines
    )
    worded = np.flatnonzero(sizes)
    yield worded, _compute_block_hashes(
        voters, sizes, worded, np.full(len(worded), -1), math.inf
    )

    is_short = ((n_words <= MAX_BLOCK_FEATURES + 1) & (most_edits > 0))[line]
    alone, n_alone = _build_feature_rings(line[is_short], ballots[is_short], n_lines)
    ring, place = _segment_indices(n_alone + (n_alone > 1))
    yield ring, _compute_block_hashes(alone, n_alone, ring, -1 - place, math.inf)

    blocks_per_voter = (
        blocks * (most_edits > (n_words <= MAX_BLOCK_FEATURES)) / np.maximum(sizes, 1)
    )

    def drawn(
        lines: np.ndarray, deal: np.ndarray, voters: np.ndarray, sizes: np.ndarray
    ) -> tuple:
        ring, start = _segment_indices(sizes)
        # A voter starts a block by a draw of its own, so similar lines choose the same ones.
        draw = (voters >> _LENGTH_BITS & 0xFFFFFFFF) / (1 << 32)
        chosen = np.flatnonzero(deal[ring] + draw < blocks_per_voter[lines][ring])
        return lines[ring[chosen]], _compute_block_hashes(
            voters, sizes, ring[chosen], start[chosen], block_letters
        )

    yield drawn(np.arange(n_lines), np.zeros(n_lines), voters, sizes)

    again, earlier = _segment_indices(blocks_per_voter.astype(np.int64))
    ring, place = _segment_indices(sizes[again])
    old = voters[(np.cumsum(sizes) - sizes)[again][ring] + place]
    new = (
        old
        ^ rehash_with_salts(old.view(np.uint64), earlier[ring] + 1).view(np.int64)
        & _HASH_MASK
    )
    yield drawn(again, earlier + 1, *_build_feature_rings(ring, new, len(again)))


def pigeonhole_blocks(
    lines: DataFrame, similarity: float, blocks: int, block_letters: int
) -> DataFrame:
    """``(node, block)``: about ``blocks`` SimHash blocks of BLOCK_BITS for each ``(node, words)`` line.

    A block hears words until they have ``block_letters`` bytes, but from MIN_VOTERS to MAX_VOTERS of
    them. Common words are short, so it takes more of those to make a block as rare as any other.

    Lines with the same words always share a block. So do lines of up to MAX_VOTERS + 1 words that
    one edit parts, as they have a block for every word that is left out. A line gets no blocks that
    only edits beyond ``similarity`` would call for, and one without words gets none.
    """

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, n_words, hashes, lengths in hash_words(batches):
            if len(hashes):
                ballots = hashes.view(np.int64) & _HASH_MASK | np.minimum(
                    lengths, _LENGTH_MASK // 2
                )
                dealt = _iter_line_blocks(
                    n_words, ballots, similarity, blocks, block_letters
                )
                line, block = map(np.concatenate, zip(*dealt))
                order = np.argsort(line, kind="stable")
                yield pa.record_batch(
                    {"node": nodes.take(line[order]), "block": block[order]}
                )

    return as_texts(lines).mapInArrow(
        voted, f"node {dict(lines.dtypes)['node']}, block bigint"
    )


def compute_simhashes(lines: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the HALVES of a SimHash on which all of a line's ``features`` vote.

    ``features`` is an array of at most MAX_FEATURES values. A line without any gets no row.
    """
    carry = F.coalesce(
        (MAX_FEATURES - F.shiftright(F.size("features"), 1)) * _LANE_LSB_MASK, F.lit(0)
    )

    def majority(half: str, bit: int) -> Column:
        carried = F.coalesce(
            F.sum(F.shiftright(half, bit).bitwiseAND(_LANE_LSB_MASK)), F.lit(0)
        ) + F.col("carry")
        return F.shiftleft(
            F.shiftright(carried, _LANE_BITS - 1).bitwiseAND(_LANE_LSB_MASK), bit
        )

    def voted(half: str) -> Column:
        return reduce(
            Column.bitwiseOR, [majority(half, bit) for bit in range(_LANE_BITS)]
        ).alias(half)

    votes = lines.select(
        *keys, carry.alias("carry"), F.explode("features").alias("feature")
    )
    votes = votes.withColumns(
        {
            half: F.xxhash64("feature", F.lit(seed))
            for seed, half in enumerate(SIMHASH_COLUMNS)
        }
    )
    return votes.groupBy(*keys, "carry").agg(*map(voted, SIMHASH_COLUMNS)).drop("carry")


def max_hamming_distance(similarity: float) -> int:
    """The bits in which :func:`simhashes` of such similar lines may differ: the mean and three deviations."""
    chance = math.acos(similarity) / math.pi
    return math.ceil(
        SIMHASH_BITS * chance + 3 * math.sqrt(SIMHASH_BITS * chance * (1 - chance))
    )
