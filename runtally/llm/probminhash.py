"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

import numpy as np
import pyarrow as pa

from runtally.llm import batches
from runtally.llm.batches import WeightedSets, mix64

_HASH_INCREMENT = 0x9E3779B97F4A7C15
_LOW_32_MASK = 0xFFFFFFFF
_EMPTY_REGISTER = int(np.float32(np.inf).view(np.uint32)) << 32


def _slice_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, offsets = batches.word_hashes(texts)
    rows = batches.offsets_to_row_indices(offsets)
    positions = np.arange(len(words))
    remaining = offsets[rows + 1] - positions
    padded = np.append(words, np.zeros(shingle_words, np.uint64))
    hashes = np.zeros(len(words), np.uint64)
    for shift in range(shingle_words):
        hashes = hashes * _HASH_INCREMENT + padded[shift : shift + len(words)] * (
            remaining > shift
        )
    is_shingle_start = (remaining >= shingle_words) | (positions == offsets[rows])

    wordless_rows = np.flatnonzero(np.diff(offsets) == 0)
    hashes = hashes[is_shingle_start]
    rows = rows[is_shingle_start]
    if len(wordless_rows):
        data, byte_offsets = batches.utf8_bytes(texts.take(wordless_rows))
        hashes = np.append(
            hashes, batches.hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
        )
        rows = np.append(rows, wordless_rows)
    rows, keys, counts = batches.count_row_hashes(rows, mix64(hashes))
    weights = 1 + np.log(counts)
    return np.bincount(rows), keys, weights / np.bincount(rows, weights)[rows]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> WeightedSets:
    """Return each text's sorted shingle hashes, with weights normalized to sum to 1.

    A shingle that occurs n times has weight 1 + ln n, so a single repeated line cannot dominate.
    A text with fewer than ``shingle_words`` words yields one shingle, and a text without words
    yields one shingle hashed from its bytes.
    """
    sizes, keys, weights = zip(
        *(
            _slice_shingles(chunk, shingle_words)
            for chunk in batches.iter_text_slices(texts)
        )
    )
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
    return WeightedSets(offsets, np.concatenate(keys), np.concatenate(weights))


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity: the sum over shared keys i of 1 / sum_j max(x_j/x_i, y_j/y_i).

    With keys sorted by x/y, the maximum is the second term for j before i and the first term for j
    after i. With equal weights this reduces to the standard Jaccard similarity.
    """
    (left_keys, x), (right_keys, y) = left, right
    positions = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    is_shared = right_keys[positions] == left_keys
    x, y = x[is_shared], y[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (np.cumsum(y) + 1 - y.sum()) / y))
    )


def similarity_bounds(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute a similarity upper bound for each pair of left and right sets from their shared weight.

    The bound comes from merging all shared keys into one, which can only increase the similarity.
    """
    a = batches.shared_weight(left, right)
    b = a.T if right is left else batches.shared_weight(right, left).T
    return a * b / np.maximum(a + b - a * b, np.float32(1e-12))


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute ``size`` registers per set. Each matches between two sets with probability equal to their similarity.

    Every key generates arrivals from a Poisson process seeded by the key, with its weight as the rate.
    Each arrival goes to a random register, which keeps the key of its earliest arrival. A key is
    dropped once its arrival time exceeds the maximum in its set's registers, as no later arrival can
    update one. The cost is about one arrival per key plus ``size * ln(size)`` per set, not their product.
    """
    # Pack the arrival time in the high 32 bits and the key's tag in the low 32, so one minimum updates both.
    registers = np.full(len(sets) * size, _EMPTY_REGISTER, np.uint64)
    rows = batches.offsets_to_row_indices(sets.offsets)
    keys = sets.keys
    rates = sets.weights
    last_times = np.zeros(len(keys))
    n_drawn = 0
    batch_size = 1
    while len(keys):
        random_bits = mix64(
            keys[:, None]
            + np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
            * _HASH_INCREMENT
        )
        intervals = -np.log(((random_bits >> 32) + 0.5) / (1 << 32))
        times = last_times[:, None] + np.cumsum(intervals, axis=1) / rates[:, None]
        register_indices = rows[:, None] * size + (
            ((random_bits & _LOW_32_MASK) * size) >> 32
        ).astype(np.int64)
        time_bits = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        np.minimum.at(
            registers,
            register_indices.ravel(),
            (time_bits | (keys & _LOW_32_MASK)[:, None]).ravel(),
        )

        max_registers = registers.reshape(-1, size).max(axis=1)
        is_active = time_bits[:, -1] <= max_registers[rows]
        rows = rows[is_active]
        keys = keys[is_active]
        rates = rates[is_active]
        last_times = times[is_active, -1]
        n_drawn += batch_size
        batch_size = (n_drawn + 1) // 2
    return (registers & _LOW_32_MASK).reshape(-1, size)
