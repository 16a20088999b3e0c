"""Array helpers for operators that process Arrow batches."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slices are capped so that a row index fits in ROW_BITS bits and can share a 64-bit key with a hash.
ROW_BITS = 12
HASH_BITS = 64 - ROW_BITS

_HASH_BASE = 0x9E3779B97F4A7C15
_COLUMN_BATCH_SIZE = 2048


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 19
) -> Iterator[pa.Array]:
    """Split a text column at row boundaries into slices of about ``max_bytes``, with nulls as empty strings.

    This keeps intermediate arrays proportional to ``max_bytes``, or to a single text that exceeds it.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(byte_limit_stop, start + 1), start + (1 << ROW_BITS))
        yield texts[start:stop]
        start = stop


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets like :func:`utf8_bytes`, padding each text with a space on both sides."""
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, padded)])
    return np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), offsets


def sanitize_utf8(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.large_string()
        )
    return texts


def lower_case(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Lowercase the texts after replacing invalid UTF-8."""
    return pc.utf8_lower(sanitize_utf8(texts))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Convert list offsets to the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each ``data[start:end]`` using prefix sums."""
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(data) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        + (ends - starts).astype(np.uint64)
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercase UTF-8 that belong to a letter, mark or digit."""
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    lead_indices = np.flatnonzero(data >= 0xC0)
    byte_lengths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    byte_indices = lead_indices[:, None] + np.minimum(
        np.arange(4), byte_lengths[:, None] - 1
    )
    unique_sequences, inverse_indices = np.unique(
        data[byte_indices].view("<u4").ravel(), return_inverse=True
    )
    chars = (
        int(packed).to_bytes(4, "little").decode(errors="ignore")
        for packed in unique_sequences
    )
    is_separator = np.array(
        [unicodedata.category(char)[0] not in "LMN" for char in chars], bool
    )
    in_word[byte_indices[is_separator[inverse_indices]]] = False
    return in_word


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all alphanumeric words, and each text's offset into the hashes."""
    data, offsets = utf8_bytes(lower_case(texts))
    in_word = _word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def count_row_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(row, hash)`` pairs and their counts, truncating hashes to HASH_BITS bits."""
    keys = np.sort((rows.astype(np.uint64) << HASH_BITS) | (hashes >> ROW_BITS))
    group_starts = np.flatnonzero(
        np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]])
    )
    unique_keys = keys[group_starts]
    counts = np.diff(group_starts, append=len(keys))
    return (
        (unique_keys >> HASH_BITS).astype(np.int64),
        unique_keys & ((1 << HASH_BITS) - 1),
        counts,
    )


@dataclass(frozen=True)
class WeightedSets:
    """Sets of weighted keys in a CSR-style layout. Set ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def one(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and weights of the set at index ``row``."""
        span = slice(self.offsets[row], self.offsets[row + 1])
        return self.keys[span], self.weights[span]


def shared_weight(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Sum the left set's weights over the key intersection of every pair of left and right sets.

    Only keys present on both sides are used, in batches that bound the size of each matrix product.
    """
    common_keys = np.intersect1d(left.keys, right.keys)
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(common_keys):
        return total

    def iter_blocks(sets: WeightedSets, values: np.ndarray) -> Iterator[np.ndarray]:
        columns = np.minimum(
            np.searchsorted(common_keys, sets.keys), len(common_keys) - 1
        )
        is_common = common_keys[columns] == sets.keys
        rows = offsets_to_row_indices(sets.offsets)[is_common]
        columns = columns[is_common]
        values = values[is_common]
        for start in range(0, len(common_keys), _COLUMN_BATCH_SIZE):
            in_block = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
            block = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, len(common_keys) - start)),
                np.float32,
            )
            block[rows[in_block], columns[in_block] - start] = values[in_block]
            yield block

    for weights, indicators in zip(
        iter_blocks(left, left.weights), iter_blocks(right, np.ones(len(right.keys)))
    ):
        total += weights @ indicators.T
    return total
