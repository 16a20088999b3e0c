"""The XXH64 hashes of all words in a batch of lines, without a string or a call for each word.

They equal the SQL function ``xxhash64``, so tasks and expressions agree on what a word hashes to.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines are taken about so many bytes at a time, which keeps the arrays in the processor's cache.
BYTES_AT_ONCE = 1 << 17

_SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE = np.array(
    [(_SEED + each) % (1 << 64) for each in (_P1 + _P2, _P2, 0, -_P1)], np.uint64
)
_IS_WORD = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def _rotate_left(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _mix_round(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state + values * _P2, 31) * _P1


def _mix_long(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state ^ _mix_round(0, values), 27) * _P1 + _P4


def _mix_int(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state ^ (values & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3


def _mix_byte(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    return _rotate_left(state ^ (values & 0xFF) * _P5, 11) * _P1


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _process_stripes(
    longs: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The state after the whole stripes of 32 bytes, for words that have any."""
    lanes = np.tile(_STRIPE, (len(starts), 1))
    at = starts[:, None] + np.arange(0, 32, 8)
    going = np.arange(len(starts))
    for done in range(0, lengths.max(initial=0) - 31, 32):
        going = going[lengths[going] >= done + 32]
        lanes[going] = _mix_round(lanes[going], longs[at[going] + done])
    state = _rotate_left(lanes, np.array([1, 7, 12, 18], np.uint64)).sum(axis=1)
    for lane in lanes.T:
        state = (state ^ _mix_round(0, lane)) * _P1 + _P4
    return state


def _compute_hashes(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    longs = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    state = np.full(len(starts), _SEED + _P5, np.uint64)
    wide = np.flatnonzero(lengths >= 32)
    state[wide] = _process_stripes(longs, starts[wide], lengths[wide])
    state += lengths.view(np.uint64)
    for width, whole, step in ((8, 32, _mix_long), (4, 8, _mix_int), (1, 4, _mix_byte)):
        left = lengths & whole - 1
        going = np.flatnonzero(left >= width)
        left = left[going]
        at = starts[going] + lengths[going] - left
        while len(going):
            state[going] = step(state[going], longs[at])
            more = np.flatnonzero(left >= 2 * width)
            going = going[more]
            at = at[more] + width
            left = left[more] - width
    return _avalanche(state)


def rehash_with_salts(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """``xxhash64`` of each bigint together with an int."""
    seeds = _avalanche(_mix_long(_SEED + _P5 + 8, values))
    return _avalanche(_mix_int(seeds + (_P5 + 4), salts.astype(np.uint64)))


def as_texts(lines: DataFrame) -> DataFrame:
    """``(node, words)`` lines as :func:`hashed_words` takes them: one text each, which ends in a space.

    ``words`` is an array of words, or a text from :func:`runtally.llm.words.parted_words`.
    """
    return lines.select("node", F.concat_ws(" ", "words", F.lit("")).alias("words"))


def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For some lines at a time: their nodes and numbers of words, and each word's hash and bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch["words"].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        cuts = np.flatnonzero(np.diff(offsets[:-1] // BYTES_AT_ONCE)) + 1
        for low, high in pairwise([0, *cuts, len(texts)]):
            text = bytes(
                memoryview(texts.buffers()[2] or b"")[offsets[low] : offsets[high]]
            )
            edges = np.flatnonzero(
                np.diff(np.frombuffer(text.translate(_IS_WORD), bool), prepend=False)
            )
            starts = edges[::2].copy()
            lengths = edges[1::2] - edges[::2]
            n_words = np.diff(
                np.searchsorted(starts, offsets[low : high + 1] - offsets[low])
            )
            yield batch["node"][low:high], n_words, _compute_hashes(
                text, starts, lengths
            ), lengths
