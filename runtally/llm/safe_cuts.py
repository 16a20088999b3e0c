"""Find offsets where text can be split without changing its tokenization.

Each rule takes UTF-8 bytes and returns a boolean mask over offsets 0 to ``len(data)``, inclusive.
"""

import numpy as np
import pyarrow as pa


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_VISIBLE = _byte_class(bytes(range(0x21, 0x7F)))
# UTF-8 leading bytes that never start whitespace. C2, E1, E2 and E3 are excluded because they can.
_STARTS_VISIBLE = _VISIBLE | _byte_class(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_LETTER = _byte_class(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _byte_class(b".,;:!?")


def no_cuts(data: np.ndarray) -> np.ndarray:
    """Mark no split points. This is the fallback for unknown tokenizers."""
    return np.zeros(len(data) + 1, bool)


def lone_space_cuts(data: np.ndarray) -> np.ndarray:
    """Mark a split point before each space between two visible ASCII characters."""
    split_mask = no_cuts(data)
    split_mask[1:-2] = (
        _VISIBLE[data[:-2]] & (data[1:-1] == ord(" ")) & _VISIBLE[data[2:]]
    )
    return split_mask


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Mark offsets where the byte-level pre-tokenizer always splits, regardless of the wider context.

    These are before a word's leading space, between a letter and punctuation, and on both sides of
    an isolated newline.
    """
    split_mask = no_cuts(data)
    next_visible = _STARTS_VISIBLE[data[1:]]
    split_mask[:-2] = (data[:-1] == ord(" ")) & next_visible
    before_punctuation = np.flatnonzero(_PUNCTUATION[data[1:]])
    split_mask[before_punctuation[_LETTER[data[before_punctuation]]] + 1] = True
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    newlines = newlines[_VISIBLE[data[newlines - 1]] & next_visible[newlines]]
    split_mask[newlines] = split_mask[newlines + 1] = True
    return split_mask


def is_plain_byte_level(config: dict) -> bool:
    """Return whether :func:`byte_level_cuts` is safe for the given ``tokenizers`` library config."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        return False
    for token in config["added_tokens"]:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        may_be_split = not _VISIBLE[content].all() or byte_level_cuts(content).any()
        if may_be_split or token["lstrip"] or token["rstrip"] or token["single_word"]:
            return False
    return True


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Return the strings between consecutive ``offsets`` as a zero-copy view of ``data``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
