"""Fill-in-the-middle (FIM) transformation for training autoregressive models (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix, and the middle is moved to the end. All randomness
comes from a hash of the document id, so the output is deterministic across task retries and clusters.

Texts are never split into individual units. Tasks assign each byte a character class and index the
classes with a wavelet matrix. Summing the ranks of the classes that start a unit gives the unit
count, and a binary search on those ranks finds both cut points. Only three numbers per text are
returned to the JVM, which reorders the text. This takes a single scan and no shuffle.
"""

from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm import batches
from runtally.llm.documents import passthrough_struct
from runtally.llm.wavelet_matrix import WaveletMatrix
from runtally.llm.words import text_or_empty

# If a character's first byte matches several classes, the last one takes precedence.
_CLASSES = (
    _CONTINUATION,
    _VISIBLE,
    _SPACE,
    _SPACE_AFTER_VISIBLE,
    _AFTER_LINE_FEED,
    _FIRST,
) = range(6)

_UNIT_STARTS = {
    "character": _CLASSES[_VISIBLE:],
    "token": (_SPACE_AFTER_VISIBLE, _FIRST),
    "line": (_AFTER_LINE_FEED, _FIRST),
}
_CUT_FIELDS = ("n_units", "prefix_chars", "middle_chars")
_SLICE_BYTES = 4 << 20


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each segment in a FIM-formatted text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_overlap(self) -> bool:
        """Return whether two sentinels could overlap in a text, making segment boundaries ambiguous."""
        return any(inner in outer for inner, outer in permutations(self, 2)) or any(
            second.startswith(first[start:])
            for first, second in product(self, self)
            for start in range(1, len(first))
        )


def _character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    classes = np.full(len(data), _VISIBLE, np.uint8)
    classes[data >> 6 == 0b10] = _CONTINUATION
    classes[is_space] = _SPACE
    classes[1:][is_space[1:] & ~is_space[:-1]] = _SPACE_AFTER_VISIBLE
    classes[1:][data[:-1] == ord("\n")] = _AFTER_LINE_FEED
    classes[offsets[offsets < len(data)]] = _FIRST
    return classes


def locate_cuts(
    texts: pa.LargeStringArray, random_values: np.ndarray, unit: str
) -> np.ndarray:
    """Return three rows: each text's unit count, and its prefix and middle lengths in characters.

    ``random_values`` has two rows. Each value modulo ``n_units + 1`` is the number of units before a cut.
    """
    data, offsets = batches.utf8_bytes(texts)
    matrix = WaveletMatrix(_character_classes(data, offsets), len(_CLASSES))
    starts = offsets[:-1]
    ends = offsets[1:]
    char_classes = _UNIT_STARTS["character"]
    n_units = matrix.rank(_UNIT_STARTS[unit], starts, ends)
    cut_indices = np.sort(random_values % (n_units + 1), axis=0)
    first, second = (
        matrix.select(_UNIT_STARTS[unit], starts, ends, indices)
        for indices in cut_indices
    )
    return np.stack(
        [
            n_units,
            matrix.rank(char_classes, starts, first),
            matrix.rank(char_classes, first, second),
        ]
    )


def _cuts_column(
    text: Column, first_random: Column, second_random: Column, unit: str
) -> Column:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in _CUT_FIELDS))
    def compute_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        random_values = np.stack([first.fill_null(0), second.fill_null(0)])
        results = [np.empty((3, 0), np.int64)]
        for batch in batches.iter_text_slices(texts, _SLICE_BYTES):
            results.append(locate_cuts(batch, random_values[:, : len(batch)], unit))
            random_values = random_values[:, len(batch) :]
        return pa.StructArray.from_arrays(list(np.hstack(results)), _CUT_FIELDS)

    return compute_cuts(text, first_random, second_random)


def _format_fim_text(sentinels: Sentinels) -> Column:
    text = F.col("text")
    prefix_chars = F.col("prefix_chars")
    middle_chars = F.col("middle_chars")
    prefix = F.lit(sentinels.prefix), F.left(text, prefix_chars)
    middle = F.lit(sentinels.middle), F.substr(text, prefix_chars + 1, middle_chars)
    suffix = F.lit(sentinels.suffix), F.substr(text, prefix_chars + middle_chars + 1)
    return (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
    unit: str = "token",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation to ``percent`` of the texts in ``docs`` (``doc_id``, ``text``).

    Passthrough columns come first, followed by ``text``, ``form``, ``n_units``, ``prefix_chars`` and
    ``middle_chars``; input columns with those names are replaced. Unchanged texts have ``form`` set
    to ``plain`` and both lengths null. Of the transformed texts, ``suffix_first_percent`` use ``spm``
    (suffix, prefix, middle) and the rest ``psm``, with each segment preceded by its sentinel.
    :func:`restore_text` reverses this. Cuts fall on ``unit`` boundaries, including either end of the
    text: a ``character`` is a code point, a ``token`` is a word with its leading ASCII whitespace,
    and a ``line`` includes its trailing LF.

    Null texts become empty strings, and invalid UTF-8 bytes become U+FFFD. A text stays plain if it
    is empty, contains a sentinel or has a null id. Texts may have any length. Equal cut points give
    an empty middle, duplicate rows give identical output, and an empty input produces no rows.
    """
    if unit not in _UNIT_STARTS:
        raise ValueError(f"unit must be one of {', '.join(_UNIT_STARTS)}")
    if sentinels.can_overlap():
        raise ValueError("No sentinel may contain another, or end as one begins")

    text = F.col("text")
    random_values = [
        F.conv(F.substring("digest", start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    ]
    should_transform = (text != "") & (random_values[2] % 100 < percent)
    for sentinel in sentinels:
        should_transform &= ~text.contains(sentinel)
    fim_mode = F.when(random_values[3] % 100 < suffix_first_percent, "spm").otherwise(
        "psm"
    )
    lengths = [
        F.when(F.col("form") != "plain", F.col("cuts")[name]).alias(name)
        for name in _CUT_FIELDS[1:]
    ]
    return (
        docs.select(
            passthrough_struct(docs, "text", "form", *_CUT_FIELDS).alias("others"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
            F.sha2(
                F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
            ).alias("digest"),
        )
        .withColumn("form", F.when(should_transform, fim_mode).otherwise("plain"))
        .withColumn("cuts", _cuts_column(text, *random_values[:2], unit))
        .select("others", "text", "form", "cuts.n_units", *lengths)
        .select(
            "others.*", _format_fim_text(sentinels).alias("text"), "form", *_CUT_FIELDS
        )
    )


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of :func:`fill_in_middle`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(F.substring_index(text, end_token, 1), start_token, -1)

    prefix, suffix, middle = sentinels
    middle_text = F.substring_index(text, middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )
