"""Bitmap encoding of sequence numbers in 64-bit words.

Grouping by :func:`word_index` and aggregating :func:`bit_mask` with ``bit_or`` deduplicates and
compresses a long series of numbers before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 6


def word_index(seq_col: str) -> Column:
    """Return the index of the bitmap word that holds the sequence number, aliased as ``word``."""
    return F.shiftright(seq_col, WORD_BITS).alias("word")


def bit_position(seq_col: Column) -> Column:
    """Return the sequence number's bit offset within its word, from 0 to 63."""
    return seq_col.bitwiseAND((1 << WORD_BITS) - 1).cast("int")


def bit_mask(seq_col: str) -> Column:
    """Return a 64-bit mask with only the sequence number's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_position(F.col(seq_col))
    )
