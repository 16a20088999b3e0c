"""Spark expressions for word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def parted_words(text: Column) -> Column:
    """Lowercase ``text`` and replace non-ASCII separators with spaces. Much cheaper than a word array."""
    return F.regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any letter or digit."""
    return text.rlike(_WORD)
