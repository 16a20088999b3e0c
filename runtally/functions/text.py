"""Column expressions for trimming, matching and masking log lines."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters str.rstrip() removes: Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def trim_end(line: Column | str) -> Column:
    """Strip trailing whitespace from the line, preserving leading whitespace."""
    return F.rtrim(line, F.lit(WHITE_SPACE))


def has_keyword(line: Column, keyword: Column | str) -> Column:
    """Return whether the trimmed line contains ``keyword`` as a literal, case-sensitive substring.

    The result is null for a null line, and an empty keyword matches every non-null line. The
    untrimmed line is checked first because that predicate can be pushed down to the scan, and
    trimming only affects the result if the keyword ends in whitespace.
    """
    if keyword is None:
        raise ValueError("A keyword is required; pass '' to match every line")
    if isinstance(keyword, str) and keyword == keyword.rstrip():
        return line.contains(keyword)
    return line.contains(keyword) & trim_end(line).contains(keyword)


def normalize_message(line: Column | str) -> Column:
    """Strip trailing whitespace and replace each sequence of ASCII digits with ``#``."""
    return F.regexp_replace(trim_end(line), "[0-9]+", "#")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # lower() is several times faster than translate(), but would also change non-ASCII letters.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def split_lines(text: Column) -> Column:
    """Split text into untrimmed lines, using LF as the only delimiter.

    An unterminated last line is included, and a trailing LF does not add an empty line. Empty text
    returns null.
    """
    body = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).when(
        text != "", text
    )
    return F.split(body, "\n")


def last_matching_line(lines: Column, keyword: Column | str) -> Column:
    """Return the last line in the array that contains ``keyword``, trimmed, or null if none matches."""
    matches = F.filter(lines, lambda line: has_keyword(line, keyword))
    return trim_end(F.try_element_at(matches, F.lit(-1)))
