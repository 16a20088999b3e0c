"""Lenient decoding of command output: undecodable bytes are escaped as ``\\xNN`` instead of raising."""

import codecs

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The well-formed UTF-8 sequences of two to four bytes (Unicode Standard, table 3-7).
_MULTIBYTE_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def bytes_to_latin1(content: Column | str) -> Column:
    """Decode bytes as Latin-1 (one character per byte) so that string functions can operate on them."""
    return F.decode(content, "ISO-8859-1")


def latin1_to_bytes(text: Column | str) -> Column:
    """Encode text as Latin-1 bytes. This is the inverse of :func:`bytes_to_latin1`."""
    return F.encode(text, "ISO-8859-1")


def is_utf8(content: Column) -> Column:
    """Return whether the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def bad_bytes_by_line(content: Column) -> Column:
    """Return only the line feeds and invalid UTF-8 bytes, in order, as one character per byte."""
    valid_pattern = rf"(?:[\x00-\x09\x0B-\x7F]++|{_MULTIBYTE_SEQUENCES})++"
    return F.regexp_replace(bytes_to_latin1(content), valid_pattern, "")


def _decode_utf8(content: Column) -> Column:
    def decode_or_escape(segment: Column) -> Column:
        raw = latin1_to_bytes(segment)
        hex_escape = F.concat(F.lit("\\x"), F.translate(F.hex(raw), "ABCDEF", "abcdef"))
        return F.when(is_utf8(raw), raw.cast("string")).otherwise(hex_escape)

    segment_pattern = rf"(?:[\x00-\x7F]++|{_MULTIBYTE_SEQUENCES})++|[\x80-\xFF]"
    segments = F.regexp_extract_all(bytes_to_latin1(content), F.lit(segment_pattern), 0)
    escaped_text = F.array_join(F.transform(segments, decode_or_escape), "")
    return F.when(is_utf8(content), content.cast("string")).otherwise(escaped_text)


def splits_at_line_feed(encoding: str) -> bool:
    """Return whether the codec decodes byte 0x0A as a line feed. Unknown codecs raise ``LookupError``."""
    return b"a\nb".decode(encoding, "replace") == "a\nb"


def decode_output(content: Column, encoding: str = "utf-8") -> Column:
    """Decode bytes with any Python codec. Unknown codecs raise ``LookupError`` immediately.

    UTF-8 and Latin-1 are decoded in the JVM. Other codecs use an Arrow-backed pandas UDF.
    """
    codec = codecs.lookup(encoding).name
    if codec == "utf-8":
        return _decode_utf8(content)
    if codec == "iso8859-1":
        return bytes_to_latin1(content)

    @F.pandas_udf("string")
    def decode(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda raw: raw.decode(codec, "backslashreplace"), na_action="ignore"
        )

    return decode(content)


def decode_with_codec(content: Column, encoding: Column) -> Column:
    """Decode bytes line by line with each row's Python codec, returning ``struct<text, bad_bytes>``.

    Codec names and aliases are case-insensitive, and null defaults to UTF-8. Lines are split on
    byte 0x0A. Both fields are null if the codec is unknown, is not a text encoding or cannot escape
    undecodable bytes. Empty input decodes to an empty string regardless of the codec.
    """

    @F.pandas_udf("text string, bad_bytes bigint")
    def decode(contents: pd.Series, encodings: pd.Series) -> pd.DataFrame:
        n_bad_bytes = 0

        def count_and_escape(error: UnicodeError) -> tuple[str, int]:
            nonlocal n_bad_bytes
            n_bad_bytes += error.end - error.start
            return codecs.backslashreplace_errors(error)

        codecs.register_error("runtally_escape", count_and_escape)
        decoded_rows = []
        for raw, codec in zip(contents, encodings.fillna("utf-8")):
            n_bad_bytes = 0
            try:
                text = "\n".join(
                    line.decode(codec, "runtally_escape")
                    for line in (raw or b"").split(b"\n")
                )
                # Validate the codec explicitly, because empty lines decode even if it does not exist.
                if raw:
                    b" ".decode(codec, "backslashreplace")
                decoded_rows.append(
                    (text.encode(errors="backslashreplace").decode(), n_bad_bytes)
                )
            except (LookupError, ValueError):
                decoded_rows.append((None, None))
        return pd.DataFrame(decoded_rows, columns=["text", "bad_bytes"], dtype=object)

    return decode(content, encoding)


def decode_task_output(content: Column, encoding: Column) -> Column:
    """Decode as Latin-1 where the task's ``encoding`` column is ``latin-1``, otherwise as UTF-8."""
    return F.when(encoding == "latin-1", bytes_to_latin1(content)).otherwise(
        _decode_utf8(content)
    )
