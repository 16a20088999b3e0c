"""Tests for text decoding, splitting, trimming and matching. All malformed input is synthetic."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.functions.decoding import bad_bytes_by_line
from runtally.functions.text import WHITE_SPACE, ascii_lower, normalize_message
from runtally.operators.lines import (
    check_chunks,
    split_log_lines,
    align_chunks_to_lines,
)
from runtally.operators.matching import (
    filter_by_keyword,
    find_keyword_matches,
    last_match,
)
from tests.awkward import BYTES
from tests.support import sorted_rows

OUTPUTS_SCHEMA = "run_id bigint, content binary"
CHUNKS_SCHEMA = "run_id bigint, chunk_no bigint, content binary, is_last boolean"

content_strategy = st.lists(
    st.sampled_from(BYTES) | st.binary(max_size=3), max_size=20
).map(b"".join)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def decode_lines_in_python(content, encoding="utf-8"):
    return [
        raw.decode(encoding, "backslashreplace").rstrip() for raw in io.BytesIO(content)
    ]


def number_lines_in_python(outputs, encoding="utf-8"):
    return [
        (run_id, line_no, line)
        for run_id, content in enumerate(outputs)
        for line_no, line in enumerate(decode_lines_in_python(content, encoding), 1)
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "cp1252", "ascii"])
@few_examples
@given(outputs=st.lists(content_strategy, min_size=40, max_size=40))
def test_split_log_lines_matches_python_reference(spark, encoding, outputs):
    df = create_local_dataframe(spark, enumerate(outputs), OUTPUTS_SCHEMA)
    assert sorted_rows(
        split_log_lines(df, ["run_id"], encoding=encoding)
    ) == number_lines_in_python(outputs, encoding)


def test_utf8_validation_matches_python_for_every_lead_byte(spark):
    boundary_bytes = (0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0)
    outputs = [
        bytes([lead, second, *rest]) + b"."
        for lead in range(0x80, 0x100)
        for second in boundary_bytes
        for rest in ([], [0x80], [0xBF, 0x80], [0x80, 0x41])
    ]
    df = create_local_dataframe(spark, enumerate(outputs), OUTPUTS_SCHEMA)
    assert sorted_rows(split_log_lines(df, ["run_id"])) == number_lines_in_python(
        outputs
    )
    invalid_byte_counts = sorted_rows(
        df.select("run_id", F.length(bad_bytes_by_line(F.col("content"))))
    )
    assert invalid_byte_counts == [
        (run_id, len(raw) - len(raw.decode(errors="ignore").encode()))
        for run_id, raw in enumerate(outputs)
    ]


def test_long_malformed_line_is_decoded_without_truncation(spark):
    content = "é📦a".encode() * 200_000 + b"\xff" + b" " * 200_000 + b"x"
    lines_df = split_log_lines(
        create_local_dataframe(spark, [(0, content)], OUTPUTS_SCHEMA), ["run_id"]
    )
    assert sorted_rows(lines_df) == number_lines_in_python([content])


def test_null_and_empty_contents_have_no_lines(spark):
    df = create_local_dataframe(
        spark, [(1, None), (2, b""), (3, b"\n")], OUTPUTS_SCHEMA
    )
    for encoding in ("utf-8", "cp1252"):
        assert sorted_rows(split_log_lines(df, ["run_id"], encoding=encoding)) == [
            (3, 1, "")
        ]


def test_unknown_encoding_fails_fast(spark):
    with pytest.raises(LookupError):
        split_log_lines(
            create_local_dataframe(spark, [], OUTPUTS_SCHEMA),
            ["run_id"],
            encoding="no-such-codec",
        )


def test_whitespace_constant_matches_python_isspace():
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))


@few_examples
@given(
    outputs=st.lists(content_strategy, min_size=20, max_size=20), size=st.integers(1, 4)
)
def test_lines_are_independent_of_chunk_boundaries(spark, outputs, size):
    outputs = [*outputs, b"x" * 1200 + "é\n".encode() * 400 + b"end"]
    chunks = [
        (run_id, start // size + 1, content[start : start + size], False)
        for run_id, content in enumerate(outputs)
        for start in range(0, len(content), size)
    ]
    chunks_df = create_local_dataframe(spark, chunks + chunks[::3], CHUNKS_SCHEMA)
    aligned_df = align_chunks_to_lines(chunks_df, chunks_df.select("run_id").distinct())
    lines_df = split_log_lines(
        aligned_df, ["run_id"], first_line=F.col("lines_before") + 1
    )
    assert sorted_rows(lines_df) == number_lines_in_python(outputs)


def test_check_chunks_reports_reason_for_invalid_sequences(spark):
    chunks_by_run = {
        1: [(1, False), (2, True), (2, True)],
        2: [(1, False), (3, True)],
        3: [(1, False)],
        4: [(1, True), (2, True)],
        5: [(0, False), (2, True)],
    }
    chunks = [
        (run_id, chunk_no, b"", is_last)
        for run_id, run_chunks in chunks_by_run.items()
        for chunk_no, is_last in run_chunks
    ]
    assert sorted_rows(
        check_chunks(create_local_dataframe(spark, chunks, CHUNKS_SCHEMA))
    ) == [
        (1, None),
        (2, "missing_chunks"),
        (3, "not_closed"),
        (4, "chunks_after_close"),
        (5, "invalid_chunk_no"),
    ]


@pytest.mark.parametrize(
    ("keyword", "expected"),
    [
        (
            "RESULT",
            ["RESULT=2", "", "  RESULT=3", "", "10%\rRESULT=5", "RESULT=6", "", ""],
        ),
        (
            "",
            ["done", "nothing", "  RESULT=3", "result=4", "10%\rRESULT=5", "", "", ""],
        ),
        ("R.SULT", [""] * 8),
        ("RESULT=3 ", [""] * 8),
    ],
)
def test_last_match_returns_last_matching_line_per_run(spark, keyword, expected):
    texts = [
        "start\nRESULT=1\nRESULT=2\ndone\n",
        "nothing",
        "  RESULT=3 \t\r\n",
        "result=4",
        "10%\rRESULT=5\n",
        "RESULT=6\xa0\n\n",
        "",
        None,
    ]
    runs_df = create_local_dataframe(
        spark, enumerate(texts), "run_id bigint, content string"
    )
    matches_df = last_match(
        split_log_lines(runs_df, ["run_id"]).repartition(5),
        ["run_id"],
        "line_no",
        keyword,
        runs=runs_df,
    )
    assert sorted_rows(matches_df.drop("line_no")) == list(enumerate(expected))


def test_keywords_are_matched_literally_after_trimming(spark):
    lines_df = create_local_dataframe(
        spark, [["RESULT "], ["RESULT 1"], ["a%b"], ["axb"], [None]], "line string"
    )
    assert sorted_rows(filter_by_keyword(lines_df, "RESULT ")) == [("RESULT 1",)]
    assert sorted_rows(find_keyword_matches(lines_df, ["a%b", "b", "b"])) == [
        ("a%b", "a%b"),
        ("a%b", "b"),
        ("axb", "b"),
    ]
    with pytest.raises(ValueError):
        filter_by_keyword(lines_df, None)


def test_digit_masking_and_lowercasing_only_affect_ascii(spark):
    df = create_local_dataframe(spark, [["ÉA 12.5 ٣ \t"]], "line string")
    assert sorted_rows(df.select(normalize_message("line"), ascii_lower("line"))) == [
        ("ÉA #.# ٣", "Éa 12.5 ٣ \t")
    ]
