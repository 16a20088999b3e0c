import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runtally.llm import fill_in_middle as module
from runtally.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    locate_cuts,
    restore_text,
)
from runtally.llm.queries import infilling_examples
from runtally.llm.wavelet_matrix import WaveletMatrix
from tests.llm.support import CLASHING_COLUMNS, make_documents_df
from tests.support import assert_matches_reference_sql, sorted_rows

UNIT_PATTERNS = {
    "character": r"(?s).",
    "token": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+",
    "line": r"[^\n]*\n|[^\n]+",
}
CHARACTERS = "ab<>PS \t\n\r\x0b\x1c\x85\xa0\x00é中😀"
ADDED_COLUMNS = ["text", "form", "n_units", "prefix_chars", "middle_chars"]


def split_text(text, first_cut, second_cut, unit):
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted([first_cut % (len(units) + 1), second_cut % (len(units) + 1)])
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_fill_in_middle(
    doc_id, text, seed=42, percent=50, unit="token", sentinels=Sentinels()
):
    digest, text = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest(), text or ""
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    n, prefix, middle, suffix = split_text(text, *draws[:2], unit)
    if (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= percent
    ):
        return doc_id, text, "plain", n, None, None
    form = "spm" if draws[3] % 100 < 80 else "psm"
    segments = {
        "p": sentinels.prefix + prefix,
        "s": sentinels.suffix + suffix,
        "m": sentinels.middle + middle,
    }
    return doc_id, "".join(map(segments.get, form)), form, n, len(prefix), len(middle)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("alphabet", [1, 2, 6, 17])
def test_rank_and_select_match_linear_scan(length, alphabet):
    rng = np.random.default_rng(length)
    sequence = rng.integers(alphabet, size=length).astype(np.uint8)
    starts, ends = np.sort(rng.integers(length + 1, size=(2, 200)), axis=0)
    symbols = sorted({0, alphabet // 2})
    ranks = rng.integers(8, size=200)
    positions = [
        [i for i in range(*span) if sequence[i] in symbols]
        for span in zip(starts, ends)
    ]
    matrix = WaveletMatrix(sequence, alphabet)
    assert matrix.rank(symbols, starts, ends).tolist() == list(map(len, positions))
    expected = [
        [*matches[k:], end][0] for matches, k, end in zip(positions, ranks, ends)
    ]
    assert matrix.select(symbols, starts, ends, ranks).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(CHARACTERS), st.integers(0, 2**32), st.integers(0, 2**32)),
        min_size=1,
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_cuts_match_reference_split(rows, unit):
    texts, *draws = zip(*rows)
    actual = locate_cuts(pa.array(texts, pa.large_string()), np.array(draws), unit)
    expected = [split_text(*row, unit) for row in rows]
    assert actual.T.tolist() == [
        [n, len(prefix), len(middle)] for n, prefix, middle, _ in expected
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "seed": 7,
            "percent": 100,
            "unit": "line",
            "sentinels": Sentinels("[é]", "[.*]", "{}"),
        },
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, monkeypatch, options):
    monkeypatch.setattr(module, "_SLICE_BYTES", 200)
    rng = random.Random(0)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randrange(30))) for _ in range(300)]
    texts += [None, "", " ", "a <M> b", "x[é]", "é " * 300_000, "x" * 300_000] * 4
    rows = [(None, "no id"), *enumerate(texts, -5), *[(2**63 - 1, "a b c")] * 2]
    docs = make_documents_df(spark, rows).withColumns(
        {"FORM": F.lit(1), "cuts": F.lit(2), "a.b": F.lit(3)}
    )
    result = fill_in_middle(docs, **options)
    assert result.columns == [
        "doc_id",
        *CLASHING_COLUMNS,
        "cuts",
        "a.b",
        *ADDED_COLUMNS,
    ]
    assert sorted_rows(result.select("doc_id", *ADDED_COLUMNS)) == [
        reference_fill_in_middle(*row, **options) for row in rows
    ]
    restored = restore_text(
        F.col("text"), F.col("form"), options.get("sentinels", Sentinels())
    )
    assert sorted_rows(result.select("doc_id", restored)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_handles_invalid_utf8_and_empty_table(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_docs = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF2062' AS STRING) AS text"
    )
    assert sorted_rows(fill_in_middle(malformed_docs, percent=100)) == [
        reference_fill_in_middle(0, "a� b", percent=100)
    ]
    assert fill_in_middle(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("ab", "bc", "d"), ("|p|", "s", "m")]
)
def test_rejects_ambiguous_sentinels(spark, sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        fill_in_middle(make_documents_df(spark, []), sentinels=Sentinels(*sentinels))


def test_job_matches_reference_sql_with_one_scan_and_no_shuffle(
    spark, data_dir, capsys
):
    source = str(data_dir / "sf0.01")
    result = infilling_examples(spark, source)
    assert_matches_reference_sql(result, infilling_examples, source)
    result.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )
