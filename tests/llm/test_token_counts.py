import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runtally.llm import batches, safe_cuts
from runtally.llm.queries import TOKENIZER, document_lengths
from runtally.llm.token_counts import (
    COUNTERS,
    TokenizersCounter,
    iter_byte_batches,
    count_tokens,
    count_text_tokens,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import run_duckdb_query, sorted_rows

RULES = {
    TOKENIZER: safe_cuts.byte_level_cuts,
    "word_bpe_49k.json": safe_cuts.no_cuts,
    "piece_bpe_32k.model": safe_cuts.lone_space_cuts,
}
FRAGMENTS = [
    *"ab1 .,'\n\r\t\x00\x85\xa0 　́é中😀▁",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def counter(name):
    return COUNTERS[tokenizer_path(name).suffix](tokenizer_path(name).read_bytes())


@cache
def library(name):
    """Return a reference token counter that passes the unsplit text to the tokenizer library."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(tokenizer_path(name)))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", RULES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    ),
    st.integers(1, 60),
)
def test_token_counts_are_independent_of_batch_size(name, texts, batch_bytes):
    assert counter(name).cuts is RULES[name]
    counts = count_text_tokens(counter(name), pa.array(texts, pa.string()), batch_bytes)
    assert counts.tolist() == list(map(library(name), texts))


def test_keeps_trailing_spaces_unsplit_and_ignores_truncation_and_padding():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    config = json.loads(tokenizer.to_str())
    # Add a synthetic token for two consecutive spaces.
    config["model"]["vocab"]["ĠĠ"] = len(config["model"]["vocab"])
    config["model"]["merges"].append(["Ġ", "Ġ"])
    texts = ["a  ", "b", "qzqzqzqzqz"]
    counts = count_text_tokens(
        TokenizersCounter(json.dumps(config).encode()), pa.array(texts)
    )
    assert counts.tolist() == [2, 1, library(TOKENIZER)(texts[2])]


def test_batch_sizes_are_balanced_for_skewed_text_lengths():
    texts = ["a", "", generate_text(0, 20_000), *["b c"] * 2000, generate_text(1, 300)]
    data, offsets = batches.utf8_bytes(pa.array(texts, pa.large_string()))
    sizes = [
        np.ptp(batch_offsets)
        for batch_offsets in iter_byte_batches(
            data, offsets, safe_cuts.byte_level_cuts, 1000
        )
    ]
    assert sum(sizes) == len(data) and all(980 < size <= 1000 for size in sizes[:-1])


@pytest.mark.parametrize("name", RULES)
def test_count_tokens_handles_edge_cases(spark, name):
    texts = [None, "", " ", "a<|endoftext|>b", generate_text(0, 60_000), "é" * 20_000]
    rows = [(None, "no id"), *enumerate(texts), *[(9, "twice")] * 2]
    docs = make_documents_df(spark, rows).withColumn("n_tokens", F.lit("old"))
    counts_df = count_tokens(docs, str(tokenizer_path(name)), batch_bytes=5000)
    assert counts_df.columns == [*docs.columns, "n_bytes"]
    expected = [
        (doc_id, len((text or "").encode()), library(name)(text))
        for doc_id, text in rows
    ]
    assert sorted_rows(counts_df.select("doc_id", "n_bytes", "n_tokens")) == expected


def test_handles_invalid_utf8_and_empty_input_and_rejects_unknown_format(spark):
    # The text deliberately contains invalid UTF-8.
    corrupt_df = spark.range(1).selectExpr("CAST(X'61FF' AS STRING) AS text")
    path = str(tokenizer_path(TOKENIZER))
    assert sorted_rows(count_tokens(corrupt_df, path).drop("text")) == [
        (2, library(TOKENIZER)("a�"))
    ]
    assert count_tokens(make_documents_df(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(corrupt_df, "ranks.tiktoken")


def test_document_lengths_match_reference_with_single_scan_and_no_shuffle(
    spark, data_dir, capsys
):
    source = str(data_dir / "sf0.01")
    texts = sorted_rows(run_duckdb_query(source, "SELECT doc_id, text FROM documents"))
    lengths = [
        (doc_id, len(text.encode()), library(TOKENIZER)(text)) for doc_id, text in texts
    ]
    result = document_lengths(spark, source)
    assert sorted_rows(result) == [(*row, row[-1] > 512) for row in lengths]
    result.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
        and "Exchange" not in plan
    )
