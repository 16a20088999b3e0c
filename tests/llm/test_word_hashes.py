from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm import word_hashes
from runtally.llm.simhash import pigeonhole_blocks
from runtally.llm.words import parted_words, words_of
from tests.llm.support import generate_text
from tests.support import sorted_rows

# Synthetic texts covering a range of word lengths, several Unicode scripts, and lines with no words.
TEXTS = [
    None,
    "",
    " ".join(("abcdefg" * 20)[:n] for n in range(1, 131)),
    "--",
    generate_text(1, 30),
    "x",
]
TEXTS += ["Don’t—İSTANBUL_café ΟΔΟΣ 東京。𝐀😀b é\x00½", "…"]


def test_word_hashes_match_spark_xxhash64(spark, monkeypatch):
    monkeypatch.setattr(word_hashes, "BYTES_AT_ONCE", 64)
    lines = create_local_dataframe(spark, enumerate(TEXTS), "node int, text string")
    hashes = F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word))
    expected = [
        (node, word_hash)
        for node, line_hashes in sorted_rows(lines.select("node", hashes))
        for word_hash in line_hashes or []
    ]
    texts = word_hashes.as_texts(
        lines.withColumn("words", parted_words(F.col("text")))
    ).orderBy("node")
    actual = []
    for nodes, n_words, hashes, _ in word_hashes.hash_words(
        texts.toArrow().to_batches(3)
    ):
        actual += zip(
            nodes.to_numpy().repeat(n_words), hashes.view("int64"), strict=True
        )
    assert actual == expected


def test_simhash_blocks_match_for_text_and_word_array_inputs(spark):
    lines = create_local_dataframe(spark, enumerate(TEXTS), "node int, text string")
    text_blocks, word_blocks = (
        sorted_rows(
            pigeonhole_blocks(
                lines.withColumn("words", tokenize(F.col("text"))), 0.8, 20, 20
            )
        )
        for tokenize in (parted_words, words_of)
    )
    assert text_blocks == word_blocks and {node for node, _ in text_blocks} == {
        2,
        4,
        5,
        6,
    }
