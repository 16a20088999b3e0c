"""License detection using an exact set-containment join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Blocks
are sliding windows two strides long and one stride apart. A template's stride is its length rounded
up to a power of two, so any span as long as the template fits within one block.

With all words ordered by ascending corpus frequency, a matching block must contain a word from the
template's prefix (prefix filter), enough words overall (length filter) and enough words after the
first shared one (positional filter). The filters produce no false negatives. The corpus is scanned
once and never shuffled. Only texts with enough words from some template are processed further, and
only their blocks that contain a rare template word.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm.license_templates import TEMPLATES, Template
from runtally.llm.scratch import store
from runtally.llm.words import text_or_empty

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# List each character: Java regex uses a lookup table for those, but checks ranges sequentially.
_WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"
_BLOCK_KEY = ("doc_id", "stride", "start")
_TEMPLATE_SCHEMA = "template int, label string, phrase array<string>, tokens array<int>, needed int, stride int"


class LicenseScan(NamedTuple):
    """The result of :func:`scan_licenses`."""

    word_counts: DataFrame
    matches: DataFrame


def _extract_words() -> Column:
    # The Kelvin sign is the only non-ASCII letter that lowercases to ASCII, so replace it first.
    text = F.replace(
        text_or_empty(), F.lit("\N{KELVIN SIGN}"), F.lit("\N{LATIN SMALL LETTER KRA}")
    )
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _prefilter_docs(
    docs: DataFrame, word_sets: list[list[str]], min_overlaps: list[int]
) -> DataFrame:
    """Return ``(doc_id, n_words, known, words)``, where ``known`` lists the words found in any template.

    ``words`` is null unless the whole text reaches the minimum overlap for at least one template.
    """
    vocabulary = sorted(set().union(*word_sets))
    overlap_checks = [
        F.size(F.array_intersect("known", F.lit(words))) >= n
        for words, n in zip(word_sets, min_overlaps)
    ]
    return (
        docs.select("doc_id", _extract_words().alias("words"))
        .withColumn("known", F.array_intersect("words", F.lit(vocabulary)))
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            "known",
            F.when(
                F.exists(F.array(*overlap_checks), lambda passed: passed),
                F.col("words"),
            ).alias("words"),
        )
    )


def _find_candidate_blocks(
    tokenized_docs: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Return the distinct blocks containing one of ``rare_words``, using that word's ``stride``."""
    word_positions = tokenized_docs.select(
        "doc_id", "words", F.posexplode("words").alias("position", "word")
    )
    stride = F.col("stride")
    block_start = F.col("position") - F.col("position") % stride
    return (
        word_positions.join(F.broadcast(rare_words), "word")
        .withColumn("start", F.explode(F.array(block_start, block_start - stride)))
        .filter(F.col("start") >= 0)
        .select(
            *_BLOCK_KEY, F.slice("words", F.col("start") + 1, 2 * stride).alias("block")
        )
        .distinct()
    )


def _match_templates(
    blocks: DataFrame, ranks: DataFrame, template_index: DataFrame
) -> DataFrame:
    """Join blocks to the templates whose minimum overlap they reach, adding ``containment``."""
    # Words that appear in no template cannot add to the overlap, so drop them from the token sets.
    token_sets = (
        blocks.withColumn("word", F.explode(F.array_distinct("block")))
        .join(F.broadcast(ranks), "word")
        .groupBy(*_BLOCK_KEY, "block")
        .agg(F.sort_array(F.collect_list("token")).alias("held"))
    )
    probes = token_sets.select("*", F.posexplode("held").alias("place", "token"))
    prefix = F.slice("tokens", 1, F.size("tokens") - F.col("needed") + 1)
    prefixes = template_index.select("*", F.explode(prefix).alias("token"))
    overlap = F.array_intersect("tokens", "held")
    return (
        probes.join(F.broadcast(prefixes), ["stride", "token"])
        .filter(F.size("held") >= F.col("needed"))
        .filter(F.size("held") - F.col("place") >= F.col("needed"))
        # A pair may join on several prefix tokens; deduplicate by keeping only the first.
        .filter(
            (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("token"))
        )
        .withColumn("containment", F.size(overlap) / F.size("tokens"))
    )


def _locate_phrases(matches: DataFrame) -> DataFrame:
    """Narrow phrase matches to the exact occurrences that start in the block's first stride."""
    length = F.size("phrase")
    offsets = F.filter(
        F.sequence(F.lit(0), F.col("stride") - 1),
        lambda offset: F.slice("block", offset + 1, length) == F.col("phrase"),
    )
    is_phrase = F.col("phrase").isNotNull()
    first_word = (F.col("start") + F.col("place")).cast("bigint")
    return matches.withColumn(
        "place", F.explode(F.when(is_phrase, offsets).otherwise(F.lit([0])))
    ).select(
        "doc_id",
        "template",
        "label",
        is_phrase.alias("is_phrase"),
        first_word.alias("first_word"),
        (first_word + F.when(is_phrase, length).otherwise(F.size("block"))).alias(
            "end_word"
        ),
        "containment",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> LicenseScan:
    """Find all blocks of ``docs`` (``doc_id``, ``text``) with at least ``threshold`` of a template's words.

    ``word_counts`` has ``(doc_id, n_words)`` for each row. ``matches`` has ``(doc_id, template,
    label, is_phrase, first_word, end_word, containment)``, where ``template`` is an index into
    ``templates`` and word positions are zero-based. Phrase templates produce one row per occurrence,
    other templates one per matching block. The templates are assumed to be small and are broadcast.

    Null and empty texts have no words and no matches, and text length is unlimited. Rows with the same
    id, including null, each get a word count, but their matches are combined and identical blocks at
    the same position are deduplicated. Word frequency ties are broken lexicographically. Other columns
    are never read, and empty input returns empty results.
    """
    spark = docs.sparkSession
    template_words = [
        re.findall(_WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if not (0 < threshold <= 1 and template_words and all(template_words)):
        raise ValueError(
            "Give templates that have words, and a threshold above 0 and up to 1"
        )

    word_sets = [sorted(set(words)) for words in template_words]
    min_overlaps = [
        len(words) if template.phrase else math.ceil(round(threshold * len(words), 9))
        for template, words in zip(templates, word_sets)
    ]
    tokenized_docs = store(_prefilter_docs(docs, word_sets, min_overlaps))
    doc_frequency = dict(
        tokenized_docs.select(F.explode("known").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    vocabulary = sorted(
        set().union(*word_sets), key=lambda word: (doc_frequency.get(word, 0), word)
    )
    rank_by_word = {word: token for token, word in enumerate(vocabulary)}

    template_index, rare_words = [], set()
    for template_id, (template, words, min_overlap) in enumerate(
        zip(templates, template_words, min_overlaps)
    ):
        tokens = sorted({rank_by_word[word] for word in words})
        stride = 1 << (len(words) - 1).bit_length()
        template_index.append(
            (
                template_id,
                template.label,
                words if template.phrase else None,
                tokens,
                min_overlap,
                stride,
            )
        )
        rare_words.update(
            (vocabulary[token], stride)
            for token in tokens[: len(tokens) - min_overlap + 1]
        )

    blocks = _find_candidate_blocks(
        tokenized_docs,
        create_local_dataframe(spark, sorted(rare_words), "word string, stride int"),
    )
    ranks = create_local_dataframe(
        spark, rank_by_word.items(), "word string, token int"
    )
    matches = _locate_phrases(
        _match_templates(
            blocks,
            ranks,
            create_local_dataframe(spark, template_index, _TEMPLATE_SCHEMA),
        )
    )
    return LicenseScan(tokenized_docs.select("doc_id", "n_words"), matches)
