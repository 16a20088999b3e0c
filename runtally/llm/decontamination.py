"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame operations.

A document *overlaps* an item if they share a window of WINDOW_SIZE consecutive words with at most
MAX_SUBSTITUTIONS mismatches. A shorter item is one window, with proportionally fewer substitutions
allowed. A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions.
SEED_MASKS is lossless: wherever the substitutions fall in a window, at least one mask placement
avoids them. Joining on seeds and verifying the context of each hit therefore finds every overlap.

Items often share a phrase, such as "which of the following is", which produces *hot* seeds. A hit
on a hot seed is not compared with every such item. Its windows are rehashed with masks that ignore
exactly the allowed number of substitutions, so they join only to the items they actually overlap.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.frames import union_all
from runtally.llm.scratch import store, stored_step
from runtally.llm.words import text_or_empty, words_of
from runtally.operators.joins import lookup_join

WINDOW_SIZE = 13
MAX_SUBSTITUTIONS = 2
# Seed masks, keyed by minimum window length in words.
SEED_MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    5: ("11011",),
    10: ("1110111",),
    13: ("1111101", "1011000111"),
}
# A seed is hot if it occurs more than this many times in the benchmark.
MAX_PARTNERS = 16

# A window containing a seed starts at most this many words before it.
_LOOKBACK_WORDS = WINDOW_SIZE - min(map(len, SEED_MASKS[WINDOW_SIZE]))
_CONTEXT_WORDS = _LOOKBACK_WORDS + WINDOW_SIZE
_ALLOWED_SUBSTITUTIONS_SQL = f"length * {MAX_SUBSTITUTIONS} DIV {WINDOW_SIZE}"


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("position") + offset)


def _explode_positions(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per text and word position. ``words`` is not copied until a row is retained."""
    last_position = F.size("words") - 1
    tokenized = texts.select(key, words_of(text_or_empty()).alias("words"))
    return tokenized.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )


def _seed_hash(mask: str) -> Column:
    return F.xxhash64(
        F.lit(mask),
        *[_word_at(offset) for offset, bit in enumerate(mask) if bit == "1"],
    )


def _seed_context() -> Column:
    """Return the words around a seed, padded with nulls beyond the text boundaries."""
    return F.array(
        *[_word_at(offset) for offset in range(-_LOOKBACK_WORDS, WINDOW_SIZE)]
    )


def _build_item_seeds(benchmark: DataFrame) -> DataFrame:
    """Return ``(seed, mask, item_id, length, item_context)``, where ``length`` is the item's window length."""
    seeds = None
    length = F.least(F.size("words"), F.lit(WINDOW_SIZE))
    for min_length, masks in SEED_MASKS.items():
        seed_structs = [
            F.struct(_seed_hash(mask).alias("seed"), F.lit(mask).alias("mask"))
            for mask in masks
        ]
        seeds = F.when(length >= min_length, F.array(*seed_structs)).otherwise(seeds)
    return (
        _explode_positions(benchmark, "item_id")
        .select("*", F.inline(seeds))
        .filter(F.col("position") + F.length("mask") <= F.size("words"))
        .select(
            "seed",
            "mask",
            "item_id",
            length.alias("length"),
            _seed_context().alias("item_context"),
        )
        .distinct()
    )


def _filter_by_seeds(
    df: DataFrame, seeds: DataFrame, seeds_per_pass: int, *columns: Column | str
) -> DataFrame:
    """Semi-join ``df`` to the materialized ``seeds`` without shuffling it, selecting ``seed`` and ``columns``."""
    n_passes = max(1, math.ceil(seeds.count() / seeds_per_pass))
    hits = []
    for pass_index in range(n_passes):
        seed_batch = (
            seeds.select("seed")
            .filter(F.pmod("seed", F.lit(n_passes)) == pass_index)
            .distinct()
        )
        hits.append(
            store(
                df.join(F.broadcast(seed_batch), "seed", "left_semi").select(
                    "seed", *columns
                )
            )
        )
    return union_all(hits)


def _explode_shifts(seeds: DataFrame) -> DataFrame:
    """Return one row for each ``shift`` at which a window can start in the context."""
    return seeds.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(_LOOKBACK_WORDS)))
    )


def _window_start() -> Column:
    return (F.col("position") - _LOOKBACK_WORDS + F.col("shift")).alias("start")


def _to_bitmask(flags: list[Column]) -> Column:
    return reduce(
        Column.bitwiseOR,
        [F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)],
    )


def _verify_hits(hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Verify hits with bitmasks of matching positions, returning ``(doc_id, item_id, start, length)``."""
    word_pairs = [
        (F.get("context", i), F.get("item_context", i)) for i in range(_CONTEXT_WORDS)
    ]
    bitmasks = lookup_join(hits, item_seeds, ["seed"], ["doc_id", "position"]).select(
        "doc_id",
        "item_id",
        "position",
        "length",
        _to_bitmask(
            [left.isNotNull() & right.isNotNull() for left, right in word_pairs]
        ).alias("present"),
        _to_bitmask([left == right for left, right in word_pairs]).alias("equal"),
    )

    def count_unset_bits(column: str) -> Column:
        return F.expr(
            f"length - bit_count(shiftright({column}, shift) & (shiftleft(1, length) - 1))"
        )

    is_overlap = (count_unset_bits("present") == 0) & (
        count_unset_bits("equal") <= F.expr(_ALLOWED_SUBSTITUTIONS_SQL)
    )
    return (
        _explode_shifts(bitmasks)
        .filter(is_overlap)
        .select("doc_id", "item_id", _window_start(), "length")
    )


def _explode_windows(seeds: DataFrame, context_column: str) -> DataFrame:
    """Return one row for each complete window around a seed, with its ``words``."""
    words = F.array_compact(
        F.slice(context_column, F.col("shift") + 1, F.col("length"))
    )
    return (
        _explode_shifts(seeds)
        .withColumn("words", words)
        .filter(F.size("words") == F.col("length"))
    )


def _build_exact_seeds(windows: DataFrame) -> DataFrame:
    """Generate a ``seed`` per set of substitution positions. Windows share one if and only if they overlap."""
    ignore_masks = [
        bits
        for bits in range(1 << WINDOW_SIZE)
        if bits.bit_count() <= MAX_SUBSTITUTIONS
    ]
    masked_words = [
        F.when(F.bit_get("ignored", F.lit(i)) == 0, F.get("words", i))
        for i in range(WINDOW_SIZE)
    ]
    return (
        windows.distinct()
        .withColumn("ignored", F.explode(F.lit(ignore_masks)))
        .filter(
            f"bit_count(ignored) = {_ALLOWED_SUBSTITUTIONS_SQL} AND ignored < shiftleft(1, length)"
        )
        .withColumn("seed", F.xxhash64("ignored", *masked_words))
    )


def _verify_hot_seed_hits(
    hits: DataFrame, item_seeds: DataFrame, every_item: bool, seeds_per_pass: int
) -> DataFrame:
    """Like :func:`_verify_hits`, but for hot seeds. Windows repeated across documents are verified once."""
    exact_seeds = _build_exact_seeds(
        _explode_windows(item_seeds, "item_context").select(
            "item_id", "length", "words"
        )
    )
    min_item_per_seed = exact_seeds.groupBy("seed").agg(
        F.min("item_id").alias("item_id")
    )
    exact_seeds = store(
        exact_seeds.select("seed", "item_id") if every_item else min_item_per_seed
    )

    lengths = store(item_seeds.select("seed", "length").distinct())
    windows = _explode_windows(
        lookup_join(hits, lengths, ["seed"], ["doc_id", "position"]), "context"
    )
    windows = store(
        windows.select(
            "doc_id",
            _window_start(),
            "length",
            "words",
            F.xxhash64("words").alias("window"),
        )
    )
    exact_hits = _filter_by_seeds(
        _build_exact_seeds(windows.drop("doc_id", "start")),
        exact_seeds,
        seeds_per_pass,
        "window",
    )
    matches = store(
        lookup_join(exact_hits, exact_seeds, ["seed"], ["window"])
        .drop("seed")
        .distinct()
    )
    overlaps = lookup_join(
        windows.drop("words"), matches, ["window"], ["doc_id", "start"]
    )
    return overlaps.select("doc_id", "item_id", "start", "length")


@stored_step
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    every_item: bool = True,
    seeds_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, end_word, n_windows, window_words)`` per overlapping pair.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``; other
    columns are never read. Case and punctuation are ignored. Word positions are zero-based, and the
    ``n_windows`` overlapping windows span ``first_word`` (inclusive) to ``end_word`` (exclusive).
    Even single-word items are matched, so use ``window_words`` to assess a match by its length.

    A document containing a passage shared by many items is paired with all of them. With
    ``every_item=False``, only a few representative items are reported for the same set of documents.

    The corpus is never shuffled. Its seeds are broadcast-joined to the benchmark's during the scan,
    and only the context around each hit is retained. Each broadcast is limited to roughly
    ``seeds_per_pass`` hashes; a larger benchmark requires additional scans.

    Null texts and texts without words never match. Texts may have any length. Rows with the same
    id, including null, are reported together, and empty inputs produce no rows.
    """
    item_seeds = store(_build_item_seeds(benchmark))
    counts = store(item_seeds.groupBy("seed", "mask").count())
    max_count_by_mask = dict(counts.groupBy("mask").max("count").collect())
    seeds = F.array(
        *map(_seed_hash, sorted(max_count_by_mask or SEED_MASKS[WINDOW_SIZE]))
    )
    doc_seeds = _explode_positions(docs, "doc_id").withColumn("seed", F.explode(seeds))
    hits = _filter_by_seeds(
        doc_seeds,
        counts,
        seeds_per_pass,
        "doc_id",
        "position",
        _seed_context().alias("context"),
    )

    if max(max_count_by_mask.values(), default=0) <= MAX_PARTNERS:
        windows = _verify_hits(hits, item_seeds)
    else:
        seeds_with_counts = store(item_seeds.join(counts, ["seed", "mask"]))
        is_hot = F.col("count") > MAX_PARTNERS
        hot_windows = _verify_hot_seed_hits(
            hits, seeds_with_counts.filter(is_hot), every_item, seeds_per_pass
        )
        windows = _verify_hits(hits, seeds_with_counts.filter(~is_hot)).union(
            hot_windows
        )
    return windows.groupBy("doc_id", "item_id").agg(
        F.min("start").cast("bigint").alias("first_word"),
        F.max(F.col("start") + F.col("length")).cast("bigint").alias("end_word"),
        F.count_distinct("start").alias("n_windows"),
        F.max("length").alias("window_words"),
    )
