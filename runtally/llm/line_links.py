"""Similarity verification and linking for candidate lines that share a block.

Every line in a bucket is first compared with one pivot, which connects a large cluster of near
duplicates with one comparison per line. Only buckets that still contain several groups are then
compared pairwise, in tiles of bounded size (:mod:`runtally.llm.buckets`). Those pairs are compared
inside the join, so tasks emit only links. In both steps, filters on length and SimHash Hamming
distance skip the edit distance computation for most pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.llm import buckets
from runtally.llm.components import connected_groups
from runtally.llm.scratch import shuffle_partitions, store, store_bucketed
from runtally.llm.simhash import BLOCK_BITS, SIMHASH_COLUMNS, compute_simhashes
from runtally.llm.word_hashes import as_texts, hash_words
from runtally.operators.joins import MAX_HOT_KEYS, lookup_join

# Each side of a tile holds about this many lines or words, whichever limit is reached first.
LINES_PER_SLICE = 1024
WORDS_PER_SLICE = 1 << 17
HOT_KEY_THRESHOLD = 16

_CHUNK_WORDS = 512
# Each word is encoded as one character from U+80000 to U+FFFFF, written directly as UTF-8.
_FIXED_BITS, _FREE_BITS = 0xF2808080, 0x013F3F3F
# Hot blocks are salted using the unused high bits of their bigint.
_SALT_MASK = (1 << 64 - BLOCK_BITS) - 1


def shared_buckets(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``(bucket, node)`` for each set of lines that share a block in ``(node, block)`` rows.

    Most blocks belong to a single line and are filtered out after one shuffle. Near duplicates share
    many blocks, so the bucket id is derived from its members, which deduplicates identical buckets.

    Blocks with at least HOT_KEY_THRESHOLD rows in ``sample``, capped at the MAX_HOT_KEYS most frequent,
    are known to be shared and are salted to avoid skew. The sample affects the plan, not the result.
    """
    counts = (
        sample.groupBy(F.col("block").alias("hot"))
        .count()
        .filter(F.col("count") >= HOT_KEY_THRESHOLD)
    )
    hot_keys = F.broadcast(
        counts.orderBy(F.desc("count"), "hot").limit(MAX_HOT_KEYS).select("hot")
    )
    salt = F.when(
        F.col("hot").isNotNull(), 1 + F.pmod(F.xxhash64("node"), F.lit(_SALT_MASK))
    ).otherwise(0)
    salted_key = F.shiftleft(salt, BLOCK_BITS).bitwiseOR(F.col("block")).alias("place")
    salted = blocks.join(hot_keys, F.col("block") == F.col("hot"), "left").select(
        salted_key, "node"
    )

    block = F.col("place").bitwiseAND((1 << BLOCK_BITS) - 1)
    node_hash = F.shiftright(F.xxhash64("node"), 18)
    bucket = F.when(block != F.col("place"), block).otherwise(
        F.sum(node_hash).over(Window.partitionBy("place"))
    )
    # Drop singleton buckets, where the sum equals the line's own hash.
    return (
        salted.select(bucket.alias("bucket"), "node")
        .filter(F.col("bucket") != node_hash)
        .distinct()
    )


def _sketch_lines(lines: DataFrame) -> DataFrame:
    """Return ``node``, its sketch and its ``spelling``: one character per word, for word-level edit distance."""

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, n_words, hashes, _ in hash_words(batches):
            utf8_bytes = ((hashes & _FREE_BITS) + _FIXED_BITS).astype(">u4").tobytes()
            offsets = np.append(0, 4 * np.cumsum(n_words)).astype(np.int32)
            encodings = pa.StringArray.from_buffers(
                len(nodes), pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
            )
            yield pa.record_batch({"node": nodes, "spelling": encodings})

    n_buckets = shuffle_partitions(lines)
    schema = f"node {dict(lines.dtypes)['node']}, spelling string"
    encoded = (
        as_texts(lines).mapInArrow(encode_words, schema).repartition(n_buckets, "node")
    )
    encoded = store_bucketed(
        encoded.withColumn("n_words", F.length("spelling")), "node", n_buckets
    )
    simhashes = compute_simhashes(
        encoded.withColumn("features", F.array_distinct(F.split("spelling", ""))),
        "node",
    )
    return store_bucketed(
        encoded.join(simhashes.hint("shuffle_hash"), "node"), "node", n_buckets
    )


def _with_other_prefix(lines: DataFrame) -> DataFrame:
    return lines.toDF(
        *["other" if name == "node" else f"other_{name}" for name in lines.columns]
    )


def _allowed_edits(similarity: float) -> Column:
    return F.floor(
        F.greatest("n_words", "other_n_words") * (1 - similarity) + 1e-9
    ).cast("int")


def _is_plausible(similarity: float, max_distance: int) -> Column:
    distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in SIMHASH_COLUMNS
    )
    return (distance <= max_distance) & (
        F.expr("abs(n_words - other_n_words)") <= _allowed_edits(similarity)
    )


def _is_similar(similarity: float) -> Column:
    """Check whether ``spelling`` and ``other_spelling`` are within the allowed edit distance.

    The exact distance takes quadratic time. For long lines, the sum of per-chunk distances is an upper
    bound, so the exact distance is skipped if that sum is within the limit, as for most near duplicates.
    """
    encodings = (F.col("spelling"), F.col("other_spelling"))
    max_edits = _allowed_edits(similarity)
    max_length = F.greatest("n_words", "other_n_words")

    def subtract_chunk_edits(budget: Column, start: Column) -> Column:
        chunks = [F.substring(encoding, start, _CHUNK_WORDS) for encoding in encodings]
        # levenshtein returns -1 above its threshold, which pmod maps to budget + 1.
        edits = F.pmod(F.call_function("levenshtein", *chunks, budget), budget + 2)
        return F.when(budget >= 0, budget - edits)

    remaining_edits = F.aggregate(
        F.sequence(F.lit(1), max_length, F.lit(_CHUNK_WORDS)),
        max_edits,
        subtract_chunk_edits,
    )
    is_within_budget = F.when(max_length > _CHUNK_WORDS, remaining_edits >= 0)
    return F.when(is_within_budget, True).otherwise(
        F.call_function("levenshtein", *encodings, max_edits) >= 0
    )


def _pivot_links(
    members: DataFrame, lines: DataFrame, is_plausible: Column, is_similar: Column
) -> DataFrame:
    """Link lines to similar bucket pivots. Only pairs that pass the prefilter are joined to their words."""
    sketches = lines.drop("spelling")
    encodings = lines.drop(*SIMHASH_COLUMNS)
    pairs = buckets.pivot_pairs(members).withColumnRenamed("pivot", "other")
    with_sketches = pairs.join(sketches, "node").join(
        _with_other_prefix(sketches), "other"
    )
    pairs = store(with_sketches.filter(is_plausible).select("node", "other"))
    with_encodings = lookup_join(
        pairs, _with_other_prefix(encodings), ["other"], ["node"]
    ).join(encodings, "node")
    return with_encodings.filter(is_similar).select("node", "other")


def _mixed_tiles(members: DataFrame, groups: DataFrame, lines: DataFrame) -> DataFrame:
    """Tile the mixed (multi-group) buckets. ``earlier`` lists a line's mixed buckets with lower ids."""
    grouped = members.join(groups, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    grouped = store(grouped.drop("size"))
    pivot_group = F.expr(
        "IF(min(group) != max(group), max_by(group, node = pivot), NULL) AS main"
    )
    mixed_members = grouped.join(
        store(grouped.groupBy("bucket").agg(pivot_group).dropna()), "bucket"
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tile_members = mixed_members.join(lines, "node").select(
        *lines.columns,
        "bucket",
        "group",
        F.collect_list("bucket").over(preceding_window).alias("earlier"),
        (F.col("group") == F.col("main")).alias("settled"),
        F.greatest(
            F.col("n_words") / WORDS_PER_SLICE, F.lit(1 / LINES_PER_SLICE)
        ).alias("load"),
    )
    return buckets.assign_tiles(store(tile_members))


def _tile_links(
    tiles: DataFrame, is_plausible: Column, is_similar: Column
) -> DataFrame:
    """Link the groups of similar lines in each tile, comparing a pair only in its first shared bucket."""
    left = tiles.filter("slice = low")
    right = _with_other_prefix(tiles.filter("slice = high"))
    same_tile = [F.col(name) == F.col(f"other_{name}") for name in buckets.TILE_COLUMNS]
    is_candidate = (
        F.expr("group != other_group AND (low != high OR node < other)") & is_plausible
    )
    is_link = F.when(
        is_candidate & ~F.arrays_overlap("earlier", "other_earlier"), is_similar
    )
    return left.join(right, [*same_tile, is_link]).select("group", "other_group")


def find_similar_groups(
    members: DataFrame, lines: DataFrame, similarity: float, max_distance: int
) -> DataFrame:
    """Return ``(node, group)`` for the connected components of similar lines that share a bucket.

    ``members`` has ``(bucket, node)`` and ``lines`` has ``(node, words)``. Lines whose SimHashes
    differ in more than ``max_distance`` bits are not compared.
    """
    lines = _sketch_lines(lines)
    members = buckets.with_pivots(members)
    predicates = _is_plausible(similarity, max_distance), _is_similar(similarity)
    groups = connected_groups(_pivot_links(members, lines, *predicates))
    merged = connected_groups(
        _tile_links(_mixed_tiles(members, groups, lines), *predicates)
    )
    # A line that matched no pivot is a singleton group, with its node id as the group id.
    return groups.join(merged.toDF("group", "merged"), "group", "full").selectExpr(
        "coalesce(node, group) AS node", "coalesce(merged, group) AS group"
    )
