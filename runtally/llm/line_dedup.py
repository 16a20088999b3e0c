"""Exact and near-duplicate line removal across a corpus.

Identical lines are deduplicated, then normalized to lowercase words. Lines are joined on the
pigeonhole blocks of their SimHash fingerprints (:mod:`runtally.llm.simhash`), and linked if their
word-level edit similarity reaches the threshold (:mod:`runtally.llm.line_links`). The first
occurrence in each connected component is kept.

The corpus is shuffled once, to bucket it by document. Fingerprinting, fetching the candidates and
rewriting the texts all read those buckets without another shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.llm.line_links import shared_buckets, find_similar_groups
from runtally.llm.scratch import shuffle_partitions, store, store_bucketed, stored_step
from runtally.llm.shingles import rarest_shingles, find_unmatched_lines
from runtally.llm.simhash import SIMHASH_BITS, max_hamming_distance, pigeonhole_blocks
from runtally.llm.words import has_word, parted_words, words_of

# One in this many lines is sampled and fingerprinted first, to detect hot blocks.
SAMPLING_MODULUS = 64

# A stored row is keyed by its document id (the bucketing column) and a row id that distinguishes duplicates.
_ROW_KEY = ("doc", "row")
_NULL_ID_SORT_KEY = (1 << 63) - 1


def _join_by_row_key(corpus: DataFrame, per_row: DataFrame, how: str) -> DataFrame:
    """Join the corpus to ``per_row`` on the row key, shuffling only ``per_row``."""
    other = per_row.withColumnsRenamed({"doc": "other_doc", "row": "other_row"}).hint(
        "shuffle_hash"
    )
    # Spark uses bucketing only if the bucket key is the whole join key, so match the row with a range predicate.
    same_row = F.expr("doc = other_doc AND row >= other_row AND row <= other_row")
    return corpus.join(other, same_row, how)


def _read_line_words(
    corpus: DataFrame,
    distinct: DataFrame,
    tokenize: Callable[[Column], Column] = words_of,
) -> DataFrame:
    """Return ``(node, words)`` for each distinct line, read from its first occurrence."""
    locations = distinct.select("node", "first.*")
    locations_by_row = locations.groupBy(*_ROW_KEY).agg(
        F.collect_list(F.struct("line_no", "node")).alias("wanted")
    )
    lines = (
        _join_by_row_key(corpus, locations_by_row, "inner")
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
    )
    return lines.select(
        "node", tokenize(F.get("lines", F.col("line_no"))).alias("words")
    )


@stored_step
def _block_buckets(
    corpus: DataFrame,
    distinct: DataFrame,
    similarity: float,
    blocks: int,
    block_letters: int,
) -> DataFrame:
    def compute_blocks(lines: DataFrame) -> DataFrame:
        return pigeonhole_blocks(
            _read_line_words(corpus, lines, parted_words),
            similarity,
            blocks,
            block_letters,
        )

    return shared_buckets(
        compute_blocks(distinct),
        compute_blocks(distinct.filter(F.col("line") % SAMPLING_MODULUS == 0)),
    )


@stored_step
def _shingle_buckets(
    corpus: DataFrame, distinct: DataFrame, similarity: float
) -> DataFrame:
    unmatched = find_unmatched_lines(_read_line_words(corpus, distinct), similarity)
    candidates = store(
        distinct.join(unmatched.hint("shuffle_hash"), "node", "left_anti")
    )
    return rarest_shingles(_read_line_words(corpus, candidates), similarity)


@stored_step
def _group_similar_lines(
    corpus: DataFrame,
    distinct: DataFrame,
    members: DataFrame,
    similarity: float,
    bits: int,
) -> DataFrame:
    """Return ``(node, group)`` for distinct lines linked to another line in one of their buckets."""
    candidates = members.select("node").distinct().hint("shuffle_hash")
    lines = _read_line_words(corpus, distinct.join(candidates, "node"), parted_words)
    return find_similar_groups(members, lines, similarity, bits)


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line, first, copies, node)``, bucketed to avoid a shuffle in the candidate and group joins.

    ``node`` is the id of a line's first occurrence. Ids within a document are close together,
    so they compress much better than hashes when the blocks are shuffled.
    """
    first_occurrence = F.min(F.struct(*_ROW_KEY, "line_no", "number"))
    n_buckets = shuffle_partitions(lines)
    distinct = lines.groupBy("line").agg(
        first_occurrence.alias("first"), F.count(F.lit(1)).alias("copies")
    )
    with_node_ids = distinct.withColumn("node", F.col("first.number"))
    return store_bucketed(
        with_node_ids.repartition(n_buckets, "node"), "node", n_buckets
    )


@stored_step
def _find_duplicate_lines(
    corpus: DataFrame, groups_of: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the line numbers to remove per stored row: all but the first occurrence in each group."""
    exploded = corpus.select(
        *_ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    id_columns = {
        "line": F.xxhash64("content"),
        "number": F.monotonically_increasing_id(),
    }
    lines = store(
        exploded.filter(has_word(F.col("content")))
        .withColumns(id_columns)
        .drop("content")
    )
    distinct = _distinct_lines(lines)

    grouped = distinct.join(groups_of(distinct).hint("shuffle_hash"), "node", "left")
    duplicate_groups = store(
        grouped.filter((F.col("copies") > 1) | F.col("group").isNotNull()).select(
            "line", "first", F.coalesce("group", "node").alias("group")
        )
    )
    canonical_by_group = store(
        duplicate_groups.groupBy("group").agg(F.min("first")["number"].alias("keeper"))
    )
    canonical_by_line = store(
        duplicate_groups.join(canonical_by_group, "group").select("line", "keeper")
    )
    duplicates = lines.join(canonical_by_line, "line").filter(
        F.col("number") != F.col("keeper")
    )
    return duplicates.groupBy(*_ROW_KEY).agg(F.collect_list("line_no").alias("removed"))


def _text_without_removed_lines() -> Column:
    """Return ``text`` without the lines whose numbers are listed in ``removed``."""

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.get(lines, line_no)), "\n"
        )

    # Bind the split to a lambda argument so it runs once. A column could be inlined and re-split per line.
    return F.transform(F.array(F.split("text", "\n")), join_retained_lines)[0]


def drop_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    blocks: int = 20,
    block_letters: int = 20,
    exact: bool = False,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and report the number removed in the ``count_as`` column.

    Lines are split on LF. Two lines are similar if their word-level edit distance is at most
    ``1 - similarity`` times the longer line's word count, and only similar lines are ever linked.
    The occurrence with the smallest ``doc_id`` and line number is kept unchanged.

    Lines with the same words are always found. With the defaults, recall is about 90% for pairs at
    the maximum allowed edit distance, and nearly 100% for closer pairs. More ``blocks`` improve
    recall, and a lower ``similarity`` needs more of them. About one in 40 million unrelated pairs
    collides on a block. For billions of lines, raise ``block_letters``: every two extra letters make
    collisions about three times rarer and require 20% more blocks. With ``exact``, the much more
    expensive search in :mod:`runtally.llm.shingles` is used instead and finds every pair.

    Every input row is returned once with all its columns; an existing ``count_as`` column is
    replaced. Null text stays null, lines without words are always kept, and a text whose lines are
    all removed becomes empty. Line length is unlimited. Lines in duplicate rows are treated like any
    other duplicates, null ids sort last, and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    if min(blocks, block_letters) < 1:
        raise ValueError("blocks and block_letters must be positive")
    columns = [name for name in docs.columns if name.lower() != count_as.lower()]
    # Alias passthrough columns to avoid name collisions with internal columns.
    aliases = {
        name: "text" if name == "text" else f"column_{index}"
        for index, name in enumerate(columns)
    }
    n_buckets = shuffle_partitions(docs)
    corpus = store_bucketed(
        docs.select(
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY)).alias(
                "doc"
            ),
            *[F.col(quoted(name)).alias(alias) for name, alias in aliases.items()],
        )
        .repartition(n_buckets, "doc")
        .sortWithinPartitions("doc", "text")
        .withColumn("row", F.monotonically_increasing_id()),
        "doc",
        n_buckets,
    )

    def find_groups(distinct: DataFrame) -> DataFrame:
        if exact:
            members = _shingle_buckets(corpus, distinct, similarity)
            max_distance = SIMHASH_BITS
        else:
            members = _block_buckets(
                corpus, distinct, similarity, blocks, block_letters
            )
            max_distance = max_hamming_distance(similarity)
        return _group_similar_lines(corpus, distinct, members, similarity, max_distance)

    duplicate_lines = _find_duplicate_lines(corpus, find_groups)
    is_changed = F.col("removed").isNotNull()
    return (
        _join_by_row_key(corpus, duplicate_lines, "left")
        .withColumn(
            "text",
            F.when(is_changed, _text_without_removed_lines()).otherwise(F.col("text")),
        )
        .select(
            *[F.col(alias).alias(name) for name, alias in aliases.items()],
            F.when(is_changed, F.size("removed")).otherwise(0).alias(count_as),
        )
    )
