"""Generate blocking keys so that any two similar lines share a bucket, using only DataFrame operations.

A *shingle* is an n-gram of up to three words, padded at line boundaries. An edit changes only the
shingles that overlap it, so the number of a line's shingles missing from a similar line has a known
upper bound, its *slack*. A line with more than that many shingles unique to it cannot match any other
line. Each remaining line is indexed by its ``slack + 1`` rarest shingles, and the rarest shingle shared
by two similar lines appears in both prefixes (prefix filtering, Chaudhuri et al., 2006). Common phrases
rank last, which avoids skewed buckets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.llm.scratch import store

# Count shingles in multiple passes so that only one pass's shuffle data is on disk at a time.
WORDS_PER_PASS = 10_000_000
_MAX_PASSES = 12


def _shingle_width(similarity: float) -> int:
    """Return a shingle width, in words, small enough that the allowed edits cannot change every shingle."""
    return max(width for width in (1, 2, 3) if width * (1 - similarity) <= 1)


def _edit_slack(n_words: Column, similarity: float) -> Column:
    """Return the maximum number of a line's shingles that can be missing from a similar line.

    A longer matching line allows more edits, but requires insertions, which each change one fewer shingle.
    """
    return F.floor(n_words * (_shingle_width(similarity) * (1 - similarity)) + 1e-6)


def _hash_words(lines: DataFrame) -> DataFrame:
    return store(
        lines.select(
            "node", F.transform("words", lambda word: F.hash(word)).alias("hashes")
        )
    )


def _explode_shingles(hashed: DataFrame, similarity: float) -> DataFrame:
    """Return one ``(node, n_words, bucket)`` row per shingle position in each line."""
    width = _shingle_width(similarity)
    n_words = F.size("hashes")
    exploded = hashed.withColumn(
        "start", F.explode(F.sequence(F.lit(1 - width), n_words - 1))
    )
    word_hashes = [
        F.coalesce(F.get("hashes", F.col("start") + offset), F.lit(0))
        for offset in range(width)
    ]
    return exploded.select(
        "node", n_words.alias("n_words"), F.xxhash64(*word_hashes).alias("bucket")
    )


def find_unmatched_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Return the ``node`` of each ``(node, words)`` line with too many unique shingles to match another."""
    hashed = _hash_words(lines)
    word_counts = hashed.select("node", F.size("hashes").alias("n_words"))
    n_passes = min(
        1 + (word_counts.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_PASS,
        _MAX_PASSES,
    )

    def count_unique_shingles(pass_index: int) -> DataFrame:
        shingles = _explode_shingles(hashed, similarity).filter(
            F.pmod("bucket", F.lit(n_passes)) == pass_index
        )
        node_ranges = shingles.groupBy("bucket").agg(
            F.min("node").alias("node"), F.max("node").alias("last")
        )
        unique_shingles = node_ranges.filter(F.col("node") == F.col("last"))
        return store(
            unique_shingles.groupBy("node").agg(F.count(F.lit(1)).alias("excess"))
        )

    negated_slack = word_counts.select(
        "node", (-_edit_slack(F.col("n_words"), similarity)).alias("excess")
    )
    excess_terms = reduce(
        DataFrame.union, map(count_unique_shingles, range(n_passes)), negated_slack
    )
    totals = excess_terms.groupBy("node").agg(F.sum("excess").alias("excess"))
    return totals.filter(F.col("excess") > 0).select("node")


def rarest_shingles(lines: DataFrame, similarity: float) -> DataFrame:
    """Map ``(node, words)`` lines to ``(bucket, node)`` rows so that any two similar lines share a bucket."""
    shingles = _explode_shingles(_hash_words(lines), similarity)
    counts = store(
        shingles.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter("count > 1")
    )
    with_counts = shingles.join(counts, "bucket", "left")
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.col("count").asc_nulls_first(), "bucket")
    )
    in_prefix = F.col("rank") <= _edit_slack(F.col("n_words"), similarity) + 1
    prefix_shingles = with_counts.withColumn("rank", rank).filter(
        in_prefix & F.col("count").isNotNull()
    )
    return prefix_shingles.select("bucket", "node").distinct()
