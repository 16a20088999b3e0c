"""Match each failed run to the earlier failed run with the most similar log output.

Runs are compared by the Jaccard similarity of their message sets. Most runs share routine messages,
so joining on message would be close to a cross join. Instead, each run is bucketed by MinHash keys
of several lengths (see Bawa, Condie and Ganesan, "LSH Forest", 2005). The earlier runs in each bucket
are reduced to one representative, so the cost is linear rather than quadratic in the number of runs.
"""

import random
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import normalize_message
from runtally.functions.times import timestamp_literal
from runtally.operators.joins import lookup_join, materialize_for_size_stats
from runtally.operators.matching import join_lines_to_runs
from runtally.operators.runs import failed_runs
from runtally.period import FINAL_WEEK_START
from runtally.sources.tables import read_tables
from runtally.workspace import materialize

_NUM_HASHES = 64
# Number of LSH keys per run for each key length. Short keys find weak matches when there are few
# earlier runs, and long keys find close matches when there are many.
_KEYS_BY_LENGTH = {1: 8, 2: 16, 3: 32, 4: 40, 5: 32, 6: 24, 8: 16}


def _lsh_keys() -> Column:
    """Build an array of LSH keys, each from its own seeded sample of hashes so that misses are independent."""
    rng = random.Random(0)
    hash_cols = [f"hash_{seed}" for seed in range(_NUM_HASHES)]
    key_exprs = [
        f"xxhash64({', '.join(rng.sample(hash_cols, length))})"
        for length, count in _KEYS_BY_LENGTH.items()
        for _ in range(count)
    ]
    return F.expr(f"array({', '.join(key_exprs)})")


def _find_candidate_pairs(shared_messages: DataFrame) -> DataFrame:
    """Return ``(run_id, similar_run_id, sizes)``, pairing each recent run with its buckets' representatives.

    Runs in one bucket have the same evidence of overlap, so the one with the fewest messages is
    likely the most similar.
    """
    signatures = (
        shared_messages.withColumn("code", F.xxhash64("message"))
        .groupBy("run_id", "is_recent", "size")
        .agg(
            *[
                F.expr(f"min(xxhash64({seed}, code)) AS hash_{seed}")
                for seed in range(_NUM_HASHES)
            ]
        )
    )
    bucketed_runs = materialize(signatures).select(
        "run_id", "is_recent", "size", F.explode(_lsh_keys()).alias("key")
    )
    # Rank by a single number, as a struct would force a sort-based aggregation. The hash only breaks ties.
    rank = F.shiftleft("size", 32) + F.hash("run_id")
    representatives = materialize(
        bucketed_runs.filter("NOT is_recent")
        .groupBy("key")
        .agg(
            F.min_by("run_id", rank).alias("similar_run_id"),
            F.min("size").alias("similar_size"),
        )
    )
    return (
        lookup_join(
            bucketed_runs.filter("is_recent"), representatives, ["key"], ["run_id"]
        )
        .select(
            "run_id",
            "similar_run_id",
            (F.col("size") + F.col("similar_size")).alias("sizes"),
        )
        .distinct()
    )


def find_most_similar_earlier_runs(messages: DataFrame) -> DataFrame:
    """Return ``(run_id, similar_run_id, similarity)`` for each run flagged ``is_recent``.

    ``messages`` has one row per run and distinct ``message``. The search is approximate: the match is
    nearly always among the best, and its similarity is exact. Both are null if no earlier run is found.
    """
    messages = materialize(messages)
    set_sizes = messages.groupBy("run_id", "is_recent").agg(
        F.count(F.lit(1)).alias("size")
    )
    # Messages seen only in recent runs or only in earlier runs count toward set sizes but not intersections.
    message_flags = messages.groupBy("message").agg(
        F.bool_or("is_recent") != F.bool_and("is_recent")
    )
    common_vocabulary = message_flags.toDF("message", "is_common").filter("is_common")
    shared_messages = lookup_join(
        messages.drop("is_recent"),
        common_vocabulary,
        ["message"],
        ["run_id"],
        "left_semi",
    )
    shared_messages = materialize(
        lookup_join(shared_messages, set_sizes, ["run_id"], ["message"])
    )

    recent = shared_messages.filter("is_recent").select("run_id", "message")
    earlier = shared_messages.filter("NOT is_recent").select(
        F.col("run_id").alias("similar_run_id"), "message"
    )
    probes = lookup_join(
        recent,
        materialize(_find_candidate_pairs(shared_messages)),
        ["run_id"],
        ["message"],
    )
    intersection_size = F.count(F.lit(1))
    best_matches = (
        lookup_join(
            probes, earlier, ["similar_run_id", "message"], ["run_id"], "left_semi"
        )
        .groupBy("run_id", "similar_run_id", "sizes")
        .agg(
            (intersection_size / (F.col("sizes") - intersection_size)).alias(
                "similarity"
            )
        )
        .groupBy("run_id")
        .agg(F.max(F.struct("similarity", "similar_run_id")).alias("best"))
    )
    return (
        set_sizes.filter("is_recent")
        .join(best_matches, "run_id", "left")
        .select("run_id", "best.similar_run_id", "best.similarity")
    )


def similar_failed_runs(
    spark: SparkSession, source: str, *, start: datetime = FINAL_WEEK_START
) -> DataFrame:
    """Match each failed run from ``start`` onward to the earlier failed run with the most similar output.

    Lines are normalized into messages by trimming them and masking their numbers.
    """
    runs, tasks, lines = read_tables(spark, source, "task_runs", "tasks", "run_lines")
    is_recent = (F.col("started_at") >= timestamp_literal(start)).alias("is_recent")
    failed = materialize_for_size_stats(
        failed_runs(runs, tasks).select("run_id", is_recent)
    )
    messages = join_lines_to_runs(
        lines.filter(F.col("line").isNotNull()), failed
    ).select("run_id", "is_recent", normalize_message("line").alias("message"))
    return find_most_similar_earlier_runs(messages.distinct())
