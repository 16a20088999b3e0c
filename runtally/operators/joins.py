"""A skew-resistant join that broadcasts small lookups and otherwise salts hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.workspace import materialize

# Any key outside the top MAX_HOT_KEYS accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SLICE = 10_000
MAX_SALT_BUCKETS = 16_384


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the source tables of ``df`` is within the broadcast threshold.

    Always false for plans that explode rows, since the source size does not bound their output.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    if plan.containsPattern(
        spark._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    ):
        return False
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    leaves = plan.collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes) <= threshold


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it reads large tables or explodes rows, so broadcast checks use its real size."""
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``left_semi`` join where ``facts`` may be heavily skewed.

    Upstream joins must not have expanded ``lookup`` beyond the row count of its source tables. It is
    broadcast if it passes :func:`fits_broadcast`. Otherwise ``facts`` is evaluated twice: a scan of its
    join keys finds the hot keys, whose rows are then salted by a hash of the ``spread_by`` columns.
    Only the lookup rows for those keys are replicated across salt buckets.

    Downstream stages cannot reuse this partitioning, so they never inherit the skew, and adaptive
    query execution is free to split partitions that remain skewed, such as by many duplicate rows.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)

    required_buckets = F.least(
        F.ceil(F.col("_rows") / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = F.broadcast(
        facts.groupBy(*join_keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > ROWS_PER_SLICE)
        .orderBy(F.desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, required_buckets.alias("_slices"))
    )
    n_buckets = F.coalesce("_slices", F.lit(1))
    # Null keys never match, so their rows can be spread across all salt buckets.
    has_null_key = reduce(or_, [F.col(key).isNull() for key in join_keys])
    salted_facts = facts.join(hot_keys, join_keys, "left").withColumn(
        "_slice",
        F.pmod(
            F.xxhash64(*spread_by),
            F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(n_buckets),
        ),
    )
    salted_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    joined = salted_facts.drop("_slices").join(
        salted_lookup.drop("_slices"), [*join_keys, "_slice"], how
    )
    return joined.drop("_slice")
