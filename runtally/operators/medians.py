"""Exact medians of groups that may be too large for one Spark task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.times import SECOND

_BUCKET_BITS = 22


def median_seconds(
    df: DataFrame, keys: Sequence[str], duration: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of a microsecond ``duration`` per group, in seconds.

    For an even number of values, the median is the mean of the middle two. Nulls are ignored, and
    all-null groups are omitted. Spark's ``median`` would hold all of a group's values in one task.
    Instead, a histogram with buckets of about four seconds locates the median, and only the
    distinct values in the one or two median buckets are sorted.
    """
    values = df.select(
        F.struct(*keys).alias("group"),
        duration.alias("value"),
        F.shiftright(duration, _BUCKET_BITS).alias("bucket"),
    ).filter(F.col("value").isNotNull())

    def contains_median(count_below: Column) -> Column:
        return (2 * count_below <= F.col("total")) & (
            2 * (count_below + F.col("count")) >= F.col("total")
        )

    group_window = Window.partitionBy("group")
    median_buckets = (
        values.groupBy("group", "bucket")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(group_window),
                "below_bucket": F.sum("count").over(group_window.orderBy("bucket"))
                - F.col("count"),
            }
        )
        .filter(contains_median(F.col("below_bucket")))
        .drop("count")
    )
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    middle_values = (
        values.groupBy("group", "bucket", "value")
        .count()
        .join(median_buckets, ["group", "bucket"])
        .withColumn(
            "below",
            F.col("below_bucket") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .filter(contains_median(F.col("below")))
    )
    medians = middle_values.groupBy("group").agg(
        (F.avg("value") / SECOND).alias(output_col)
    )
    return medians.select("group.*", output_col)
