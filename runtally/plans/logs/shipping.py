"""Latency and redelivery metrics for log lines shipped to the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import DAY, HOUR, MINUTE, SECOND, micros_between
from runtally.sources.tables import read_table

_LATENESS_THRESHOLDS = {"over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}


def shipping_delays(spark: SparkSession, source: str) -> DataFrame:
    """Count redelivered and late lines per shipping day, to tune the streams' allowed lateness.

    Delay is the time from ``logged_at`` to ``shipped_at``. Lines with a null or negative delay
    count as ``bad_clock``. Duplicates count only toward ``redeliveries``. Line text is never read.
    """
    delay = F.col("delay")
    return (
        read_table(spark, source, "run_lines")
        .groupBy(
            "run_id",
            "line_no",
            F.col("shipped_at").cast("date").alias("day"),
            micros_between("logged_at", "shipped_at").alias("delay"),
        )
        .count()
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(delay.isNull() | (delay < 0)).alias("bad_clock"),
            *[
                F.count_if(delay > threshold).alias(name)
                for name, threshold in _LATENESS_THRESHOLDS.items()
            ],
            (F.max(delay) / SECOND).alias("longest_s"),
        )
    )
