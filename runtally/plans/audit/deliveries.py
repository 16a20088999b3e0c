"""Daily data quality metrics for feed deliveries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.period import PERIOD_END, PERIOD_START
from runtally.sources.tables import read_table


def feed_deliveries(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
    grace_days: int = 1,
) -> DataFrame:
    """Count total rows, duplicates and late-arriving records per feed and day.

    A plain row count hides missing, duplicate and late data. Every row is reported, with undated
    rows under a null ``load_date``, so ``n_rows`` sums to the feed's row count. Days in
    ``[start, end)`` with no data are zero-filled. ``repeated`` counts duplicates by ID and payload,
    excluding the first occurrence. ``late`` counts records that first arrived more than
    ``grace_days`` days after their ``load_date``.
    """
    staged_rows = read_table(spark, source, "staged_rows")
    first_day = F.lit(start.date())
    last_day = F.lit(end.date() - timedelta(days=1))
    distinct_records = (
        staged_rows.groupBy("feed", "load_date", "record_id", "payload")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("landed_at"))
        .select("feed", "load_date", "copies", "landed_at")
    )
    date_spine = (
        staged_rows.select("feed")
        .distinct()
        .withColumn("load_date", F.explode(F.sequence(first_day, last_day)))
        .withColumn("copies", F.lit(0))
    )
    is_late = F.datediff(F.col("landed_at").cast("date"), "load_date") > grace_days
    return (
        distinct_records.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("feed", "load_date")
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count("landed_at")).alias("repeated"),
            F.count_if(is_late).alias("late"),
            F.max("landed_at").alias("complete_at"),
        )
    )
