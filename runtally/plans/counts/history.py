"""Per-table row count trends across audits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.times import DAY, micros_between
from runtally.operators.readings import (
    audit_order_window,
    get_readings,
    get_nonzero_readings,
    with_baseline,
    with_streak_ids,
)
from runtally.period import PERIOD_END, PERIOD_START
from runtally.sources.tables import read_table


def count_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compare each reading with the table's previous nonzero reading and classify the change.

    A count of 0 may indicate a failed read, so it has a null ``delta`` and is never used as a baseline.
    """
    count, delta = F.col("count"), F.col("delta")
    change_type = (
        F.when(count == 0, "zero")
        .when(delta.isNull(), "first")
        .when(delta > 0, "grew")
        .when(delta == 0, "same")
        .otherwise("shrank")
    )
    return (
        with_baseline(get_readings(read_table(spark, source, "table_counts")))
        .withColumn("delta", F.when(count != 0, count - F.col("previous_count")))
        .withColumn("kind", change_type)
    )


def count_daily_series(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END
) -> DataFrame:
    """Return one row count per table and day before ``end``, forward-filling the last nonzero count."""
    audit_date = F.col("insert_ts").cast("date")
    first_day = F.greatest(audit_date, F.lit(start.date()))
    # A reading is valid until the day before the next one. least() ignores the last reading's null lead().
    last_day = F.least(
        F.date_sub(F.lead(audit_date).over(audit_order_window()), 1),
        F.lit(end.date() - timedelta(days=1)),
    )
    return (
        get_nonzero_readings(read_table(spark, source, "table_counts"))
        .withColumns({"first_day": first_day, "last_day": last_day})
        .filter("first_day <= last_day")
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .select(
            "table_name",
            "day",
            "count",
            F.col("insert_ts").alias("counted_at"),
            F.datediff("day", audit_date).alias("age_days"),
        )
    )


def count_zero_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each streak of consecutive zero readings with its likely cause.

    The audit records 0 for empty, missing and unreadable tables. The catalog and the counts before
    and after the streak classify it as ``unlisted``, ``dropped``, ``not_filled``, ``open`` (still
    zero), ``read_failure`` (the count recovered) or ``emptied``.
    """
    window = audit_order_window()
    is_zero = F.col("count") == 0
    zero_streaks = (
        with_streak_ids(
            get_readings(read_table(spark, source, "table_counts")), is_zero, window
        )
        .withColumns(
            {
                "before": F.lag("count").over(window),
                "after": F.lead("count").over(window),
            }
        )
        .filter(is_zero)
        .groupBy("table_name", "stretch")
        .agg(
            F.min("insert_ts").alias("first_ts"),
            F.max("insert_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.min_by("before", "insert_ts").alias("count_before"),
            F.max_by("after", "insert_ts").alias("count_after"),
        )
        .drop("stretch")
    )
    catalog = read_table(spark, source, "catalog_tables").select(
        "table_name", "dropped_at", F.lit(True).alias("listed")
    )
    verdict = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("dropped_at") <= F.col("last_ts"), "dropped")
        .when(F.col("count_before").isNull(), "not_filled")
        .when(F.col("count_after").isNull(), "open")
        .when(F.col("count_after") >= F.col("count_before"), "read_failure")
        .otherwise("emptied")
    )
    return zero_streaks.join(catalog, "table_name", "left").select(
        *zero_streaks.columns, verdict.alias("verdict")
    )


def compute_growth_rates(table_counts: DataFrame) -> DataFrame:
    """Return nonzero readings with ``rate``, the growth in rows per day since the previous one, if any."""
    elapsed_days = micros_between("previous_ts", "insert_ts") / DAY
    delta = F.col("count") - F.col("previous_count")
    return with_baseline(get_nonzero_readings(table_counts)).withColumn(
        "rate", delta / elapsed_days
    )


def count_outliers(
    spark: SparkSession, source: str, *, min_steps: int = 8
) -> DataFrame:
    """Score each audit interval's growth rate against the table's median to detect purges and reloads.

    The score is the deviation from the median rate divided by the median absolute deviation (MAD),
    which is robust to outliers. Tables with fewer than ``min_steps`` intervals are excluded.
    """
    window = Window.partitionBy("table_name")
    deviation = F.col("rate") - F.col("usual_rate")
    return (
        compute_growth_rates(read_table(spark, source, "table_counts"))
        .select("table_name", "insert_ts", "rate")
        .filter(F.col("rate").isNotNull())
        .withColumns(
            {
                "steps": F.count("rate").over(window),
                "usual_rate": F.median("rate").over(window),
            }
        )
        .filter(F.col("steps") >= min_steps)
        .withColumn("spread", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(deviation, F.col("spread")))
        .drop("steps")
    )
