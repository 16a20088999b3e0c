"""Forecast each table's row count from its audit history."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.times import DAY, micros_between, timestamp_literal
from runtally.operators.readings import audit_order_window, get_nonzero_readings
from runtally.period import FINAL_WEEK_START
from runtally.sources.tables import read_table

_DAYS_PER_WEEK = 7
# Baseline weight for intervals that fall outside the part of the week being forecast.
_OFF_SEASON_WEIGHT = 0.15
# Cap an interval's gain at this multiple of the typical gain; larger gains are treated as duplicate loads.
_MAX_GAIN = 1.5


def _growth_steps(readings: DataFrame) -> DataFrame:
    """Return the intervals between consecutive readings with their capped daily growth ``rate``.

    ``since`` and ``until`` are in days relative to the last reading. Transient spikes and dips that
    revert at the next audit are dropped. A lasting decrease is treated as a purge and gets a null
    rate, because it carries no information about growth.
    """
    audit_window = audit_order_window()
    table_window = Window.partitionBy("table_name")
    count = F.col("count")
    prev_count = F.lag(count).over(audit_window)
    next_count = F.lead(count).over(audit_window)
    is_outlier = (next_count >= prev_count) & ~count.between(prev_count, next_count)
    gain = F.col("gain")
    interval_days = F.col("until") - F.col("since")
    typical_gain = F.percentile(F.when(gain > 0, gain), 0.75).over(table_window)
    rate = (
        F.least(gain, _MAX_GAIN * typical_gain * F.greatest(interval_days, F.lit(1)))
        / interval_days
    )
    return (
        readings.withColumn("is_blip", F.coalesce(is_outlier, F.lit(False)))
        .filter("NOT is_blip")
        .withColumn("until", micros_between("last_ts", "insert_ts") / DAY)
        .withColumns(
            {"since": F.lag("until").over(audit_window), "gain": count - prev_count}
        )
        .withColumn("rate", F.when(gain >= 0, rate))
    )


def _seasonal_weight(horizon: Column) -> Column:
    """Weight an interval by its time-of-week overlap with the next ``horizon`` days."""
    weeks = F.floor(horizon / _DAYS_PER_WEEK)
    remainder = horizon % _DAYS_PER_WEEK

    def cumulative_overlap(time: Column) -> Column:
        return F.floor(time / _DAYS_PER_WEEK) * remainder + F.least(
            F.pmod(time, F.lit(_DAYS_PER_WEEK)), remainder
        )

    since, until = F.col("since"), F.col("until")
    return (
        cumulative_overlap(until)
        - cumulative_overlap(since)
        + (until - since) * (weeks + _OFF_SEASON_WEIGHT)
    )


def forecast_table_counts(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = FINAL_WEEK_START,
    days: int = 7,
    time_of_day: timedelta = timedelta(hours=6),
    min_readings: int = 5,
) -> DataFrame:
    """Forecast each table's daily row count from ``start``, using only earlier readings.

    The forecast is the last count plus the table's mean growth over the same times of the week,
    which captures weekends and weekly loads. The mean excludes purges and caps duplicate loads.
    """
    table_window = Window.partitionBy("table_name")
    audits = read_table(spark, source, "table_counts").filter(
        F.col("insert_ts") < timestamp_literal(start)
    )
    readings = (
        get_nonzero_readings(audits)
        .withColumns(
            {
                "readings": F.count("count").over(table_window),
                "last_ts": F.max("insert_ts").over(table_window),
                "last_count": F.max_by("count", "insert_ts").over(table_window),
            }
        )
        .filter(F.col("readings") >= min_readings)
    )
    target_times = F.array(
        *[
            timestamp_literal(start + timedelta(days=day) + time_of_day)
            for day in range(days)
        ]
    )
    horizon, rate = F.col("horizon"), F.col("rate")
    weight = F.when(rate.isNotNull(), _seasonal_weight(horizon))
    growth = F.coalesce(
        F.try_divide(F.sum(weight * rate), F.sum(weight)), F.lit(0.0)
    ) * F.max(horizon)
    return (
        _growth_steps(readings)
        .withColumn("target", F.explode(target_times))
        .withColumn("horizon", micros_between("last_ts", "target") / DAY)
        .groupBy("table_name", F.col("target").cast("date").alias("day"), "last_count")
        .agg(F.greatest(F.col("last_count") + growth, F.lit(0.0)).alias("forecast"))
    )
