"""Sensor cost metrics: poke counts, wait times and pool slot usage."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    add_micros,
    add_seconds,
    micros_between,
    timestamp_literal,
)
from runtally.operators.joins import lookup_join
from runtally.operators.medians import median_seconds
from runtally.operators.ordered import with_running_aggregate
from runtally.operators.readiness import waited_micros, with_decision
from runtally.period import PERIOD_END, PERIOD_START
from runtally.plans.waits.states import read_waits_with_task
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize

# Bounds the relative rank error of approximate quantiles to 1/2000.
_QUANTILE_ACCURACY = 2000


def sensor_costs(spark: SparkSession, source: str) -> DataFrame:
    """Report wait counts by outcome, median time to ready and poke counts per sensor.

    Pokes up to and including the one that decided the outcome count as needed; later ones as wasted.
    """
    pokes = read_table(spark, source, "pokes")
    waits = materialize(
        with_decision(read_table(spark, source, "waits"), pokes).select(
            "wait_id", "task_id", "state", "decided_no", waited_micros().alias("waited")
        )
    )
    outcome_counts = waits.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_waits"),
        F.count_if(F.col("state") == "ready").alias("n_ready"),
        F.count_if(F.col("state") == "error").alias("n_error"),
    )
    is_wasted = F.coalesce(F.col("poke_no") > F.col("decided_no"), F.lit(False))
    poke_counts = (
        lookup_join(
            pokes.select("wait_id", "poke_no").distinct(),
            waits,
            ["wait_id"],
            ["poke_no"],
        )
        .groupBy("task_id")
        .agg(
            F.count_if(~is_wasted).alias("needed_pokes"),
            F.count_if(is_wasted).alias("wasted_pokes"),
        )
    )
    return (
        outcome_counts.join(poke_counts, "task_id", "left")
        .fillna(0, ["needed_pokes", "wasted_pokes"])
        .join(
            median_seconds(waits, ["task_id"], F.col("waited"), "median_wait_s"),
            "task_id",
            "left",
        )
    )


def approx_wait_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 time to ready per upstream table or feed, for tuning timeouts."""
    waits = with_decision(
        read_waits_with_task(spark, source, "table_name"),
        read_table(spark, source, "pokes"),
    )
    probabilities = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    quantiles = F.percentile_approx(
        waited_micros() / SECOND, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        waits.filter("state = 'ready'")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_waits"), quantiles.alias("quantiles"))
        .select(
            "table_name",
            "n_waits",
            *[
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(probabilities)
            ],
        )
    )


def open_waits_hourly(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END
) -> DataFrame:
    """Count started and concurrently open waits per hour, for sizing the sensor pool.

    A wait is open from its start until it is decided or times out. Each wait emits +1 when it opens
    and -1 when it closes, so a running sum over time gives the concurrency at any instant.
    """
    n_hours = (end - start) // timedelta(hours=1)
    closed_at = F.least("decided_at", add_seconds("started_at", "timeout_s"))
    waits = with_decision(*read_tables(spark, source, "waits", "pokes")).select(
        micros_between(timestamp_literal(start), "started_at").alias("opens"),
        micros_between(timestamp_literal(start), closed_at).alias("closes"),
    )

    def make_event(offset: Column, delta: int, is_start: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            F.lit(delta).alias("change"),
            is_start.alias("started"),
        )

    # Clamp each close time to be no earlier than its open time. Events before the period are summed at offset 0.
    open_offset = F.col("opens")
    offset = F.col("offset")
    close_offset = F.when(F.col("closes") < open_offset, open_offset).otherwise(
        F.col("closes")
    )
    events = F.array(
        make_event(open_offset, 1, open_offset >= 0),
        make_event(close_offset, -1, F.lit(False)),
    )
    hour_boundaries = spark.range(n_hours).select(
        F.inline(F.array(make_event(F.col("id") * HOUR, 0, F.lit(False))))
    )
    deltas = materialize(
        waits.select(F.inline(events))
        .filter(offset < n_hours * HOUR)
        .unionByName(hour_boundaries)
        .groupBy(F.greatest(offset, F.lit(0)).alias("offset"))
        .agg(F.sum("change").alias("change"), F.count_if("started").alias("started"))
    )
    minute_offset = offset - offset % MINUTE
    return (
        with_running_aggregate(
            deltas, "open", F.sum, F.col("change"), [], ["offset"], minute_offset
        )
        .groupBy(
            add_micros(timestamp_literal(start), offset - offset % HOUR).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum("started").alias("started"),
            F.min_by("open", offset).alias("open_at_start"),
            F.max("open").alias("peak_open"),
        )
    )
