"""Predict sensor wait times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.times import SECOND, timestamp_literal
from runtally.operators.joins import lookup_join
from runtally.operators.readiness import waited_micros, with_decision
from runtally.period import FINAL_WEEK_START
from runtally.sinks.folders import read_folder, replace_table
from runtally.sources.tables import read_tables
from runtally.workspace import output_folder

_MODEL_SCHEMA = (
    "task_id bigint, timeout_s int, level string, n_waits bigint, log_median double"
)
# Weight of the parent-level estimate, as a pseudo-count of waits, when smoothing a group's median.
_PRIOR_WAITS = 0.5
# Seconds added before the log transform, so that near-instant waits do not dominate.
_OFFSET_SECONDS = 60


def train_wait_model(waits: DataFrame, model_path: str) -> None:
    """Save the median of log-transformed ``actual_s`` per sensor, per timeout and overall.

    Medians minimize the absolute error. They are computed with quantile sketches, so high-volume
    sensors add no extra overhead.
    """
    log_duration = F.log(F.greatest("actual_s", F.lit(0.0)) + _OFFSET_SECONDS)
    # Average the quantiles just below and above 0.5 to avoid biasing the median of even-sized groups.
    quantiles = F.percentile_approx(log_duration, [0.499, 0.501])
    level = F.when(F.grouping("task_id") == 0, "sensor").when(
        F.grouping("timeout_s") == 0, "timeout"
    )
    model = waits.groupingSets(
        [["task_id"], ["timeout_s"], []], "task_id", "timeout_s"
    ).agg(
        level.otherwise("all").alias("level"),
        F.count(F.lit(1)).alias("n_waits"),
        ((quantiles[0] + quantiles[1]) / 2).alias("log_median"),
    )
    replace_table(model, model_path)


def score_waits(waits: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_s`` from the saved model.

    Estimates for sensors with few waits shrink toward the estimate for their timeout, since owners
    choose timeouts to suit the input. Timeout estimates in turn shrink toward the global median.
    Unseen sensors fall back to the parent-level estimate.
    """
    model = read_folder(waits.sparkSession, model_path, _MODEL_SCHEMA)
    global_log_median = (
        model.filter("level = 'all'").agg(F.max("log_median")).first()[0]
    )
    estimate: Column = F.coalesce(
        F.lit(global_log_median), F.log(F.lit(_OFFSET_SECONDS))
    )
    scored = waits
    for level, join_key in (("timeout", "timeout_s"), ("sensor", "task_id")):
        group_stats = model.filter(F.col("level") == level).select(
            join_key, "n_waits", "log_median"
        )
        weight = F.col("n_waits") / (F.col("n_waits") + _PRIOR_WAITS)
        smoothed = F.coalesce(
            weight * F.col("log_median") + (1 - weight) * estimate, estimate
        )
        scored = lookup_join(scored, group_stats, [join_key], ["wait_id"], "left")
        scored = scored.select(*waits.columns, smoothed.alias("estimate"))
        estimate = F.col("estimate")
    predicted = F.greatest(F.exp(estimate) - _OFFSET_SECONDS, F.lit(0.0))
    return scored.select(*waits.columns, predicted.alias("predicted_s"))


def predict_wait_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: datetime = FINAL_WEEK_START,
) -> DataFrame:
    """Return the predicted and actual seconds until ready for waits that started at or after ``start``.

    The model is trained on waits that became ready before ``start`` and is saved to ``output/model``.
    """
    waits, pokes = read_tables(spark, source, "waits", "pokes")
    is_past = F.col("started_at") < timestamp_literal(start)
    actual_seconds = waited_micros() / SECOND
    path = f"{output_folder(spark, output, 'predict_wait_time')}/model"
    history = with_decision(waits.filter(is_past), pokes).withColumn(
        "actual_s", actual_seconds
    )
    train_wait_model(
        history.filter("actual_s IS NOT NULL").filter(
            F.col("decided_at") < timestamp_literal(start)
        ),
        path,
    )
    predictions = with_decision(score_waits(waits.filter(~is_past), path), pokes)
    return predictions.select(
        "wait_id", "predicted_s", actual_seconds.alias("actual_s")
    )
