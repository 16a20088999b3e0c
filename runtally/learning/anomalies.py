"""Anomaly detection for the logs of successful runs.

Each run is compared with the other successful runs of the same task. Each anomaly adds its
surprisal (negative log probability) to the run's score.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.learning.templates import count_run_templates
from runtally.operators.joins import lookup_join
from runtally.operators.runs import with_status
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize, materialize_counting

# A template is rare if its probability is below _RARE_THRESHOLD, and common if the fraction of
# other runs that contain it is at least _COMMON_THRESHOLD.
_RARE_THRESHOLD = 0.02
_COMMON_THRESHOLD = 0.9
# Weight of the global prior, in runs. Smooths the estimates for tasks with few runs.
_PRIOR_RUNS = 5
# Minimum number of other runs required to score missing templates and log length.
_MIN_OTHER_RUNS = 8
# Lower bound on the standard deviation of the log-transformed line counts.
_MIN_SPREAD = 0.35


def _find_unexpected_templates(
    run_templates_df: DataFrame, baseline_df: DataFrame, n_runs: int
) -> DataFrame:
    """Find templates that appear in a run's log but are rare for its task."""
    prior_df = baseline_df.groupBy("template").agg(
        ((F.sum("seen") - 0.5) / max(n_runs, 1)).alias("overall")
    )
    probability = (F.col("seen") - 1 + _PRIOR_RUNS * F.col("overall")) / (
        F.col("others") + _PRIOR_RUNS
    )
    rare_df = (
        lookup_join(baseline_df, prior_df, ["template"], ["task_id"])
        .filter(probability < _RARE_THRESHOLD)
        .select("task_id", "template", (-F.log(probability)).alias("surprise"))
    )
    unexpected_df = lookup_join(
        run_templates_df, rare_df, ["task_id", "template"], ["run_id"]
    )
    return unexpected_df.select(
        "run_id", "surprise", F.col("template").alias("unexpected")
    )


def _find_missing_templates(
    runs_df: DataFrame, run_templates_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Find templates that are common for a task but missing from a run's log.

    About 90% of the joined rows already exist in ``run_templates_df``, so join fan-out is bounded.
    The frequency of an absence cannot fall below one over the task's run count, so its surprisal
    is doubled to make a single missing template significant.
    """
    n_seen, n_others = F.col("seen"), F.col("others")
    common_df = baseline_df.filter(
        (n_others >= _MIN_OTHER_RUNS)
        & (n_seen >= _COMMON_THRESHOLD * n_others)
        & (n_seen <= n_others)
    ).select(
        "task_id",
        "template",
        (-2 * F.log((n_others - n_seen + 0.5) / (n_others + 1))).alias("surprise"),
    )
    expected_df = lookup_join(
        runs_df.select("run_id", "task_id"), common_df, ["task_id"], ["run_id"]
    )
    missing_df = expected_df.join(run_templates_df, ["run_id", "template"], "left_anti")
    return missing_df.select("run_id", "surprise", F.col("template").alias("missing"))


def _score_log_lengths(runs_df: DataFrame) -> DataFrame:
    """Score each run's line count against the task's other runs, flagging absolute z-scores of 3 or more."""
    log_n_lines = F.log("n_lines")
    n_others = F.col("others")
    task_stats_df = runs_df.groupBy("task_id").agg(
        (F.count(F.lit(1)) - 1).alias("others"),
        F.sum(log_n_lines).alias("sum"),
        F.sum(log_n_lines * log_n_lines).alias("squares"),
    )
    mean = F.try_divide(F.col("sum") - log_n_lines, n_others)
    variance = (
        F.try_divide(F.col("squares") - log_n_lines * log_n_lines, n_others)
        - mean * mean
    )
    z_score = F.abs(log_n_lines - mean) / F.sqrt(
        F.greatest(variance, F.lit(_MIN_SPREAD**2))
    )
    surprisal = F.when(
        (n_others >= _MIN_OTHER_RUNS) & (z_score >= 3), z_score * z_score / 2
    )
    return lookup_join(runs_df, task_stats_df, ["task_id"], ["run_id"]).select(
        "run_id",
        "task_id",
        "n_lines",
        F.exp(mean).alias("usual_lines"),
        surprisal.alias("surprise"),
    )


def score_logs(run_templates_df: DataFrame) -> DataFrame:
    """Score every run in ``(run_id, task_id, template, n_lines)`` and report its top anomalies."""
    run_templates_df = materialize(run_templates_df)
    runs_df, n_runs = materialize_counting(
        run_templates_df.groupBy("run_id", "task_id").agg(
            F.sum("n_lines").alias("n_lines")
        )
    )
    task_stats_df = runs_df.groupBy("task_id").agg(
        (F.count(F.lit(1)) - 1).alias("others")
    )
    template_counts_df = run_templates_df.groupBy("task_id", "template").agg(
        F.count(F.lit(1)).alias("seen")
    )
    baseline_df = materialize(
        lookup_join(template_counts_df, task_stats_df, ["task_id"], ["template"])
    )
    anomalies_df = (
        _score_log_lengths(runs_df)
        .unionByName(
            _find_unexpected_templates(run_templates_df, baseline_df, n_runs),
            allowMissingColumns=True,
        )
        .unionByName(
            _find_missing_templates(runs_df, run_templates_df, baseline_df),
            allowMissingColumns=True,
        )
    )
    return anomalies_df.groupBy("run_id").agg(
        F.max("task_id").alias("task_id"),
        F.round(F.coalesce(F.sum("surprise"), F.lit(0.0)), 6).alias("score"),
        F.max("n_lines").alias("n_lines"),
        F.round(F.max("usual_lines"), 1).alias("usual_lines"),
        *[
            F.max(F.when(F.col(col_name).isNotNull(), F.struct("surprise", col_name)))[
                col_name
            ].alias(col_name)
            for col_name in ("unexpected", "missing")
        ],
    )


def unusual_run_logs(
    spark: SparkSession, source: str, *, min_score: float = 8.0
) -> DataFrame:
    """Find successful runs with rare templates, missing common templates or an unusual log length.

    ``unexpected`` and ``missing`` hold the highest-surprisal template of each kind. The default
    ``min_score`` requires more than a single moderately rare line. Runs without log lines are not
    scored.
    """
    successful_runs_df = (
        with_status(*read_tables(spark, source, "task_runs", "tasks"))
        .filter("status = 'success'")
        .select("run_id", "task_id")
    )
    templates_df = count_run_templates(read_table(spark, source, "run_lines"))
    run_templates_df = lookup_join(
        templates_df, successful_runs_df, ["run_id"], ["template"]
    )
    return score_logs(run_templates_df).filter(F.col("score") >= min_score)
