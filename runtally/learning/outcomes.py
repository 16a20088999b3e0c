"""Predict whether a run failed using only its log output."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.functions.times import timestamp_literal
from runtally.operators.runs import with_status
from runtally.period import FINAL_WEEK_START
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize, output_folder

_NUM_FEATURES = 1 << 15
# Match letter sequences with no adjacent digit, so that IDs and hashes yield no words.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"


def extract_run_terms(lines: DataFrame) -> DataFrame:
    """Return ``(run_id, terms)`` with the hashed words of each run that has a non-null line.

    Words are hashed before aggregation, which bounds the set size even for very long logs.
    """
    word = F.explode_outer(F.regexp_extract_all("line", F.lit(_WORD_PATTERN), 0))
    term = F.when(
        F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(_NUM_FEATURES * 8))
    )
    return (
        lines.filter(F.col("line").isNotNull())
        .select("run_id", word.alias("word"))
        .groupBy("run_id")
        .agg(F.collect_set(term).alias("terms"))
    )


def train_failure_model(runs: DataFrame, model_path: str) -> None:
    """Fit a logistic regression that predicts ``failed`` from ``terms``, and save it to ``model_path``."""
    # Add one empty example per class so that the fit is defined even if the history lacks a class.
    prior = create_local_dataframe(
        runs.sparkSession, [([], True), ([], False)], "terms array<int>, failed boolean"
    )
    examples = (
        runs.select("terms", "failed")
        .union(prior)
        .withColumn("label", F.col("failed").cast("double"))
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="binomial",
            regParam=0.001,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(examples).write().overwrite().save(model_path)


def score_runs(runs: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_failed``, the failure probability that the saved model predicts from ``terms`` only."""
    scored = PipelineModel.load(model_path).transform(runs)
    return scored.select(
        *runs.columns, vector_to_array("probability")[1].alias("p_failed")
    )


def infer_run_failure(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: datetime = FINAL_WEEK_START,
) -> DataFrame:
    """Predict the failure probability of runs that have no exit code or started at or after ``start``.

    The model is trained on earlier runs that have an exit code and is saved to ``output/model``.
    ``failed`` holds the actual outcome, where known, for evaluation.
    """
    runs = with_status(*read_tables(spark, source, "task_runs", "tasks")).select(
        "run_id",
        F.when(F.col("status") != "unknown", F.col("status") == "failed").alias(
            "failed"
        ),
        (
            (F.col("started_at") < timestamp_literal(start))
            & F.col("exit_code").isNotNull()
        ).alias("is_past"),
    )
    runs = materialize(
        extract_run_terms(read_table(spark, source, "run_lines")).join(runs, "run_id")
    )
    model_path = f"{output_folder(spark, output, 'infer_run_failure')}/model"
    train_failure_model(runs.filter("is_past"), model_path)
    return score_runs(runs.filter("NOT is_past"), model_path).select(
        "run_id", "p_failed", "failed"
    )
