"""Clustering of failed runs into families by likely cause.

A *symptom* is an exit code, or a log template that is far more frequent in failed runs than in
successful ones. Runs are clustered by their symptoms, using IDF to down-weight the common ones.
"""

import heapq

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.learning.templates import count_run_templates
from runtally.operators.joins import lookup_join
from runtally.operators.runs import with_status
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize, materialize_counting

_INITIAL_CLUSTERS = 32
_HASH_SPACE_SIZE = (1 << 31) - 1
_MIN_LIFT = 4
_EXIT_CODE_PREFIX = "exit code "
_FAMILY_SCHEMA = "run_id bigint, task_id bigint, exit_code int, family int, family_runs bigint, likely_cause string"


def _extract_symptoms(run_templates_df: DataFrame) -> DataFrame:
    """Return ``(run_id, symptom)`` for failed runs, given ``(run_id, template, failed)`` for all runs."""
    is_failed = F.col("failed")
    count_exprs = [
        F.count_if(is_failed).alias("failures"),
        F.count_if(~is_failed).alias("successes"),
    ]
    totals = (
        run_templates_df.select("run_id", "failed").distinct().agg(*count_exprs).first()
    )
    share_of_failures = F.col("failures") / max(totals.failures, 1)
    share_of_successes = F.col("successes") / max(totals.successes, 1)
    high_lift_df = (
        run_templates_df.groupBy("template")
        .agg(*count_exprs)
        .filter(
            (F.col("failures") > 1)
            & (share_of_failures >= _MIN_LIFT * share_of_successes)
        )
    )
    matched_df = lookup_join(
        run_templates_df.filter(is_failed),
        high_lift_df,
        ["template"],
        ["run_id"],
        "left_semi",
    )
    return matched_df.select("run_id", F.col("template").alias("symptom"))


def merge_clusters(
    centroids: np.ndarray, sizes: list[int], min_cosine: float
) -> list[int]:
    """Merge clusters by cosine similarity and return each cluster's family id.

    Families are numbered from 1 in descending order of size. The most similar pair is merged first.
    Dot products are computed only once, because a merged cluster's are the sums of its members'.
    """
    members = {index: [index] for index, size in enumerate(sizes) if size}
    dot_products = centroids @ centroids.T * np.outer(sizes, sizes)
    is_active = np.array(sizes) > 0
    candidate_heap = []

    def push_merge_candidates(cluster: int, candidate_mask: np.ndarray) -> None:
        norms = np.maximum(np.sqrt(dot_products.diagonal()), 1e-12)
        similarities = dot_products[cluster] / norms / norms[cluster]
        for other in np.flatnonzero(
            candidate_mask & (similarities >= min_cosine)
        ).tolist():
            if other != cluster:
                n_members = len(members[cluster]) + len(members[other])
                heapq.heappush(
                    candidate_heap,
                    (-similarities.item(other), *sorted((cluster, other)), n_members),
                )

    for cluster in members:
        push_merge_candidates(cluster, is_active & (np.arange(len(sizes)) > cluster))
    while candidate_heap and len(members) > 1:
        _, first, second, n_members = heapq.heappop(candidate_heap)
        # A heap entry is stale once either of its clusters has been merged with another.
        if (
            first in members
            and second in members
            and len(members[first]) + len(members[second]) == n_members
        ):
            members[first] += members.pop(second)
            is_active[second] = False
            dot_products[first] += dot_products[second]
            dot_products[:, first] += dot_products[:, second]
            push_merge_candidates(first, is_active)
    groups = sorted(
        members.values(), key=lambda group: -sum(sizes[index] for index in group)
    )
    family_by_cluster = {
        index: family_id for family_id, group in enumerate(groups, 1) for index in group
    }
    return [family_by_cluster.get(index, 0) for index in range(len(sizes))]


def _cluster_failures(symptoms_df: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(run_id, family)`` by over-clustering with k-means and merging similar centroids.

    If merging removes less than a quarter of the clusters, k was too small and is doubled.
    """
    run_terms_df = materialize(
        symptoms_df.groupBy("run_id").agg(F.collect_set("symptom").alias("terms"))
    )
    stages = [
        CountVectorizer(
            inputCol="terms",
            outputCol="present",
            vocabSize=_HASH_SPACE_SIZE,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features_df = Pipeline(stages=stages).fit(run_terms_df).transform(run_terms_df)
    # Most failures have duplicate feature vectors, so cluster the distinct ones, weighted by run count.
    points_df, n_points = materialize_counting(features_df.groupBy("features").count())
    if n_points < 2:
        return run_terms_df.select("run_id", F.lit(1).alias("family"))

    n_clusters = _INITIAL_CLUSTERS
    while True:
        kmeans = KMeans(
            k=min(n_clusters, n_points),
            weightCol="count",
            initSteps=5,
            maxIter=8,
            seed=1,
        )
        model = kmeans.fit(points_df)
        centroids = np.array(model.clusterCenters())
        sizes = dict(
            model.transform(points_df).groupBy("prediction").sum("count").collect()
        )
        sizes = [sizes.get(cluster, 0) for cluster in range(len(centroids))]
        family_ids = merge_clusters(centroids, sizes, min_cosine)
        if n_clusters >= n_points or 4 * max(family_ids) <= 3 * n_clusters:
            break
        n_clusters *= 2
    family_id = F.lit(family_ids)[F.col("prediction")]
    return materialize(
        model.transform(features_df).select("run_id", family_id.alias("family"))
    )


def _summarize_families(symptoms_df: DataFrame, families_df: DataFrame) -> DataFrame:
    """Return each family's size and most distinctive symptom, down-weighting exit codes as a fallback."""
    is_exit_code = F.col("symptom").startswith(_EXIT_CODE_PREFIX)
    n_runs = F.col("count")
    distinctiveness = (
        n_runs * n_runs / F.sum(n_runs).over(Window.partitionBy("symptom"))
    )
    return (
        symptoms_df.join(families_df, "run_id")
        .groupBy("family", "symptom")
        .count()
        .withColumn(
            "own", F.when(is_exit_code, distinctiveness / 4).otherwise(distinctiveness)
        )
        .groupBy("family")
        .agg(
            F.sum(F.when(is_exit_code, n_runs)).alias("family_runs"),
            F.max(F.struct("own", "symptom"))["symptom"].alias("likely_cause"),
        )
    )


def cluster_failed_runs(
    spark: SparkSession, source: str, *, min_cosine: float = 0.4
) -> DataFrame:
    """Label every failed run with its ``family``, the family's size and its ``likely_cause``.

    Family 1 is the largest. The number of families is learned and unbounded: clusters are merged
    while the cosine similarity of their symptom vectors is at least ``min_cosine``. Runs without
    log lines are clustered by exit code alone.
    """
    runs_df = (
        with_status(*read_tables(spark, source, "task_runs", "tasks"))
        .filter(F.col("status").isin("success", "failed"))
        .select(
            "run_id",
            "task_id",
            "exit_code",
            (F.col("status") == "failed").alias("failed"),
        )
    )
    failures_df, n_failures = materialize_counting(
        runs_df.filter("failed").drop("failed")
    )
    if not n_failures:
        return create_local_dataframe(spark, [], _FAMILY_SCHEMA)

    templates_df = count_run_templates(read_table(spark, source, "run_lines")).select(
        "run_id", "template"
    )
    run_templates_df = materialize(
        lookup_join(
            templates_df, runs_df.select("run_id", "failed"), ["run_id"], ["template"]
        )
    )
    exit_codes_df = failures_df.select(
        "run_id", F.concat(F.lit(_EXIT_CODE_PREFIX), F.col("exit_code").cast("string"))
    )
    symptoms_df = materialize(_extract_symptoms(run_templates_df).union(exit_codes_df))
    families_df = _cluster_failures(symptoms_df, min_cosine)
    family_summary_df = materialize(_summarize_families(symptoms_df, families_df))
    labelled_df = lookup_join(
        failures_df.join(families_df, "run_id"),
        family_summary_df,
        ["family"],
        ["run_id"],
    )
    return labelled_df.select(
        *failures_df.columns, "family", "family_runs", "likely_cause"
    )
