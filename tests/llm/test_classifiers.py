"""Test the toxicity and quality classifiers against held-out labels, edge cases and reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm import quality, toxicity
from runtally.llm.quality import estimate_prior, fit_quality
from runtally.llm.queries import quality_scores, toxicity_scores
from runtally.llm.toxicity import fit_toxicity
from runtally.llm.training import bounded_sample, is_held_out
from tests.llm.support import make_documents_df, generate_text
from tests.support import sorted_rows

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, "é"),
    (903, generate_text(0, 300_000)),
    *[(904, "twice")] * 2,
    (None, "x"),
]


def collect_scores(model, docs):
    return dict(sorted_rows(docs.select("doc_id", model.score(F.col("text")))))


# Six of the 97 held-out texts labelled toxic contain no insult, so the best achievable recall is 0.94.
@pytest.mark.parametrize(
    ("job", "label", "recall"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.95)],
)
def test_held_out_accuracy_on_sample_data(
    spark, data_dir, tmp_path, job, label, recall
):
    source = data_dir / "sf0.1"
    labels = spark.read.parquet(str(source / "labels.parquet"))
    # Flip the held-out labels to expose any leakage into training.
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(source / "documents.parquet")
    predictions = job(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    positive_rates = dict(
        sorted_rows(predictions.groupBy(label).agg(F.avg("predicted")))
    )
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.03


def test_toxicity_handles_edge_cases(spark):
    # "zorblat" is an insult made up for the test.
    rows = [(n, generate_text(n, 30) + " zorblat" * (n % 4 == 0)) for n in range(120)]
    docs = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS, (905, f"{generate_text(1, 5_000)} ZORBLAT!")]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(80)] * 2 + [
        (900, 0),
        (901, None),
        (None, 1),
        (777, 1),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    scores = collect_scores(fit_toxicity(docs, labels), docs)
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} - {903} == {
        *range(0, 120, 4),
        905,
    }
    assert scores[900] == scores[901] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        max(collect_scores(fit_toxicity(docs, labels.limit(0)), docs).values()) < 0.01
    )
    assert collect_scores(fit_toxicity(docs.limit(0), labels), docs.limit(0)) == {}


def grams(text):
    padded = f" {text.lower()} "
    return {
        padded[start : start + n]
        for n in (3, 4, 5)
        for start in range(len(padded) - n + 1)
    }


def fit_reference_toxicity(examples):
    """Fit logistic regression on n-gram sets by Newton's method; return the selected n-grams and a scorer."""
    class_counts = Counter(label for _, label in examples)
    gram_counts = Counter(
        (gram, label) for text, label in examples for gram in grams(text)
    )

    def g_statistic(gram):
        doc_freqs = [gram_counts[gram, label] for label in (0, 1)]
        cells = [
            (row[label], sum(row) * class_counts[label] / len(examples))
            for row in (
                doc_freqs,
                [class_counts[label] - doc_freqs[label] for label in (0, 1)],
            )
            for label in (0, 1)
        ]
        return 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in cells
            if observed
        )

    def log_count_ratio(gram):
        clean_rate, toxic_rate = (
            gram_counts[gram, label] / class_counts[label] + 0.1 / class_counts[1]
            for label in (0, 1)
        )
        return math.log(toxic_rate / clean_rate)

    ratios = {
        gram: log_count_ratio(gram)
        for gram, _ in list(gram_counts)
        if g_statistic(gram) >= 10.8
    }

    def extract_features(text):
        text_grams = grams(text)
        return np.array(
            [*[ratio * (gram in text_grams) for gram, ratio in ratios.items()], 1]
        )

    features = np.array([extract_features(text) for text, _ in examples])
    target = np.array([y for _, y in examples])
    sample_weights = np.where(target, class_counts[0] / class_counts[1], 1)
    penalty = np.diag([10.0] * len(ratios) + [0.0])
    weights = np.zeros(len(ratios) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, (sample_weights * (probs - target)) @ features + penalty @ weights
        )
    return ratios, lambda text: 1 / (1 + math.exp(-extract_features(text) @ weights))


@pytest.mark.parametrize("occurrences_per_task", [10**6, 500])
def test_toxicity_matches_reference_regardless_of_task_size(
    spark, monkeypatch, occurrences_per_task
):
    monkeypatch.setattr(toxicity, "OCCURRENCES_PER_TASK", occurrences_per_task)
    # "Zörblat" is an insult made up for the test. Some labels are wrong, and one text has both labels.
    texts = [generate_text(n, 6) + " Zörblat" * (n % 4 == 0) for n in range(150)]
    label_rows = [(n, int((n % 4 == 0) != (n % 17 == 0))) for n in range(120)] + [
        (1, 1)
    ]
    ratios, reference_score = fit_reference_toxicity(
        [(texts[n], label) for n, label in label_rows]
    )
    docs = make_documents_df(spark, enumerate(texts))
    model = fit_toxicity(
        docs, create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    )
    assert len(model.grams) == len(ratios) > 15
    assert list(collect_scores(model, docs).values()) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-3
    )


def test_toxicity_flags_nothing_with_too_few_labels_to_select_ngrams(spark):
    docs = make_documents_df(spark, [(1, "one"), (2, "two"), (3, "three"), (4, None)])
    model = fit_toxicity(
        docs,
        create_local_dataframe(
            spark, [(1, 1), (2, 0), (3, 0)], "doc_id bigint, toxic int"
        ),
    )
    assert max(collect_scores(model, docs).values()) < 0.5


def test_toxicity_keeps_all_significant_ngrams(spark):
    # Synthetic words stand in for a long insult.
    toxic_text = generate_text(1000, 800)
    docs = make_documents_df(
        spark, [(n, f"{n:03} {toxic_text if n % 2 else 'zzz'}") for n in range(40)]
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    assert len(model.grams) >= len(grams(toxic_text)) > 8000


@pytest.mark.parametrize("prior, is_clamped", [(0.4, False), (0.9, True)])
def test_grid_search_finds_no_lower_non_negative_risk(prior, is_clamped):
    rng = np.random.default_rng(0)
    positive = rng.normal(1, 1, 40)
    mixture = rng.normal([1, -1], 1, (40, 2)).ravel()

    def loss(values, sign, weight, bias):
        return sum(
            math.log1p(math.exp(-sign * (weight * x + bias))) for x in values
        ) / len(values)

    def negative_class_risk(*params):
        return loss(mixture, -1, *params) - prior * loss(positive, -1, *params)

    def risk(*params):
        penalty = quality.L2_PENALTY * math.hypot(*params) ** 2 / 2
        return (
            prior * loss(positive, 1, *params)
            + max(0, negative_class_risk(*params))
            + penalty
        )

    features = [
        np.column_stack([values, np.ones(len(values))])
        for values in (positive, mixture)
    ]
    weight, bias = quality._minimise_risk(*features, prior)
    offsets = np.linspace(-2, 2, 41) ** 3
    assert (
        risk(weight, bias)
        <= min(risk(weight + a, bias + b) for a in offsets for b in offsets) + 1e-4
    )
    assert (negative_class_risk(weight, bias) < 1e-3) == is_clamped


def test_quality_handles_edge_cases(spark):
    # Make every fifth text low quality with uppercase letters and exclamation marks.
    rows = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 5
                else generate_text(n, 60).upper().replace(" ", "!! ")
            ),
        )
        for n in range(400)
    ]
    docs = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    trusted_ids = create_local_dataframe(
        spark, [[n] for n in range(200) if n % 5] * 2 + [[None], [777]], "doc_id bigint"
    )
    model = fit_quality(docs, trusted_ids)
    scores = collect_scores(model, docs)
    assert model.prior == pytest.approx(0.8, abs=0.08)
    assert [n for n in range(400) if scores[n] < 0.3] == list(range(0, 400, 5))
    assert scores[900] == scores[901] == 0 and scores[903] >= 0.3
    assert collect_scores(fit_quality(docs, trusted_ids.limit(0)), docs)[0] > 0.99
    assert collect_scores(fit_quality(docs.limit(0), trusted_ids), docs.limit(0)) == {}


def test_quality_uses_all_documents_as_unlabelled_regardless_of_max_examples(spark):
    # Make every fifth text low quality with uppercase letters and exclamation marks.
    rows = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 5
                else generate_text(n, 60).upper().replace(" ", "!! ")
            ),
        )
        for n in range(600)
    ]
    docs = make_documents_df(spark, rows)
    trusted_ids = create_local_dataframe(
        spark, [[n] for n in range(50) if n % 5], "doc_id bigint"
    )
    bounded = fit_quality(docs, trusted_ids, max_examples=40)
    unbounded = fit_quality(docs, trusted_ids)
    assert bounded.prior == pytest.approx(unbounded.prior)
    assert bounded.weights == pytest.approx(unbounded.weights, abs=1e-3)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_prior_of_known_mixture(prior):
    rng = np.random.default_rng(0)

    def sample_features(centres):
        return np.column_stack(
            [centres + rng.normal(size=len(centres)), np.ones(len(centres))]
        )

    mixture = sample_features(np.where(rng.random(4000) < prior, 2.5, -2.5))
    assert estimate_prior(
        sample_features(np.full(4000, 2.5)), mixture
    ) == pytest.approx(prior, abs=0.04)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = sorted_rows(bounded_sample(spark.range(5000), 50))
    assert len(sample) == 50 and sample == sorted_rows(
        bounded_sample(spark.range(4999, -1, -1, 3), 50)
    )
