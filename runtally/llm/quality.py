"""Text quality classification with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of good (positive) and bad (negative) examples. Given the positive class
prior, the negative risk is the risk on the mixture minus the prior-weighted risk on the positives. The
model minimises this unbiased risk with the difference clamped at zero (Kiryo et al., 2017). The prior
comes from the best-bin estimator (Garg et al., 2021). Features capture text structure rather than
vocabulary, so one model works across several languages. Scoring is a single scan with no shuffle.

All documents are used as unlabelled data. Their features are materialized once and only read to compute
sums. Newton's method keeps the number of passes low.
"""

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm import batches
from runtally.llm.scratch import store_and_count
from runtally.llm.training import bounded_sample, sigmoid, vector_sum, with_texts
from runtally.llm.words import text_or_empty

L2_PENALTY = 1e-3

_KINDS = _LOWER, _UPPER, _DIGIT, _SPACE, _SENTENCE_MARK, _OTHER_MARK, _SYMBOL = range(7)
_SHORT_WORD = 3
_N_FEATURES = len(_KINDS) ** 2 + 4
_ROWS_PER_TASK = 50_000
_TOLERANCE = 1e-7


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return _SPACE
    if char in ".,;:。，、":
        return _SENTENCE_MARK
    return {"N": _DIGIT, "P": _OTHER_MARK}.get(category[0], _SYMBOL)


def _slice_features(texts: pa.Array) -> np.ndarray:
    """Compute character-class bigram frequencies and word length and repetition features for each text."""
    n_texts, n_pairs = len(texts), len(_KINDS) ** 2
    chars, offsets = batches.code_points(texts)
    class_lookup = np.zeros(int(chars.max()) + 1, np.uint8)
    for char in np.flatnonzero(np.bincount(chars)):
        class_lookup[char] = _classify_char(chr(char))
    char_classes = class_lookup[chars]
    rows = batches.offsets_to_row_indices(offsets)
    pair_indices = rows[:-1] * n_pairs + (
        char_classes[:-1] * len(_KINDS) + char_classes[1:]
    )
    pair_counts = np.bincount(
        pair_indices[rows[:-1] == rows[1:]], minlength=n_texts * n_pairs
    ).reshape(n_texts, n_pairs)

    in_word = char_classes <= _DIGIT
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    word_hashes = batches.hash_spans(chars, starts, ends)
    word_rows = rows[starts]
    n_words = np.bincount(word_rows, minlength=n_texts)
    same_row = word_rows[1:] == word_rows[:-1]
    bigram_rows = word_rows[1:][same_row]
    bigrams = batches.mix64(word_hashes[:-1] * 3 + word_hashes[1:])[same_row]
    distinct_rows, _, _ = batches.count_row_hashes(bigram_rows, bigrams)
    word_counts = [
        np.bincount(word_rows[ends - starts <= _SHORT_WORD], minlength=n_texts),
        np.bincount(
            word_rows[1:][same_row & (word_hashes[1:] == word_hashes[:-1])],
            minlength=n_texts,
        ),
        np.bincount(bigram_rows, minlength=n_texts)
        - np.bincount(distinct_rows, minlength=n_texts),
    ]
    return np.column_stack(
        [
            np.sqrt(pair_counts / pair_counts.sum(axis=1, keepdims=True)),
            np.column_stack(word_counts) / np.maximum(n_words, 1)[:, None],
            n_words == 0,
        ]
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.empty((0, _N_FEATURES)),
            *map(_slice_features, batches.iter_text_slices(texts)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier and its class prior, the estimated fraction of good text in the unlabelled data."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is good, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            return pa.array(
                sigmoid((features * weights).sum(axis=1) + bias) * (1 - features[:, -1])
            )

        return score_batch(text)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _N_FEATURES)


def _standardize_with_intercept(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    return np.column_stack([(features - centre) / spread, np.ones(len(features))])


@dataclass(frozen=True)
class _DistributedRows:
    """A distributed matrix, defined by applying ``prepare`` to the features of a ``(half, features)`` table."""

    table: DataFrame
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray


_Rows = np.ndarray | _DistributedRows


def _select_half(rows: _Rows, fold: int) -> _Rows:
    if isinstance(rows, np.ndarray):
        return rows[fold::2]
    return _DistributedRows(rows.table.filter(F.col("half") == fold), rows.prepare)


def _sum_over_rows(
    rows: _Rows, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate ``rows`` into a vector with ``sum_fn``, which must be additive over any partitioning."""
    if isinstance(rows, np.ndarray):
        return sum_fn(rows)
    prepare = rows.prepare
    size = len(sum_fn(prepare(np.empty((0, _N_FEATURES)))))
    return vector_sum(
        rows.table.select("features"),
        lambda batch: sum_fn(prepare(_to_feature_matrix(batch[0]))),
        size,
    )


def _logistic_risk(rows: _Rows, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the mean logistic loss, gradient and Hessian as a flat vector, using ``label`` for all rows."""

    def sum_loss_terms(batch: np.ndarray) -> np.ndarray:
        margins = batch @ weights
        probs = sigmoid(margins)
        loss = np.logaddexp(0, (1 - 2 * label) * margins).sum()
        hessian = (batch.T * (probs * (1 - probs))) @ batch
        return np.concatenate(
            [[len(batch), loss], (probs - label) @ batch, hessian.ravel()]
        )

    total = _sum_over_rows(rows, sum_loss_terms)
    return total[1:] / total[0]


def _newton_minimise(
    risk_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Find the weights that minimise ``pos_risk + max(neg_risk, 0)`` plus the L2 penalty.

    ``risk_fn`` returns both risks in the format of :func:`_logistic_risk`. If a Newton step would take
    ``neg_risk`` below zero, that term is downweighted so the step brings it to zero instead. A
    backtracking line search halves each step until the objective improves.
    """

    def objective(
        weights: np.ndarray, pos_risk: np.ndarray, neg_risk: np.ndarray
    ) -> float:
        return pos_risk[0] + max(neg_risk[0], 0) + L2_PENALTY * (weights @ weights) / 2

    def newton_step(neg_weight: float) -> np.ndarray:
        gradient, hessian = np.split((pos_risk + neg_weight * neg_risk)[1:], [size])
        hessian = hessian.reshape(size, size) + L2_PENALTY * np.eye(size)
        return -np.linalg.solve(hessian, gradient + L2_PENALTY * weights)

    weights = np.zeros(size)
    pos_risk, neg_risk = risk_fn(weights)
    while True:
        low, high = 0.0, 1.0
        for _ in range(40):
            neg_weight = (low + high) / 2
            is_negative = (
                neg_risk[0] + neg_risk[1 : size + 1] @ newton_step(neg_weight) < 0
            )
            low, high = (low, neg_weight) if is_negative else (neg_weight, high)
        step = newton_step(low)
        current_loss = objective(weights, pos_risk, neg_risk)
        expected_decrease = max(neg_risk[0], 0) - max(
            neg_risk[0] + neg_risk[1 : size + 1] @ step, 0
        )
        expected_decrease -= (pos_risk[1 : size + 1] + L2_PENALTY * weights) @ step
        while expected_decrease > _TOLERANCE:
            pos_risk, neg_risk = risk_fn(weights + step)
            if (
                objective(weights + step, pos_risk, neg_risk)
                < current_loss - expected_decrease / 1000
            ):
                break
            step = step / 2
            expected_decrease = expected_decrease / 2
        else:
            return weights + step
        weights = weights + step


def _fit_ranking_weights(positive: np.ndarray, unlabelled: _Rows) -> np.ndarray:
    """Fit weights that separate positive from unlabelled rows, which ranks bad text lowest."""

    def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _logistic_risk(positive, weights, 1), _logistic_risk(
            unlabelled, weights, 0
        )

    return _newton_minimise(compute_risks, positive.shape[1])


def _fractions_at_thresholds(
    rows: _Rows, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the fraction of ``rows`` scoring at or above each threshold, and the total row count."""

    def count_below_thresholds(batch: np.ndarray) -> np.ndarray:
        return np.append(
            np.searchsorted(np.sort(batch @ weights), thresholds), len(batch)
        )

    counts = _sum_over_rows(rows, count_below_thresholds)
    return 1 - counts[:-1] / counts[-1], counts[-1]


def estimate_prior(positive: np.ndarray, unlabelled: _Rows) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    At a threshold that no negative reaches, the prior equals the unlabelled pass rate divided by
    the positive pass rate. The rows are split into two folds, each scored by a model trained on the
    other. The estimate uses the threshold whose ratio has the lowest upper confidence bound.
    """
    folds = [
        (_select_half(positive, fold), _select_half(unlabelled, fold))
        for fold in (0, 1)
    ]
    if not all(
        _sum_over_rows(rows, lambda batch: np.array([len(batch)])).any()
        for fold in folds
        for rows in fold
    ):
        return 1.0
    estimates = []
    for held_out, train in (folds, folds[::-1]):
        weights = _fit_ranking_weights(*train)
        # Set thresholds just below the positives' scores so that duplicates pass despite rounding error.
        thresholds = held_out[0] @ weights - 1e-9
        (pos_rate, n_pos), (mix_rate, n_mix) = (
            _fractions_at_thresholds(rows, weights, thresholds) for rows in held_out
        )
        margin = sum(math.sqrt(math.log(40) / (2 * n)) for n in (n_pos, n_mix))
        best = np.argmin((mix_rate + margin) / pos_rate)
        estimates.append(mix_rate[best] / pos_rate[best])
    return min(1.0, float(np.mean(estimates)))


def _minimise_risk(positive: np.ndarray, unlabelled: _Rows, prior: float) -> np.ndarray:
    def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        neg_risk = _logistic_risk(unlabelled, weights, 0) - prior * _logistic_risk(
            positive, weights, 0
        )
        return prior * _logistic_risk(positive, weights, 1), neg_risk

    return _newton_minimise(compute_risks, positive.shape[1])


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train a quality model on ``docs`` (``doc_id``, ``text``), with ``trusted`` (``doc_id``) as positives.

    At most ``max_examples`` trusted documents are used, in full, and only their features are collected.
    All documents form the unlabelled set. ``prior`` is the fraction of good text, estimated if omitted.

    Null ids and ids with no matching document are ignored, and duplicate rows count once. Null text is
    treated as empty. Texts are never truncated, and features are normalized by length. Other columns
    are never read. If there are no trusted documents, including when the input is empty, the model
    cannot identify bad text and every text with at least one word scores close to 1.
    """

    @F.arrow_udf("array<double>")
    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _N_FEATURES, _extract_features(texts).ravel()
        )

    def featurize(df: DataFrame) -> DataFrame:
        return df.select("doc_id", featurize_batch(text_or_empty()).alias("features"))

    examples = with_texts(
        bounded_sample(trusted.select("doc_id").dropna(), max_examples), docs
    )
    positive_features = featurize(examples).toArrow().sort_by("doc_id")
    if not len(positive_features):
        return QualityModel(np.zeros(_N_FEATURES), 10.0, 1.0)

    distinct_features = featurize(docs.filter(F.col("doc_id").isNotNull())).distinct()
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    features_df, n_rows = store_and_count(
        distinct_features.select(fold.alias("half"), "features")
    )
    features_df = features_df.coalesce(1 + n_rows // _ROWS_PER_TASK)
    moments = _sum_over_rows(
        _DistributedRows(features_df),
        lambda x: np.append(x.sum(axis=0), (x**2).sum(axis=0)),
    )
    centre, mean_squares = np.split(moments / n_rows, 2)
    spread = np.sqrt(np.maximum(mean_squares - centre**2, 0)) + 0.05
    standardize = partial(_standardize_with_intercept, centre=centre, spread=spread)
    positive = standardize(
        _to_feature_matrix(positive_features["features"].combine_chunks())
    )
    unlabelled = _DistributedRows(features_df, standardize)
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    coefficients = _minimise_risk(positive, unlabelled, prior)
    weights = coefficients[:-1] / spread
    return QualityModel(weights, float(coefficients[-1] - weights @ centre), prior)
