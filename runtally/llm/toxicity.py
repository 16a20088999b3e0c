"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

This is the method of Wang and Manning (2012), with a logistic loss so that scores are
probabilities. A feature is the presence of an n-gram anywhere in the text, so an insult has the same
weight in a long document as in a short one. Spark counts the n-grams of the training texts, and each
one that discriminates between the classes becomes a feature. Scoring takes a single scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm import batches
from runtally.llm.scratch import shuffle_partitions, store
from runtally.llm.training import (
    bounded_sample,
    minimise,
    sigmoid,
    vector_sum,
    with_texts,
)

NGRAM_LENGTHS = (3, 4, 5)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
MIN_EVIDENCE = 10.8
# Additive smoothing: the pseudocount per n-gram for the toxic class, scaled by class size for the clean class.
SMOOTHING = 0.1
L2_PENALTY = 10.0
# Feature occurrences processed per task. Training data that fits in one task is aggregated on the driver.
OCCURRENCES_PER_TASK = 4_000_000

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_PREFILTER_BITS = 20


def _hash_ngrams(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's distinct ``(row, n-gram hash)`` pairs, limited to hash prefixes in ``prefilter`` if given."""
    chars, offsets = batches.code_points(batches.lower_case(texts))
    running_hashes = np.ones(len(chars), np.uint64)
    char_rows = batches.offsets_to_row_indices(offsets)
    rows = []
    hashes = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        last_chars = chars[length - 1 :]
        running_hashes = (
            running_hashes[: len(last_chars)] ^ last_chars
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            is_candidate = (
                np.ones(len(running_hashes), bool)
                if prefilter is None
                else prefilter[running_hashes >> (64 - _PREFILTER_BITS)]
            )
            starts = np.flatnonzero(is_candidate)
            row_indices = char_rows[starts]
            in_bounds = starts + length <= offsets[row_indices + 1]
            rows.append(row_indices[in_bounds])
            hashes.append(running_hashes[starts[in_bounds]])
    row_indices, ngrams, _ = batches.count_row_hashes(
        np.concatenate(rows), np.concatenate(hashes)
    )
    return row_indices, ngrams.astype(np.int64)


def _iter_features(
    texts: pa.Array, ngrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each slice's text count, and the row index and index into the sorted ``ngrams`` of every match."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[ngrams >> (batches.HASH_BITS - _PREFILTER_BITS)] = True
    for text_slice in batches.iter_text_slices(texts):
        rows, hashes = _hash_ngrams(text_slice, prefilter)
        feature_ids = pc.index_in(hashes, pa.array(ngrams)).fill_null(-1).to_numpy()
        yield len(text_slice), rows[feature_ids >= 0], feature_ids[feature_ids >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, their weights premultiplied by the log-count ratios, and a bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text``, scored in full, is toxic. Null is scored as an empty string."""
        ngrams = self.grams
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                np.bincount(rows, weights[feature_ids], n)
                for n, rows, feature_ids in _iter_features(texts, ngrams)
            ]
            return pa.array(sigmoid(np.concatenate([[], *margins]) + bias))

        return toxicity(text)


def _count_ngrams(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in examples:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for text_slice in batches.iter_text_slices(batch["text"]):
            rows, hashes = _hash_ngrams(text_slice)
            ngrams, inverse = np.unique(hashes, return_inverse=True)
            toxic_counts = np.bincount(inverse[labels[rows]], minlength=len(ngrams))
            yield pa.record_batch(
                {
                    "gram": ngrams,
                    "toxic": toxic_counts,
                    "clean": np.bincount(inverse) - toxic_counts,
                }
            )
            labels = labels[len(text_slice) :]


def _select_informative_ngrams(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> pa.Table:
    """Return the n-grams significantly associated with the label, with their counts by class."""
    counts = examples.mapInArrow(_count_ngrams, "gram long, toxic long, clean long")
    counts = counts.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (n_pos + n_neg))).otherwise(0.0)
            for n in (n_pos, n_neg)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    return counts.filter(g_statistic >= MIN_EVIDENCE).toArrow().sort_by("gram")


def _compute_loss_and_gradient(
    examples: pa.RecordBatch, weights: np.ndarray, bias: float, toxic_weight: float
) -> np.ndarray:
    """Return the logistic loss of ``(toxic, found)`` examples, followed by the weight and bias gradients."""
    packed, offsets = batches.utf8_bytes(examples["found"].cast(pa.large_binary()))
    rows = batches.offsets_to_row_indices(offsets // 4)
    feature_ids = packed.view("<i4")
    target = np.asarray(examples["toxic"])
    margins = np.bincount(rows, weights[feature_ids], len(examples)) + bias
    sample_weights = toxic_weight**target
    errors = sample_weights * (sigmoid(margins) - target)
    loss = sample_weights @ np.logaddexp(0, np.where(target, -margins, margins))
    return np.concatenate(
        [[loss], np.bincount(feature_ids, errors[rows], len(weights)), [errors.sum()]]
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled documents are used, and texts are never truncated for training
    or scoring. Label rows with a null or no matching document are ignored. Texts are deduplicated per
    class, so a text with both labels counts once in each. Null text is treated as empty. Other columns are
    never read. With no toxic examples, including empty input, every text scores close to 0;
    with only toxic examples, close to 1. If no n-gram is informative, every text scores
    just under the fraction of toxic examples.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    # Deduplicate, since copies of one text would make all its n-grams look significant.
    examples = with_texts(bounded_sample(labels, max_examples), docs).select(
        "text", "toxic"
    )
    examples = store(
        examples.distinct().repartition(shuffle_partitions(docs), F.xxhash64("text"))
    )
    n_examples, n_toxic = examples.agg(F.count(F.lit(1)), F.count_if("toxic")).first()
    n_clean = n_examples - n_toxic
    if not n_toxic or not n_clean:
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), 10.0 if n_toxic else -10.0
        )

    counts = _select_informative_ngrams(examples, n_toxic, n_clean)
    ngrams, toxic_counts, clean_counts = (
        counts[name].to_numpy() for name in ("gram", "toxic", "clean")
    )
    if not len(ngrams):
        return ToxicityModel(
            ngrams, np.empty(0), float(np.log(n_toxic / (n_clean + 1)))
        )
    log_ratios = np.log(
        (toxic_counts + SMOOTHING) / (clean_counts * n_toxic / n_clean + SMOOTHING)
    )

    # Feature indices pass through the JVM much faster as binary than as an array.
    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        packed = [
            row_features.astype("<i4").tobytes()
            for n, rows, feature_ids in _iter_features(texts, ngrams)
            for row_features in np.split(
                feature_ids, np.searchsorted(rows, np.arange(1, n))
            )
        ]
        return pa.array(packed, pa.binary())

    features_df = examples.select("toxic", encode_features("text").alias("found"))
    n_tasks = 1 + int((toxic_counts + clean_counts).sum()) // OCCURRENCES_PER_TASK
    table = (
        store(features_df).coalesce(n_tasks)
        if n_tasks > 1
        else features_df.toArrow().combine_chunks()
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        # Toxic texts are rare, so both classes get the same total weight.
        loss_fn = partial(
            _compute_loss_and_gradient,
            weights=weights * log_ratios,
            bias=bias,
            toxic_weight=n_clean / n_toxic,
        )
        total = (
            vector_sum(table, loss_fn, 1 + len(params))
            if n_tasks > 1
            else sum(map(loss_fn, table.to_batches()))
        )
        grad = np.append(total[1:-1] * log_ratios + L2_PENALTY * weights, total[-1])
        return total[0] + L2_PENALTY * (weights @ weights) / 2, grad

    params = minimise(objective, len(ngrams) + 1)
    return ToxicityModel(ngrams, params[:-1] * log_ratios, float(params[-1]))
