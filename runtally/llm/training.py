"""Shared classifier training utilities: holdout split, bounded sampling, vector aggregation and an optimiser."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.scratch import store
from runtally.llm.words import text_or_empty

FOLDS = 5

_LBFGS_HISTORY_SIZE = 30


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout fold, whose labels must not be used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows.

    Rows are first filtered to about twice that number to limit how many any task has to sort.
    """
    row_hash = F.xxhash64(*df.columns)
    df = df.distinct()
    candidates_df = df.filter(
        F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * max_rows
    )
    return store(
        candidates_df.orderBy(F.xxhash64(row_hash), *df.columns).limit(max_rows)
    )


def with_texts(examples: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a :func:`bounded_sample` by ``doc_id``, without shuffling the corpus.

    Examples with no matching document are dropped. Duplicate ids use the lexicographically greatest text.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    joined_df = texts_df.join(F.broadcast(examples), "doc_id")
    return joined_df.groupBy(*examples.columns).agg(F.max("text").alias("text"))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def vector_sum(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting vectors. Only the sum is collected."""

    def sum_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, input_batches), np.zeros(size))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "place bigint, value double")
    indices, values = partial_sums_df.groupBy("place").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Find the minimiser of a strictly convex ``objective``, which returns its value and gradient, using L-BFGS."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, grad = objective(params)
    while True:
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
            if history
            else 1 / (1 + np.linalg.norm(grad))
        )
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        while (expected_decrease := -grad @ step) > 1e-9 * (1 + abs(value)):
            new_value, new_grad = objective(params + step)
            if new_value < value - expected_decrease / 1000:
                break
            step = step / 2
        else:
            return params
        history.append((step, new_grad - grad))
        params = params + step
        value = new_value
        grad = new_grad
