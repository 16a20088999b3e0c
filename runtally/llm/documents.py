"""Helpers for filtering documents and passing input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.frames import quoted
from runtally.llm.scratch import store
from runtally.operators.joins import fits_broadcast


def passthrough_struct(df: DataFrame, *excluded_columns: str) -> Column:
    """Pack all columns except the lowercase ``excluded_columns`` into a struct to avoid name collisions."""
    return F.struct(
        *[quoted(name) for name in df.columns if name.lower() not in excluded_columns]
    )


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``, preserving the schema.

    The ids are materialized first so that their size determines the join strategy: the texts are
    shuffled only if the ids are too large to broadcast, and are never sorted. The join is null-safe.
    """
    ids = store(rejected.select(F.col("doc_id").alias("rejected_id")).distinct())
    is_rejected = docs["doc_id"].eqNullSafe(ids["rejected_id"])
    strategy = "broadcast" if fits_broadcast(ids) else "shuffle_hash"
    return docs.join(ids.hint(strategy), is_rejected, "left_anti")
