"""Resolve the readiness of an awaited input from a series of sensor pokes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.functions.outcomes import is_poke_terminal, is_poke_fatal, is_poke_ready
from runtally.functions.times import micros_between


def resolve_readiness(
    observations: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_ready: Column,
    is_fatal: Column | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``(keys, state, order_col, extra_cols)`` from each key's first terminal observation.

    An observation is terminal if it is ready or fatal. ``state`` is ``ready``, ``error`` or, if
    there is no terminal observation, ``waiting``. ``is_fatal`` takes precedence within a row, and
    null predicates are treated as false. This is a plain aggregation, so it also works on streams.
    """
    is_fatal = F.lit(False) if is_fatal is None else F.coalesce(is_fatal, F.lit(False))
    terminal_order = F.when(is_fatal | is_ready, F.col(order_col))
    failed = F.min_by(is_fatal, terminal_order)
    return observations.groupBy(*keys).agg(
        F.when(failed, "error")
        .when(~failed, "ready")
        .otherwise("waiting")
        .alias("state"),
        F.min(terminal_order).alias(order_col),
        *[F.min_by(column, terminal_order).alias(column) for column in extra_cols],
    )


def get_wait_states(pokes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(wait_id, state, decided_no, decided_at, extra_cols)`` for every wait with a poke."""
    states = resolve_readiness(
        pokes,
        ["wait_id"],
        "poke_no",
        is_poke_ready(),
        is_poke_fatal(),
        ["poked_at", *extra_cols],
    )
    return states.withColumnsRenamed(
        {"poke_no": "decided_no", "poked_at": "decided_at"}
    )


def with_decision(waits: DataFrame, pokes: DataFrame) -> DataFrame:
    """Add ``state``, ``decided_no`` and ``decided_at`` to all waits, including those without pokes."""
    terminal_states = get_wait_states(pokes.filter(is_poke_terminal()))
    state = F.coalesce("state", F.lit("waiting"))
    return waits.join(terminal_states, "wait_id", "left").withColumn("state", state)


def waited_micros() -> Column:
    """Return the microseconds until ready, or null if never ready. Requires :func:`with_decision`."""
    return F.when(F.col("state") == "ready", micros_between("started_at", "decided_at"))
