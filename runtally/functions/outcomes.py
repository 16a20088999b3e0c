"""Column expressions that classify command exit codes and sensor pokes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_status(exit_code: Column, skip_codes: Column | Iterable[int] = ()) -> Column:
    """Map an exit code to ``unknown``, ``skipped``, ``success`` or ``failed``.

    Skip codes take precedence, so even 0 can mean skipped. A null ``skip_codes`` array is treated
    as empty.
    """
    if isinstance(skip_codes, Column):
        is_skipped = F.array_contains(skip_codes, exit_code)
    else:
        is_skipped = exit_code.isin(list(skip_codes))
    return (
        F.when(exit_code.isNull(), "unknown")
        .when(is_skipped, "skipped")
        .when(exit_code == 0, "success")
        .otherwise("failed")
    )


def is_poke_fatal() -> Column:
    """Return whether the poke raised an unexpected error, which ends the wait regardless of exit code."""
    return F.col("error_type").isNotNull()


def is_poke_ready() -> Column:
    """Return whether the poke command exited with 0, meaning the input is ready."""
    return F.col("exit_code").eqNullSafe(0)


def is_poke_terminal() -> Column:
    """Return whether the poke is fatal or ready. Any other poke leaves the sensor waiting."""
    return is_poke_fatal() | is_poke_ready()
