"""Classify command runs by exit code and enrich them with their task definitions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.functions.outcomes import run_status
from runtally.operators.joins import lookup_join


def with_run_outcome(
    runs: DataFrame,
    exit_code_col: str = "exit_code",
    output_col: str = "output",
    skip_codes: Column | Iterable[int] = (),
) -> DataFrame:
    """Add ``status`` and keep ``output_col`` only for successful runs, where null becomes ``''``."""
    runs = runs.withColumn("status", run_status(F.col(exit_code_col), skip_codes))
    succeeded = F.col("status") == "success"
    return runs.withColumn(
        output_col, F.when(succeeded, F.coalesce(output_col, F.lit("")))
    )


def with_task(
    runs: DataFrame, tasks: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join task ``columns`` onto each run; by default they are null if the task was deleted."""
    return lookup_join(
        runs, tasks.select("task_id", *columns), ["task_id"], ["run_id"], how
    )


def with_status(runs: DataFrame, tasks: DataFrame, *columns: str) -> DataFrame:
    """Add each run's ``status``, along with its task's ``skip_codes`` and other ``columns``."""
    runs = with_task(runs, tasks, "skip_codes", *columns)
    return runs.withColumn(
        "status", run_status(F.col("exit_code"), F.col("skip_codes"))
    )


def failed_runs(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the runs whose exit code is not null, 0 or a skip code."""
    return with_status(runs.filter(F.col("exit_code") != 0), tasks).filter(
        "status = 'failed'"
    )


def successful_runs(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the successful runs of tasks that define a ``keyword``, with that column added."""
    tasks = tasks.filter(F.col("keyword").isNotNull())
    runs = with_task(
        runs.filter("exit_code = 0"), tasks, "keyword", "skip_codes", how="inner"
    )
    runs = runs.withColumn(
        "status", run_status(F.col("exit_code"), F.col("skip_codes"))
    )
    return runs.filter("status = 'success'")


def latin1_runs(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return ``(run_id, encoding)`` for runs whose output is Latin-1 rather than UTF-8."""
    tasks = tasks.filter(F.col("encoding") == "latin-1")
    return with_task(runs, tasks, "encoding", how="inner").select("run_id", "encoding")
