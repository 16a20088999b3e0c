"""Keyword and error search over shipped log lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.text import has_keyword, trim_end
from runtally.operators.matching import (
    filter_by_keyword,
    find_keyword_matches,
    last_match,
)
from runtally.operators.ordered import (
    number_block,
    with_running_aggregate,
    with_neighbour,
)
from runtally.sources.tables import read_table
from runtally.workspace import materialize

# Default search keywords. They are matched literally, not as patterns.
WATCH_LIST = ("ERROR", "RESULT ", "sum(*)", "100%_ok", "résultat")


def _read_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "run_lines").select("run_id", "line_no", "line")


def _flag_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``follows``, true if the previous line number is also in ``lines``."""
    flagged = with_neighbour(
        lines, "follows", F.lit(True), "run_id", "line_no", offset=-1
    )
    return materialize(flagged.fillna(False, ["follows"]))


def watch_list_hits(
    spark: SparkSession, source: str, *, keywords: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Return one row per line and matching keyword, deduplicating redelivered lines."""
    matches = find_keyword_matches(_read_lines(spark, source), keywords)
    return matches.select(
        "run_id", "line_no", "keyword", trim_end("line").alias("line")
    ).distinct()


def last_keyword_lines(
    spark: SparkSession, source: str, *, keyword: str = "ERROR"
) -> DataFrame:
    """Return each run's last line containing ``keyword`` (``''`` if none), regardless of status."""
    runs = read_table(spark, source, "task_runs")
    return last_match(
        _read_lines(spark, source), ["run_id"], "line_no", keyword, runs=runs
    )


def keyword_context(
    spark: SparkSession, source: str, *, keyword: str = "ERROR", distance: int = 2
) -> DataFrame:
    """Return matching lines and their context, unmodified, as numbered excerpts per run.

    ``distance`` is measured in line numbers, so a missing line does not widen the context window.
    """
    lines = _read_lines(spark, source)
    line_no = F.col("line_no")
    context_line_no = F.explode(
        F.sequence(line_no - distance, line_no + distance)
    ).alias("line_no")
    context_keys = (
        filter_by_keyword(lines, keyword).select("run_id", context_line_no).distinct()
    )
    context_lines = _flag_consecutive_lines(
        lines.join(context_keys, ["run_id", "line_no"], "left_semi")
    )
    starts_excerpt = (~F.col("follows")).cast("bigint")
    is_match = F.coalesce(has_keyword(F.col("line"), keyword), F.lit(False))
    return with_running_aggregate(
        context_lines,
        "excerpt",
        F.sum,
        starts_excerpt,
        ["run_id"],
        ["line_no"],
        number_block("line_no"),
    ).select("run_id", "line_no", "excerpt", is_match.alias("is_match"), "line")


def error_blocks(spark: SparkSession, source: str, *, head: str = "ERROR") -> DataFrame:
    """Concatenate each line starting with ``head`` with the indented stack trace directly after it.

    A blank, null, unindented or missing line ends the block.
    """
    line = F.col("line")
    is_header = line.startswith(head)
    candidates = _flag_consecutive_lines(
        _read_lines(spark, source)
        .filter(is_header | line.startswith(" ") | line.startswith("\t"))
        .withColumn("line", trim_end(line))
        .filter(line != "")
    )
    # An indented line after a gap also starts a block, which has no header and is filtered out below.
    block_start = F.when(
        is_header | ~F.col("follows"), F.struct("line_no", is_header.alias("is_head"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        with_running_aggregate(
            candidates,
            "start",
            F.max,
            block_start,
            ["run_id"],
            ["line_no"],
            number_block("line_no"),
        )
        .filter("start.is_head")
        .groupBy("run_id", F.col("start.line_no").alias("head_no"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_join(sorted_lines, "\n").alias("block"),
        )
        .withColumnRenamed("head_no", "line_no")
    )
