"""Gap detection in run logs: missing lines and long periods without output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.bitmaps import WORD_BITS, bit_mask, bit_position, word_index
from runtally.functions.times import seconds_between
from runtally.operators.joins import lookup_join
from runtally.operators.matching import filter_by_keyword
from runtally.operators.ordered import (
    number_block,
    with_running_aggregate,
    with_neighbour,
)
from runtally.sources.tables import read_table
from runtally.workspace import materialize


def find_missing_ranges(lines: DataFrame) -> DataFrame:
    """Return ``(run_id, gap_from, gap_to)`` for each gap in a run's 1-based line numbers.

    Line numbers are packed into 64-bit bitmap words before the shuffle, which also deduplicates them.
    Only words with fewer set bits than the span of line numbers since the previous word are unpacked.
    """
    bitmaps = (
        lines.filter("line_no >= 1")
        .groupBy("run_id", word_index("line_no"))
        .agg(
            F.bit_or(bit_mask("line_no")).alias("bits"),
            F.max("line_no").alias("highest"),
        )
    )
    max_line_no = F.col("highest")
    bitmaps = with_running_aggregate(
        bitmaps,
        "before",
        F.max,
        max_line_no,
        ["run_id"],
        ["word"],
        number_block("word"),
        inclusive=False,
    ).fillna(0, ["before"])
    line_numbers = F.filter(
        F.sequence(F.shiftleft("word", WORD_BITS), max_line_no),
        lambda line_no: F.bit_get("bits", bit_position(line_no)) == 1,
    )
    return (
        bitmaps.filter(max_line_no - F.col("before") > F.bit_count("bits"))
        .select("run_id", "before", line_numbers.alias("present"))
        .withColumn("previous", F.concat(F.array("before"), "present"))
        .select("run_id", F.inline(F.arrays_zip("previous", "present")))
        .filter("present - previous > 1")
        .selectExpr("run_id", "previous + 1 AS gap_from", "present - 1 AS gap_to")
    )


def log_gaps(spark: SparkSession, source: str, *, keyword: str = "RESULT") -> DataFrame:
    """Return ranges of missing lines. A gap may hide the run's result if no keyword line follows it."""
    lines = read_table(spark, source, "run_lines")
    last_results = (
        filter_by_keyword(lines, keyword)
        .groupBy("run_id")
        .agg(F.max("line_no").alias("last"))
    )
    gaps = lookup_join(
        find_missing_ranges(lines), last_results, ["run_id"], ["gap_from"], "left"
    )
    return gaps.select(
        "run_id",
        "gap_from",
        "gap_to",
        (F.col("gap_to") - F.col("gap_from") + 1).alias("missing"),
        (F.coalesce("last", F.lit(0)) < F.col("gap_from")).alias("may_hide_result"),
    )


def run_silences(
    spark: SparkSession, source: str, *, at_least: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each stalled run's longest pause in output and the line logged just before it.

    Pauses are only measured between consecutive line numbers, so missing lines are not mistaken for
    inactivity. Detection uses only line numbers and timestamps; the line text is joined afterwards
    for each run's longest pause.
    """
    lines = read_table(spark, source, "run_lines").filter(
        F.col("logged_at").isNotNull()
    )
    timestamps = lines.select(
        "run_id", "line_no", F.col("logged_at").alias("silent_from")
    )
    pauses = (
        with_neighbour(
            timestamps, "until", F.col("silent_from"), "run_id", "line_no", offset=1
        )
        .withColumn("silent_s", seconds_between("silent_from", "until"))
        .filter(F.col("silent_s") >= at_least.total_seconds())
    )
    sort_key = F.struct(-F.col("silent_s"), "line_no")
    longest_pause = F.min_by(F.struct("line_no", "silent_from", "silent_s"), sort_key)
    longest_per_run = materialize(
        pauses.groupBy("run_id")
        .agg(longest_pause.alias("pause"))
        .select("run_id", "pause.*")
    )
    pauses_with_text = lines.select("run_id", "line_no", "line").join(
        longest_per_run, ["run_id", "line_no"]
    )
    return pauses_with_text.select(
        "run_id", "line_no", "line", "silent_from", "silent_s"
    ).distinct()
