"""Log output captured as raw bytes, either whole or in chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.decoding import bad_bytes_by_line, bytes_to_latin1, is_utf8
from runtally.operators.joins import fits_broadcast, materialize_for_size_stats
from runtally.operators.lines import (
    check_chunks,
    split_log_lines,
    align_chunks_to_lines,
)
from runtally.operators.runs import latin1_runs, with_task
from runtally.sinks.folders import replace_table
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import output_folder


def _read_run_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(run_id, encoding)`` for Latin-1 runs. All others, including unknown runs, use UTF-8."""
    return materialize_for_size_stats(
        latin1_runs(*read_tables(spark, source, "task_runs", "tasks"))
    )


def captured_lines(spark: SparkSession, source: str) -> DataFrame:
    """Decode each run's captured bytes with its task's encoding into trimmed, numbered lines.

    Uses a single scan if the encoding lookup can be broadcast. Otherwise, a second scan lets ASCII
    outputs (the majority) skip the shuffle, since ASCII decodes identically in both encodings.
    """
    outputs = read_table(spark, source, "run_outputs")
    encodings = _read_run_encodings(spark, source)
    if fits_broadcast(encodings):
        with_encoding = outputs.join(F.broadcast(encodings), "run_id", "left")
        return split_log_lines(with_encoding, ["run_id"], encoding=F.col("encoding"))
    is_ascii = F.octet_length(bytes_to_latin1("content")) == F.octet_length("content")
    ascii_only = outputs.filter(is_ascii).withColumn(
        "content", F.col("content").cast("string")
    )
    non_ascii = outputs.filter(~is_ascii).join(encodings, "run_id", "left")
    return split_log_lines(ascii_only, ["run_id"]).union(
        split_log_lines(non_ascii, ["run_id"], encoding=F.col("encoding"))
    )


def log_lines_from_chunks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reassemble log lines from pipe-read chunks, which may split multi-byte characters.

    Runs with missing chunks or an unclosed pipe produce no lines. They are quarantined in
    ``output/incomplete_runs`` with a reason.
    """
    chunks = read_table(spark, source, "output_chunks")
    checked_runs = check_chunks(chunks)
    folder = output_folder(spark, output, "log_lines_from_chunks")
    replace_table(
        checked_runs.filter("reason IS NOT NULL"), f"{folder}/incomplete_runs"
    )

    complete_runs = checked_runs.filter("reason IS NULL").select("run_id")
    return split_log_lines(
        align_chunks_to_lines(
            chunks,
            complete_runs.join(_read_run_encodings(spark, source), "run_id", "left"),
        ),
        ["run_id"],
        encoding=F.col("encoding"),
        first_line=F.col("lines_before") + 1,
    )


def undecodable_output(spark: SparkSession, source: str) -> DataFrame:
    """Find UTF-8 runs with invalid output bytes, whose escaping may have corrupted the result.

    Only the few invalid outputs are analyzed further, and only their statistics are joined.
    """
    bad_bytes = F.col("bad")
    non_newline_pattern = F.lit("[^\\n]")
    error_stats = (
        read_table(spark, source, "run_outputs")
        .filter(~is_utf8(F.col("content")))
        .select(
            "run_id",
            F.length("content").cast("bigint").alias("n_bytes"),
            bad_bytes_by_line(F.col("content")).alias("bad"),
        )
        .select(
            "run_id",
            "n_bytes",
            F.length(F.replace(bad_bytes, F.lit("\n")))
            .cast("bigint")
            .alias("bad_bytes"),
            F.regexp_count(bad_bytes, F.lit("[^\\n]+"))
            .cast("bigint")
            .alias("bad_lines"),
            # Only newlines can precede the first invalid byte, so its position equals its line number.
            F.regexp_instr(bad_bytes, non_newline_pattern)
            .cast("bigint")
            .alias("first_bad_line"),
        )
    )
    runs = with_task(*read_tables(spark, source, "task_runs", "tasks"), "encoding")
    return (
        error_stats.join(runs, "run_id", "left")
        .filter(~F.col("encoding").eqNullSafe("latin-1"))
        .select(
            "run_id", "task_id", "n_bytes", "bad_bytes", "bad_lines", "first_bad_line"
        )
    )
