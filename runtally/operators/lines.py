"""Convert captured output bytes into numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.decoding import (
    bytes_to_latin1,
    decode_output,
    decode_task_output,
    latin1_to_bytes,
)
from runtally.functions.text import split_lines, trim_end

_SEGMENT_BITS = 8


def split_log_lines(
    outputs: DataFrame,
    keys: Sequence[str],
    content_col: str = "content",
    encoding: str | Column = "utf-8",
    first_line: Column | None = None,
) -> DataFrame:
    """Split each row's text or bytes into decoded, right-trimmed ``(keys, line_no, line)`` rows.

    ``encoding`` is a codec name or a task's encoding column. Lines are numbered from
    ``first_line``, which defaults to 1. Blank lines are kept; null or empty content yields no rows.
    """
    text = F.col(content_col)
    if dict(outputs.dtypes)[content_col] == "binary":
        decode = decode_output if isinstance(encoding, str) else decode_task_output
        text = decode(text, encoding)
    first_line_no = F.lit(1) if first_line is None else first_line
    return (
        outputs.select(
            *keys, first_line_no.cast("bigint").alias("_first"), text.alias("_text")
        )
        .select(
            *keys,
            "_first",
            F.posexplode(split_lines(F.col("_text"))).alias("_index", "line"),
        )
        .select(
            *keys,
            (F.col("_first") + F.col("_index")).alias("line_no"),
            trim_end("line").alias("line"),
        )
    )


def check_chunks(chunks: DataFrame) -> DataFrame:
    """Validate each run's chunks and return ``(run_id, reason)``, with a null reason if complete.

    A run is complete if its chunks are numbered 1 to n and only chunk n marks the pipe as closed.
    """
    runs = (
        chunks.select("run_id", "chunk_no", "is_last")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_chunks"),
            F.min("chunk_no").alias("lowest"),
            F.max("chunk_no").alias("highest"),
            F.min(F.when(F.col("is_last"), F.col("chunk_no"))).alias("closed_at"),
        )
    )
    reason = (
        F.when(F.col("lowest") < 1, "invalid_chunk_no")
        .when(F.col("n_chunks") < F.col("highest"), "missing_chunks")
        .when(F.col("closed_at").isNull(), "not_closed")
        .when(F.col("closed_at") < F.col("highest"), "chunks_after_close")
    )
    return runs.select("run_id", reason.alias("reason"))


def _concat_in_order(order_col: str, text_col: str) -> Column:
    """Aggregate by concatenating ``text_col`` in ``order_col`` order, dropping duplicate pairs."""
    return F.array_join(
        F.sort_array(F.collect_set(F.struct(order_col, text_col)))[text_col], ""
    )


def align_chunks_to_lines(chunks: DataFrame, runs: DataFrame) -> DataFrame:
    """Regroup chunks split at arbitrary offsets into blocks that start on line boundaries.

    ``runs`` has one row per run to process. Returns its columns plus ``lines_before`` and
    ``content``. Only a run's final block can lack a trailing LF. To avoid loading a whole run in one
    task, chunks are concatenated in segments of 256, and the running total per run uses only the
    segments' line counts. Each segment's trailing partial line then moves to the segment where it ends.
    """
    text = F.col("text")
    segments = (
        chunks.select("run_id", "chunk_no", bytes_to_latin1("content").alias("text"))
        .groupBy("run_id", F.shiftright("chunk_no", _SEGMENT_BITS).alias("segment"))
        .agg(_concat_in_order("chunk_no", "text").alias("text"))
    )
    n_newlines = F.col("breaks")
    run_window = Window.partitionBy("run_id").orderBy("segment")
    line_offsets = (
        segments.select(
            "run_id", "segment", F.regexp_count(text, F.lit("\n")).alias("breaks")
        )
        .withColumn("start", F.sum(n_newlines).over(run_window) - n_newlines)
        .join(runs, "run_id")
    )
    partial_line = F.substring_index(text, "\n", -1)
    complete_lines = F.left(text, F.length(text) - F.length(partial_line))
    fragments = F.array(
        F.struct(F.col("start").alias("lines_before"), complete_lines.alias("text")),
        F.struct(
            (F.col("start") + n_newlines).alias("lines_before"),
            partial_line.alias("text"),
        ),
    )
    return (
        segments.join(line_offsets, ["run_id", "segment"])
        .select(*runs.columns, "segment", F.inline(fragments))
        .filter(text != "")
        .groupBy(*runs.columns, "lines_before")
        .agg(latin1_to_bytes(_concat_in_order("segment", "text")).alias("content"))
    )
