"""Derive each command run's status from its exit code and its result from its last keyword match."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import union_all
from runtally.functions.decoding import (
    decode_with_codec,
    decode_output,
    decode_task_output,
    splits_at_line_feed,
)
from runtally.functions.text import (
    has_keyword,
    last_matching_line,
    split_lines,
    trim_end,
)
from runtally.operators.lines import check_chunks, align_chunks_to_lines
from runtally.operators.matching import last_match, with_result_line
from runtally.operators.runs import with_run_outcome, with_status, with_task
from runtally.sinks.folders import replace_table
from runtally.sources.log_files import (
    BYTE_ORDER_MARK,
    list_log_files,
    log_file_sizes,
    read_log_lines,
)
from runtally.sources.tables import read_table, read_tables
from runtally.workspace import materialize, output_folder, scratch_scope

_RESULT_COLUMNS = ("run_id", "task_id", "exit_code", "status", "output")


def _read_runs_with_task(spark: SparkSession, source: str) -> DataFrame:
    """Read all runs with their status and task definition, if the task still exists."""
    runs, tasks = read_tables(spark, source, "task_runs", "tasks")
    tasks = tasks.withColumn("has_task", F.lit(True))
    return with_status(runs, tasks, "has_task", "keyword", "encoding")


def _quarantine_invalid_runs(
    runs: DataFrame, folder: str, extra_reason: Column | None = None
) -> DataFrame:
    """Write invalid runs to ``folder/set_aside`` with a reason and return the valid runs."""
    reason = (
        F.when(F.col("task_id").isNull(), "unknown_run")
        .when(F.col("has_task").isNull(), "unknown_task")
        .when(F.col("keyword").isNull(), "no_keyword")
        .otherwise(extra_reason)
    )
    invalid_runs = runs.select("run_id", "task_id", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    replace_table(invalid_runs, f"{folder}/set_aside")
    return runs.filter(reason.isNull())


def _write_results(results: DataFrame, folder: str, *extra_columns: str) -> DataFrame:
    results = with_run_outcome(results, skip_codes=F.col("skip_codes"))
    return replace_table(
        results.select(*_RESULT_COLUMNS, *extra_columns), f"{folder}/results"
    )


def _with_content_result(runs: DataFrame) -> DataFrame:
    """Add ``output``, the last matching line in the ``content`` bytes, without exploding the lines.

    Only successful runs are decoded.
    """
    text = decode_task_output(F.col("content"), F.col("encoding"))
    decoded = runs.withColumn("text", F.when(F.col("status") == "success", text))
    output = last_matching_line(split_lines(F.col("text")), F.col("keyword"))
    return decoded.withColumn("output", output)


def _with_chunk_result(runs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``output`` to runs whose chunks are complete."""
    successes = runs.filter("status = 'success'").select(
        "run_id", "status", "keyword", "encoding"
    )
    results = (
        _with_content_result(align_chunks_to_lines(chunks, successes))
        .groupBy("run_id")
        .agg(_last_match("output", "lines_before").alias("output"))
    )
    return runs.join(results, "run_id", "left")


def _last_match(match_column: str, order_column: str) -> Column:
    """Return an aggregate for the last non-null ``match_column`` value, ordered by ``order_column``."""
    return F.max_by(
        match_column, F.when(F.col(match_column).isNotNull(), F.col(order_column))
    )


def run_results_from_outputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the status and result of each run whose full output was captured as bytes.

    Invalid bytes are escaped and never fail the job. Overwrites ``output/results`` and
    ``output/set_aside``, which quarantines outputs without a run, task or keyword.
    """
    folder = output_folder(spark, output, "run_results_from_outputs")
    outputs = read_table(spark, source, "run_outputs")
    runs = _quarantine_invalid_runs(
        outputs.join(_read_runs_with_task(spark, source), "run_id", "left"), folder
    )
    return _write_results(_with_content_result(runs), folder)


def extract_results_by_encoding(
    outputs: DataFrame, runs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return ``(run_id, encoding, bad_bytes, status, output)``, decoding with each task's ``encoding``.

    Covers the captured outputs of runs whose task has a keyword. ``bad_bytes`` counts the escaped
    bytes. There is no fallback for an unknown codec: the run gets the status ``error``, and other
    runs are unaffected.
    """
    tasks = tasks.filter("keyword IS NOT NULL")
    runs_with_task = with_task(
        runs, tasks, "keyword", "skip_codes", "encoding", how="inner"
    )
    decode_expr = decode_with_codec(F.col("content"), F.col("encoding"))
    decoded = outputs.join(runs_with_task, "run_id").withColumn("decoded", decode_expr)
    lines = split_lines(F.col("decoded.text"))
    results = decoded.withColumn("output", last_matching_line(lines, F.col("keyword")))
    is_decoded = F.col("decoded.text").isNotNull()
    return with_run_outcome(results, skip_codes=F.col("skip_codes")).select(
        "run_id",
        "encoding",
        "decoded.bad_bytes",
        F.when(is_decoded, F.col("status")).otherwise("error").alias("status"),
        F.when(is_decoded, F.col("output")).alias("output"),
    )


def run_results_in_any_codec(spark: SparkSession, source: str) -> DataFrame:
    """Compute each captured run's result using its task's encoding, which can be any standard codec.

    The other jobs support only UTF-8 and Latin-1, which they decode natively in Spark.
    """
    return extract_results_by_encoding(
        *read_tables(spark, source, "run_outputs", "task_runs", "tasks")
    )


def run_results_from_chunks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the status and result of each run captured as pipe-read chunks with arbitrary boundaries.

    Overwrites ``output/results`` and ``output/set_aside``. Runs with incomplete chunks are also
    quarantined, since the actual result may be in the missing data.
    """
    folder = output_folder(spark, output, "run_results_from_chunks")
    chunks = read_table(spark, source, "output_chunks")
    checked_runs = materialize(
        check_chunks(chunks).join(_read_runs_with_task(spark, source), "run_id", "left")
    )
    return _write_results(
        _with_chunk_result(
            _quarantine_invalid_runs(checked_runs, folder, F.col("reason")), chunks
        ),
        folder,
    )


def run_results_from_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the status and result of each run from its shipped log lines.

    Overwrites ``output/results`` and ``output/set_aside`` (runs without a task or keyword).
    """
    folder = output_folder(spark, output, "run_results_from_lines")
    tasks, lines = read_tables(spark, source, "tasks", "run_lines")
    runs = _quarantine_invalid_runs(_read_runs_with_task(spark, source), folder)
    return _write_results(with_result_line(runs, tasks, lines), folder)


def run_results_from_any_store(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the status and result of each run from the most reliable store that has its output.

    In priority order, ``store`` is ``captured`` (full output), ``chunks`` (complete pipe reads) or
    ``lines`` (shipped lines, which may have gaps). It is null if no output exists, distinguishing a
    missing log from one without a result line. Writes the same tables as the single-store jobs.
    """
    folder = output_folder(spark, output, "run_results_from_any_store")
    tasks, outputs, chunks, lines = read_tables(
        spark, source, "tasks", "run_outputs", "output_chunks", "run_lines"
    )
    runs = _quarantine_invalid_runs(
        materialize(_read_runs_with_task(spark, source)), folder
    )
    captured_runs = runs.join(outputs.filter("content IS NOT NULL"), "run_id")
    chunked_runs = runs.join(
        check_chunks(chunks).filter("reason IS NULL"), "run_id", "left_semi"
    )
    runs_with_lines = runs.join(
        lines.select("run_id").distinct(), "run_id", "left_semi"
    )
    results_by_priority = {
        "captured": _with_content_result(captured_runs),
        "chunks": _with_chunk_result(chunked_runs, chunks),
        "lines": with_result_line(runs_with_lines, tasks, lines),
    }
    ranked_results = [
        results.select(
            "run_id", F.lit(rank).alias("rank"), F.lit(store).alias("store"), "output"
        )
        for rank, (store, results) in enumerate(results_by_priority.items())
    ]
    preferred_results = (
        union_all(ranked_results)
        .groupBy("run_id")
        .agg(
            *[F.min_by(column, "rank").alias(column) for column in ("store", "output")]
        )
    )
    return _write_results(
        runs.join(preferred_results, "run_id", "left"), folder, "store"
    )


def _search_log_files(
    spark: SparkSession, folder: str, keyword: str, encoding: str
) -> DataFrame:
    """Return ``(run_id, n_lines, last_match)`` for each log file."""

    def extract_match(line_column: str) -> Column:
        return F.when(has_keyword(F.col(line_column), keyword), trim_end(line_column))

    listing = list_log_files(spark, folder)
    lines = read_log_lines(spark, folder, listing)
    lines = lines.withColumn("line", decode_output(F.col("content"), encoding))
    file_stats = (
        lines.withColumn("match", extract_match("line"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.octet_length("content") + 1).alias("bytes_read"),
            F.min_by("content", "position").alias("first"),
            _last_match("match", "position").alias("match"),
            (
                F.max(F.when(F.col("match").isNotNull(), F.col("position")))
                > F.min("position")
            ).alias("is_later"),
        )
    )
    # bytes_read overcounts by one without a trailing LF; an undercount means a byte order mark was stripped.
    has_bom = F.col("n_bytes") > F.coalesce("bytes_read", F.lit(0))
    line_with_bom = F.concat(F.lit(BYTE_ORDER_MARK), F.coalesce("first", F.lit(b"")))
    first_line_bytes = F.when(has_bom, line_with_bom).otherwise(F.col("first"))
    match_after_first_line = F.when(F.col("is_later"), F.col("match"))
    # Force a sort-merge join: the listing's size does not reflect the lines read, so a broadcast is unsafe.
    files = log_file_sizes(spark, folder, listing).join(
        file_stats.hint("merge"), "run_id", "left"
    )
    return files.withColumn(
        "first_line", decode_output(first_line_bytes, encoding)
    ).select(
        "run_id",
        F.coalesce("n_lines", has_bom.cast("bigint")).alias("n_lines"),
        F.coalesce(
            match_after_first_line, extract_match("first_line"), F.lit("")
        ).alias("last_match"),
    )


def results_from_log_files(
    runs: DataFrame,
    folder: str,
    keyword: str,
    encoding: str = "utf-8",
    skip_codes: Iterable[int] = (),
    output: str | None = None,
) -> DataFrame:
    """Compute the status and result of each ``<run_id>.log`` under ``folder`` using shared settings.

    ``runs`` supplies the exit codes. ``last_match`` is populated regardless of status, and
    ``output`` only on success. Overwrites ``output/results``. Files are read line by line
    regardless of size. Raises before reading any data if the keyword is missing, or if the encoding
    is unknown or does not terminate lines with the byte 0A (e.g. UTF-16).
    """
    spark = runs.sparkSession
    if keyword is None:
        raise ValueError("A keyword is required; pass '' to match every line")
    if not splits_at_line_feed(encoding):
        raise ValueError(f"Lines in {encoding} do not end with the byte 0A")

    with scratch_scope(spark):
        file_matches = _search_log_files(spark, folder, keyword, encoding)
        results = with_run_outcome(
            file_matches.join(
                runs.select("run_id", "exit_code"), "run_id", "left"
            ).withColumn("output", F.col("last_match")),
            skip_codes=skip_codes,
        ).select("run_id", "n_lines", "last_match", "exit_code", "status", "output")
        return replace_table(
            results, f"{output_folder(spark, output, 'log_file_results')}/results"
        )


def run_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Return each run's status, applying its task's skip codes, and its last line on success.

    The last line is the result of a command with no keyword, so deleted tasks are also covered.
    """
    runs, tasks, lines = read_tables(spark, source, "task_runs", "tasks", "run_lines")
    last_lines = last_match(lines, ["run_id"], "line_no", "")
    runs = with_task(runs, tasks, "skip_codes").join(last_lines, "run_id", "left")
    return with_run_outcome(runs, skip_codes=F.col("skip_codes")).select(
        *_RESULT_COLUMNS
    )
