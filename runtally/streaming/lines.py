"""Reassemble a stream of pipe output chunks into numbered log lines.

State is stored as a table of chunks. Each run has one *cursor*: a synthetic chunk that replaces all
chunks consumed so far and stores their trailing partial line and the number of completed lines. The
run's other rows are buffered out-of-order chunks. Each micro-batch can therefore reuse the batch
operator, with the stored chunks as additional input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.decoding import bytes_to_latin1
from runtally.operators.joins import lookup_join
from runtally.operators.lines import split_log_lines, align_chunks_to_lines
from runtally.operators.ordered import with_neighbour
from runtally.sinks.batches import AppendTable
from runtally.sinks.segments import SegmentedTable, keep_latest_by
from runtally.streaming.runner import Pace, StreamJob, build_id_range_filter

_LINES_SCHEMA = "run_id bigint, line_no bigint, line string"
_STATE_SCHEMA = (
    "run_id bigint, chunk_no bigint, content binary, is_last boolean, lines_done bigint"
)


def _get_pending_chunks(state: DataFrame, new_chunks: DataFrame) -> DataFrame:
    """Return each run's cursor and the chunks after it, dropping redeliveries of consumed chunks."""
    is_cursor = F.col("lines_done").isNotNull()
    cursors = state.filter(is_cursor)
    new_runs = (
        new_chunks.select("run_id").distinct().join(cursors, "run_id", "left_anti")
    )
    cursors = cursors.union(
        new_runs.select("run_id", F.lit(0), F.lit(b""), F.lit(False), F.lit(0))
    )
    open_runs = cursors.filter(~F.col("is_last")).select(
        "run_id", F.col("chunk_no").alias("used")
    )
    chunks = state.filter(~is_cursor).unionByName(new_chunks, allowMissingColumns=True)
    pending = lookup_join(chunks, open_runs, ["run_id"], ["chunk_no"]).filter(
        "chunk_no > used"
    )
    return cursors.unionByName(pending.drop("used"))


def _merge_state(rows: DataFrame) -> DataFrame:
    """Merge state rows, keeping each run's latest cursor and its unconsumed chunks."""
    is_cursor = F.col("lines_done").isNotNull()
    cursors = keep_latest_by("run_id")(rows.filter(is_cursor))
    open_runs = cursors.filter(~F.col("is_last")).select(
        "run_id", F.col("chunk_no").alias("used")
    )
    pending = lookup_join(
        rows.filter(~is_cursor), open_runs, ["run_id"], ["chunk_no"]
    ).filter("chunk_no > used")
    return cursors.unionByName(pending.drop("used"))


def _find_contiguous_end(chunks: DataFrame) -> DataFrame:
    """Return each run's last contiguous chunk number (``until``) and whether the pipe ``closed`` there."""
    flagged = with_neighbour(
        chunks.drop("content"), "has_next", F.lit(True), "run_id", "chunk_no", 1
    )
    end_chunk_no = F.when(
        F.col("is_last") | F.col("has_next").isNull(), F.col("chunk_no")
    )
    return flagged.groupBy("run_id").agg(
        F.min(end_chunk_no).alias("until"),
        F.min_by("is_last", end_chunk_no).alias("closed"),
        F.max("lines_done").alias("done"),
    )


def _next_cursors(bounds: DataFrame, aligned_chunks: DataFrame) -> DataFrame:
    progress = aligned_chunks.groupBy("run_id").agg(
        F.sum(F.regexp_count(bytes_to_latin1("content"), F.lit("\n"))).alias("breaks"),
        F.max(F.when(~F.col("is_finished"), F.col("content"))).alias("unfinished"),
    )
    return bounds.join(progress, "run_id", "left").select(
        "run_id",
        F.col("until").alias("chunk_no"),
        F.coalesce("unfinished", F.lit(b"")).alias("content"),
        F.col("closed").alias("is_last"),
        (F.col("done") + F.coalesce("breaks", F.lit(0))).alias("lines_done"),
    )


def stream_log_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    encoding: str = "utf-8",
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each line to ``output/lines`` as soon as all chunks up to its end have arrived.

    Chunks may be out of order, duplicated, or split inside a multibyte character. A run's output
    stops at the first missing chunk. Each batch reads and writes state only for the runs it
    contains, and a replayed batch produces the same lines.
    """
    job = StreamJob(spark, source, output, "stream_log_lines", pace)
    lines_table = AppendTable(spark, f"{job.folder}/lines", _LINES_SCHEMA)
    state_table = SegmentedTable(
        spark, f"{job.folder}/pending_chunks", _STATE_SCHEMA, _merge_state
    )
    is_finished = F.col("closed") | F.endswith("content", F.lit(b"\n"))
    first_line_no = F.col("done") + F.col("lines_before") + 1

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_chunks = job.stage(batch_df, "arrived")
        state = state_table.before(
            batch_id, build_id_range_filter(new_chunks, "run_id")
        )
        state = job.stage(
            state.join(new_chunks.select("run_id").distinct(), "run_id", "left_semi"),
            "stored",
        )
        chunks = _get_pending_chunks(state, new_chunks)
        bounds = job.stage(_find_contiguous_end(chunks), "reach")
        chunks_with_bounds = lookup_join(chunks, bounds, ["run_id"], ["chunk_no"])
        aligned_chunks = align_chunks_to_lines(
            chunks_with_bounds.filter("chunk_no <= until"), bounds
        )
        aligned_chunks = job.stage(
            aligned_chunks.withColumn("is_finished", is_finished), "pieces"
        )
        finished = aligned_chunks.filter("is_finished")
        lines_table.append(
            split_log_lines(finished, ["run_id"], "content", encoding, first_line_no),
            batch_id,
        )
        buffered = lookup_join(new_chunks, bounds, ["run_id"], ["chunk_no"]).filter(
            "chunk_no > until AND NOT closed"
        )
        buffered = buffered.select(new_chunks.columns).distinct()
        state_table.write(
            _next_cursors(bounds, aligned_chunks).unionByName(
                buffered, allowMissingColumns=True
            ),
            batch_id,
        )

    job.for_each_batch(job.read("output_chunks").drop("shipped_at"), process_batch)
    job.run()
    return lines_table.read()
