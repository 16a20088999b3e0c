"""Streaming sensor jobs: readiness from incoming pokes and event-time timeout detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.functions.outcomes import is_poke_terminal
from runtally.functions.times import add_seconds, to_epoch_micros
from runtally.operators.joins import lookup_join
from runtally.operators.readiness import get_wait_states
from runtally.sinks.batches import AppendTable, BatchStateStore
from runtally.sinks.segments import SegmentedTable, keep_latest_by
from runtally.streaming.backlog import Backlog, source_file
from runtally.streaming.runner import Pace, StreamJob

_STATES_SCHEMA = (
    "wait_id bigint, state string, decided_no bigint, decided_at timestamp_ntz"
)
_TIMEOUTS_SCHEMA = (
    "wait_id bigint, task_id bigint, deadline timestamp_ntz, n_pokes bigint"
)

# Wait rows have a deadline and poke rows have a poke_no. A row with neither only advances event time.
# A single row stores the watermark in horizon: earlier batches have finalized everything before it.
_EVENTS_SCHEMA = (
    "time bigint, wait_id bigint, task_id bigint, deadline timestamp_ntz, n_pokes bigint, "
    "poke_no bigint, answers boolean, horizon bigint"
)


def get_states_table(spark: SparkSession, output: str) -> SegmentedTable:
    """Return the table that :func:`stream_readiness` writes under ``output``."""
    return SegmentedTable(
        spark, f"{output}/states", _STATES_SCHEMA, keep_latest_by("wait_id")
    )


def stream_readiness(
    spark: SparkSession, source: str, output: str | None = None, *, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the state of each poked wait into ``output/states``, regardless of poke arrival order.

    A late poke with a lower ``poke_no`` can change a stored outcome, even from ready to error.
    """
    job = StreamJob(spark, source, output, "stream_readiness", pace)
    table = get_states_table(spark, job.folder)
    job.upsert(get_wait_states(job.read("pokes")), table)
    job.run()
    return table.read()


def _union_events(waits: DataFrame, pokes: DataFrame) -> DataFrame:
    waits = waits.select(
        to_epoch_micros("started_at").alias("time"),
        "wait_id",
        "task_id",
        add_seconds("started_at", "timeout_s").alias("deadline"),
        F.lit(0).cast("bigint").alias("n_pokes"),
        source_file(),
    )
    is_terminal = is_poke_terminal().alias("answers")
    pokes = pokes.select(
        to_epoch_micros("poked_at").alias("time"),
        "wait_id",
        "poke_no",
        is_terminal,
        source_file(),
    )
    return waits.unionByName(pokes, allowMissingColumns=True)


def _find_unanswered_waits(waits: DataFrame, pokes: DataFrame) -> DataFrame:
    """Return waits with no terminal poke from start to deadline, adding that interval's pokes to ``n_pokes``."""
    intervals = waits.select(
        "wait_id",
        F.col("time").alias("since"),
        to_epoch_micros("deadline").alias("until"),
    )
    poke_stats = (
        lookup_join(
            pokes.select("wait_id", "poke_no", "time", "answers"),
            intervals,
            ["wait_id"],
            ["poke_no"],
        )
        .filter("time BETWEEN since AND until")
        .groupBy("wait_id")
        .agg(
            F.count_distinct("poke_no").alias("new_pokes"),
            F.bool_or("answers").alias("answered"),
        )
    )
    return (
        waits.join(poke_stats, "wait_id", "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .withColumn("n_pokes", F.col("n_pokes") + F.coalesce("new_pokes", F.lit(0)))
        .select(waits.columns)
    )


def stream_wait_timeouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    lateness: timedelta = timedelta(0),
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a wait to ``output/timeouts`` once the watermark passes its deadline with no terminal poke.

    The watermark is the latest start or poke time across all waits minus ``lateness``, with
    microsecond precision, so a wait can time out without any pokes of its own. Waits and pokes must
    arrive in event-time order, to within ``lateness``. Only open waits and pokes at or after the
    watermark, where more rows may still arrive, are kept for the next batch.

    With ``files_per_batch``, one table may be read far ahead of the other. The watermark is then
    capped at the earliest event time in any unread file, so a backlog causes no false alerts. Each
    unread file's timestamps are scanned once for this check.
    """
    job = StreamJob(spark, source, output, "stream_wait_timeouts", pace)
    timeouts_table = AppendTable(spark, f"{job.folder}/timeouts", _TIMEOUTS_SCHEMA)
    state_store = BatchStateStore(spark, f"{job.folder}/open_waits", _EVENTS_SCHEMA)
    event_time_cols = {
        "waits": to_epoch_micros("started_at"),
        "pokes": to_epoch_micros("poked_at"),
    }
    backlog = Backlog(spark, source, event_time_cols, f"{job.folder}/files_read")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = job.stage(batch_df, "events")
        events = state_store.before(batch_id).unionByName(
            new_events.drop("file"), allowMissingColumns=True
        )
        max_event_time, previous_watermark = events.agg(
            F.max("time"), F.max("horizon")
        ).first()
        watermark = (
            None
            if max_event_time is None
            else max_event_time - lateness // timedelta(microseconds=1)
        )
        backlog.mark_read(new_events, batch_id)
        if pace.files_per_batch and watermark is not None:
            watermark = backlog.earliest_unread(previous_watermark, watermark)
        watermark_col = F.lit(watermark).cast("bigint")
        pokes = events.filter("poke_no IS NOT NULL")
        is_finalized = F.col("time") < watermark_col
        waits = _find_unanswered_waits(
            events.filter("deadline IS NOT NULL"), pokes.filter(is_finalized)
        )
        waits = job.stage(waits, "unanswered")
        is_timed_out = to_epoch_micros("deadline") < watermark_col
        timeouts_table.append(waits.filter(is_timed_out), batch_id)
        pending_events = waits.filter(~is_timed_out).unionByName(
            pokes.filter(~is_finalized).distinct()
        )
        watermark_df = create_local_dataframe(
            spark, [[max_event_time, watermark]], "time bigint, horizon bigint"
        )
        state_store.hand_on(
            pending_events.unionByName(watermark_df, allowMissingColumns=True), batch_id
        )

    job.for_each_batch(
        _union_events(job.read("waits"), job.read("pokes")), process_batch
    )
    job.run()
    return timeouts_table.read()
