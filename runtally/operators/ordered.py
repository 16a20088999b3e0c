"""Operations on a key's rows in order, without a window over the whole key.

One run can print a third of all lines and one task can own a third of all runs. A plain window
would sort such a key in a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.times import minute_bucket


def number_block(number: str) -> Column:
    """Blocks of 16,384 consecutive sequence numbers, for :func:`running`."""
    return F.shiftright(number, 14)


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    combine: Callable[[Column | str], Column],
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add ``name``: ``value`` combined over the key's rows up to each row, by default with it.

    ``combine`` is ``F.sum``, ``F.min`` or ``F.max``, and null values are ignored. ``block`` cuts
    the order into stretches and must never fall as the order rises. Each block is sorted on its
    own, after a seed row that holds the combination of all earlier blocks. So the only window over
    a whole key sees one row per block. ``rows`` is evaluated twice.
    """
    direction = F.desc if descending else F.asc
    rows = rows.withColumns({"_block": block, name: value})
    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        rows.groupBy(*keys, "_block")
        .agg(combine(name).alias(name))
        .withColumn(name, combine(name).over(earlier_blocks))
        .filter(F.col(name).isNotNull())
    )
    so_far = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *map(direction, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(
            seeds.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(name, combine(name).over(so_far))
        .filter("_is_row")
        .drop("_is_row", "_block")
    )


def aggregate_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    combine: Callable[[Column | str], Column],
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: ``value`` combined over the key's events up to each row's time, else null.

    With ``inclusive`` off, events at exactly that time do not count yet. Rows and events are
    merged into one timeline, so no pairs of them are ever formed. Times must not be null.
    """
    timeline = rows.withColumns(
        {"_time": F.col(row_time), "_is_event": F.lit(False)}
    ).unionByName(
        events.select(
            *keys,
            F.col(event_time).alias("_time"),
            F.lit(True).alias("_is_event"),
            value.alias(name),
        ),
        allowMissingColumns=True,
    )
    timeline = timeline.withColumn("_turn", F.col("_is_event") != inclusive)
    merged = with_running_aggregate(
        timeline,
        name,
        combine,
        F.col(name),
        keys,
        ["_time", "_turn"],
        minute_bucket("_time"),
    )
    return merged.filter(~F.col("_is_event")).select(*rows.columns, name)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    inclusive: bool = True,
) -> DataFrame:
    """Left-join each row to its key's latest event at the row's time.

    Events at the same time are ranked by their remaining columns, in order; the greatest wins.
    """
    details = [name for name in events.columns if name not in (*keys, event_time)]
    event = F.struct(event_time, *details)
    joined = aggregate_as_of(
        rows, events, keys, row_time, event_time, F.max, event, "_event", inclusive
    )
    return joined.select(*rows.columns, "_event.*")


def with_neighbour(
    rows: DataFrame, name: str, value: Column, key: str, number: str, offset: int
) -> DataFrame:
    """Reduce copies to one row, and add ``name``: ``value`` of the row ``offset`` numbers on.

    It is null if that number is absent. Rows with equal key and number must be copies. Each row
    sends its value to the neighbour's number, so one aggregation does both jobs.
    """
    own = F.col("_own")
    others = [column for column in rows.columns if column not in (key, number)]
    sent = rows.withColumn(
        "_own", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        key,
        F.when(own, F.col(number)).otherwise(F.col(number) - offset).alias(number),
        *[F.when(own, F.col(column)).alias(column) for column in others],
        F.when(~own, value).alias(name),
        own,
    )
    merged = sent.groupBy(key, number).agg(
        *[F.max(column).alias(column) for column in (*others, name, "_own")]
    )
    return merged.filter(own).drop("_own")
