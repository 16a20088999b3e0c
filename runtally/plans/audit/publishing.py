"""Write-audit-publish: validate staged deliveries before they become visible to readers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runtally.frames import union_all
from runtally.operators.joins import lookup_join
from runtally.sinks.catalog import (
    check_partition_overwrite,
    overwrite_partitions,
    overwrite_snapshot,
)
from runtally.sources.catalog import describe_table, table_scan
from runtally.workspace import materialize

LOOKBACK_DAYS = 7
MIN_DELIVERIES = 3
TOO_LARGE_FACTOR = 1.5
TOO_SMALL_DIVISOR = 3

_DELIVERY_KEY = ("feed", "load_date")


def validate_deliveries(rows: DataFrame) -> DataFrame:
    """Validate row counts per feed and date, returning ``(feed, load_date, count, usual, verdict)``.

    The baseline, ``usual``, is the feed's median row count over the preceding week, or null with
    fewer than ``MIN_DELIVERIES`` deliveries. ``verdict`` is ``undated``, ``too_large``,
    ``too_small`` or ``passed``. Dated deliveries without a baseline pass.
    """
    count = F.col("count")
    baseline = F.col("usual")
    is_dated = F.col("load_date").isNotNull()
    feed_window = Window.partitionBy("feed").orderBy(F.unix_date("load_date"))
    lookback_window = feed_window.rangeBetween(-LOOKBACK_DAYS, -1)
    prior_counts = F.col("earlier")
    n = F.size("earlier")
    median = (
        F.get(prior_counts, F.shiftright(n - 1, 1))
        + F.get(prior_counts, F.shiftright(n, 1))
    ) / 2
    verdict = (
        F.when(~is_dated, "undated")
        .when(count > TOO_LARGE_FACTOR * baseline, "too_large")
        .when(TOO_SMALL_DIVISOR * count < baseline, "too_small")
        .otherwise("passed")
    )
    return (
        rows.groupBy(*_DELIVERY_KEY)
        .count()
        .withColumn(
            "earlier", F.sort_array(F.collect_list(count).over(lookback_window))
        )
        .withColumn("usual", F.when(is_dated & (n >= MIN_DELIVERIES), median))
        .select(*_DELIVERY_KEY, count, baseline, verdict.alias("verdict"))
    )


def _drop_rejected_days(verdicts: DataFrame, published: str) -> None:
    """Drop date partitions where no delivery passed, since an earlier run may have published to them."""
    days = verdicts.groupBy("load_date").agg(
        F.bool_or(F.col("verdict") == "passed").alias("passes")
    )
    rejected_days = days.filter("load_date IS NOT NULL AND NOT passes").collect()
    if partitions := ", ".join(
        f"PARTITION (load_date = '{day.load_date}')" for day in rejected_days
    ):
        statement = f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partitions}"
        verdicts.sparkSession.sql(statement, args={"table": published})


def publish_deliveries(
    rows: DataFrame, published: str, quarantine: str, control_table: str
) -> DataFrame:
    """Publish the staged deliveries that pass row count validation and quarantine the rest.

    All ``rows`` are validated first, and the verdicts are written to ``control_table``. Rejected
    rows, with their verdict, then overwrite ``quarantine``, and valid rows overwrite their
    ``load_date`` partitions in ``published``. Every write is an overwrite, so an interrupted run
    can be safely retried. Returns the verdicts with each delivery's row counts, read back from
    both tables.
    """
    spark = rows.sparkSession
    layout = describe_table(spark, published)
    if layout.partition_columns != ["load_date"]:
        raise ValueError(f"{published} is not partitioned by load_date")
    check_partition_overwrite(layout, published)

    verdicts = materialize(validate_deliveries(rows))
    overwrite_snapshot(verdicts, control_table)
    # A struct join key compares its fields null-safely, so undated rows also match their verdict.
    delivery_key = F.struct(*_DELIVERY_KEY).alias("delivery")
    is_valid = F.col("verdict") == "passed"
    verdict_lookup = verdicts.select(delivery_key, "verdict")
    labelled_rows = lookup_join(
        rows.select("*", delivery_key), verdict_lookup, ["delivery"], rows.columns
    )
    overwrite_snapshot(labelled_rows.filter(~is_valid), quarantine)
    overwrite_partitions(labelled_rows.filter(is_valid), published)
    _drop_rejected_days(verdicts, published)

    output_scans = [
        table_scan(spark, table).select(
            delivery_key, F.lit(table == published).alias("is_published")
        )
        for table in (published, quarantine)
    ]
    is_published = F.col("is_published")
    output_counts = (
        union_all(output_scans)
        .groupBy("delivery")
        .agg(
            F.count_if(is_published).alias("n_published"),
            F.count_if(~is_published).alias("n_held"),
        )
    )
    report = verdicts.select("*", delivery_key).join(output_counts, "delivery", "left")
    return report.drop("delivery").fillna(0, ["n_published", "n_held"])
