"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from runtally.jobs import JOBS
from runtally.plans.audit.job import audit_tables
from runtally.plans.audit.partitions import audit_partitions
from runtally.plans.audit.profiles import audit_columns
from runtally.plans.audit.publishing import publish_deliveries
from runtally.plans.audit.queue import work_request_queue
from runtally.plans.audit.replicas import reconcile_tables
from runtally.plans.audit.retention import thin_history
from runtally.plans.runs.results import results_from_log_files
from runtally.session import build_session
from runtally.sinks.folders import replace_table
from runtally.sources.tables import read_table
from runtally.streaming.counts import stream_feed_counts
from runtally.streaming.runner import Pace

# Default catalog table for audit results. Override it with --control-table.
DEFAULT_CONTROL_TABLE = "db.table_counts"

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_RST_MARKUP_PATTERN = re.compile(r":\w+:|`")
_PARSERS = {datetime: datetime.fromisoformat, timedelta: _seconds}


def _add_command(
    subparsers, name: str, job: Callable, handler: CommandHandler
) -> argparse.ArgumentParser:
    description = _RST_MARKUP_PATTERN.sub("", inspect.getdoc(job))
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=handler)
    return parser


def _add_source_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, or catalog:<database>",
    )


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch", type=int, help="most new files to take in one batch"
    )
    parser.add_argument(
        "--every", help="keep running and look for files this often, e.g. '1 minute'"
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Expose a job's keyword argument as a CLI option, inferring its type from the default."""
    is_multi_value = isinstance(default, tuple)
    value_type = type(default[0] if is_multi_value else default)
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=_PARSERS.get(value_type, value_type),
        nargs="+" if is_multi_value else None,
        default=default,
        help=("in seconds; " if value_type is timedelta else "")
        + "default: %(default)s",
    )


def _add_job(subparsers, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    option_defaults = {
        name: parameter.default
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY and name != "pace"
    }

    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        job_kwargs = {name: getattr(args, name) for name in option_defaults}
        if "pace" in parameters:
            job_kwargs["pace"] = Pace(args.files_per_batch, args.every)
        if "output" in parameters:
            job_kwargs["output"] = args.output
        report_df = job(spark, args.source, **job_kwargs)
        if args.output and "pace" not in parameters:
            return replace_table(report_df, f"{args.output}/report")
        return report_df

    parser = _add_command(subparsers, job.__name__, job, run)
    _add_source_argument(parser)
    parser.add_argument(
        "--output", help="folder for the job's tables and, in batch jobs, its report"
    )
    for name, default in option_defaults.items():
        _add_option(parser, name, default)
    if "pace" in parameters:
        _add_trigger_arguments(parser)


def _add_audit_commands(subparsers) -> None:
    audit_parser = _add_command(
        subparsers,
        "audit",
        audit_tables,
        lambda spark, args: audit_tables(
            spark, args.tables, args.control_table, args.at
        ),
    )
    partitions_parser = _add_command(
        subparsers,
        "audit_partitions",
        audit_partitions,
        lambda spark, args: audit_partitions(
            spark, args.database, args.tables, args.output, args.at
        ),
    )
    queue_parser = _add_command(
        subparsers,
        "audit_requests",
        work_request_queue,
        lambda spark, args: work_request_queue(
            spark,
            read_table(spark, args.source, "audit_requests"),
            args.database,
            args.output,
        ),
    )
    retention_parser = _add_command(
        subparsers,
        "thin_history",
        thin_history,
        lambda spark, args: thin_history(spark, args.control_table, args.keep_from),
    )
    stream_parser = _add_command(
        subparsers,
        "stream_feed_counts",
        stream_feed_counts,
        lambda spark, args: stream_feed_counts(
            spark,
            args.source,
            args.control_table,
            args.output,
            pace=Pace(args.files_per_batch, args.every),
        ),
    )
    for parser in (audit_parser, partitions_parser):
        parser.add_argument(
            "-t", "--tables", nargs="+", required=True, help="the tables to count"
        )
        parser.add_argument(
            "--at", type=datetime.fromisoformat, help="the stamp in UTC; default: now"
        )
    for parser in (audit_parser, retention_parser, stream_parser):
        parser.add_argument(
            "--control-table",
            default=DEFAULT_CONTROL_TABLE,
            help="default: %(default)s",
        )
    for parser in (partitions_parser, queue_parser):
        parser.add_argument(
            "--database", required=True, help="the database that holds the tables"
        )
    for parser in (partitions_parser, queue_parser, stream_parser):
        parser.add_argument(
            "--output", required=True, help="folder that the job keeps between runs"
        )
    for parser in (queue_parser, stream_parser):
        _add_source_argument(parser)
    retention_parser.add_argument(
        "--keep-from",
        type=datetime.fromisoformat,
        required=True,
        help="audits from then on stay whole",
    )
    _add_trigger_arguments(stream_parser)


def _add_content_commands(subparsers) -> None:
    columns_parser = _add_command(
        subparsers,
        "audit_columns",
        audit_columns,
        lambda spark, args: audit_columns(
            spark, args.tables, args.control_table, args.at
        ),
    )
    columns_parser.add_argument(
        "-t", "--tables", nargs="+", required=True, help="the tables to profile"
    )
    columns_parser.add_argument(
        "--control-table", required=True, help="catalog table for the profiles"
    )
    columns_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the stamp in UTC; default: now"
    )
    reconcile_parser = _add_command(
        subparsers,
        "reconcile",
        reconcile_tables,
        lambda spark, args: reconcile_tables(
            spark, args.source, args.replica, args.by, args.differences
        ),
    )
    reconcile_parser.add_argument("source", help="the catalog table that was copied")
    reconcile_parser.add_argument("replica", help="its copy")
    reconcile_parser.add_argument(
        "--by", nargs="*", default=[], help="the columns to report by"
    )
    reconcile_parser.add_argument(
        "--differences", required=True, help="catalog table for the differing rows"
    )


def _add_publish_command(subparsers) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        staged_df = read_table(spark, args.source, "staged_rows")
        return publish_deliveries(
            staged_df, args.published, args.quarantine, args.control_table
        )

    parser = _add_command(subparsers, "publish_deliveries", publish_deliveries, run)
    _add_source_argument(parser)
    parser.add_argument(
        "--published", required=True, help="catalog table for the rows that pass"
    )
    parser.add_argument(
        "--quarantine", required=True, help="catalog table for the other rows"
    )
    parser.add_argument(
        "--control-table", required=True, help="catalog table for counts and verdicts"
    )


def _add_log_files_command(subparsers) -> None:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        runs_df = read_table(spark, args.source, "task_runs")
        return results_from_log_files(
            runs_df,
            args.folder,
            args.keyword,
            args.encoding,
            args.skip_codes,
            args.output,
        )

    parser = _add_command(subparsers, "log_files", results_from_log_files, run)
    parser.add_argument("folder", help="folder tree of <run_id>.log files")
    _add_source_argument(parser)
    parser.add_argument(
        "--keyword", required=True, help="literal text that marks the result line"
    )
    parser.add_argument("--encoding", default="utf-8", help="default: %(default)s")
    parser.add_argument(
        "--skip-codes",
        type=int,
        nargs="*",
        default=[],
        help="exit codes meaning skipped",
    )
    parser.add_argument("--output", help="folder for the results")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler taking ``(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="runtally", description="Audit tables, runs and sensors."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print; default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_audit_commands(subparsers)
    _add_content_commands(subparsers)
    _add_publish_command(subparsers)
    _add_log_files_command(subparsers)
    for job in JOBS.values():
        _add_job(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    result_df = args.run(build_session(hive=args.hive), args)
    if args.show:
        result_df.show(args.show, truncate=80)
