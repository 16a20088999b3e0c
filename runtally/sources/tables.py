"""Batch and stream readers for the platform's tables.

A *source* is either a directory containing ``<table>.parquet`` files or directories, or
``catalog:<database>`` for tables in the session's catalog.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runtally import filesystem
from runtally.frames import quoted
from runtally.session import map_concurrently
from runtally.sources.catalog import table_scan
from runtally.sources.schemas import SCHEMAS

_CATALOG = "catalog:"


def _catalog_name(source: str, name: str) -> str:
    return f"{source.removeprefix(_CATALOG)}.{quoted(name)}"


def _path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def _read_as_stored(spark: SparkSession, source: str, name: str) -> DataFrame:
    if source.startswith(_CATALOG):
        return table_scan(spark, _catalog_name(source, name))
    return spark.read.parquet(_path(source, name))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table. File sources use the declared schema, if any, to avoid a schema inference job."""
    if name in SCHEMAS and not source.startswith(_CATALOG):
        return spark.read.schema(SCHEMAS[name]).parquet(_path(source, name))
    return _read_as_stored(spark, source, name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables from a source, in the order given."""
    return [read_table(spark, source, name) for name in names]


def read_checked_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table, raising ``ValueError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(_read_as_stored(spark, source, name).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return read_table(spark, source, name)


def stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream with its declared schema, oldest first."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.startswith(_CATALOG):
        return reader.table(_catalog_name(source, name))
    path = _path(source, name)
    if filesystem.is_file(spark, path):
        # A file stream requires a directory or glob, so use a glob that matches only this file.
        path = path.removesuffix("t") + "[t]"
    return reader.schema(SCHEMAS[name]).parquet(path)


def register_tables(spark: SparkSession, source: str, names: Iterable[str]) -> None:
    """Register a source's tables as temporary views under their unqualified names."""

    def register_view(name: str) -> None:
        read_table(spark, source, name).createOrReplaceTempView(name)

    map_concurrently(spark, register_view, names)


@contextmanager
def tables_as_views(
    spark: SparkSession, source: str, names: Iterable[str]
) -> Iterator[None]:
    """Register views with :func:`register_tables`, then drop them and restore any shadowed views on exit."""
    names, catalog = list(names), spark._jsparkSession.sessionState().catalog()
    shadowed_views = {
        name: spark.table(quoted(name))
        for name in names
        if catalog.getRawTempView(name).isDefined()
    }
    try:
        register_tables(spark, source, names)
        yield
    finally:
        for name in names:
            catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createTempView(quoted(name))
