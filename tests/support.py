"""Helpers for creating test tables and comparing results with reference SQL."""

import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from runtally.frames import create_local_dataframe, quoted
from runtally.sources.schemas import SCHEMAS
from runtally.statements import get_job_sql

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def append_records(source, table_name, records):
    """Append dict records to a table as a new Parquet file, filling missing columns with null."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _TYPES[dtype]) for name, dtype in fields])
    table_dir = Path(source) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(source, **tables):
    """Write each table as two Parquet files and return the source path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        records = tables.get(table_name, [])
        append_records(source, table_name, records[::2])
        append_records(source, table_name, records[1::2])
    return str(source)


def create_table(
    spark, table_name, schema, rows=(), partition=None, location=None, options=None
):
    """Create a Parquet catalog table populated with ``rows`` and return its name."""
    clauses = [
        f"OPTIONS ({options})" if options else "",
        f"PARTITIONED BY ({partition})" if partition else "",
        f"LOCATION '{location}'" if location else "",
    ]
    spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {' '.join(clauses)}")
    if rows:
        ordered_columns = map(quoted, spark.table(table_name).columns)
        create_local_dataframe(spark, rows, schema).select(
            *ordered_columns
        ).write.insertInto(table_name)
    return table_name


def sorted_rows(df):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return sorted(
        _iter_rows(table), key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_query(source, sql):
    """Run SQL in DuckDB against the Parquet tables in ``source`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def _iter_rows(table):
    return zip(*[column.to_pylist() for column in table.columns])


def _row_multiset(table):
    def round_float(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_float, row)) for row in _iter_rows(table))


def assert_matches_reference_sql(result, job, source):
    """Assert that ``result`` has the same columns, types and rows as the job's reference SQL output."""
    actual = result.toArrow()
    expected = run_duckdb_query(source, get_job_sql(job))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert _row_multiset(actual) == _row_multiset(expected)


def list_parquet_files(location):
    """Return the sorted relative paths of the Parquet part files under ``location``."""
    root = Path(str(location).removeprefix("file:"))
    return sorted(str(path.relative_to(root)) for path in root.rglob("part-*.parquet"))
