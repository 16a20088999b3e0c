"""Read and describe catalog tables by qualified or unqualified name."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableLayout:
    """Storage metadata for a catalog table. Option names are lowercase."""

    location: str
    is_managed: bool
    partition_columns: list[str]
    options: dict[str, str]


def table_scan(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a catalog table.

    A session caches file listings, so without the refresh it would miss files that another
    application has added since the table was last read.
    """
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def describe_table(spark: SparkSession, table_name: str) -> TableLayout:
    """Return a table's storage metadata. Raise if the table does not exist or is a view."""
    statement = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
    metadata = json.loads(spark.sql(statement, args={"name": table_name}).first()[0])
    if "location" not in metadata:
        raise ValueError(f"{table_name} is not a stored table")
    options = metadata.get("storage_properties", {})
    return TableLayout(
        location=metadata["location"],
        is_managed=metadata["type"] == "MANAGED",
        partition_columns=metadata.get("partition_columns", []),
        options={key.lower(): value for key, value in options.items()},
    )
