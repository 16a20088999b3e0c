"""Working directories on shared storage, so that data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runtally import filesystem

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="runtally-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/runtally/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new path on shared storage."""
    return output.rstrip("/") if output else new_folder(spark, job_name)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary directory and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    folder = new_folder(spark, "scratch")
    filesystem.create_temporary_folder(spark, folder)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. They must not be read afterwards."""
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            filesystem.remove_temporary_folder(spark, folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a :func:`scratch_folder`, by default a new one, and read them back.

    This truncates the lineage and lets Spark plan later joins using the table's actual size.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_counting(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count all rows, or those matching ``condition``, in the same pass."""
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if condition is None else condition).alias(
        "rows"
    )
    return materialize(rows.observe(observation, count_expr)), observation.get["rows"]
