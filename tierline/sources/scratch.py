"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierline.errors import TierlineError
from tierline.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. The checkpoint setting is optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise TierlineError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, valid for the enclosing `scratch_scope` or, without one, the Spark application."""
    folder = _scratch_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder.location}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they don't accumulate in a long-running job."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, for repeated or iterative use.

    Unlike caching, this truncates the lineage, allows column pruning for each reader and gives the
    planner accurate size statistics.
    """
    location = scratch_location(rows.sparkSession, "step")
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
