"""Scratch storage for intermediate tables, kept in a shared folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmart.errors import ConfigurationError
from feedmart.sources.folders import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Scratch folders allocated in the calling thread's innermost `temporary_scratch` block.
_SCOPED_SCRATCH_FOLDERS: ContextVar[list[Location]] = ContextVar("made_in_block")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder in the checkpoint directory."""
    app_folder_name = f"feedmart-{spark.sparkContext.applicationId}"
    folder = (
        Location(spark, get_checkpoint_dir(spark))
        / app_folder_name
        / f"{prefix}-{uuid4().hex}"
    )
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit.

    DataFrames are lazy and may read those folders, so all actions on them must run inside the block.
    """
    scratch_folders: list[Location] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scratch_folders:
            folder.delete()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a row-based checkpoint, Parquet allows downstream column pruning and gives the planner
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='feedmart-')}"
