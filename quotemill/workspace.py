"""Fault-tolerant storage for intermediate results.

All data is written under `spark.checkpoint.dir`, a directory shared by all cluster nodes, so it survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import QuotemillError
from quotemill.sources import files

_created_dirs: ContextVar[list[str] | None] = ContextVar("folders_made", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise QuotemillError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return context.getCheckpointDir()


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scratch_dirs := _created_dirs.get()) is not None:
        scratch_dirs.append(path)
    return path


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a unique database that isolates this run's views from other runs, and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    location = allocate_scratch_dir(spark, prefix).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `allocate_scratch_dir` allocated inside the `with` block.

    DataFrames may read from those directories, so save or show results before the block ends.
    """
    scratch_dirs: list[str] = []
    token = _created_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _created_dirs.reset(token)
        for path in scratch_dirs:
            files.remove_owned_path(spark, path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating their lineage."""
    path = allocate_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block so that multiple actions can reuse them.

    Lineage is preserved, so lost blocks are recomputed. An already cached DataFrame is left unchanged.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
