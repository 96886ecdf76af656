"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPED_TEMP_PATHS: ContextVar[list[tuple] | None] = ContextVar(
    "working_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{purpose}-{uuid.uuid4().hex}"


def new_scoped_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is deleted when the enclosing :func:`working_tables` block, or the application, exits."""
    parent_dir = new_scratch_path(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, parent_dir)
    file_system.mkdirs(hadoop_path)
    scoped_paths = _SCOPED_TEMP_PATHS.get()
    if scoped_paths is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append((file_system, hadoop_path))
    return f"{parent_dir}/{purpose}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the checkpoint directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. The table is deleted
    when the enclosing :func:`working_tables` block exits, or on application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_scoped_temp_path(spark, "rows")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the temporary tables that :func:`materialize` creates in this block, so streams don't accumulate them."""
    scoped_paths: list[tuple] = []
    token = _SCOPED_TEMP_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_TEMP_PATHS.reset(token)
        for file_system, hadoop_path in scoped_paths:
            file_system.delete(hadoop_path, True)


def stored(
    step: Callable[..., DataFrame], store: Callable = materialize
) -> Callable[..., DataFrame]:
    """Wrap ``step`` to materialize its result with ``store``, then delete its intermediate temporary tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with working_tables():
            return outer_context.run(store, step(*args, **kwargs))

    return wrapper
