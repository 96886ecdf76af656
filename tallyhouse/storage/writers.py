"""Helpers for writing partitioned output without first shuffling or sorting by the partition columns."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.groups import estimate_num_partitions

_MAX_TASKS_FOR_REPARTITION = 2

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Covers five years of monthly partitions. A task that exceeds this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64

_LOCK = threading.Lock()
_ACTIVE_WRITE_SESSIONS: list[SparkSession] = []


def should_repartition(df: DataFrame) -> bool:
    """Return True if ``df`` is small enough that a shuffle costs less than writing many small files."""
    return estimate_num_partitions(df) <= _MAX_TASKS_FOR_REPARTITION


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep one file open per partition instead of buffering all rows.

    A limit already configured on the session is respected. Safe to use from multiple threads.
    """
    with _LOCK:
        manages_conf = (
            spark in _ACTIVE_WRITE_SESSIONS
            or spark.conf.get(_MAX_OPEN_FILES_KEY, None) is None
        )
        if manages_conf:
            spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
            _ACTIVE_WRITE_SESSIONS.append(spark)
    try:
        yield
    finally:
        if manages_conf:
            with _LOCK:
                _ACTIVE_WRITE_SESSIONS.remove(spark)
                if spark not in _ACTIVE_WRITE_SESSIONS:
                    spark.conf.unset(_MAX_OPEN_FILES_KEY)
