"""Key constraint checks. Parquet tables do not enforce constraints, so loads validate them before writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull


class ConstraintError(ValueError):
    """Raised when rows can't be written because their key is null or duplicated."""


def find_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows that violate ``NOT NULL`` on ``key``."""
    return df.where(isnull(key))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values that violate ``UNIQUE`` on ``key``, with their row count in ``copies``."""
    key_counts = df.where(isnotnull(key)).groupBy(key).agg(count("*").alias("copies"))
    return key_counts.where(col("copies") > 1)


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise :class:`ConstraintError` unless ``key`` is non-null and unique."""
    violation = df.groupBy(key).count().where(isnull(key) | (col("count") > 1)).first()
    if violation is not None:
        reason = "is null" if violation[key] is None else f"repeats {violation[key]!r}"
        raise ConstraintError(f"{key} must be filled and unique, but {reason}")
