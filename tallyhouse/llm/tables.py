"""Helpers for content keys, scratch tables, and joining results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import scratch

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

OutputColumnsFn = Callable[[Column], Mapping[str, Column]]


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a string column as UTF-8, mapping null to empty bytes."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def fingerprint(*values: ColumnOrName) -> Column:
    """Return a 128-bit hash of the values, treating null as the empty string.

    Results are keyed by content rather than by id, so ids may be null or duplicated.
    """
    if len(values) > 1:
        return fingerprint(concat(*map(fingerprint, values)))
    return substring(
        unhex(sha2(to_utf8_bytes(as_column(values[0]).cast("string")), 256)), 1, 16
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table in the shared directory and clean up its shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return scratch.materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result with :func:`store`, then delete its intermediate scratch tables."""
    return scratch.stored(step, store)


def extend(
    docs: DataFrame, result: Column, outputs_fn: OutputColumnsFn | None = None
) -> DataFrame:
    """Add the fields of the ``result`` struct to ``docs``, or the columns ``outputs_fn`` derives from it if given."""
    result_col = unique_column_name(docs, "_result")
    return _expand_struct(docs.withColumn(result_col, result), result_col, outputs_fn)


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    outputs_fn: OutputColumnsFn | None = None,
) -> DataFrame:
    """Like :func:`extend`, but left join ``results`` on its unique ``key`` column. Unmatched rows get a null result."""
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_result")
    result_structs = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    return _expand_struct(
        lookup_join(docs.withColumn(key_col, key), result_structs, [key_col]).drop(
            key_col
        ),
        result_col,
        outputs_fn,
    )


def remove_lines(text: ColumnOrName, line_indices: Column) -> Column:
    """Remove the lines at the given 0-based indices. The text is unchanged if ``line_indices`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(line_indices.isNull(), as_column(text)).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def _expand_struct(
    rows: DataFrame, struct_col: str, outputs_fn: OutputColumnsFn | None
) -> DataFrame:
    result = col(struct_col)
    columns = (
        outputs_fn(result)
        if outputs_fn
        else {field: result[field] for field in rows.schema[struct_col].dataType.names}
    )
    return rows.withColumns(dict(columns)).drop(struct_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name
