"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Return true if none of the named columns is null."""
    return reduce(operator.and_, (isnotnull(name) for name in names))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns; null if any of them is null."""
    return reduce(operator.add, columns)


def map_key_to_value(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Build a CASE WHEN expression that maps ``key`` to a column or literal; null for keys not in ``mapping``."""
    key = as_column(key)
    (first_key, value), *remaining_items = mapping.items()
    case_expr = when(key == first_key, value)
    for case_key, value in remaining_items:
        case_expr = case_expr.when(key == case_key, value)
    return case_expr


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
