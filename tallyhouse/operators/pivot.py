"""Pivot conditional totals into columns in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.money import (
    TOTAL_TYPE,
    from_cents,
    or_zero,
    to_cents,
    integer_divide,
)

_AMOUNT_SPLIT_BASE = Decimal(10_000_000)


def pivot_totals(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and sum ``amount`` into one column per named condition.

    A column is null if no rows match, and 0 if all matching rows have null amounts. Spark sums
    integers several times faster than wide decimals, so amounts are split into multiples of ten
    million and a remainder in cents. The result is exact for up to nine billion worst-case rows per key.
    """
    amount = or_zero("amount")
    is_below_base = F.abs(amount) < _AMOUNT_SPLIT_BASE
    amount_parts = {
        "_blocks": when(is_below_base, 0).otherwise(
            integer_divide(amount, _AMOUNT_SPLIT_BASE)
        ),
        "_cents": when(is_below_base, to_cents(amount)).otherwise(
            to_cents(amount % _AMOUNT_SPLIT_BASE)
        ),
    }

    def sum_where(condition: Column) -> Column:
        blocks, cents = (F.sum(when(condition, col(part))) for part in amount_parts)
        return (blocks * _AMOUNT_SPLIT_BASE + from_cents(cents)).cast(TOTAL_TYPE)

    totals = [
        sum_where(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.withColumns(amount_parts).groupBy(*keys).agg(*totals)
