"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    rint,
    signum,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")

# Below this many cents, the floating-point error of a share computed in doubles is under 0.0001 cents.
_MAX_DOUBLE_SAFE_CENTS = 1e11

# Amounts below this limit fit in a 64-bit integer when converted to cents.
_MAX_AMOUNT_AS_CENTS = Decimal(9 * 10**16)


def or_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def total(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts matching ``where``; 0 if none match or all are null."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return or_zero(F.sum(filtered_amount)).cast(TOTAL_TYPE)


def count_and_total() -> list[Column]:
    """Return aggregate expressions for a group's ``row_count`` and total ``amount``."""
    return [count("*").alias("row_count"), total().alias("amount")]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double; null if either is null or ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a single amount to integer cents. Aggregated totals may overflow."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents).cast("bigint") * CENT


def integer_divide(amount: Column, unit: Decimal) -> Column:
    """Integer-divide ``amount`` by ``unit``. Decimal division is slow, so it is only used for very large amounts."""
    quotient = call_function("div", to_cents(amount), lit(int(unit / CENT)))
    return when(F.abs(amount) < _MAX_AMOUNT_AS_CENTS, quotient).otherwise(
        call_function("div", amount, lit(unit))
    )


def prorate_with_remainder(
    amount: Column, weight: Column, total_weight: Column
) -> tuple[Column, Column]:
    """Return ``amount * weight / total_weight`` truncated to cents, and the remainder of ``amount * weight``.

    Spark's decimal division rounds to six decimal places, which can change a later rounding to cents.
    Subtracting the remainder first makes the division exact.
    """
    product = try_multiply(amount, weight)
    remainder = try_mod(product, total_weight * CENT)
    return try_divide(product - remainder, total_weight).cast(TOTAL_TYPE), remainder


def prorate(
    amount: ColumnOrName, weight: ColumnOrName, total_weight: ColumnOrName
) -> Column:
    """Return ``amount * weight / total_weight``, rounded exactly to cents (half away from zero).

    Uses doubles as a fast path and falls back to slower decimal division only when the result is very
    large or close to a half-cent boundary. Returns null if any input is null or ``total_weight`` is 0.
    """
    amount = as_column(amount)
    weight = as_column(weight)
    total_weight = as_column(total_weight)
    approx_cents = amount.cast("double") * safe_divide(weight, total_weight) * 100
    rounded_cents = rint(approx_cents)
    needs_exact = (F.abs(approx_cents) >= _MAX_DOUBLE_SAFE_CENTS) | (
        F.abs(approx_cents - rounded_cents) > 0.499
    )

    share, remainder = prorate_with_remainder(amount, weight, total_weight)
    should_round_up = F.abs(remainder) * 2 >= F.abs(total_weight * CENT)
    exact_share = when(
        should_round_up, share + from_cents(signum(approx_cents))
    ).otherwise(share)
    return when(needs_exact, exact_share).otherwise(from_cents(rounded_cents))
