"""Strict parsing of manually entered text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, when

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.money import AMOUNT_TYPE

MAX_TEXT_LENGTH = 255

# Accepted format for each numeric type. Stricter than Spark's cast, which also accepts 1e3 or +5.
_NUMBER_PATTERNS = {
    AMOUNT_TYPE: r"\A *-?[0-9]+(\.[0-9]+)? *\z",
    "int": r"\A *-?[0-9]+ *\z",
}


def is_too_long(text: ColumnOrName) -> Column:
    return length(text) > MAX_TEXT_LENGTH


def parse_as_type(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as a string, int or amount. Invalid numbers become null; amounts are rounded to cents."""
    text = as_column(text)
    if data_type == "string":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def get_parse_error(text: ColumnOrName, data_type: str) -> Column:
    """Return the parse error for ``text``: ``malformed``, ``overflow`` or ``too_long``; null if there is none."""
    text = as_column(text)
    if data_type == "string":
        return when(is_too_long(text), "too_long")
    return when(~text.rlike(_NUMBER_PATTERNS[data_type]), "malformed").when(
        text.isNotNull() & text.try_cast(data_type).isNull(), "overflow"
    )
