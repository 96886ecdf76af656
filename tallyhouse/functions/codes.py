"""Product code parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

from tallyhouse.functions.columns import ColumnOrName


def extract_sku_number(code: ColumnOrName = "sku_code") -> Column:
    """Extract the first digit sequence of a free-form product code as the SKU; null if absent or it overflows INT."""
    return regexp_substr(code, lit("[0-9]+")).try_cast("int")
