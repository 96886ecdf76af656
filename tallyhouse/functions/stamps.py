"""Validity timestamps for product versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index

from tallyhouse.functions.columns import ColumnOrName, as_column

VALID_FROM = "st_date_portfolio"
VALID_TO = "end_date_portfolio"

# Sentinel valid-to timestamp that marks the current version.
OPEN_END_TIMESTAMP = datetime(9999, 1, 1, 1, 1, 24)

# Valid-from timestamp for jobs called without a load time. It is fixed to keep reruns deterministic;
# the CLI passes the current time instead.
DEFAULT_LOAD_TIME = datetime(2024, 8, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, unaffected by the system and session time zones."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, since the open-end sentinel is out of range for clients such as pandas."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
