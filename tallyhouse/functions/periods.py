"""Helpers for monthly accounting periods. By default they read the ``year`` and ``month`` columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, dayofmonth, floor, lit, make_date, when

from tallyhouse.functions.columns import ColumnOrName, as_column

PERIOD_COLUMNS = ("year", "month")

# Limits a time series of valid periods to 1,200 rows, which bounds the size of any window over it.
FIRST_YEAR, LAST_YEAR = 2000, 2099

# A period closes at the start of this day of the following month.
CLOSING_DAY = 15


class Period(NamedTuple):
    """A year and month as posted; either may be null or out of range."""

    year: int | None
    month: int | None

    @property
    def number(self) -> int:
        """The month index, computed the same way as :func:`period_number`."""
        return self.year * 12 + self.month - 1


def is_valid_period() -> Column:
    """Return true for months 1 to 12 of the years 2000 to 2099; false or null otherwise."""
    return col("year").between(FIRST_YEAR, LAST_YEAR) & col("month").between(1, 12)


def period_number(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return the months since January of year 0, so consecutive months differ by 1 across year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def year_of(period_num: ColumnOrName) -> Column:
    """Return the year of a :func:`period_number`."""
    return floor(as_column(period_num) / 12).cast("int")


def month_of(period_num: ColumnOrName) -> Column:
    """Return the month (1 to 12) of a :func:`period_number`."""
    return (as_column(period_num) % 12 + 1).cast("int")


def first_day_of(period_num: ColumnOrName) -> Column:
    """Return the start date of a :func:`period_number`."""
    return make_date(year_of(period_num), month_of(period_num), lit(1))


def quarter(month: ColumnOrName = "month") -> Column:
    """Return the calendar quarter; null outside months 1 to 12."""
    return _month_to_subperiod(as_column(month), months=3)


def half_year(month: ColumnOrName = "month") -> Column:
    """Return 1 for January to June and 2 for July to December; null outside months 1 to 12."""
    return _month_to_subperiod(as_column(month), months=6)


def months_until(timestamp: ColumnOrName) -> Column:
    """Return the number of calendar months from the row's period to the month of ``timestamp``."""
    return period_number(F.year(timestamp), F.month(timestamp)) - period_number()


def is_after_close(timestamp: ColumnOrName = "arrived_at") -> Column:
    """Return true if the row's period was already closed at ``timestamp``."""
    lag_months = months_until(timestamp)
    return (lag_months > 1) | (
        (lag_months == 1) & (dayofmonth(timestamp) >= CLOSING_DAY)
    )


def _month_to_subperiod(month: Column, months: int) -> Column:
    return when(month.between(1, 12), ceil(month / months).cast("int"))
