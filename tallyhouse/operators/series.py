"""Monthly and yearly time series. After aggregation, each key has too few rows to skew a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    try_add,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import TOTAL_TYPE, or_zero, total
from tallyhouse.functions.periods import (
    PERIOD_COLUMNS,
    is_valid_period,
    month_of,
    period_number,
    year_of,
)
from tallyhouse.operators.star import join_brand


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``period``."""
    return Window.partitionBy(*keys).orderBy("period")


def filter_valid_periods(df: DataFrame) -> DataFrame:
    """Keep rows with a valid period and add the period number as ``period``."""
    return df.where(is_valid_period()).withColumn("period", period_number())


def aggregate_monthly_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``amount`` by non-null ``keys`` and valid period, adding the period number as ``period``."""
    return filter_valid_periods(
        df.where(all_not_null(*keys))
        .groupBy(*keys, *PERIOD_COLUMNS)
        .agg(total().alias("amount"))
    )


def aggregate_monthly_brand_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum sales by brand and valid period, pre-aggregating by SKU before the brand lookup."""
    return aggregate_monthly_totals(
        join_brand(aggregate_monthly_totals(sales, ["sku_code"]), products),
        ["short_brand"],
    )


def fill_missing_months(monthly_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill the gaps between each key's first and last month with rows whose ``amount`` is 0."""
    period = col("period")
    end_period = coalesce(lead(period).over(monthly_window(*keys)) - 1, period)
    months = monthly_totals.withColumn("span", sequence(period, end_period))
    months = months.select(
        *keys, "amount", posexplode("span").alias("offset", "period")
    )
    amount = or_zero(when(col("offset") == 0, col("amount"))).alias("amount")
    return months.select(
        *keys,
        year_of(period).alias("year"),
        month_of(period).alias("month"),
        amount,
        period,
    )


def aggregate_with_prior_year(
    df: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Sum ``amount_columns`` by ``keys`` and year, adding the prior year's totals as ``prior_<name>``.

    A row is returned if either year has data; the totals for a year without data are null.
    """
    yearly_df = df.groupBy(*keys, "year").agg(
        struct(*(total(name).alias(name) for name in amount_columns)).alias("now")
    )
    shifted_df = yearly_df.select(
        *keys, "year", "now", explode(lit([0, 1])).alias("shift")
    )
    year_over_year_df = shifted_df.groupBy(
        *keys, try_add("year", "shift").alias("year")
    ).agg(
        *(
            F.max(when(col("shift") == shift, col("now")[name]))
            .cast(TOTAL_TYPE)
            .alias(prefix + name)
            for shift, prefix in enumerate(("", "prior_"))
            for name in amount_columns
        )
    )
    return year_over_year_df.where(isnotnull("year"))
