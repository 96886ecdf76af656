"""Product lifecycle reports: launch cohorts, sales gaps, loss streaks and portfolio changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    month,
    row_number,
    struct,
    trunc,
    year,
)

from tallyhouse.functions.money import count_and_total, total
from tallyhouse.functions.periods import (
    FIRST_YEAR,
    LAST_YEAR,
    PERIOD_COLUMNS,
    Period,
    first_day_of,
    month_of,
    period_number,
    quarter,
    year_of,
)
from tallyhouse.lines import CONTRIBUTION
from tallyhouse.operators.dimensions import select_product_states
from tallyhouse.operators.ledger import SKU_MONTH
from tallyhouse.operators.series import (
    filter_valid_periods,
    aggregate_monthly_totals,
    monthly_window,
)
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_books, read_products, read_sales
from tallyhouse.sources.tables import REVISIONS_TABLE, read_table, union_by_name


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into cohorts by quarter of first sale, with active SKUs and sales by months since launch."""
    active_df = aggregate_monthly_totals(
        read_sales(spark, data_dir), ["sku_code"]
    ).where(col("amount") > 0)
    with_launch_df = active_df.withColumn(
        "launch", F.min("period").over(Window.partitionBy("sku_code"))
    )
    cohorts_df = with_launch_df.groupBy(
        year_of("launch").alias("launch_year"),
        quarter(month_of("launch")).alias("launch_quarter"),
        (col("period") - col("launch")).cast("int").alias("age_months"),
    ).agg(count("*").alias("active_skus"), total().alias("amount"))
    cohort_size = first("active_skus").over(
        Window.partitionBy("launch_year", "launch_quarter").orderBy("age_months")
    )
    return cohorts_df.select(
        "launch_year",
        "launch_quarter",
        "age_months",
        cohort_size.alias("cohort_skus"),
        "active_skus",
        "amount",
    )


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive months in which a product has no sales rows, indicating stock-outs or missing sheets."""
    monthly_sales_df = aggregate_monthly_totals(
        read_sales(spark, data_dir), ["sku_code"]
    )
    period = col("period")
    next_period = col("resumed")
    return (
        monthly_sales_df.withColumn(
            "resumed", lead(period).over(monthly_window("sku_code"))
        )
        .where(next_period > period + 1)
        .select(
            "sku_code",
            first_day_of(period + 1).alias("gap_start"),
            first_day_of(next_period - 1).alias("gap_end"),
            (next_period - period - 1).cast("int").alias("months"),
        )
    )


def loss_making_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find products with negative contribution for at least ``min_months`` consecutive months."""
    books = read_books(spark, data_dir)
    losses_df = filter_valid_periods(books.statements).where(
        col(CONTRIBUTION.column) < 0
    )
    # Gaps and islands: the period minus the row number is constant within a streak.
    streak_id = col("period") - row_number().over(monthly_window("sku_code"))
    streaks_df = (
        losses_df.withColumn("streak", streak_id)
        .groupBy("sku_code", "streak")
        .agg(
            first_day_of(F.min("period")).alias("streak_start"),
            first_day_of(F.max("period")).alias("streak_end"),
            count("*").cast("int").alias("months"),
            total(CONTRIBUTION.column).alias("total_loss"),
        )
        .where(col("months") >= min_months)
    )
    return join_products(streaks_df, books.products).drop(
        "streak", "brand_portfolio_type"
    )


def aggregate_sales_by_portfolio(
    sales_df: DataFrame, products_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the portfolio as of the start of the month and by the current portfolio.

    Sales and revisions are each reduced to one row per SKU and month, then unioned and windowed,
    which avoids joining each sale to every version of its product.
    """
    product_history_df = union_by_name(
        [select_product_states(revisions_df), products_df]
    )
    latest_state = F.max(
        struct("changed_at", "revision_id", "brand_portfolio_type")
    ).alias("state")
    states_df = product_history_df.groupBy(
        "sku_code", _first_period_on_or_after(col("changed_at")).alias("period")
    ).agg(latest_state)
    monthly_sales_df = filter_valid_periods(
        sales_df.groupBy(*SKU_MONTH).agg(*count_and_total())
    )

    portfolio_windows = {
        "portfolio_then": monthly_window("sku_code"),
        "portfolio_now": Window.partitionBy("sku_code"),
    }
    return (
        union_by_name([monthly_sales_df, states_df])
        .withColumns(
            {
                name: F.max("state").over(window)["brand_portfolio_type"]
                for name, window in portfolio_windows.items()
            }
        )
        .where(isnotnull("row_count"))
        .groupBy(*PERIOD_COLUMNS, *portfolio_windows)
        .agg(
            F.sum("row_count").alias("sales_rows"),
            count("sku_code").alias("skus"),
            total().alias("amount"),
        )
    )


def sales_by_portfolio_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by each product's point-in-time portfolio and its current portfolio."""
    revisions_df = read_table(spark, data_dir, REVISIONS_TABLE)
    return aggregate_sales_by_portfolio(
        read_sales(spark, data_dir), read_products(spark, data_dir), revisions_df
    )


def _first_period_on_or_after(timestamp: Column) -> Column:
    """Return the first period starting at or after ``timestamp``, or the earliest valid period if it is null."""
    month_start = trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")
    period = period_number(year(timestamp), month(timestamp)) + (
        timestamp > month_start
    ).cast("int")
    return least(
        greatest(period, lit(Period(FIRST_YEAR, 1).number)),
        lit(Period(LAST_YEAR + 1, 1).number),
    )
