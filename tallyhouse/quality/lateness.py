"""Reports on how late-arriving postings affect past months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.money import count_and_total, safe_divide, total
from tallyhouse.functions.periods import (
    PERIOD_COLUMNS,
    is_after_close,
    is_valid_period,
    months_until,
)
from tallyhouse.operators.ledger import BRAND_MONTH
from tallyhouse.operators.profit import build_derived_rows
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import Books
from tallyhouse.sources.layouts import FEEDS
from tallyhouse.sources.tables import read_extracts, read_feeds, union_by_name


def late_posting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative postings per feed and month by arrival lag, to assess when a month is complete."""
    feeds = read_feeds(spark, data_dir, *FEEDS).where(is_valid_period())
    lag = months_until("arrived_at").cast("int").alias("lag_months")
    period_window = Window.partitionBy("source", *PERIOD_COLUMNS)
    return (
        feeds.groupBy("source", *PERIOD_COLUMNS, lag)
        .agg(*count_and_total())
        .withColumn(
            "cumulative_amount",
            F.sum("amount").over(period_window.orderBy("lag_months")),
        )
        .withColumn(
            "completion",
            safe_divide("cumulative_amount", F.sum("amount").over(period_window)),
        )
    )


def restatement_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in each brand's monthly profit lines since the month-end close."""
    extracts = read_extracts(spark, data_dir).where(is_valid_period())
    current_books = Books(extracts)
    books_at_close = Books(extracts.where(~is_after_close()))
    snapshots = {"amount_at_close": books_at_close, "amount_now": current_books}
    derived_rows = union_by_name(
        build_derived_rows(books.line_totals, {name: books.formulas})
        for name, books in snapshots.items()
    )
    return (
        join_products(derived_rows, current_books.products)
        .groupBy(*BRAND_MONTH, "line")
        .agg(*(total(where=col("preset") == name).alias(name) for name in snapshots))
        .withColumn("restatement", col("amount_now") - col("amount_at_close"))
        .where(col("restatement") != 0)
    )
