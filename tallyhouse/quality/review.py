"""Outlier detection and audit sampling of individual postings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_multiply

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    TOTAL_TYPE,
    from_cents,
    to_cents,
    total,
    integer_divide,
)
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.plans.books import read_postings
from tallyhouse.plans.profit import extract_ledger
from tallyhouse.sources.tables import union_by_name
from tallyhouse.storage.scratch import materialize

MIN_POSTINGS_FOR_OUTLIERS = 8

# Sort order of the running total within a delivery.
_AUDIT_SORT_COLUMNS = ("year", "month", "gl_code_sap", "sku_code", "amount")


def find_outliers(postings_df: DataFrame, deviations: int) -> DataFrame:
    """Return postings more than ``deviations`` median absolute deviations from the exact median of their feed and SKU."""

    def add_deviation_stats(df: DataFrame, sku_window: GroupWindow) -> DataFrame:
        df = sku_window.median(
            df, "amount", "median_amount", min_rows=MIN_POSTINGS_FOR_OUTLIERS
        )
        df = df.withColumn(
            "deviation", F.abs(to_cents("amount") - to_cents("median_amount"))
        )
        return sku_window.median(
            df.where(isnotnull("median_amount")), "deviation", "usual_deviation"
        )

    columns = ["source", "sku_code", "delivery_id", "year", "month", "amount"]
    valid_df = postings_df.where(all_not_null("sku_code", "amount")).select(columns)
    median_deviation = col("usual_deviation")
    return (
        apply_per_group(valid_df, ["source", "sku_code"], add_deviation_stats)
        .where(
            (median_deviation > 0)
            & (col("deviation") > try_multiply(median_deviation, lit(deviations)))
        )
        .select(
            *columns,
            "median_amount",
            from_cents(median_deviation).cast(TOTAL_TYPE).alias("median_deviation"),
        )
    )


def posting_outliers(
    spark: SparkSession, data_dir: str, deviations: int = 20
) -> DataFrame:
    """Return postings that are outliers for their product and feed, such as misplaced decimal points."""
    return find_outliers(read_postings(spark, data_dir), deviations)


def select_monetary_unit_sample(
    postings_df: DataFrame, first_point: Decimal, interval: Decimal
) -> DataFrame:
    """Select the postings where a feed's running total reaches ``first_point`` or each ``interval`` after it.

    The running total is computed over delivery totals first. Each delivery then gets an opening balance
    row with the sum of all earlier deliveries, so postings only need to be sorted within their delivery.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval")
    delivery_keys = ["source", "delivery_id"]
    abs_amount = col("size")
    running_total = col("running_total")

    def build_opening_balances(
        totals_df: DataFrame, feed_window: GroupWindow
    ) -> DataFrame:
        cumulative_df = feed_window.running_sum(
            totals_df, ["delivery_id"], running_total=abs_amount
        )
        return cumulative_df.select(
            *delivery_keys,
            (running_total - abs_amount).alias("size"),
            lit(False).alias("is_posting"),
        )

    def add_running_total(df: DataFrame, delivery_window: GroupWindow) -> DataFrame:
        return delivery_window.running_sum(
            df, ["is_posting", *_AUDIT_SORT_COLUMNS], running_total=abs_amount
        )

    def count_sampling_points(amount: Column) -> Column:
        return integer_divide(amount + (interval - first_point), interval)

    nonzero_df = postings_df.where(col("amount") != 0).select(
        *delivery_keys, *_AUDIT_SORT_COLUMNS, F.abs("amount").alias("size")
    )
    delivery_totals_df = materialize(
        nonzero_df.groupBy(*delivery_keys).agg(total("size").alias("size"))
    )
    combined_df = union_by_name(
        [
            apply_per_group(delivery_totals_df, ["source"], build_opening_balances),
            nonzero_df.withColumn("is_posting", lit(True)),
        ]
    )
    return (
        apply_per_group(combined_df, delivery_keys, add_running_total)
        .withColumn(
            "hits",
            count_sampling_points(running_total)
            - count_sampling_points(running_total - abs_amount),
        )
        .where(col("is_posting") & (col("hits") > 0))
        .select("source", "running_total", "delivery_id", *_AUDIT_SORT_COLUMNS, "hits")
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    first_point: Decimal = Decimal("12500.00"),
    interval: Decimal = Decimal("50000.00"),
) -> DataFrame:
    """Return a deterministic monetary-unit sample of postings; larger amounts are more likely to be selected."""
    return select_monetary_unit_sample(
        extract_ledger(spark, data_dir), first_point, interval
    )
