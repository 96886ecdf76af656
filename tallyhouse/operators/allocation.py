"""Allocate brand-level advertising spend to products in proportion to sales.

Sales can be heavily skewed towards one brand-month. Totals are therefore aggregated and joined
back rather than computed over a window, which would shuffle all of that key's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    AMOUNT_TYPE,
    CENT,
    TOTAL_TYPE,
    from_cents,
    prorate,
    safe_divide,
    prorate_with_remainder,
    total,
)
from tallyhouse.functions.periods import month_of, year_of
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import BRAND_MONTH, SKU_MONTH
from tallyhouse.operators.series import aggregate_monthly_totals
from tallyhouse.operators.star import join_brand
from tallyhouse.storage.scratch import materialize


def compute_brand_totals(branded_sales: DataFrame) -> DataFrame:
    """Sum sales per brand-month as ``brand_total``, which is null if all amounts are null."""
    return branded_sales.groupBy(*BRAND_MONTH).agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("brand_total")
    )


def compute_sales_shares(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sale of a known product with its ``share`` of the brand-month total."""
    branded_sales = join_brand(sales, products)
    return lookup_join(
        branded_sales, compute_brand_totals(branded_sales), BRAND_MONTH
    ).withColumn("share", safe_divide("amount", "brand_total"))


def join_spend_to_sales(
    sales: DataFrame, spend: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each spend row to every sale in its brand-month, adding ``sales`` and ``brand_total``."""
    branded_sales = join_brand(sales.select(*SKU_MONTH, "amount"), products).where(
        all_not_null(*BRAND_MONTH)
    )
    spend_pools = lookup_join(
        spend.select(*BRAND_MONTH, "gl_code_sap", "amount"),
        compute_brand_totals(branded_sales),
        BRAND_MONTH,
        "inner",
    )
    # Spend is much smaller than sales, so a shuffle hash join can stream the sales side without sorting it.
    return lookup_join(
        branded_sales.withColumnRenamed("amount", "sales"),
        spend_pools.hint("shuffle_hash"),
        BRAND_MONTH,
        "inner",
    )


def allocate_spend(
    sales: DataFrame, spend: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one ledger entry, rounded to cents, for each pair of spend row and sale in a brand-month.

    Rounding is per entry, so totals can't be derived from pre-aggregated sales. A brand-month has
    few spend rows, so the output grows linearly with sales. Months with zero net sales produce no
    entries; see :func:`unallocated`.
    """
    matched_df = join_spend_to_sales(sales, spend, products).where(
        col("brand_total") != 0
    )
    amount = prorate("amount", "sales", "brand_total").try_cast(AMOUNT_TYPE)
    return matched_df.select(
        "gl_code_sap",
        amount.alias("amount"),
        "year",
        "month",
        "sku_code",
        "short_brand",
    )


def unallocated(sales: DataFrame, spend: DataFrame, products: DataFrame) -> DataFrame:
    """Return the spend rows that :func:`allocate_spend` cannot allocate, with a ``reason`` column."""
    known_brands = products.select(
        "short_brand", lit(True).alias("is_known")
    ).distinct()
    sku_sales = sales.groupBy(*SKU_MONTH).agg(F.sum("amount").alias("amount"))
    brand_totals = compute_brand_totals(join_brand(sku_sales, products)).withColumn(
        "has_sales", lit(True)
    )
    flagged_spend = lookup_join(
        lookup_join(spend, known_brands, ["short_brand"]), brand_totals, BRAND_MONTH
    )
    return flagged_spend.select(
        *spend.columns, _unallocated_reason().alias("reason")
    ).where(isnotnull("reason"))


def _unallocated_reason() -> Column:
    return (
        when(~all_not_null(*BRAND_MONTH), "missing_key")
        .when(isnull("is_known"), "unknown_brand")
        .when(isnull("has_sales"), "no_sales")
        .when(isnull("brand_total") | (col("brand_total") == 0), "zero_sales")
    )


def apportion_spend(
    sales: DataFrame, spend: DataFrame, products: DataFrame
) -> DataFrame:
    """Split each brand-month's spend per account across SKUs with positive sales, preserving the exact total.

    Uses the largest remainder method: amounts are rounded down and leftover cents go to the largest remainders.
    """
    pool_keys = (*BRAND_MONTH, "gl_code_sap")
    sku_sales = (
        sales.groupBy(*SKU_MONTH).agg(total().alias("amount")).where(col("amount") > 0)
    )
    branded_sales = join_brand(sku_sales, products).where(all_not_null(*BRAND_MONTH))
    spend_pools = lookup_join(
        spend.groupBy(*pool_keys).agg(total().alias("spend")),
        compute_brand_totals(branded_sales),
        BRAND_MONTH,
        "inner",
    )
    base_amount, remainder = prorate_with_remainder(
        F.abs("spend"), col("amount"), col("brand_total")
    )
    allocations = lookup_join(branded_sales, spend_pools, BRAND_MONTH, "inner").select(
        *pool_keys,
        "sku_code",
        "spend",
        base_amount.alias("piece"),
        remainder.alias("remainder"),
    )
    return apply_per_group(
        materialize(allocations), pool_keys, _distribute_remainder
    ).select(*pool_keys, "sku_code", "amount")


def _distribute_remainder(pieces: DataFrame, pools: GroupWindow) -> DataFrame:
    ranked_df = pools.running_sum(pieces, [desc("remainder"), "sku_code"], place=lit(1))
    ranked_df = pools.aggregate(ranked_df, handed_out=F.sum("piece"))
    should_round_up = from_cents("place") <= F.abs("spend") - col("handed_out")
    abs_amount = when(should_round_up, col("piece") + CENT).otherwise(col("piece"))
    return ranked_df.withColumn(
        "amount", when(col("spend") < 0, -abs_amount).otherwise(abs_amount)
    )


def carry_forward(sales: DataFrame, spend: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate spend from months without net sales to the brand's next month with non-zero net sales."""
    brand_period_keys = ["short_brand", "period"]
    sku_sales = materialize(
        join_brand(aggregate_monthly_totals(sales, ["sku_code"]), products)
    )
    brand_totals = (
        sku_sales.groupBy(*brand_period_keys)
        .agg(total().alias("brand_total"))
        .where(col("brand_total") != 0)
    )
    monthly_spend = aggregate_monthly_totals(spend, ["short_brand"]).select(
        *brand_period_keys, col("amount").alias("spend")
    )

    later_months_window = (
        Window.partitionBy("short_brand")
        .orderBy(desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_sales_month = F.min(
        when(isnotnull("brand_total"), struct("period", "brand_total"))
    ).over(later_months_window)
    carried_spend = (
        monthly_spend.join(brand_totals, brand_period_keys, "full")
        .withColumn("target", next_sales_month)
        .where(isnull("brand_total"))
        .select(
            "short_brand",
            year_of("period").alias("spend_year"),
            month_of("period").alias("spend_month"),
            "spend",
            "target.*",
        )
    )
    amount = prorate("spend", "amount", "brand_total").alias("amount")
    return lookup_join(sku_sales, carried_spend, brand_period_keys, "inner").select(
        "short_brand", "spend_year", "spend_month", "year", "month", "sku_code", amount
    )
