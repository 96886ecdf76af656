"""Brand reports: seasonality, advertising carryover and families of related brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    when,
)

from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dimensions import select_product_states
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import (
    fill_missing_months,
    aggregate_monthly_brand_sales,
    aggregate_monthly_totals,
    monthly_window,
)
from tallyhouse.plans.books import read_products, read_sales, read_spend
from tallyhouse.sources.layouts import PRODUCTS
from tallyhouse.sources.tables import REVISIONS_TABLE, read_table, union_by_name
from tallyhouse.storage.scratch import materialize


def brand_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's mean ratio of sales to their centred twelve-month moving average, by calendar month."""
    monthly_sales_df = aggregate_monthly_brand_sales(
        read_sales(spark, data_dir), read_products(spark, data_dir)
    )
    outer_window, inner_window = (
        monthly_window("short_brand").rowsBetween(-offset, offset) for offset in (6, 5)
    )
    # Adding the 13-month and 11-month sums gives the two end months half weight and keeps the arithmetic exact.
    weighted_sum = F.sum("amount").over(outer_window) + F.sum("amount").over(
        inner_window
    )
    return (
        fill_missing_months(monthly_sales_df, ["short_brand"])
        .withColumn("trend", when(count("*").over(outer_window) == 13, weighted_sum))
        .where(col("trend") > 0)
        .groupBy("short_brand", "month")
        .agg(
            count("*").cast("int").alias("ratios"),
            avg(24 * safe_divide("amount", "trend")).alias("seasonal_index"),
        )
    )


def spend_carryover(
    spark: SparkSession, data_dir: str, retention: float = 0.5
) -> DataFrame:
    """Compute each brand's monthly adstock, carrying the fraction ``retention`` over to the next month."""
    monthly_spend_df = fill_missing_months(
        aggregate_monthly_totals(read_spend(spark, data_dir), ["short_brand"]),
        ["short_brand"],
    )
    spend_history = collect_list(col("amount").cast("double")).over(
        monthly_window("short_brand")
    )
    adstock = aggregate("so_far", lit(0.0), lambda acc, spend: spend + retention * acc)
    return monthly_spend_df.withColumn("so_far", spend_history).select(
        "short_brand",
        "year",
        "month",
        col("amount").alias("spend"),
        adstock.alias("pressure"),
    )


def find_connected_brands(product_states_df: DataFrame) -> DataFrame:
    """Group brands into families: the connected components of brands that share a SKU.

    Each SKU links its brands to its minimum brand name, which gives the same components as linking all pairs.
    """
    sku_brands_df = materialize(
        product_states_df.select("sku_code", "short_brand").dropna().distinct()
    )
    min_brands_df = sku_brands_df.groupBy("sku_code").agg(
        F.min("short_brand").alias("hub")
    )
    edges_df = lookup_join(sku_brands_df, min_brands_df, ["sku_code"])
    components_df = connected_components(
        edges_df.select("short_brand", "hub").toDF("left", "right")
    )

    brands_df = edges_df.groupBy("short_brand").agg(
        count_if(col("short_brand") == col("hub")).alias("skus")
    )
    members_df = brands_df.join(
        components_df.withColumnRenamed("node", "short_brand"), "short_brand", "left"
    )
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "short_brand"))
    )
    families_df = members_df.groupBy("component").agg(
        F.min("short_brand").alias("family"),
        count("*").alias("family_brands"),
        F.sum("skus").alias("family_skus"),
    )
    return lookup_join(members_df, families_df, ["component"]).drop("component", "skus")


def brand_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brand names linked by renames and SKU transfers, so that results stay comparable across them."""
    product_history_df = union_by_name(
        read_table(spark, data_dir, table)
        for table in (PRODUCTS.table, REVISIONS_TABLE)
    )
    return find_connected_brands(select_product_states(product_history_df))
