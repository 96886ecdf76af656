"""Like-for-like sales baseline, modelled as a per-SKU level times a per-brand month factor."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from tallyhouse.models import solvers
from tallyhouse.operators.groups import split_skewed_groups
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import aggregate_monthly_totals
from tallyhouse.operators.star import join_brand
from tallyhouse.plans.books import read_products, read_sales
from tallyhouse.storage.scratch import materialize, stored

cloudpickle.register_pickle_by_value(solvers)

_FACTORS_SCHEMA = "short_brand string, factors array<double>"


def like_for_like_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose sales into SKU levels and brand month factors to show which SKUs over- or underperform their brand."""
    monthly_sales = join_brand(
        aggregate_monthly_totals(read_sales(spark, data_dir), ["sku_code"]),
        read_products(spark, data_dir),
    )
    return fit_baselines(monthly_sales).select(
        "sku_code",
        "year",
        "month",
        "short_brand",
        "amount",
        "sku_level",
        "month_factor",
        "expected",
    )


def fit_baselines(monthly_sales: DataFrame) -> DataFrame:
    """Fit the SKU-months with positive sales so that ``expected`` matches the SKU and brand-month totals.

    Brands are fitted independently. Within a brand, SKUs that sold in the same months are summed into
    one *pattern*. All brands use the same Newton iteration and tolerance: in a single task if the brand
    has few patterns, and otherwise with each step's sums computed by a distributed aggregation.
    """
    positive_sales = monthly_sales.where(isnotnull("short_brand") & (col("amount") > 0))
    sku_months = materialize(
        positive_sales.withColumn("sales", col("amount").cast("double"))
    )
    total_sales = F.sum("amount").cast("double").alias("sales")
    skus = sku_months.groupBy("short_brand", "sku_code")
    skus = skus.agg(
        F.sum("amount").alias("amount"),
        sort_array(collect_list("period")).alias("periods"),
    )
    patterns = materialize(skus.groupBy("short_brand", "periods").agg(total_sales))
    series = sort_array(collect_list(struct("period", "sales")))
    brands = (
        sku_months.groupBy("short_brand", "period")
        .agg(total_sales)
        .groupBy("short_brand")
    )
    brands = materialize(
        brands.agg(
            series["period"].alias("months"), series["sales"].alias("month_sales")
        )
    )

    initial_factors = brands.withColumn(
        "factors", array_repeat(lit(1.0), size("months"))
    )
    regular_patterns, skewed_patterns = split_skewed_groups(patterns, ["short_brand"])
    fitted = lookup_join(regular_patterns, initial_factors, ["short_brand"]).groupBy(
        "short_brand"
    )
    fitted = fitted.applyInArrow(solvers.fit_month_factors, _FACTORS_SCHEMA)
    if skewed_patterns is not None:
        fitted = fitted.unionByName(_fit_distributed(skewed_patterns, initial_factors))

    factors = fitted.join(brands, "short_brand").select(
        "short_brand", inline(arrays_zip("months", "factors"))
    )
    sku_months = lookup_join(
        sku_months,
        materialize(factors.toDF("short_brand", "period", "month_factor")),
        ["short_brand", "period"],
    )
    sku_window = Window.partitionBy("sku_code")
    sku_months = sku_months.withColumn(
        "sku_level",
        F.sum("sales").over(sku_window) / F.sum("month_factor").over(sku_window),
    )
    return sku_months.withColumn("expected", col("sku_level") * col("month_factor"))


@stored
def _fit_distributed(patterns: DataFrame, brands: DataFrame) -> DataFrame:
    for _ in range(solvers.MAX_NEWTON_STEPS):
        partial_sums = lookup_join(patterns, brands, ["short_brand"])
        partial_sums = partial_sums.mapInArrow(
            solvers.partial_overlaps, "short_brand string, cell bigint, part double"
        )
        totals = (
            partial_sums.groupBy("short_brand", "cell")
            .agg(F.sum("part").alias("total"))
            .groupBy("short_brand")
        )
        totals = totals.agg(collect_list(struct("cell", "total")).alias("cells")).join(
            brands, "short_brand"
        )
        updated_factors = totals.groupBy("short_brand").applyInArrow(
            solvers.step_month_factors, f"{_FACTORS_SCHEMA}, settled boolean"
        )
        brands = materialize(
            brands.drop("factors", "settled").join(updated_factors, "short_brand")
        )
        if brands.where("NOT settled").isEmpty():
            return brands.select("short_brand", "factors")
    raise ArithmeticError("The baseline of a crowded brand does not converge")
