"""Product rankings by contribution, sales or margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.periods import quarter
from tallyhouse.lines import CONTRIBUTION, GROSS_PROFIT
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_books, read_sales
from tallyhouse.storage.scratch import materialize

# A product is in a class if higher-ranked products account for less than this percentage of the year's sales.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

MARGIN_PERCENTILES = (10, 50, 90)


def top_skus_by_contribution(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top and bottom products by contribution for each portfolio and year.

    Each task keeps only its local top N rows before the shuffle, so this scales to portfolios of any size.
    """
    books = read_books(spark, data_dir)
    by_sku_year = books.statements.dropna(subset=CONTRIBUTION.column).groupBy(
        "sku_code", "year"
    )
    yearly_df = by_sku_year.agg(
        total(CONTRIBUTION.column).alias("contribution"), count("*").alias("months")
    )

    contribution = col("contribution")
    rank_window = Window.partitionBy("brand_portfolio_type", "year", "side").orderBy(
        "standing", "sku_code"
    )
    return (
        join_products(yearly_df, books.products)
        .withColumn("side", explode(lit(["best", "worst"])))
        .withColumn(
            "standing",
            when(col("side") == "best", -contribution).otherwise(contribution),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "brand_portfolio_type",
            "year",
            "side",
            "place",
            "sku_code",
            "contribution",
            "months",
        )
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of yearly sales, and include the prior year's class."""
    by_sku_year = (
        read_sales(spark, data_dir)
        .where(all_not_null("sku_code", "year"))
        .groupBy("year", "sku_code")
    )
    yearly_df = materialize(
        by_sku_year.agg(total().alias("amount")).where(col("amount") > 0)
    )
    prior_year_window = (
        Window.partitionBy("sku_code")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    return apply_per_group(yearly_df, ["year"], _assign_abc_class).withColumn(
        "prior_class", F.max("abc_class").over(prior_year_window)
    )


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and the weighted average of product gross margins per portfolio and quarter."""
    books = read_books(spark, data_dir)
    group_keys = ["brand_portfolio_type", "year", "quarter"]
    margins_df = (
        join_products(books.statements_down_to(GROSS_PROFIT), books.products)
        .withColumns(
            {"quarter": quarter(), "margin": safe_divide("gross_profit", "nsv")}
        )
        .where(all_not_null("quarter", "gross_profit") & (col("nsv") > 0))
        .select(*group_keys, "margin", "sku_code", "month", "gross_profit", "nsv")
    )
    margin = col("margin")
    rank = col("position")
    group_size = col("size")
    grouped_margins = apply_per_group(
        materialize(margins_df), group_keys, _rank_margins
    ).groupBy(*group_keys)
    return grouped_margins.agg(
        count("*").alias("sku_months"),
        count_if(margin < 0).alias("negative_count"),
        *(
            F.min(when(rank * 100 >= group_size * percentile, margin)).alias(
                f"p{percentile}"
            )
            for percentile in MARGIN_PERCENTILES
        ),
        safe_divide(F.sum("gross_profit"), F.sum("nsv")).alias("weighted_margin"),
    )


def _assign_abc_class(yearly: DataFrame, years: GroupWindow) -> DataFrame:
    ranked_df = years.aggregate(yearly, year_total=F.sum("amount"))
    ranked_df = years.running_sum(
        ranked_df, [desc("amount"), "sku_code"], place=lit(1), so_far=col("amount")
    )
    scaled_preceding_total = (col("so_far") - col("amount")) * 100
    year_total = col("year_total")
    abc_class = when(scaled_preceding_total < year_total * CLASS_A_PERCENT, "A").when(
        scaled_preceding_total < year_total * CLASS_B_PERCENT, "B"
    )
    cumulative_share = safe_divide("so_far", year_total).alias("cumulative_share")
    return ranked_df.select(
        "year",
        "sku_code",
        "amount",
        "place",
        cumulative_share,
        abc_class.otherwise("C").alias("abc_class"),
    )


def _rank_margins(margins: DataFrame, cells: GroupWindow) -> DataFrame:
    with_group_size_df = cells.aggregate(margins, size=count("*"))
    return cells.running_sum(
        with_group_size_df, ["margin", "sku_code", "month"], position=lit(1)
    )
