"""Year-over-year comparison reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, isnull

from tallyhouse import lines
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.dimensions import LINE_LEVEL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import aggregate_with_prior_year
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_books
from tallyhouse.storage.scratch import materialize


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per brand, line and quarter, in total and for SKUs present in both years."""
    group_keys = ["short_brand", "line", "year", "quarter"]
    balances_df = read_books(spark, data_dir).balances_by(
        "short_brand", LINE_LEVEL, "quarter"
    )
    balances_df = balances_df.withColumnRenamed(LINE_LEVEL, "line").where(
        all_not_null(*group_keys)
    )
    sku_totals_df = aggregate_with_prior_year(
        balances_df, ["short_brand", "line", "quarter", "sku_code"], ["amount"]
    )

    is_comparable = all_not_null("amount", "prior_amount")
    growth_df = sku_totals_df.groupBy(*group_keys).agg(
        F.sum("amount").alias("amount"),
        F.sum("prior_amount").alias("prior_amount"),
        _growth_rate(F.sum("amount"), F.sum("prior_amount")).alias("growth"),
        count_if(is_comparable).alias("comparable_skus"),
        _growth_rate(
            total("amount", is_comparable), total("prior_amount", is_comparable)
        ).alias("comparable_growth"),
    )
    return growth_df.where(isnotnull("amount"))


def contribution_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's yearly contribution change into new SKUs, lost SKUs and each line of continuing SKUs."""
    books = read_books(spark, data_dir)
    complete_df = books.statements.dropna().withColumnRenamed(
        lines.CONTRIBUTION.column, "contribution"
    )
    sales_col, *cost_cols = lines.columns(lines.POSTED_LINES)
    sku_totals_df = aggregate_with_prior_year(
        complete_df, ["sku_code"], [sales_col, *cost_cols, "contribution"]
    )

    is_new = isnull("prior_contribution")
    is_lost = isnull("contribution")
    by_brand_year = join_products(sku_totals_df, books.products).groupBy(
        "short_brand", "year"
    )
    bridge_df = by_brand_year.agg(
        total("prior_contribution").alias("prior_contribution"),
        total("contribution", is_new).alias("new_skus_effect"),
        total(-col("prior_contribution"), is_lost).alias("lost_skus_effect"),
        total(_year_over_year_change(sales_col)).alias("sales_effect"),
        *(
            total(-_year_over_year_change(cost_col)).alias(f"{cost_col}_effect")
            for cost_col in cost_cols
        ),
        total("contribution").alias("contribution"),
        bool_and(is_new).alias("all_new"),
        bool_and(is_lost).alias("all_lost"),
    )
    bridge_df = materialize(bridge_df)
    years_df = bridge_df.groupBy("year").agg(
        (bool_and("all_new") | bool_and("all_lost")).alias("is_one_sided")
    )
    return lookup_join(
        bridge_df, years_df.where(~col("is_one_sided")), ["year"], "left_semi"
    ).drop("all_new", "all_lost")


def _growth_rate(current: Column, prior: Column) -> Column:
    return safe_divide(current - prior, F.abs(prior))


def _year_over_year_change(column: str) -> Column:
    """Return the change from the prior year, or null unless the SKU has rows in both years."""
    return col(column) - col(f"prior_{column}")
