"""Variance analysis against the budget and the prior year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse import lines
from tallyhouse.functions.money import TOTAL_TYPE, or_zero, prorate, safe_divide, total
from tallyhouse.functions.periods import is_valid_period, quarter
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import BRAND_MONTH, normalize_sku_codes
from tallyhouse.operators.series import aggregate_with_prior_year
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_products, read_sales
from tallyhouse.reports.statements import brand_pnl_statement
from tallyhouse.sources.layouts import SALES
from tallyhouse.sources.tables import (
    BUDGET_TABLE,
    QUANTITIES_TABLE,
    read_table,
    union_by_name,
)

_QUARTER_KEY = ["year", "quarter"]


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's actuals with its budget by line, for the month and the year to date.

    Every line is compared with its own budget rows, so derived lines need not reconcile with posted ones.
    A missing actual or budget is null and treated as 0. Lower costs, or higher values on other lines, are favourable.
    """
    line_structs = [
        struct(lit(label).alias("line"), col(name).alias("actual"))
        for label, name in lines.STATEMENT_LINES
    ]
    actuals_df = brand_pnl_statement(spark, data_dir).select(
        *BRAND_MONTH, inline(array(*line_structs))
    )
    budget_df = read_table(spark, data_dir, BUDGET_TABLE).where(
        col("line").isin(lines.get_labels(lines.STATEMENT_LINES))
    )
    combined_df = union_by_name(
        [
            actuals_df.where(isnotnull("actual")),
            budget_df.withColumn("budget", or_zero("amount")),
        ]
    )
    sum_exprs = [
        F.sum(name).cast(TOTAL_TYPE).alias(name) for name in ("actual", "budget")
    ]
    comparison_df = (
        combined_df.where(is_valid_period())
        .groupBy(*BRAND_MONTH, "line")
        .agg(*sum_exprs)
    )

    variance = (or_zero("actual") - or_zero("budget")).cast(TOTAL_TYPE)
    is_cost = col("line").isin(
        lines.get_labels([*lines.PRODUCT_COST_LINES, lines.AP_SPEND])
    )
    ytd_window = Window.partitionBy("short_brand", "line", "year").orderBy("month")
    return comparison_df.withColumns(
        {
            "variance": variance,
            "variance_ratio": safe_divide(variance, F.abs("budget")),
            "favourable": when(is_cost, variance < 0).otherwise(variance > 0),
            "variance_to_date": F.sum(variance).over(ytd_window),
        }
    )


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each brand's year-over-year change in quarterly gross sales into price, volume and mix effects.

    Only SKUs with positive sales and quantities in both quarters are comparable. Volume is their quantity change
    at the brand's prior average price, mix is the adjustment for using each SKU's own prior price, and
    price is the remainder of their change. New, discontinued and unknown SKUs make up ``other_effect``.
    """
    sales_df = read_sales(spark, data_dir).withColumn("postings", lit(1))
    quantities_df = normalize_sku_codes(read_table(spark, data_dir, QUANTITIES_TABLE))
    combined_df = _with_valid_quarter(
        union_by_name(
            [
                sales_df,
                quantities_df.withColumn(
                    "quantity", col("quantity").cast("decimal(21,2)")
                ),
            ]
        )
    )
    sku_totals_df = aggregate_with_prior_year(
        combined_df, ["sku_code", "quarter"], ["amount", "quantity", "postings"]
    )

    sales_quarters_df = (
        _with_valid_quarter(read_table(spark, data_dir, SALES.table))
        .select(*_QUARTER_KEY)
        .distinct()
    )
    comparable_quarters_df = sales_quarters_df.intersect(
        sales_quarters_df.withColumn("year", col("year") + 1)
    )

    measures = ["prior_amount", "quantity", "prior_quantity", "amount"]
    is_comparable = isnotnull("sku_code") & (least(*map(or_zero, measures)) > 0)
    prior_sales, current_quantity, prior_quantity, current_sales = (
        total(name, where=is_comparable) for name in measures
    )
    sales_at_prior_avg_price = or_zero(
        prorate(prior_sales, current_quantity, prior_quantity)
    )
    sales_at_prior_sku_prices = total(
        prorate("prior_amount", "quantity", "prior_quantity"), where=is_comparable
    )
    amount_exprs = {
        "prior_sales": total("prior_amount"),
        "volume_effect": sales_at_prior_avg_price - prior_sales,
        "mix_effect": sales_at_prior_sku_prices - sales_at_prior_avg_price,
        "price_effect": current_sales - sales_at_prior_sku_prices,
        "other_effect": total("amount")
        - total("prior_amount")
        - current_sales
        + prior_sales,
        "sales": total("amount"),
    }
    sold_skus_df = join_products(
        sku_totals_df.where(greatest("postings", "prior_postings") > 0),
        read_products(spark, data_dir),
    )
    brand_effects_df = sold_skus_df.groupBy("short_brand", *_QUARTER_KEY).agg(
        *(amount.cast(TOTAL_TYPE).alias(name) for name, amount in amount_exprs.items()),
        count_if(is_comparable).alias("comparable_skus"),
    )
    return lookup_join(
        brand_effects_df, comparable_quarters_df, _QUARTER_KEY, "left_semi"
    )


def _with_valid_quarter(df: DataFrame) -> DataFrame:
    return df.where(is_valid_period()).withColumn("quarter", quarter())
