"""Models of cost rates: each of the five product costs as a share of gross sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    sqrt,
    when,
)

from tallyhouse import lines
from tallyhouse.functions.columns import sum_columns, all_not_null, alias_columns
from tallyhouse.functions.money import or_zero, safe_divide
from tallyhouse.functions.periods import Period
from tallyhouse.models import HOLDOUT_START
from tallyhouse.models.clustering import cluster_numbers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import SKU_MONTH
from tallyhouse.operators.series import filter_valid_periods
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_books
from tallyhouse.storage.scratch import materialize

# Chi-squared critical value for five degrees of freedom at p = 0.001.
ANOMALY_THRESHOLD = 20.5
MIN_ROWS_TO_SCORE = 30

# A covariance matrix is treated as singular if the other rates explain all but this fraction of one rate's variance.
_SINGULARITY_TOLERANCE = 1e-12

_COST_COLUMNS = lines.columns(lines.PRODUCT_COST_LINES)
_RATE_COLUMNS = [f"{cost}_rate" for cost in _COST_COLUMNS]


def sku_cost_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster products into segments with similar cost structure, numbered by ascending total cost rate."""
    return cluster_cost_rates(
        read_books(spark, data_dir).statements_down_to(lines.GROSS_PROFIT), segments
    )


def cluster_cost_rates(line_totals: DataFrame, segments: int) -> DataFrame:
    """Return each SKU's five cost rates over its fully costed months, clipped to [0, 1], and its k-means cluster."""
    rates = [
        greatest(
            lit(0.0), least(lit(1.0), safe_divide(F.sum(cost), F.sum("gross_sales")))
        )
        for cost in _COST_COLUMNS
    ]
    sku_rates = materialize(
        _filter_fully_costed(line_totals)
        .groupBy("sku_code")
        .agg(*rates)
        .toDF("sku_code", *_RATE_COLUMNS)
    )
    return sku_rates.withColumn(
        "segment", cluster_numbers(sku_rates, _RATE_COLUMNS, segments)
    )


def estimate_missing_costs(
    spark: SparkSession, data_dir: str, start: Period = HOLDOUT_START
) -> DataFrame:
    """Impute missing cost lines, and also estimate posted costs from ``start`` on for holdout evaluation."""
    return compute_cost_estimates(
        read_books(spark, data_dir).statements_down_to(lines.GROSS_PROFIT), start
    )


def compute_cost_estimates(line_totals: DataFrame, start: Period) -> DataFrame:
    """Estimate each cost from the SKU's median rate before ``start``, falling back to the overall rate."""
    months_with_sales = materialize(
        filter_valid_periods(line_totals).where(col("gross_sales") > 0)
    )
    labelled_columns = [
        col(column).alias(label) for label, column in lines.PRODUCT_COST_LINES
    ]
    costs = months_with_sales.unpivot(
        [*SKU_MONTH, "period", "gross_sales"], labelled_columns, "line", "actual"
    )

    is_training = (col("period") < start.number) & isnotnull("actual")
    training_df = costs.where(is_training)
    sku_rates = training_df.groupBy("sku_code", "line").agg(
        median(safe_divide("actual", "gross_sales")).alias("own_rate")
    )
    overall_rates = training_df.groupBy("line").agg(
        safe_divide(F.sum("actual"), F.sum("gross_sales")).alias("overall_rate")
    )

    with_rates = lookup_join(
        lookup_join(costs.where(~is_training), sku_rates, ["sku_code", "line"]),
        materialize(overall_rates),
        ["line"],
    )
    baseline = col("gross_sales") * or_zero("overall_rate")
    estimate = coalesce(col("gross_sales") * col("own_rate"), baseline)
    return with_rates.select(
        *SKU_MONTH,
        "line",
        "gross_sales",
        "actual",
        *alias_columns(baseline=baseline, estimate=estimate),
    )


def pnl_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each SKU-month's cost mix is within its portfolio, to prioritize review."""
    books = read_books(spark, data_dir)
    return compute_anomaly_scores(
        join_products(books.statements_down_to(lines.GROSS_PROFIT), books.products)
    )


def compute_anomaly_scores(line_totals: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each row's five cost rates from its portfolio's mean."""
    portfolio_keys = ["brand_portfolio_type"]
    # Divide in whole cents so that equal rates produce identical doubles and a constant rate has zero variance.
    rates = [
        safe_divide(col(cost) * 100, col("gross_sales") * 100).alias(rate)
        for cost, rate in zip(_COST_COLUMNS, _RATE_COLUMNS)
    ]
    rates_df = materialize(
        _filter_fully_costed(line_totals).select(*SKU_MONTH, *portfolio_keys, *rates)
    )
    scored_df = lookup_join(
        rates_df,
        materialize(_compute_rate_statistics(rates_df, portfolio_keys)),
        portfolio_keys,
        match_nulls=True,
    )

    # Whiten the deviations by forward substitution, so they are uncorrelated with unit variance.
    for i, rate in enumerate(_RATE_COLUMNS):
        explained_terms = [
            col(f"mean_{i}"),
            *(col(f"root_{i}_{j}") * col(f"z_{j}") for j in range(i)),
        ]
        scored_df = scored_df.withColumn(
            f"z_{i}", (col(rate) - sum_columns(explained_terms)) / col(f"root_{i}_{i}")
        )
    score = sum_columns(col(f"z_{i}") ** 2 for i in range(len(_RATE_COLUMNS)))
    return scored_df.select(
        *SKU_MONTH,
        *portfolio_keys,
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("unusual"),
    )


def _filter_fully_costed(line_totals: DataFrame) -> DataFrame:
    return line_totals.where((col("gross_sales") > 0) & all_not_null(*_COST_COLUMNS))


def _compute_rate_statistics(rates_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's mean rates (``mean_i``) and the Cholesky factor of their covariance (``root_i_j``).

    The factor contains nulls if the group is too small or its covariance matrix is singular.
    """
    num_rates = len(_RATE_COLUMNS)
    stats_df = rates_df.groupBy(*keys).agg(
        (count("*") >= MIN_ROWS_TO_SCORE).alias("is_large"),
        *(avg(rate).alias(f"mean_{i}") for i, rate in enumerate(_RATE_COLUMNS)),
        *(
            covar_samp(_RATE_COLUMNS[i], _RATE_COLUMNS[j]).alias(f"cov_{i}_{j}")
            for i in range(num_rates)
            for j in range(i + 1)
        ),
    )

    def residual_covariance(i: int, j: int) -> Column:
        return sum_columns(
            [
                col(f"cov_{i}_{j}"),
                *(-col(f"root_{i}_{k}") * col(f"root_{j}_{k}") for k in range(j)),
            ]
        )

    for j in range(num_rates):
        is_valid_pivot = col("is_large") & (
            residual_covariance(j, j) > _SINGULARITY_TOLERANCE * col(f"cov_{j}_{j}")
        )
        pivot = when(is_valid_pivot, sqrt(residual_covariance(j, j)))
        stats_df = stats_df.withColumns(
            {
                f"root_{i}_{j}": residual_covariance(i, j) / pivot
                for i in range(j, num_rates)
            }
        )
    return stats_df
