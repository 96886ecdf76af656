"""Per-product sales forecasting and discontinuation risk models.

Both models use deseasonalized log monthly sales. A single product has too little history to
estimate seasonality, so one annual harmonic is fitted across all products of a brand.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    cos,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    max_by,
    percentile,
    posexplode,
    sequence,
    sin,
    tanh,
    try_divide,
    when,
)

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.money import TOTAL_TYPE, or_zero, total
from tallyhouse.functions.periods import Period, month_of, year_of
from tallyhouse.models import HOLDOUT_START
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import aggregate_monthly_totals, monthly_window
from tallyhouse.operators.star import join_products
from tallyhouse.plans.books import read_products, read_sales
from tallyhouse.storage.scratch import materialize

HORIZON_MONTHS = 6

_RAMP_UP_MONTHS = (
    2  # A product's first months are a poor predictor of its later sales level.
)
_RAMP_UP_WEIGHT = 0.05
_MAX_SEASONAL_AMPLITUDE = (
    1.5  # Larger six-month changes in log sales are treated as non-seasonal.
)
_SEASONALITY_PENALTY = (
    2.0  # Shrinks seasonality towards zero for brands with little history.
)
_MAX_SPIKE = (
    0.3  # Log sales are clipped to within this distance of the centred rolling median.
)
_DECAY_FACTOR = 0.8  # The weight of a month relative to the one after it.
_TREND_PENALTY = 15.0
_TREND_DAMPING = 0.7

_RISK_FEATURES = (
    "silent_months",
    "last_month_change",
    "quarter_change",
    "half_year_change",
    "is_new",
)


def sales_forecast(
    spark: SparkSession, data_dir: str, start: Period = HOLDOUT_START
) -> DataFrame:
    """Forecast six months of sales per product from ``start``, alongside a flat baseline and the actuals."""
    return forecast_monthly_sales(
        aggregate_monthly_totals(read_sales(spark, data_dir), ["sku_code"]),
        read_products(spark, data_dir),
        start,
    )


def discontinuation_risk(
    spark: SparkSession, data_dir: str, start: Period = HOLDOUT_START
) -> DataFrame:
    """Score the risk that products sold in the quarter before ``start`` stop selling within two quarters."""
    return predict_stop_risk(
        aggregate_monthly_totals(read_sales(spark, data_dir), ["sku_code"]),
        read_products(spark, data_dir),
        start,
    )


def forecast_monthly_sales(
    monthly_sales: DataFrame, products: DataFrame, start: Period
) -> DataFrame:
    """Extrapolate a damped trend from each SKU's recent months and reapply the brand's seasonality."""
    months_ahead = col("period") - (start.number - 1)
    level = col("level")
    rolling_median = percentile(level, 0.5).over(
        monthly_window("sku_code").rangeBetween(-2, 2)
    )
    weight = F.pow(_DECAY_FACTOR, -months_ahead) * when(
        col("is_settled"), 1.0
    ).otherwise(_RAMP_UP_WEIGHT)
    observations = _deseasonalize(monthly_sales, products, start).withColumns(
        {
            "x": months_ahead,
            "y": greatest(
                rolling_median - _MAX_SPIKE, least(rolling_median + _MAX_SPIKE, level)
            ),
            "weight": when(level.isNotNull(), weight),
        }
    )

    x, y = col("x"), col("y")
    covariance = _weighted_mean(x * y) - _weighted_mean(x) * _weighted_mean(y)
    variance = _weighted_mean(x * x) - _weighted_mean(x) ** 2
    slope = covariance / (variance + try_divide(lit(_TREND_PENALTY), F.sum("weight")))
    is_recent = x.between(1 - HORIZON_MONTHS, 0)
    trend_fits = observations.groupBy("sku_code").agg(
        *(F.max(name).alias(name) for name in ("sine", "cosine")),
        slope.alias("slope"),
        (_weighted_mean(y) - slope * _weighted_mean(x)).alias("level"),
        bool_or(is_recent).alias("is_selling"),
        (total(where=is_recent).cast("double") / HORIZON_MONTHS).alias("baseline"),
        array(*(total(where=x == step) for step in range(1, HORIZON_MONTHS + 1))).alias(
            "actuals"
        ),
    )

    horizon_df = trend_fits.where("is_selling").select(
        "*", posexplode("actuals").alias("step", "actual")
    )
    forecast = exp(
        level + _TREND_DAMPING * col("slope") * months_ahead + _seasonal_component()
    )
    return horizon_df.withColumn("period", col("step") + start.number).select(
        "sku_code",
        year_of("period").alias("year"),
        month_of("period").alias("month"),
        col("actual").cast(TOTAL_TYPE),
        "baseline",
        or_zero(forecast).alias("forecast"),
    )


def predict_stop_risk(
    monthly_sales: DataFrame, products: DataFrame, start: Period
) -> DataFrame:
    """Predict discontinuation risk with a logistic regression trained on earlier forecast origins with known outcomes."""
    current_origin = start.number - 1
    examples = materialize(
        _build_risk_examples(
            _deseasonalize(monthly_sales, products, start), current_origin
        )
    )
    risk = _fit_risk_model(examples.where(col("origin") < current_origin))
    return examples.where(col("origin") == current_origin).select(
        "sku_code", "stopped", risk.alias("risk")
    )


def _deseasonalize(
    monthly_sales: DataFrame, products: DataFrame, start: Period
) -> DataFrame:
    """Add the brand's seasonal coefficients and ``level``, the deseasonalized log sales (null from ``start`` on)."""
    period = col("period")
    log_sales = col("logged")
    is_training = (period < start.number) & (col("amount") > 0)
    launch_period = F.min(when(is_training, period)).over(
        Window.partitionBy("sku_code")
    )
    lagged_log_sales = F.max(when(col("is_settled"), log_sales)).over(
        monthly_window("sku_code").rangeBetween(-6, -6)
    )
    history = materialize(
        join_products(monthly_sales, products)
        .withColumns(
            {
                "logged": when(is_training, log("amount")),
                "is_settled": period >= launch_period + _RAMP_UP_MONTHS,
            }
        )
        .withColumn("swing", log_sales - lagged_log_sales)
    )

    # An annual harmonic flips sign after six months, so the lag-6 difference doubles it and cancels the SKU's level.
    sine = 2 * sin(_seasonal_angle())
    cosine = 2 * cos(_seasonal_angle())
    log_diff = col("swing")
    ss = F.sum(sine * sine) + _SEASONALITY_PENALTY
    cc = F.sum(cosine * cosine) + _SEASONALITY_PENALTY
    sc = F.sum(sine * cosine)
    sy = F.sum(sine * log_diff)
    cy = F.sum(cosine * log_diff)
    determinant = ss * cc - sc * sc
    seasonal_coefficients = (
        history.where(F.abs(log_diff) < _MAX_SEASONAL_AMPLITUDE)
        .groupBy("short_brand")
        .agg(
            ((sy * cc - cy * sc) / determinant).alias("sine"),
            ((cy * ss - sy * sc) / determinant).alias("cosine"),
        )
    )
    with_seasonality = lookup_join(
        history, seasonal_coefficients, ["short_brand"]
    ).fillna(0.0, ["sine", "cosine"])
    return with_seasonality.withColumn("level", log_sales - _seasonal_component())


def _seasonal_angle() -> Column:
    return col("period") % 12 * (math.tau / 12)


def _seasonal_component() -> Column:
    return col("sine") * sin(_seasonal_angle()) + col("cosine") * cos(_seasonal_angle())


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(col("weight") * value), F.sum("weight"))


def _build_risk_examples(history: DataFrame, current_origin: int) -> DataFrame:
    """Build features and labels for SKUs sold in the quarter up to ``current_origin`` or an origin with a known outcome."""
    origin, period = col("origin"), col("period")
    lag = origin - period
    history_by_origin = history.withColumn(
        "origin", explode(sequence(period - HORIZON_MONTHS, period + 11))
    )
    history_by_origin = history_by_origin.where(
        (origin == current_origin) | (origin <= current_origin - HORIZON_MONTHS)
    )

    def mean_level(min_lag: int, max_lag: int) -> Column:
        return avg(when(lag.between(min_lag, max_lag), col("level")))

    def bounded_change(later: Column, earlier: Column) -> Column:
        return tanh(or_zero(later - earlier))

    latest_level = max_by("level", when((lag >= 0) & isnotnull("level"), col("period")))
    examples = history_by_origin.groupBy("sku_code", "origin").agg(
        F.min(when(lag >= 0, lag)).alias("silent_months"),
        bounded_change(latest_level, mean_level(2, 5)).alias("last_month_change"),
        bounded_change(mean_level(0, 2), mean_level(3, 8)).alias("quarter_change"),
        bounded_change(mean_level(0, 5), mean_level(6, 11)).alias("half_year_change"),
        mean_level(6, 11).isNull().cast("int").alias("is_new"),
        (F.min(lag) > 2 - HORIZON_MONTHS).alias("stopped"),
    )
    return examples.where(col("silent_months") < 3)


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression, or 0.5 if there are fewer than two classes."""
    if examples.select("stopped").distinct().count() < 2:
        return lit(0.5)
    labelled_df = examples.withColumn("label", col("stopped").cast("double"))
    training_df = VectorAssembler(
        inputCols=list(_RISK_FEATURES), outputCol="features"
    ).transform(labelled_df)
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(training_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(_RISK_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-(sum_columns(terms) + model.intercept)))
