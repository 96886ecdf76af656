"""Per-brand advertising response and marketing mix models. Data is aggregated by month before fitting."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    isnotnull,
    isnull,
    median,
    try_divide,
    when,
)

from tallyhouse.functions.money import or_zero, safe_divide, total
from tallyhouse.functions.periods import is_valid_period
from tallyhouse.lines import AP_SPEND, GROSS_PROFIT
from tallyhouse.models import solvers
from tallyhouse.models.baseline import fit_baselines
from tallyhouse.operators.dimensions import LINE_LEVEL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import (
    filter_valid_periods,
    aggregate_monthly_brand_sales,
    aggregate_monthly_totals,
    monthly_window,
)
from tallyhouse.operators.star import join_accounts, join_brand
from tallyhouse.plans.books import read_books, read_products, read_sales, read_spend
from tallyhouse.sources.layouts import LEVEL_COLUMNS
from tallyhouse.sources.tables import union_by_name
from tallyhouse.storage.scratch import materialize

cloudpickle.register_pickle_by_value(solvers)

MIN_MONTHS = 12

# Two spend series are treated as collinear if one explains all but this fraction of the other's variance.
_COLLINEARITY_TOLERANCE = 1e-13

_MIX_SCHEMA = """short_brand string, channel string, status string, retention double, half_saturation double,
    explained double, held_out_error double, held_out_error_without_spend double,
    extra_sales double, spend_change double, proposed_extra_sales double"""


def spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each brand's monthly sales on its current and prior month's spend."""
    sales = aggregate_monthly_brand_sales(
        read_sales(spark, data_dir), read_products(spark, data_dir)
    )
    return fit_response(
        sales, aggregate_monthly_totals(read_spend(spark, data_dir), ["short_brand"])
    )


def fit_response(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """Fit ordinary least squares from each brand's covariances. Coefficients are null if there is no unique solution."""
    timeline = union_by_name(
        [
            sales.withColumnRenamed("amount", "sales"),
            spend.withColumnRenamed("amount", "booked"),
        ]
    )
    current_month, prior_month = (
        monthly_window("short_brand").rangeBetween(lag, lag) for lag in (0, -1)
    )
    observations = timeline.withColumns(
        {
            "spend": or_zero(F.max("booked").over(current_month)),
            "prior_spend": or_zero(F.max("booked").over(prior_month)),
        }
    ).where(isnotnull("sales"))

    # Subtract the brand's minimum in decimal arithmetic to avoid precision loss on large, nearly constant series.
    brand_window = Window.partitionBy("short_brand")
    variables = {"y": "sales", "u": "spend", "v": "prior_spend"}
    shifted = observations.withColumns(
        {
            alias: col(name) - F.min(name).over(brand_window)
            for alias, name in variables.items()
        }
    )
    uu, vv, uv, uy, vy, yy = (
        covar_pop(*pair) for pair in ("uu", "vv", "uv", "uy", "vy", "yy")
    )
    determinant = when(
        uu * vv - uv * uv > _COLLINEARITY_TOLERANCE * uu * vv, uu * vv - uv * uv
    )
    effect = (uy * vv - vy * uv) / determinant
    prior_effect = (vy * uu - uy * uv) / determinant
    means = {name: avg(col(name).cast("double")) for name in variables.values()}
    fits = shifted.groupBy("short_brand").agg(
        count("*").cast("int").alias("months"),
        (
            means["sales"]
            - effect * means["spend"]
            - prior_effect * means["prior_spend"]
        ).alias("intercept"),
        effect.alias("spend_effect"),
        prior_effect.alias("prior_spend_effect"),
        try_divide(effect * uy + prior_effect * vy, yy).alias("r_squared"),
    )
    return fits.where(col("months") >= MIN_MONTHS)


def marketing_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertising channel's incremental contribution per brand and propose a better budget allocation."""
    books = read_books(spark, data_dir)
    spend = join_accounts(books.extracts.spend, books.accounts)
    return fit_marketing_mix(
        join_brand(books.statements_down_to(GROSS_PROFIT), books.products), spend
    )


def fit_marketing_mix(statements: DataFrame, spend: DataFrame) -> DataFrame:
    """Return one row per advertised brand and channel (the finest A&P account level), with its total ``spend``.

    Demand is the brand's like-for-like month factor, so a product launch is not attributed to the
    accompanying spend. Contribution is incremental sales times the brand's median gross margin, minus spend.
    ``explained`` is the share of demand variation, net of trend and seasonality, that spend accounts for.
    The held-out errors are the RMSE of log demand on months excluded from training.

    A new allocation is proposed only when ``status`` is ``reallocated``. ``channels_alike`` means spend is
    effective but no channel is shown to perform better; ``no_evidence`` means no effect was detected. Brands
    with ``no_sales`` or ``too_few_months``, and channels with ``no_net_spend`` in valid periods, are not
    fitted. Contributions are null for those, and for brands with no gross profit value in any month.
    """
    monthly = filter_valid_periods(statements).withColumnRenamed(
        "gross_sales", "amount"
    )
    baselines = fit_baselines(
        monthly.select("short_brand", "sku_code", "period", "amount", "gross_profit")
    )
    sales = materialize(
        baselines.groupBy("short_brand", "period").agg(
            F.sum("sales").alias("sales"),
            F.max("month_factor").alias("demand"),
            safe_divide(
                F.sum("gross_profit"), total(where=isnotnull("gross_profit"))
            ).alias("profit_rate"),
        )
    )
    brand_stats = sales.groupBy("short_brand").agg(
        count("*").cast("int").alias("months"),
        median("profit_rate").alias("profit_rate"),
    )

    ad_spend = spend.where(col(LINE_LEVEL) == AP_SPEND.label).withColumn(
        "channel", coalesce(*reversed(LEVEL_COLUMNS))
    )
    channel_keys = ["short_brand", "channel"]
    budgets = ad_spend.groupBy(*channel_keys).agg(
        total().alias("spend"), total(where=is_valid_period()).alias("dated")
    )
    skip_reason = (
        when(isnull("months"), "no_sales")
        .when(col("months") < MIN_MONTHS, "too_few_months")
        .when(col("dated") <= 0, "no_net_spend")
    )
    budgets = materialize(
        budgets.join(brand_stats, "short_brand", "left").withColumn(
            "obstacle", skip_reason
        )
    )
    eligible = budgets.where(isnull("obstacle"))

    brand_sales = sales.join(eligible, "short_brand", "left_semi").groupBy(
        "short_brand"
    )
    brand_spend = lookup_join(
        aggregate_monthly_totals(ad_spend, channel_keys),
        eligible.select(*channel_keys),
        channel_keys,
        "left_semi",
    )
    brand_spend = brand_spend.withColumn("spend", col("amount").cast("double")).groupBy(
        "short_brand"
    )
    mix = budgets.join(
        brand_sales.cogroup(brand_spend).applyInArrow(
            solvers.fit_marketing_mix, _MIX_SCHEMA
        ),
        channel_keys,
        "left",
    )

    profit_rate = col("profit_rate")
    proposed_spend = col("spend") + or_zero("spend_change")
    return mix.withColumns(
        {
            "status": coalesce("obstacle", "status"),
            "proposed_spend": proposed_spend,
            "extra_contribution": col("extra_sales") * profit_rate - col("spend"),
            "proposed_extra_contribution": col("proposed_extra_sales") * profit_rate
            - proposed_spend,
        }
    ).drop("dated", "obstacle", "spend_change")
