"""Classify postings as duties or discounts when the account code does not identify the statement line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, log, when

from tallyhouse.functions.money import or_zero, safe_divide
from tallyhouse.functions.periods import Period
from tallyhouse.functions.stamps import timestamp_literal
from tallyhouse.lines import DISCOUNTS, DUTIES, StatementLine
from tallyhouse.models import HOLDOUT_START
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import SKU_MONTH, normalize_sku_codes
from tallyhouse.operators.star import join_statement_line
from tallyhouse.plans.books import read_accounts, read_sales
from tallyhouse.sources.layouts import DUTIES_DISCOUNTS
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize

_CLASSES = (DUTIES, DISCOUNTS)

# Per-SKU statistics are smoothed with this many pseudo-observations from the feed-wide distribution.
_PRIOR_PSEUDOCOUNT = 0.5
_MIN_VARIANCE = 1e-3


def classify_unmapped_postings(
    spark: SparkSession, data_dir: str, start: Period = HOLDOUT_START
) -> DataFrame:
    """Predict duties or discounts for the combined feed's unmapped postings and all rows arriving from ``start`` on."""
    postings = read_table(spark, data_dir, DUTIES_DISCOUNTS.table)
    return classify_postings(
        postings,
        read_sales(spark, data_dir),
        read_accounts(spark, data_dir),
        datetime(*start, 1),
    )


def classify_postings(
    postings: DataFrame,
    sales: DataFrame,
    accounts: DataFrame,
    training_cutoff: datetime,
) -> DataFrame:
    """Classify postings with per-SKU Gaussian naive Bayes on the log of their share of monthly sales.

    The model is trained on rows with a known line that arrived before ``training_cutoff``. All other
    rows are returned with ``predicted_line``.
    """
    monthly_sales = sales.groupBy(*SKU_MONTH).agg(F.sum("amount").alias("sales"))
    mapped_postings = join_statement_line(
        normalize_sku_codes(postings.withColumn("spelling", col("sku_code"))), accounts
    )
    known_line = when(col("line").isin([line.label for line in _CLASSES]), col("line"))
    log_share = log(F.abs(safe_divide("amount", "sales")))
    features_df = materialize(
        lookup_join(mapped_postings, monthly_sales, SKU_MONTH).withColumns(
            {"known_line": known_line, "x": log_share}
        )
    )

    is_training = isnotnull("known_line") & (
        col("arrived_at") < timestamp_literal(training_cutoff)
    )
    training_df = features_df.where(is_training)
    moments = [_aggregate_moments(line) for line in _CLASSES]
    global_moments = training_df.agg(*moments).first()
    duty_score, discount_score = (
        _log_likelihood(line, *global_moments[line.column]) for line in _CLASSES
    )
    return lookup_join(
        features_df.where(~is_training),
        training_df.groupBy("sku_code").agg(*moments),
        ["sku_code"],
    ).select(
        "delivery_id",
        "gl_code_sap",
        "amount",
        "year",
        "month",
        col("spelling").alias("sku_code"),
        "known_line",
        when(duty_score > discount_score, DUTIES.label)
        .otherwise(DISCOUNTS.label)
        .alias("predicted_line"),
    )


def _aggregate_moments(line: StatementLine) -> Column:
    """Return an aggregate expression for the count, sum and sum of squares of ``x`` on one statement line."""
    x = when(col("known_line") == line.label, col("x"))
    return array(F.count(x), or_zero(F.sum(x)), or_zero(F.sum(x * x))).alias(
        line.column
    )


def _log_likelihood(
    line: StatementLine,
    global_count: float,
    global_sum: float,
    global_sum_squares: float,
) -> Column:
    """Return the joint log-likelihood of the row and ``line``, up to a constant. If ``x`` is null, use only the class prior."""
    prior = (
        1.0,
        global_sum / max(global_count, 1),
        global_sum_squares / max(global_count, 1),
    )
    count, sum_x, sum_squares = (
        or_zero(col(line.column)[i]) + _PRIOR_PSEUDOCOUNT * moment
        for i, moment in enumerate(prior)
    )
    mean = sum_x / count
    variance = sum_squares / count - mean * mean + _MIN_VARIANCE
    return log(count) - or_zero(log(variance) + (col("x") - mean) ** 2 / variance) / 2
