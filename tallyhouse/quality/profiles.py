"""Data profiling of the feeds before loading: null counts, ranges, amount quantiles and heavy-hitter SKUs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    map_from_arrays,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.money import AMOUNT_TYPE, from_cents, or_zero, to_cents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ledger import normalize_sku_codes
from tallyhouse.sources.layouts import COLUMN_TYPES, FEEDS, LEDGER_FEEDS, SheetLayout
from tallyhouse.sources.tables import read_feeds, union_by_name

PERCENTILES = (1, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a normalized rank error of about 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's columns by arrival month: null counts, exact distinct counts, ranges and lengths."""
    unpivoted = union_by_name(
        _unpivot_feed(read_feeds(spark, data_dir, feed), feed) for feed in FEEDS
    )
    group_keys = ["source", "arrival_month", "column_name"]
    is_null = isnull("number") & isnull("text")
    return (
        unpivoted.groupBy(*group_keys, "number", "text")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            or_zero(F.sum(when(is_null, col("count")))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of posting amounts per feed and year, for setting review thresholds.

    The sketch stores integer cents, so every estimate is an amount that was actually posted.
    """
    feeds = read_feeds(spark, data_dir, *FEEDS).where(isnotnull("amount"))
    sketch = kll_sketch_agg_bigint(to_cents("amount"), _QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([percentile / 100 for percentile in PERCENTILES])
    )
    quantiles = feeds.groupBy("source", "year").agg(
        count("*").alias("row_count"), estimates.alias("estimates")
    )
    percentile_pairs = explode(
        map_from_arrays(lit(list(PERCENTILES)), "estimates")
    ).alias("percentile", "cents")
    amount = from_cents("cents").cast(AMOUNT_TYPE).alias("amount")
    return quantiles.select("*", percentile_pairs).select(
        "source", "year", "percentile", "row_count", amount
    )


def heavy_hitter_skus(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the SKUs that account for at least ``1 / one_in`` of a feed's postings.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    raw_code_counts = (
        read_feeds(spark, data_dir, *LEDGER_FEEDS).groupBy("source", "sku_code").count()
    )
    skus = normalize_sku_codes(raw_code_counts).groupBy("source", "sku_code")
    skus = skus.agg(
        F.sum(when(isnotnull("sku_code"), col("count"))).alias("posting_rows")
    )
    feed_counts = skus.groupBy("source").agg(F.sum("posting_rows").alias("feed_rows"))
    return lookup_join(skus, feed_counts, ["source"]).where(
        col("posting_rows") * one_in >= col("feed_rows")
    )


def _unpivot_feed(df: DataFrame, feed: SheetLayout) -> DataFrame:
    """Unpivot the feed to one row per value, stored in either ``number`` or ``text``."""
    with_arrival_month = df.withColumn(
        "arrival_month", trunc(col("arrived_at").cast("date"), "month")
    )
    return with_arrival_month.select(
        "source",
        "arrival_month",
        inline(array(*map(_build_value_struct, feed.columns))),
    )


def _build_value_struct(name: str) -> Column:
    number, text = (
        (lit(None), col(name))
        if COLUMN_TYPES[name] == "string"
        else (col(name), lit(None))
    )
    return struct(
        *alias_columns(
            column_name=lit(name),
            number=number.cast(AMOUNT_TYPE),
            text=text.cast("string"),
        )
    )
