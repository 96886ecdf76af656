"""Checks for duplicate postings, duplicate deliveries and reversal entries.

Duplicates are counted rather than matched pairwise, so the checks scale to any number of copies of a posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.money import TOTAL_TYPE, count_and_total
from tallyhouse.operators.groups import apply_per_group
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.books import read_postings
from tallyhouse.sources.layouts import FEEDS
from tallyhouse.sources.tables import read_feeds
from tallyhouse.storage.scratch import materialize

_POSTING_KEY = ("source", "gl_code_sap", "sku_code", "year", "month", "amount")
_ARRIVAL_ORDER = ("arrived_at", "delivery_id")


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return one row per posting that occurs more than once."""
    groups = _filter_comparable_postings(postings).groupBy(*_POSTING_KEY)
    duplicates = groups.agg(
        count("*").alias("copies"),
        count_distinct("delivery_id").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
    ).where(col("copies") > 1)
    return duplicates.withColumn(
        "excess_amount", (col("amount") * (col("copies") - 1)).cast(TOTAL_TYPE)
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that are duplicates after SKU normalization, with the excess amount."""
    return find_duplicate_postings(read_postings(spark, data_dir))


def find_duplicate_deliveries(feeds: DataFrame) -> DataFrame:
    """Return deliveries with the same rows as an earlier delivery of the same feed.

    Each delivery is fingerprinted by its row count, its total and two sums of 64-bit row hashes. Sums are
    order-independent and partially aggregated before the shuffle, so only one small row per delivery is shuffled.
    """
    content_columns = [
        name for name in feeds.columns if name not in ("source", *_ARRIVAL_ORDER)
    ]
    hash_sums = [
        F.sum(_row_hash(content_columns, seed).cast("decimal(20,0)"))
        for seed in range(2)
    ]
    deliveries = feeds.groupBy("source", "delivery_id").agg(
        *count_and_total(),
        concat_ws(" ", *hash_sums).alias("fingerprint"),
        F.min("arrived_at").alias("arrived_at"),
    )
    deliveries = materialize(deliveries)
    join_keys = ["source", "row_count", "amount", "fingerprint"]
    original_id = F.min(struct(*_ARRIVAL_ORDER))["delivery_id"].alias(
        "original_delivery_id"
    )
    return (
        lookup_join(
            deliveries, deliveries.groupBy(*join_keys).agg(original_id), join_keys
        )
        .where(col("delivery_id") != col("original_delivery_id"))
        .select("source", "delivery_id", "original_delivery_id", "row_count", "amount")
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that were resent under a new ID and are therefore double-counted."""
    return find_duplicate_deliveries(read_feeds(spark, data_dir, *FEEDS))


def find_reversal_pairs(postings: DataFrame) -> DataFrame:
    """Pair the n-th positive row with the n-th negative row of each posting key, in arrival order.

    Negative rows are rare, so only the posting keys that have one are sorted.
    """
    flagged_postings = _filter_comparable_postings(postings).withColumns(
        {"is_credit": col("amount") < 0, "amount": F.abs("amount")}
    )
    credit_keys = flagged_postings.where("is_credit").select(*_POSTING_KEY).distinct()
    candidates = materialize(
        lookup_join(
            flagged_postings, credit_keys, _POSTING_KEY, "left_semi", match_nulls=True
        )
    )
    numbered = apply_per_group(
        candidates,
        [*_POSTING_KEY, "is_credit"],
        lambda df, groups: groups.running_sum(df, _ARRIVAL_ORDER, pair_no=lit(1)),
    )
    pairs = numbered.groupBy(*_POSTING_KEY, "pair_no").agg(
        F.max(_debit_value("delivery_id")).alias("positive_delivery_id"),
        F.max(_credit_value("delivery_id")).alias("negative_delivery_id"),
        datediff(
            F.max(_credit_value("arrived_at")), F.max(_debit_value("arrived_at"))
        ).alias("days_apart"),
    )
    return pairs.where(isnotnull("days_apart"))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversal entries."""
    return find_reversal_pairs(read_postings(spark, data_dir))


def _filter_comparable_postings(postings: DataFrame) -> DataFrame:
    return postings.where(isnotnull("sku_code") & (col("amount") != 0))


def _row_hash(columns: list[str], seed: int) -> Column:
    """Hash ``columns``, prefixing each value with a null flag because Spark's hash skips nulls."""
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), name))
    )


def _debit_value(column: str) -> Column:
    return when(~col("is_credit"), col(column))


def _credit_value(column: str) -> Column:
    return when(col("is_credit"), col(column))
