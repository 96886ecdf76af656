"""Product sheet revisions: upsert the latest state of each product and build its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, max_by, struct, when

from tallyhouse.functions.codes import extract_sku_number
from tallyhouse.functions.stamps import (
    OPEN_END_TIMESTAMP,
    VALID_FROM,
    VALID_TO,
    timestamp_literal,
)
from tallyhouse.operators.dimensions import PRODUCT_ATTRIBUTES, select_product_states
from tallyhouse.operators.groups import GroupWindow, apply_per_group
from tallyhouse.sources.tables import union_by_name


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that cannot be applied because they have no SKU."""
    return revisions.where(extract_sku_number().isNull()).withColumn(
        "reason", lit("null_key")
    )


def init_revision_columns(products: DataFrame) -> DataFrame:
    """Add the tracking columns that :func:`upsert_revisions` expects on its target."""
    return products.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "revision_id": lit(None).cast("bigint"),
            "outcome": lit("unchanged"),
        }
    )


def upsert_revisions(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each SKU's latest revision into ``target``, unless it already has a newer one.

    ``outcome`` records the effect of the last applied revision: ``inserted``, ``updated`` or ``unchanged``.
    """
    state = struct(*PRODUCT_ATTRIBUTES).alias("state")
    version = struct("changed_at", "revision_id").alias("version")
    existing_df = target.select(
        "sku_code", struct(version, state).alias("held"), "outcome"
    )
    incoming_df = (
        select_product_states(revisions)
        .groupBy("sku_code")
        .agg(F.max(struct(version, state)).alias("offered"))
    )

    is_new_sku = isnull("held")
    is_newer_version = col("offered.version") > col("held.version")
    outcome = (
        when(is_new_sku, "inserted")
        .when(
            is_newer_version & col("offered.state").eqNullSafe(col("held.state")),
            "unchanged",
        )
        .when(is_newer_version, "updated")
        .otherwise(col("outcome"))
    )
    latest_record = when(is_new_sku | is_newer_version, col("offered")).otherwise(
        col("held")
    )
    merged_df = existing_df.join(incoming_df, "sku_code", "full").withColumns(
        {"winner": latest_record, "outcome": outcome}
    )
    return merged_df.select("sku_code", "winner.state.*", "winner.version.*", "outcome")


def find_changed_brands(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the brands that gained or lost a product between two snapshots of the dimension."""
    combined_df = union_by_name(
        products.select("sku_code", "short_brand") for products in (before, after)
    )
    changed_df = (
        combined_df.groupBy("sku_code", "short_brand").count().where(col("count") == 1)
    )
    return changed_df.select("short_brand").dropna().distinct()


def build_initial_versions(products: DataFrame) -> DataFrame:
    """Build the single-version history of products that have no revisions."""
    null_timestamp = lit(None).cast("timestamp_ntz")
    return products.withColumns(
        {
            "version_no": lit(1),
            VALID_FROM: null_timestamp,
            VALID_TO: timestamp_literal(OPEN_END_TIMESTAMP),
        }
    )


def build_product_history(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one version per SKU and run of unchanged attributes, with its validity interval.

    The state in ``products`` is the baseline, so its version has a null start time.
    """
    state = struct(*PRODUCT_ATTRIBUTES)
    grouped_revisions = select_product_states(revisions).groupBy(
        "sku_code", "changed_at"
    )
    revised_states = grouped_revisions.agg(max_by(state, "revision_id").alias("state"))
    return apply_per_group(
        union_by_name(
            [revised_states, products.select("sku_code", state.alias("state"))]
        ),
        ["sku_code"],
        _build_versions,
    )


def _build_versions(states: DataFrame, skus: GroupWindow) -> DataFrame:
    states = skus.previous(states, ["changed_at"], earlier_state=col("state"))
    versions = states.where(~col("state").eqNullSafe(col("earlier_state")))
    versions = skus.running_sum(versions, ["changed_at"], version_no=lit(1))
    versions = skus.previous(
        versions, [desc("changed_at")], next_start=col("changed_at")
    )
    return versions.select(
        "sku_code",
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias(VALID_FROM),
        coalesce("next_start", timestamp_literal(OPEN_END_TIMESTAMP)).alias(VALID_TO),
    )
