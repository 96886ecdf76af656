"""Cluster similar texts from MinHash LSH buckets using DataFrame operations.

The clusters are identical to those from verifying all pairs in every bucket, but far fewer pairs are
verified. Each member is first compared only with the hubs (representatives) of its buckets, which resolves
duplicate clusters of any size. Members left outside their hub's cluster are then compared with the other
clusters in that bucket, unless one of two similarity bounds rules out a match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    inline,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import store
from tallyhouse.llm.union_find import compute_roots, with_root
from tallyhouse.operators.joins import lookup_join

MEMBERS_PER_TILE = 256

# Bitmaps are split across columns because the generated code to compare two arrays of this size is too large to compile.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityCriteria:
    """Criteria for deciding whether two texts are similar.

    ``verify`` filters candidate pairs with ``left_text`` and ``right_text`` columns down to the similar ones.
    The distinct ``shingles`` of similar texts must have a Jaccard similarity of at least ``min_overlap``.
    """

    verify: Callable[[DataFrame], DataFrame]
    shingles: Callable[[Column], Column]
    min_overlap: float


def find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each node's multi-member buckets and their sizes, given materialized (``node``, ``buckets``) rows."""
    members = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = store(
        members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    buckets = collect_list(struct("bucket", "size")).alias("buckets")
    # Few buckets are shared, so a shuffle hash join is cheaper than a sort-merge join.
    members = members.join(bucket_sizes.hint("shuffle_hash"), "bucket")
    return store(members.groupBy("node").agg(buckets, F.sum("size").alias("standing")))


def cluster_similar_texts(
    shared_buckets: DataFrame,
    texts: DataFrame,
    criteria: SimilarityCriteria,
    tile_members: int = MEMBERS_PER_TILE,
) -> DataFrame:
    """Cluster the similar nodes from :func:`find_shared_buckets`, given materialized ``texts`` keyed by ``node``.

    Buckets larger than ``tile_members`` are oversized and are compared in ``tile_members`` x ``tile_members`` tiles.
    """
    members = shared_buckets.select("node", "standing", inline("buckets"))
    # Use the member with the most bucket collisions as the hub, since it is most likely the original.
    # Oversized buckets also get a pseudorandom second hub, in case they have no single original.
    hubs = members.groupBy("bucket").agg(
        F.max(struct("standing", "node"))["node"].alias("hub"),
        min_by(
            "node", when(col("size") > tile_members, xxhash64("bucket", "node"))
        ).alias("second_hub"),
    )
    members = store(
        lookup_join(members.drop("standing"), hubs, ["bucket"], "inner").where(
            "node <> hub"
        )
    )
    hub_pairs = members.select(
        "node", explode(array("hub", "second_hub")).alias("other")
    ).where("node <> other")
    roots = compute_roots(_verify_pairs(hub_pairs, texts, criteria))

    members = with_root(
        with_root(members.where("size > 2"), roots), roots, "hub", "hub_root"
    )
    members = members.select(
        "bucket", "size", "node", "root", expr("root <> hub_root").alias("stray")
    )
    unresolved = store(
        lookup_join(
            members,
            members.where("stray").select("bucket").distinct(),
            ["bucket"],
            "left_semi",
        )
    )
    if unresolved.isEmpty():
        return roots
    unresolved = _prune_unmatchable_members(unresolved, texts, criteria, tile_members)
    pairs = _generate_candidate_pairs(
        unresolved,
        _compute_parity_bitmaps(unresolved, texts, criteria),
        criteria.min_overlap,
        tile_members,
    )
    return compute_roots(roots.union(_verify_pairs(pairs, texts, criteria)))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    pairs = pairs.toDF("left", "right").distinct()
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs,
            texts.select("node", "text").toDF(side, f"{side}_text"),
            [side],
            "inner",
        )
    return criteria.verify(pairs).select("left", "right")


def _explode_shingles(
    members: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """Return one row per member and distinct shingle, with the member's shingle count in ``total``."""
    texts = texts.join(
        members.select("node").distinct(), "node", "left_semi"
    ).repartition("node")
    shingle_sets = texts.select(
        "node", explode(array(criteria.shingles(col("text")))).alias("shingles")
    )
    return shingle_sets.select(
        "node", size("shingles").alias("total"), explode("shingles").alias("shingle")
    )


def _prune_unmatchable_members(
    members: DataFrame,
    texts: DataFrame,
    criteria: SimilarityCriteria,
    tile_members: int,
) -> DataFrame:
    """Remove members from oversized buckets if they have too many unique shingles to reach the threshold.

    Uniqueness is measured across all oversized buckets. This empties buckets whose texts share only boilerplate.
    """
    is_oversized = col("size") > tile_members
    if members.where(is_oversized).isEmpty():
        return members
    by_shingle = _explode_shingles(
        members.where(is_oversized), texts, criteria
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        count("*").alias("owners"),
        first("node").alias("node"),
        first("total").alias("total"),
    )
    unique_shingles = (
        unique_shingles.where("owners = 1").groupBy("node", "total").count()
    )
    unmatchable = unique_shingles.where(
        col("count") / col("total") > 1 - criteria.min_overlap + _ROUNDING_TOLERANCE
    )
    members = lookup_join(
        members, unmatchable.select("node", lit(True).alias("loner")), ["node"]
    )
    return store(members.where(~is_oversized | isnull("loner")).drop("loner"))


def _compute_parity_bitmaps(
    members: DataFrame, texts: DataFrame, criteria: SimilarityCriteria
) -> DataFrame:
    """XOR one bit per shingle into each member's bitmap, so Hamming distance is a lower bound on differing shingles."""
    bit = pmod(xxhash64("shingle"), 64 * len(_PARITY_COLUMNS)).cast("int").alias("bit")
    mask_exprs = (
        f"if(shiftright(bit, 6) = {word}, shiftleft(1L, bit), 0L)"
        for word in range(len(_PARITY_COLUMNS))
    )
    parity_aggs = [
        bit_xor(expr(mask_expr)).alias(name)
        for mask_expr, name in zip(mask_exprs, _PARITY_COLUMNS)
    ]
    bits = _explode_shingles(members, texts, criteria).select("node", "total", bit)
    return store(bits.groupBy("node", "total").agg(*parity_aggs))


def _generate_candidate_pairs(
    members: DataFrame, bitmaps: DataFrame, min_overlap: float, tile_members: int
) -> DataFrame:
    """Pair each member outside its hub's cluster with same-bucket members of other clusters within the Hamming bound."""
    num_blocks = ceil(col("size") / tile_members)
    block_id = pmod(xxhash64("node"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    members = members.join(bitmaps.fillna(0, _PARITY_COLUMNS), "node")
    columns = ["node", "root", "stray", "total", *_PARITY_COLUMNS]
    unmatched_df = members.where("stray").select(
        "bucket", block_id.alias("row"), all_block_ids.alias("column"), *columns
    )
    other_df = members.select(
        "bucket", all_block_ids.alias("row"), block_id.alias("column"), *columns
    )
    other_df = other_df.withColumnsRenamed({name: f"other_{name}" for name in columns})

    hamming_distance = expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in _PARITY_COLUMNS)
    )
    max_distance = expr("total + other_total") * (
        (1 - min_overlap) / (1 + min_overlap) + _ROUNDING_TOLERANCE
    )
    is_unique_cross_cluster_pair = expr(
        "root <> other_root AND (NOT other_stray OR node < other_node)"
    )
    pairs = unmatched_df.join(other_df, ["bucket", "row", "column"]).where(
        is_unique_cross_cluster_pair & (hamming_distance <= max_distance)
    )
    return pairs.select("node", "other_node")
