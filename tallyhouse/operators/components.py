"""Connected components of an arbitrary undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected ``edges`` (``left``, ``right``) with its ``component`` label.

    The label is an arbitrary node of the component; nodes with only self-loops are excluded.
    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each iteration merges every node into its neighbour with the smallest hash. The
    graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    edges = _deduplicate_links(edges)
    contractions = []
    while not edges.isEmpty():
        contraction = materialize(_find_min_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = _deduplicate_links(
            _relabel(_relabel(edges, "left", contraction), "right", contraction)
        )

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return materialize(
        edges.where(col("left") != col("right")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled_df = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
