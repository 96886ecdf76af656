"""Distributed union-find over a DataFrame of parent pointers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from tallyhouse.llm.tables import store
from tallyhouse.operators.joins import lookup_join


def compute_roots(edges: DataFrame) -> DataFrame:
    """Find connected components. Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Every edge starts as a pointer to its smaller endpoint. In each iteration, a node with several parents
    keeps the smallest and hooks the others to it, then pointer jumping halves all paths. The iteration
    count is logarithmic in the longest chain, and no component is ever collected into a single task.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    pointers = store(
        edges.select(*endpoints).where("node <> root").withColumn("moved", lit(True))
    )
    while not pointers.where("moved").isEmpty():
        min_parents = pointers.groupBy("node").agg(F.min("root").alias("least"))
        needs_hook = col("root") != col("least")
        hooked = lookup_join(pointers, min_parents, ["node"], "inner").select(
            when(needs_hook, col("root")).otherwise(col("node")).alias("node"),
            "least",
            needs_hook.alias("moved"),
        )
        with_grandparents = lookup_join(
            hooked, min_parents.toDF("least", "beyond"), ["least"]
        )
        has_moved = F.max(col("moved") | isnotnull("beyond")).alias("moved")
        pointers = store(
            with_grandparents.groupBy(
                "node", coalesce("beyond", "least").alias("root")
            ).agg(has_moved)
        )
    return pointers.drop("moved")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of each row's node, defaulting to the node itself if it is not in ``roots``."""
    return lookup_join(df, roots.toDF(node_col, root_col), [node_col]).withColumn(
        root_col, coalesce(root_col, node_col)
    )
