"""Main text extraction for web pages, using per-site template detection to remove boilerplate.

The outlines of a host's pages are merged into a site style tree (Yi, Liu and Li, "Eliminating noisy
information in web pages for data mining", 2003). A node is important if its presentation and content
vary across pages; a branch that is identical on every page is part of the site template. The tree is
a DataFrame with one row per node, built by aggregation, so a host is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    inline,
    isnull,
    log,
    log1p,
    posexplode,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import apply_row_udf
from tallyhouse.llm.markup import PageOutline, hash_text
from tallyhouse.llm.pruning import prune_nodes
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    unique_column_name,
    store,
    stored,
    to_utf8_bytes,
)
from tallyhouse.llm.urls import extract_host
from tallyhouse.operators.joins import lookup_join

MIN_IMPORTANCE = 0.25

_PROFILE_SCHEMA = """key binary,
    nodes array<struct<node: bigint, parent: int, role: int, tag: string, kind: bigint, has_text: boolean>>,
    features array<struct<node: bigint, value: bigint, chars: int, link_chars: int>>"""


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    *,
    min_importance: float = MIN_IMPORTANCE,
) -> DataFrame:
    """Add a ``text`` column with the blocks from each page's important branches, space-joined in page order.

    Character references are decoded and whitespace is collapsed. Importance is scaled down by link
    density and by semantic markup: menus, adverts, forms and comments score zero however much they
    vary. This also covers hosts with too few pages to detect a template.

    Null or empty pages, and pages without main text, produce an empty string. Pages with a null URL are
    treated as one site. Duplicate pages within a host are counted once, but every row gets a result.
    """
    spark = pages.sparkSession
    inputs = extract_host(url), to_utf8_bytes(html)
    profile = apply_row_udf(spark, _profile_page, _PROFILE_SCHEMA, *inputs)
    profiles = pages.select(fingerprint(*inputs).alias("page"), profile.alias("found"))

    # Parsing a page twice is cheaper than materializing its text, and pages with the same layout share a keep mask.
    outline_col = unique_column_name(pages, "_outline")
    blocks = apply_row_udf(
        spark,
        _extract_text_blocks,
        "key binary, blocks array<struct<node: int, text: string>>",
        *inputs,
    )

    def build_output_columns(layout: Column) -> dict[str, Column]:
        content_blocks = F.filter(
            col(outline_col)["blocks"], lambda block: layout["kept"][block["node"]]
        )
        return {"text": array_join(content_blocks["text"], " ")}

    keep_masks = _prune_layouts(profiles, min_importance)
    return join_results(
        pages.withColumn(outline_col, blocks),
        col(outline_col)["key"],
        keep_masks,
        build_output_columns,
    ).drop(outline_col)


def _build_style_trees(profiles: DataFrame) -> DataFrame:
    """Build the site style trees, with each node's style and text entropy from 0 (same on all pages) to 1.

    A style is a sequence of child nodes and has null ``chars``. Each node's page count is smoothed by
    adding one, so two matching pages are weaker evidence of a template than two hundred.
    """
    variants = profiles.select(inline("features")).groupBy("node", "value", "chars")
    variants = variants.agg(
        count("*").alias("pages"), F.sum("link_chars").alias("link_chars")
    )
    style_pages = when(isnull("chars"), col("pages"))
    chars = col("chars") * col("pages")

    def entropy(weight: Column) -> Column:
        return 1 - F.sum(weight * log("pages")) / F.sum(weight) / log1p(
            F.sum(style_pages)
        )

    return variants.groupBy("node").agg(
        F.round(entropy(style_pages), 9).alias("presentation"),
        F.round(entropy(chars), 9).alias("content"),
        (F.sum("link_chars") / F.sum(chars)).alias("link_share"),
        (F.sum(chars) / F.sum(style_pages)).alias("mean_chars"),
    )


@stored
def _prune_layouts(profiles: DataFrame, min_importance: float) -> DataFrame:
    """Return a boolean mask for each distinct page layout (list of nodes), marking the nodes whose text is kept."""
    profiles = store(profiles.dropDuplicates(["page"]).select("found.*"))
    layouts = (
        profiles.select("key", "nodes")
        .dropDuplicates(["key"])
        .select("key", posexplode("nodes"))
    )
    nodes = lookup_join(
        layouts.select("key", "pos", "col.*"), _build_style_trees(profiles), ["node"]
    )
    layouts = nodes.groupBy("key").agg(
        sort_array(collect_list(struct(*nodes.columns[1:]))).alias("nodes")
    )
    spark = profiles.sparkSession
    keep_mask = apply_row_udf(
        spark,
        lambda layout: [prune_nodes(layout, min_importance)],
        "kept array<boolean>",
        col("nodes"),
    )
    return layouts.select("key", keep_mask["kept"].alias("kept"))


def _build_layout(outline: PageOutline) -> tuple[bytes, list[tuple]]:
    nodes = [
        (
            node.id,
            node.parent,
            node.role,
            node.tag,
            node.kind,
            bool(node.link_chars_by_text),
        )
        for node in outline.nodes
    ]
    return xxh3_128_digest(repr(nodes).encode()), nodes


def _profile_page(host: str, html: bytes) -> tuple:
    outline = PageOutline(host, html.decode(errors="replace"))
    features = []
    for node in outline.nodes:
        features.append((node.id, hash_text("/".join(node.child_labels)), None, None))
        features += [
            (node.id, hash_text(text), len(text), link_chars)
            for text, link_chars in node.link_chars_by_text.items()
        ]
    return *_build_layout(outline), features


def _extract_text_blocks(host: str, html: bytes) -> tuple:
    outline = PageOutline(host, html.decode(errors="replace"))
    return _build_layout(outline)[0], outline.blocks
