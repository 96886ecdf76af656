"""Remove near-duplicate lines across a corpus using MinHash LSH. Runs entirely in the JVM."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    btrim,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.linking import (
    MEMBERS_PER_TILE,
    SimilarityCriteria,
    cluster_similar_texts,
    find_shared_buckets,
)
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    evaluate_once,
    store,
    stored,
    remove_lines,
)
from tallyhouse.llm.union_find import with_root
from tallyhouse.operators.joins import lookup_join

_CHAR_BYTES = 4
_SHINGLES_PER_ROW = 16
# 2**64 divided by the golden ratio; its multiples are evenly distributed over the 64-bit integers.
_GOLDEN_RATIO_INCREMENT = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LineDedupConfig:
    """Lines match if their ``shingle_chars``-character shingles have a Jaccard similarity of at least ``min_overlap``.

    Two lines are a candidate pair if all ``rows`` MinHash values agree in any of the ``bands``. The
    defaults give 99.8% recall at the threshold and 99.99% at a similarity of 0.86.
    """

    shingle_chars: int = 8
    min_overlap: float = 0.8
    bands: int = 12
    rows: int = 4
    tile_members: int = MEMBERS_PER_TILE

    def shingles(self, line: Column) -> Column:
        return array_distinct(self._hashes(line))

    def verify(self, pairs: DataFrame) -> DataFrame:
        # Generator output (inline, explode) is evaluated once, however often the filter references it.
        hashes = (
            self._hashes(col(f"{side}_text")).alias(f"{side}_hashes")
            for side in ("left", "right")
        )
        pairs = pairs.select("left", "right", inline(array(struct(*hashes))))
        left = col("left_hashes")
        right = col("right_hashes")
        pairs = pairs.withColumn(
            "union", explode(array(size(array_union(left, right))))
        )

        def meets_threshold(left_hashes: Column, right_hashes: Column) -> Column:
            return col("union") <= F.round(
                (size(left_hashes) + size(right_hashes)) / (1 + self.min_overlap), 6
            )

        # A pair that fails with duplicate shingles counted also fails without them, so it can skip array_distinct.
        return pairs.where(
            meets_threshold(left, right)
            & meets_threshold(array_distinct(left), array_distinct(right))
        )

    def _hashes(self, line: Column) -> Column:
        """Hash each shingle in order. A line shorter than the shingle size is treated as a single shingle."""
        shingle_bytes = self.shingle_chars * _CHAR_BYTES

        def hash_shingles(chars: Column) -> Column:
            starts = sequence(
                lit(1),
                greatest(length(chars) - (shingle_bytes - 1), lit(1)),
                lit(_CHAR_BYTES),
            )
            return transform(
                starts, lambda start: xxhash64(substring(chars, start, shingle_bytes))
            )

        return evaluate_once(_to_fixed_width_chars(line), hash_shingles)


def drop_duplicate_lines(
    docs: DataFrame,
    matching: LineDedupConfig = LineDedupConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep one line per cluster of near-duplicates and add ``n_lines_removed``. No rows are dropped.

    Lines are compared after lowercasing and trimming spaces, tabs and carriage returns, and matches are
    clustered transitively. Each cluster keeps its first line in the document with the lowest id (nulls
    last). Lines shorter than a shingle only match exact duplicates, and blank lines are always kept.
    Null text stays null. Rows with the same id and text count as one document and get the same result.
    Line and shingle equality is determined by 64-bit hashes.
    """
    key = fingerprint(doc_id, text)
    texts = docs.select(
        key.alias("key"), col(doc_id).alias("doc_id"), col(text).alias("text")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        num_removed = zeroifnull(array_size(result["removed"])).cast("bigint")
        return {
            text: remove_lines(text, result["removed"]),
            "n_lines_removed": num_removed,
        }

    return join_results(
        docs, key, _find_lines_to_remove(texts, matching), build_output_columns
    )


@stored
def _find_lines_to_remove(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    # btrim with a character set decodes the whole line, so only use it on lines that may need it.
    line = col("line")
    trimmed = when(
        line.contains("\t") | line.contains("\r"), btrim(line, lit(" \t\r"))
    ).otherwise(trim(line))
    lines = texts.select(
        "key", "doc_id", posexplode_outer(split("text", "\n")).alias("number", "line")
    )
    lines = lines.select(
        "key", "doc_id", "number", explode(array(trimmed)).alias("text")
    ).where("text <> ''")
    lines = lines.withColumn("node", xxhash64("text"))

    candidates = _find_candidate_lines(lines, matching)
    lines = store(
        lines.join(candidates.select("node").hint("shuffle_hash"), "node", "left_semi")
    )
    shared_buckets = candidates.where(isnotnull("standing"))
    candidate_texts = store(
        lines.select("node", "text")
        .dropDuplicates(["node"])
        .join(shared_buckets, "node", "left_semi")
    )
    criteria = SimilarityCriteria(
        matching.verify, matching.shingles, matching.min_overlap
    )
    roots = cluster_similar_texts(
        shared_buckets, candidate_texts, criteria, matching.tile_members
    )

    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "key", "number").alias(
        "place"
    )
    occurrences = with_root(lines, roots).select("root", sort_key)
    first_occurrences = occurrences.groupBy("root").agg(F.min("place").alias("first"))
    duplicates = lookup_join(occurrences, first_occurrences, ["root"], "inner").where(
        col("place") != col("first")
    )
    return duplicates.groupBy("place.key").agg(
        collect_set("place.number").alias("removed")
    )


@stored
def _find_candidate_lines(lines: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return distinct lines that share an LSH bucket, plus any other repeated lines with null ``buckets``."""
    distinct_lines = lines.groupBy("node").agg(
        first("text").alias("text"), (count("*") > 1).alias("repeated")
    )
    sketches = store(_compute_lsh_buckets(distinct_lines, matching))
    return find_shared_buckets(sketches).join(
        sketches.where("repeated").select("node"), "node", "full"
    )


def _compute_lsh_buckets(lines: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Compute each line's ``buckets``, one hash per band of its MinHash signature.

    Lines are already partitioned by ``node``, so their shingles are never shuffled. Shingles are processed
    in chunks to reduce aggregation buffer updates. The MinHash permutations use a different bit rotation
    for each row of a band and a different XOR mask for each band.
    """
    shingle_bytes = matching.shingle_chars * _CHAR_BYTES
    slots = range(_SHINGLES_PER_ROW)
    group_keys = ["node", "repeated"]
    last_start = f"greatest(length(chars) - {shingle_bytes - 1}, 1)"
    starts_expr = (
        f"explode_outer(sequence(1, {last_start}, {_CHAR_BYTES * len(slots)})) AS start"
    )
    hash_exprs = [
        f"xxhash64(substring(chars, least(start + {_CHAR_BYTES * n}, {last_start}), {shingle_bytes})) AS h{n}"
        for n in slots
    ]
    hashed_df = lines.select(
        *group_keys, _to_fixed_width_chars(col("text")).alias("chars")
    )
    hashed_df = hashed_df.selectExpr(*group_keys, "chars", starts_expr).selectExpr(
        *group_keys, *hash_exprs
    )

    def build_minhash_expr(band: int, row: int) -> str:
        rotation = 64 * row // matching.rows
        mask = (band + 1) * _GOLDEN_RATIO_INCREMENT % 2**64 - 2**63
        rotated = (
            f"(shiftleft(h{n}, {rotation}) | shiftrightunsigned(h{n}, {-rotation % 64}))"
            for n in slots
        )
        return f"min(least({', '.join(f'{value} ^ {mask}L' for value in rotated)}))"

    band_exprs = (
        ", ".join(build_minhash_expr(band, row) for row in range(matching.rows))
        for band in range(matching.bands)
    )
    buckets = array(*(expr(f"xxhash64({band_expr})") for band_expr in band_exprs))
    return hashed_df.groupBy(*group_keys).agg(buckets.alias("buckets"))


def _to_fixed_width_chars(line: Column) -> Column:
    """Lowercase the line and encode it as UTF-32, so that each shingle is a fixed-width byte slice."""
    return encode(lower(line), "UTF-32")
