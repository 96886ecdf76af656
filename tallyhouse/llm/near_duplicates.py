"""Near-duplicate detection with Order MinHash, verified by banded alignment.

A sketch holds the shingles with the smallest hashes in their original text order, so it
distinguishes an edited copy from a reordered one (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, min_by, struct
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.alignment import banded_edit_distance
from tallyhouse.llm.batches import apply_row_udf
from tallyhouse.llm.linking import (
    MEMBERS_PER_TILE,
    SimilarityCriteria,
    cluster_similar_texts,
    find_shared_buckets,
)
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    store,
    stored,
    to_utf8_bytes,
)
from tallyhouse.llm.union_find import with_root
from tallyhouse.operators.joins import lookup_join

_PUNCTUATION = string.punctuation.encode()
_HASHES_PER_CHUNK = 1 << 20
# An odd multiplier with well-distributed bits, from SplitMix64.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity thresholds and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their word-level edit similarity (1 - edits / longer word count)
    is at least ``min_similarity`` and their ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_overlap``. Words are split on whitespace, ignoring case and ASCII punctuation.
    Texts become a candidate pair if any of their ``sketches`` sketches of ``picks`` shingles match.
    The defaults miss about 3 in 100,000 edited copies whose overlap is right at the threshold.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    min_overlap: float = 0.8
    sketches: int = 20
    picks: int = 4
    tile_members: int = MEMBERS_PER_TILE

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in text order. A text shorter than the shingle width yields one shingle."""
        width = min(self.shingle_words, len(words))
        hashes = np.full(len(words) - width + 1, width, np.uint64)
        for offset in range(width):
            hashes = _mix_hashes(
                hashes + words[offset : offset + len(hashes)].view(np.uint64)
            )
        return hashes

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per sketch."""
        shingles = self.shingles(words)
        occurrence_hashes = _mix_hashes(shingles + _count_prior_occurrences(shingles))
        step = max(_HASHES_PER_CHUNK // len(shingles), 1)
        hash_chunks = (
            self._multipliers[start : start + step, None] * occurrence_hashes
            for start in range(0, self.sketches, step)
        )
        positions = np.sort(
            np.concatenate(
                [_find_min_hash_positions(chunk, self.picks) for chunk in hash_chunks]
            )
        )
        buckets = self._multipliers
        for selected in shingles[positions.T]:
            buckets = _mix_hashes(buckets + selected)
        return buckets.view(np.int64)

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        shingle_sets = [set(self.shingles(words).tolist()) for words in (left, right)]
        n_common = len(shingle_sets[0] & shingle_sets[1])
        if (
            n_common / (len(shingle_sets[0]) + len(shingle_sets[1]) - n_common)
            < self.min_overlap
        ):
            return False
        max_edits = math.floor(
            round((1 - self.min_similarity) * max(len(left), len(right)), 6)
        )
        return banded_edit_distance(left, right, max_edits) is not None

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.sketches)],
            np.uint64,
        )


def hash_words(text: bytes) -> np.ndarray:
    """Return a non-negative hash of each word. Punctuation-only words all hash to the same value."""
    words = text.decode(errors="replace").lower().encode().split()
    normalized = b" ".join(words).translate(None, _PUNCTUATION).split(b" ")
    return (
        np.fromiter(map(xxh3_64_intdigest, normalized), np.uint64, len(words))
        >> np.uint64(1)
    ).view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``class_id``, the minimum id in each connected component of near duplicates, and ``class_size``.

    Identical texts always share a class, as do all texts without words, including nulls. Every row
    counts towards the size, including duplicate rows. ``class_id`` is null if all ids in the class are null.
    """
    return join_results(
        docs,
        fingerprint(text),
        _assign_duplicate_classes(docs, method, text, doc_id).drop("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each class from :func:`find_near_duplicates`.

    Ties on id are broken by text fingerprint. If both are equal, an arbitrary row is kept.
    """
    keyed = docs.select(
        fingerprint(text).alias("key"),
        struct("*").alias("row"),
        col(doc_id).alias("doc_id"),
    )
    deduped = keyed.groupBy("key").agg(
        min_by("row", struct(isnull("doc_id"), "doc_id")).alias("row")
    )
    return deduped.join(
        _assign_duplicate_classes(docs, method, text, doc_id).where("NOT leads"),
        "key",
        "left_anti",
    ).select("row.*")


@stored
def _assign_duplicate_classes(
    docs: DataFrame, method: OrderMinHash, text: str, doc_id: str
) -> DataFrame:
    """Return each distinct text's class and whether it is the class representative (``leads``)."""
    spark = docs.sparkSession
    docs = docs.select(
        fingerprint(text).alias("node"),
        col(doc_id).alias("doc_id"),
        to_utf8_bytes(text).alias("text"),
    )

    def apply_to_words(func, result_type: str, *texts: Column) -> Column:
        return apply_row_udf(
            spark,
            lambda *data: [func(*map(hash_words, data))],
            f"value {result_type}",
            *texts,
        )["value"]

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.where(
            apply_to_words(method.alike, "boolean", col("left_text"), col("right_text"))
        )

    def to_shingle_set(column: Column) -> Column:
        return apply_to_words(
            lambda words: np.unique(method.shingles(words)).view(np.int64),
            "array<bigint>",
            column,
        )

    sketches = docs.withColumn(
        "buckets", apply_to_words(method.buckets, "array<bigint>", col("text"))
    ).groupBy("node")
    sketches = store(
        sketches.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
            first("buckets").alias("buckets"),
        )
    )
    shared_buckets = find_shared_buckets(sketches)
    texts = store(
        docs.select("node", "text")
        .dropDuplicates(["node"])
        .join(shared_buckets, "node", "left_semi")
    )
    roots = cluster_similar_texts(
        shared_buckets,
        texts,
        SimilarityCriteria(verify_pairs, to_shingle_set, method.min_overlap),
        method.tile_members,
    )

    members = with_root(sketches.drop("buckets"), roots)
    representative = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("leader")
    classes = members.groupBy("root").agg(
        representative, F.sum("rows").alias("class_size")
    )
    return lookup_join(members, classes, ["root"], "inner").selectExpr(
        "node AS key",
        "leader.doc_id AS class_id",
        "class_size",
        "node = leader.node AS leads",
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def _count_prior_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each shingle."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    counts = np.empty_like(shingles)
    counts[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return counts


def _find_min_hash_positions(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` smallest hashes in each row. Modifies ``hashes`` in place."""
    rows, positions = np.arange(len(hashes)), []
    for _ in range(min(count, hashes.shape[1])):
        positions.append(hashes.argmin(axis=1))
        hashes[rows, positions[-1]] = 2**64 - 1
    return np.transpose(positions)
