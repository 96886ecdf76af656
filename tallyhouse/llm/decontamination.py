"""Detect benchmark contamination in a training corpus using suffix arrays.

Each batch of documents forms a shard with a word-level suffix array, which is searched for every suffix
of every benchmark item. The benchmark is broadcast in size-bounded blocks, so the corpus is not
shuffled. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import (
    WordBatch,
    build_translation_table,
    merge_spans,
    sizes_to_offsets,
    apply_batch_udf,
    concat_ranges,
    broadcast_value,
    split_words,
)
from tallyhouse.llm.suffixes import SEPARATOR, search_suffixes, build_suffix_array
from tallyhouse.llm.tables import extend, store, to_utf8_bytes

MAX_BLOCK_BYTES = 16 << 20

_WORD_SPLIT_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
_MATCHES_TYPE = (
    "array<struct<item_id: string, item_start: bigint, start: bigint, length: bigint>>"
)
_BYTES_PER_ITEM = 16


class _BenchmarkBlock:
    """A block of benchmark items, dictionary-encoded as search patterns using the block's vocabulary."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), _WORD_SPLIT_TABLE)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = words.values.unique()
        self.patterns, self.item_starts = self.symbols(words)
        self.windows = np.minimum(words.counts, window)
        self.item_at = np.repeat(np.arange(len(words.counts)), words.counts + 1)

    def symbols(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded texts and their start offsets. Out-of-vocabulary words act as separators, ending a match."""
        codes = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(SEPARATOR - 1)
            .to_numpy()
            + 1
        )
        return np.insert(codes, np.cumsum(words.counts), SEPARATOR), sizes_to_offsets(
            words.counts + 1
        )

    def maximal_matches(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (offset in ``symbols``, offset in the patterns, length) for matches at least one window long.

        Results are ordered by item and start offset. Matches contained in another match of the same item are omitted.
        """
        suffix_array = build_suffix_array(symbols)
        match_chunks = []
        for length, suffixes, low, high in search_suffixes(
            symbols, suffix_array, self.patterns
        ):
            item_indexes = self.item_at[suffixes]
            eligible = np.flatnonzero(self.windows[item_indexes] <= length)
            eligible = eligible[
                np.unique(
                    item_indexes[eligible] * len(suffix_array) + low[eligible],
                    return_index=True,
                )[1]
            ]
            sizes = high[eligible] - low[eligible]
            starts = suffix_array[concat_ranges(low[eligible], sizes)]
            pattern_starts = np.repeat(suffixes[eligible], sizes)
            next_symbols = symbols[starts + length]
            at_match_end = (next_symbols != self.patterns[pattern_starts + length]) | (
                next_symbols == SEPARATOR
            )
            match_chunks.append(
                np.stack(
                    [
                        starts[at_match_end],
                        pattern_starts[at_match_end],
                        np.full(at_match_end.sum(), length),
                    ]
                )
            )
        if match_chunks:
            starts, pattern_starts, lengths = matches = np.concatenate(
                match_chunks, axis=1
            )
            sort_keys = self.item_at[pattern_starts] * len(suffix_array) + starts
            sort_order = np.lexsort([-lengths, sort_keys])
            running_max_end = np.maximum.accumulate((sort_keys + lengths)[sort_order])
            yield from matches.T[
                sort_order[np.diff(running_max_end, prepend=0) > 0]
            ].tolist()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its exact matches against ``benchmark`` (``item_id``, ``text``).

    * ``matches``: maximal matches of at least ``window`` words, or of an entire shorter item. Each has
      a string ``item_id``, 0-based ``item_start`` and ``start`` word offsets, and a ``length`` in words.
    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    * ``item_ids``: the distinct ids of the matched items, sorted lexicographically.
    * ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_hit_percent`` percent of ``n_words``.

    Null text has no words, and items without words never match. Items with a null id count toward ``n_hit``
    but are omitted from ``item_ids``. Rows are evaluated independently, including duplicates. A benchmark
    larger than ``max_block_bytes`` requires one pass over the corpus per block and gives the same result.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    schema = f"n_words bigint, n_hit bigint, matches {_MATCHES_TYPE}"

    docs = docs.withColumn("matches", array().cast(_MATCHES_TYPE))
    for block_index, block_items in enumerate(
        _iter_benchmark_blocks(items, max_block_bytes)
    ):
        search = partial(
            _search_shard, broadcast_value(spark, _BenchmarkBlock(block_items, window))
        )
        docs = extend(
            store(docs) if block_index else docs,
            apply_batch_udf(spark, search, schema, to_utf8_bytes(text), col("matches")),
        )

    n_hit = col("n_hit")
    return docs.withColumns(
        {
            "matches": sort_array("matches"),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .where(~col("contaminated"))
        .select("row.*")
    )


def _iter_benchmark_blocks(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Collect items in blocks, first splitting by hash until each block fits in ``max_bytes`` or has one item."""
    item_bytes = (
        F.length("text") + zeroifnull(octet_length("item_id")) + _BYTES_PER_ITEM
    )
    num_items, total_bytes = items.agg(count("*"), F.sum(item_bytes)).first()
    if num_items <= 1 or total_bytes <= max_bytes:
        if num_items or not depth:
            yield items.toArrow()
        return
    in_first_half = xxhash64(lit(depth), "item_id", isnull("item_id"), "text") < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _iter_benchmark_blocks(items.where(predicate), max_bytes, depth + 1)


def _search_shard(shared: Broadcast, texts: pa.Array, earlier: pa.Array) -> list:
    block: _BenchmarkBlock = shared.value
    words = split_words(texts, _WORD_SPLIT_TABLE)
    symbols, text_starts = block.symbols(words)
    matches = earlier.to_pylist()
    for start, pattern_start, length in block.maximal_matches(symbols):
        doc_index = text_starts.searchsorted(start, "right") - 1
        item_index = block.item_at[pattern_start]
        offsets = {
            "item_start": pattern_start - block.item_starts[item_index],
            "start": start - text_starts[doc_index],
        }
        matches[doc_index].append(
            {"item_id": block.item_ids[item_index], **offsets, "length": length}
        )
    return [
        words.counts,
        [
            _count_covered_words(doc_matches) if doc_matches else 0
            for doc_matches in matches
        ],
        matches,
    ]


def _count_covered_words(matches: list[dict]) -> int:
    starts, lengths = np.array(
        [(match["start"], match["length"]) for match in matches]
    ).T
    starts, ends = merge_spans(starts, starts + lengths)
    return int((ends - starts).sum())
