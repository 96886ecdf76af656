"""Exact substring deduplication using matching statistics over run-length indexes.

The corpus is too large for one index, so identical windows are first shuffled to the same shard. A
window's *anchor* is its minimizer (the fixed-length substring with the smallest hash), and a *passage*
is a run of consecutive windows with the same anchor. Passages are partitioned by anchor; those with a
unique anchor cannot contain a repeat and are not fetched. An anchor too frequent for one shard is salted
across several. Each of those shards forwards one copy of every distinct window to another pass, which
uses longer anchors. Hashes are only used for partitioning: every match is found on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.batches import merge_spans, apply_row_udf, concat_ranges
from tallyhouse.llm.run_index import RunIndex
from tallyhouse.llm.tables import (
    join_results,
    fingerprint,
    evaluate_once,
    store,
    stored,
    to_utf8_bytes,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import union_by_name

MAX_ANCHOR_BYTES = 128 << 10

_SHARD_BYTES = 128 << 10
_WINDOWS_PER_CHUNK = 1 << 15
_MAX_PASSAGE_WINDOWS = 512
# An odd base for polynomial hashes modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PASSAGES_SCHEMA = (
    "passages array<struct<anchor: bigint, start: int, length: int, recurs: boolean>>"
)
_MARKED_SPANS_SCHEMA = "key binary, start bigint, end bigint, text binary"


class _PassageSplitter:
    """Split texts into passages, using anchors that are ``slack`` bytes shorter than a window."""

    def __init__(self, window: int, slack: int, seed: int):
        self._window = window
        self._slack = slack
        self._base = _HASH_BASE + 2 * seed

    @cached_property
    def _powers(self) -> np.ndarray:
        return np.cumprod(
            np.full(_WINDOWS_PER_CHUNK + self._window, self._base, np.uint64)
        )

    def __call__(self, text: bytes) -> list[list[tuple]]:
        """Return each passage's anchor, start, length, and whether the anchor recurs in it (as in periodic text)."""
        data, passages = np.frombuffer(text, np.uint8), []
        for offset in range(0, len(data) - self._window + 1, _WINDOWS_PER_CHUNK):
            anchors, positions = self._anchors(
                data[offset : offset + _WINDOWS_PER_CHUNK + self._window - 1]
            )
            boundaries = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                len(anchors),
            ]
            for run_start, run_end in zip(boundaries, boundaries[1:]):
                anchor = anchors.item(run_start)
                recurs = positions.item(run_start) != positions.item(run_end - 1)
                for start in range(run_start, run_end, _MAX_PASSAGE_WINDOWS):
                    length = (
                        min(run_end - start, _MAX_PASSAGE_WINDOWS) + self._window - 1
                    )
                    passages.append((anchor, offset + start, length, recurs))
        return [passages]

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor hash and the position in ``data`` of its first occurrence in that window."""
        anchor_size = self._window - self._slack
        position_bits = len(self._powers).bit_length()
        prefix_sums = np.cumulative_sum(
            data * self._powers[: len(data)], include_initial=True
        )
        hashes = (
            (prefix_sums[anchor_size:] - prefix_sums[:-anchor_size])
            * self._powers[::-1][: len(prefix_sums) - anchor_size]
        ).view(np.int64)
        minima = hashes & -1 << position_bits | np.arange(len(hashes))
        width = 1
        while width <= self._slack:
            step = min(width, self._slack + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima >> position_bits, minima & (1 << position_bits) - 1


def remove_repeated_substrings(
    docs: DataFrame,
    text: str = "text",
    *,
    min_bytes: int = 400,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across documents.

    Adds ``removed_spans``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and
    ``kept_bytes``, which is binary because a span may split a multi-byte character. All occurrences are
    removed, including the first and overlapping ones. Matches never cross document boundaries. A null
    text is treated as empty. Every row is a separate document, so duplicate rows match each other.

    ``max_anchor_bytes`` is the total passage size above which an anchor is salted; it doesn't affect the result.
    """
    # A plain literal would be constant-folded out of the join keys, causing a second shuffle of the texts.
    offset = explode(array(lit(0))).alias("offset")
    texts = docs.select(
        fingerprint(text).alias("key"), offset, to_utf8_bytes(text).alias("text")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array().cast(_SPANS_TYPE))
        return {
            "removed_spans": spans,
            "kept_bytes": evaluate_once(
                to_utf8_bytes(text), lambda data: _remove_spans(data, spans)
            ),
        }

    return join_results(
        docs,
        fingerprint(text),
        _find_repeated_spans(texts, min_bytes, max(max_anchor_bytes, 4 * min_bytes)),
        build_output_columns,
    )


@stored
def _find_repeated_spans(
    texts: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each distinct text that has any.

    With zero slack an anchor is the whole window, so each further pass reduces a shard's copies of it to one.
    """
    span_dfs = []
    for pass_no, slack in enumerate(chain([2 * window // 3, window // 25], repeat(0))):
        n_salts = ceil(col("anchor_bytes") / max_anchor_bytes)
        salted_key = xxhash64(
            "anchor", pmod(xxhash64(lit(pass_no), "key", "start"), n_salts)
        )
        passages = _find_candidate_passages(
            texts, _PassageSplitter(window, slack, pass_no)
        )
        passages = passages.select(
            "key",
            "start",
            "text",
            "copies",
            salted_key.alias("hand"),
            (n_salts > 1).alias("dealt"),
        )
        shards = passages.repartition("hand").sortWithinPartitions("hand")
        marked_spans = store(
            shards.mapInArrow(partial(_mark_matches, window), _MARKED_SPANS_SCHEMA)
        )
        span_dfs.append(marked_spans.where(isnull("text")))
        texts = marked_spans.where(isnotnull("text")).select(
            "key", col("start").alias("offset"), "text"
        )
        if texts.isEmpty():
            break

    spans_by_key = (
        union_by_name(span_dfs)
        .groupBy("key")
        .agg(collect_list(array("start", "end")).alias("parts"))
    )
    merged = apply_row_udf(
        texts.sparkSession, _merge_span_lists, f"spans {_SPANS_TYPE}", col("parts")
    )
    return spans_by_key.select("key", merged["spans"].alias("spans"))


def _find_candidate_passages(texts: DataFrame, splitter: _PassageSplitter) -> DataFrame:
    """Return the passages whose anchor occurs more than once. Anchors are counted before any text is shuffled.

    Identical texts are deduplicated and then indexed twice, which is enough for them to match each other.
    """
    key_columns = ["key", "offset"]
    copies = least(count("*"), lit(2)).alias("copies")
    passages = texts.withColumn(
        "passages",
        apply_row_udf(texts.sparkSession, splitter, _PASSAGES_SCHEMA, col("text"))[
            "passages"
        ],
    )
    passages = store(
        passages.groupBy(*key_columns).agg(first("passages").alias("passages"), copies)
    )
    passages = passages.select(*key_columns, "copies", inline("passages"))

    occurrences = expr("sum(copies + int(recurs)) AS uses")
    anchor_bytes = expr("sum(copies * length) AS anchor_bytes")
    anchor_stats = passages.groupBy("anchor").agg(occurrences, anchor_bytes)
    candidates = lookup_join(
        passages, anchor_stats.where("uses > 1").drop("uses"), ["anchor"], "inner"
    ).groupBy(*key_columns)
    candidates = candidates.agg(
        collect_list(
            struct("copies", "anchor", "anchor_bytes", "start", "length")
        ).alias("wanted")
    )
    candidate_texts = store(
        texts.dropDuplicates(key_columns).join(candidates, key_columns)
    )
    return candidate_texts.select(*key_columns, "text", inline("wanted")).withColumns(
        {
            "text": expr("substring(text, start + 1, length)"),
            "start": col("offset") + col("start"),
        }
    )


def _mark_matches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans with null text, and spans that need another pass with their text attached."""
    for shard in _rebatch_into_shards(batches):
        texts = shard["text"]
        index = RunIndex(
            pa.concat_arrays([texts, texts.filter(pc.greater(shard["copies"], 1))])
        )
        boundaries = index.starts[: len(texts) + 1]
        matches_prev, matches_next = (
            lengths[: boundaries[-1]] >= window
            for lengths in index.matching_statistics()
        )
        yield _windows_to_spans(
            shard,
            boundaries,
            np.flatnonzero(matches_prev | matches_next),
            window,
            with_text=False,
        )

        salted_rows = np.flatnonzero(shard["dealt"].to_numpy(zero_copy_only=False))
        window_starts = concat_ranges(
            boundaries[salted_rows], np.diff(boundaries)[salted_rows] - window
        )
        yield _windows_to_spans(
            shard,
            boundaries,
            window_starts[~matches_prev[window_starts]],
            window,
            with_text=True,
        )


def _windows_to_spans(
    shard: pa.RecordBatch,
    boundaries: np.ndarray,
    window_starts: np.ndarray,
    window: int,
    *,
    with_text: bool,
) -> pa.RecordBatch:
    """Convert runs of consecutive ``window_starts`` in an index to byte spans in their source documents."""
    starts, ends = merge_spans(window_starts, window_starts + 1)
    passage_indices = boundaries.searchsorted(starts, "right") - 1
    starts = starts - boundaries[passage_indices]
    ends = ends - boundaries[passage_indices] + window - 1
    passages = shard.take(passage_indices)
    slices = zip(passages["text"].to_pylist(), starts, ends)
    texts = [text[start:end] if with_text else None for text, start, end in slices]
    offsets = passages["start"].to_numpy()
    span_columns = {
        "key": passages["key"],
        "start": starts + offsets,
        "end": ends + offsets,
    }
    return pa.record_batch(span_columns | {"text": pa.array(texts, pa.binary())})


def _rebatch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into shards, keeping rows with the same salted key (``hand``) together."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        salted_keys = batch["hand"].to_numpy()
        group_ends = np.flatnonzero(salted_keys[1:] != salted_keys[:-1])
        shard_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())[group_ends]
            // _SHARD_BYTES
        )
        split_points = [
            0,
            *(group_ends[np.diff(shard_ids, prepend=0) > 0] + 1).tolist(),
        ]
        yield from (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        )
        remainder = [batch[split_points[-1] :]]
    yield from remainder


def _merge_span_lists(parts: list[list[int]]) -> list[list[tuple[int, int]]]:
    starts, ends = merge_spans(*np.array(parts).T)
    return [list(zip(starts.tolist(), ends.tolist()))]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted ``spans``. Casting between binary and string preserves the bytes."""
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], F.length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")
