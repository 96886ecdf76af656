"""Suffix array construction for one shard of texts, and vectorized binary search for many patterns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SEPARATOR = 0

# Up to this bit width, two ranks and a position pack into one integer, which sorts several times faster.
_PACKED_BITS = 21


class SuffixMatches(NamedTuple):
    """The pattern suffixes at ``starts`` share a prefix of ``length`` symbols with suffix array rows ``[low, high)``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    Every text in ``symbols`` ends with a :data:`SEPARATOR`. Separators sort before all other symbols,
    with ties broken by position, so a common prefix never extends past the end of a text.
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys = np.where(symbols == SEPARATOR, suffixes, symbols.astype(np.int64) + size)
    prefix_length = 1
    while len(rows):
        if size <= 1 << _PACKED_BITS:
            packed = np.sort(keys << _PACKED_BITS | suffixes)
            keys = packed >> _PACKED_BITS
            suffixes = packed & (1 << _PACKED_BITS) - 1
        else:
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
        suffix_array[rows] = suffixes
        boundaries = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = group_ranks = np.maximum.accumulate(rows * boundaries[:-1])
        tied = np.flatnonzero(~(boundaries[:-1] & boundaries[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] * size + ranks[prefix_length:][suffixes]
        prefix_length *= 2
    return suffix_array


def search_suffixes(
    symbols: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> Iterator[SuffixMatches]:
    """Search for every suffix of ``patterns`` (same layout as ``symbols``), extending matches one symbol at a time.

    The last length yielded for a suffix is the length of its longest match.
    """
    starts = np.flatnonzero(patterns != SEPARATOR)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffix_array))
    length = 0
    while len(starts):
        targets = patterns[starts + length]
        low = _lower_bound(targets, symbols[length:], suffix_array, low, high)
        high = _lower_bound(targets + 1, symbols[length:], suffix_array, low, high)
        matched = (low < high) & (targets != SEPARATOR)
        length = length + 1
        starts = starts[matched]
        low = low[matched]
        high = high[matched]
        yield SuffixMatches(length, starts, low, high)


def _lower_bound(
    targets: np.ndarray,
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = symbols[suffix_array[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
