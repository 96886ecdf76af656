"""A run-length compressed Burrows-Wheeler transform (BWT) that samples the suffix array only at run boundaries.

This is the r-index of Gagie, Navarro and Prezza ("Optimal-time text indexing in BWT-runs bounded
space", 2018). The more repetitive the texts, the fewer runs it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import flatten_to_bytes
from tallyhouse.llm.suffixes import SEPARATOR, build_suffix_array

_WORD_BYTES = 8


class RunIndex:
    """An r-index over concatenated texts, each followed by a separator. ``starts`` holds their start offsets."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.uint16) + 1, offsets[1:], SEPARATOR
        )
        self.starts = offsets + np.arange(len(offsets))

        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        heads = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self.run_symbols = bwt[heads]
        self.run_lengths = np.diff(heads, append=len(suffix_array))
        self._head_samples, self._tail_samples = (
            suffix_array[heads],
            suffix_array[heads + self.run_lengths - 1],
        )

        padded = symbols.astype(np.uint8).tobytes() + bytes(_WORD_BYTES)
        self._words = np.ndarray(len(symbols), "<u8", padded, strides=1)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest common prefix (LCP) length with the previous and next suffix in sorted order.

        These neighbors give the longest match in each direction. Scanning a text backwards, the LCP with
        a neighbor grows by one while both stay in the same run. At a run boundary the neighbor becomes
        the sampled end of the nearest run of the same symbol, and only then are the texts compared.
        LCPs are therefore computed once per run and propagated to all other positions.
        """
        runs = np.argsort(self.run_symbols, kind="stable")[
            np.count_nonzero(self.run_symbols == SEPARATOR) :
        ]
        heads = self._head_samples[runs] - 1
        tails = self._tail_samples[runs] - 1
        text_ends = np.repeat(self.starts[1:] - 1, np.diff(self.starts))
        boundary_lcps = np.pad(
            self._common_lengths(tails[:-1], heads[1:], text_ends), 1
        )

        def propagate_lcps(samples: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            ends = text_ends.copy()
            ends[samples] = samples + lengths
            return np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(ends))

        return propagate_lcps(heads, boundary_lcps[:-1]), propagate_lcps(
            tails, boundary_lcps[1:]
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        max_lengths = np.minimum(text_ends[left] - left, text_ends[right] - right)
        lengths = np.empty_like(max_lengths)
        active = np.arange(len(max_lengths))
        offset = 0
        while len(active):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            lengths[active] = (
                offset
                + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))).astype(int)
                // 8
            )
            offset += _WORD_BYTES
            active = active[diff_bits == 0]
            active = active[max_lengths[active] > offset]
        return np.minimum(lengths, max_lengths)
