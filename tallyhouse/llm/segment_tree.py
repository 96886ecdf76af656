"""Segment tree of character and token counts over consecutive segments of a text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_CHARS, _TOKENS = 0, 1
_NODE_DTYPE = "<u4"


class SegmentTree:
    """Array-backed complete binary tree: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    Leaves are interleaved with empty slots to make room for insertions.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def of(cls, leaves: Sequence[tuple[int, int]]) -> SegmentTree:
        """Build a tree from leaves given as (character count, token count) pairs."""
        tree = cls(np.zeros((2, 2), _NODE_DTYPE))
        tree.replace(1, 1, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(data, _NODE_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def total_tokens(self) -> int:
        return self._nodes.item(1, _TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self._nodes):
            node *= 2
            if position >= (end := start + self._nodes.item(node, _CHARS)):
                node, start = node + 1, end
        return node, start, start + self._nodes.item(node, _CHARS)

    def replace(self, first: int, last: int, leaves: Sequence[tuple[int, int]]) -> None:
        """Replace the leaves from ``first`` to ``last`` (inclusive) with ``leaves``.

        If they don't fit, a progressively wider range of neighbours is redistributed. The tree is resized as a last resort.
        """
        leaves = np.array(leaves, _NODE_DTYPE).reshape(-1, 2)
        capacity, end = len(self._nodes) // 2, last + 1
        while end - first < min(len(leaves), capacity):
            left = max(2 * first - end, capacity)
            right = min(2 * end - first, 2 * capacity)
            leaves = np.concatenate(
                [self._nodes[left:first], leaves, self._nodes[end:right]]
            )
            first = left
            end = right
            leaves = leaves[leaves[:, _CHARS] > 0]
        if len(leaves) > capacity:
            first = 1 << len(leaves).bit_length()
            end = 2 * first
            self._nodes = np.zeros((end, 2), _NODE_DTYPE)

        nodes = self._nodes
        nodes[first:end] = 0
        nodes[first + np.arange(len(leaves)) * (end - first) // max(len(leaves), 1)] = (
            leaves
        )
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            nodes[first:end] = (
                nodes[2 * first : 2 * end : 2] + nodes[2 * first + 1 : 2 * end : 2]
            )
