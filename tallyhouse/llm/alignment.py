"""Banded edit distance between two sequences."""

from __future__ import annotations

import numpy as np


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance of two non-negative integer arrays, or None if it exceeds ``max_distance``.

    For each edit count, tracks the furthest-reaching row on each diagonal of the alignment matrix
    (Ukkonen, "Algorithms for approximate string matching", 1985). The band includes only diagonals
    from which the final cell is still reachable within ``max_distance``.
    """
    n_rows, n_cols = len(left), len(right)
    target_diag = n_cols - n_rows
    offset = max_distance + 1
    if abs(target_diag) > max_distance:
        return None
    left = np.append(left, -1)
    right = np.append(right, -2)
    left_items = left.tolist()
    right_items = right.tolist()
    frontier = np.full(2 * offset + 1, -2 - max_distance)
    frontier[offset] = -1
    for edits in range(max_distance + 1):
        slack = max_distance - edits
        diagonals = np.arange(
            max(-edits, target_diag - slack, -n_rows),
            min(edits, target_diag + slack, n_cols) + 1,
        )
        band = diagonals + offset
        furthest = np.maximum(
            np.maximum(frontier[band], frontier[band + 1]) + 1, frontier[band - 1]
        )
        furthest = np.minimum(furthest, np.minimum(n_rows, n_cols - diagonals))
        for index in np.flatnonzero(left[furthest] == right[furthest + diagonals]):
            row = int(furthest[index])
            diagonal = int(diagonals[index])
            while left_items[row] == right_items[row + diagonal]:
                row += 1
            furthest[index] = row
        frontier[band] = furthest
        if frontier[offset + target_diag] == n_rows:
            return edits
    return None
