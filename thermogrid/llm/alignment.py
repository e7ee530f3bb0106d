"""Banded alignment of two sequences of hashes."""

import numpy as np

_UNREACHED = -(1 << 40)
_MAX_COMPARISONS = 1 << 20


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Follows Ukkonen, "Algorithms for approximate string matching", 1985: for 0, 1, 2, ... edits, track
    the furthest row reached on each diagonal of the alignment matrix. Only the band of diagonals that
    can still reach the end is tracked, so d edits take about d² steps and O(d) memory.
    """
    if len(a) > len(b):
        a, b = b, a
    length_diff = len(b) - len(a)
    if length_diff > max_edits:
        return False
    if _single_gap_upper_bound(a, b) <= max_edits:
        return True
    if _count_missing_items(b, a) > max_edits:
        return False

    offset = max_edits + 1
    furthest_rows = np.full(2 * offset + 1, _UNREACHED)
    furthest_rows[offset] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, length_diff - max_edits + edits, -len(a))
        high = min(edits, length_diff + max_edits - edits, len(b))
        diagonals = np.arange(low, high + 1)
        prev_rows = furthest_rows[offset + low - 1 : offset + high + 2]
        ends = np.minimum(len(a), len(b) - diagonals)
        rows = np.minimum(
            np.maximum(np.maximum(prev_rows[1:-1], prev_rows[2:]) + 1, prev_rows[:-2]),
            ends,
        )
        furthest_rows[offset + low : offset + high + 1] = _extend_diagonals(
            a, b, diagonals, rows, ends
        )
        if furthest_rows[offset + length_diff] == len(a):
            return True
    return False


def _single_gap_upper_bound(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the cost of the best alignment with at most one gap, an upper bound on the edit distance."""
    prefix_mismatches = shorter != longer[: len(shorter)]
    suffix_mismatches = shorter != longer[len(longer) - len(shorter) :]
    min_cost_delta = np.cumsum(
        prefix_mismatches.astype(np.int64) - suffix_mismatches
    ).min(initial=0)
    return len(longer) - len(shorter) + int(suffix_mismatches.sum() + min_cost_delta)


def _count_missing_items(items: np.ndarray, reference: np.ndarray) -> int:
    """Count the items missing from `reference`. Each needs an edit, so this is a lower bound on the edit distance."""
    sorted_ref = np.sort(reference)
    return int(
        np.count_nonzero(
            sorted_ref.take(np.searchsorted(sorted_ref, items), mode="clip") != items
        )
    )


def _extend_diagonals(
    a: np.ndarray,
    b: np.ndarray,
    diagonals: np.ndarray,
    rows: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance along each diagonal while the sequences match, using increasing strides."""
    active = np.flatnonzero(
        (rows < ends)
        & (a.take(rows, mode="clip") == b.take(rows + diagonals, mode="clip"))
    )
    stride = 64
    while len(active):
        lookahead = rows[active, None] + np.arange(
            max(1, min(stride, _MAX_COMPARISONS // len(active)))
        )
        matches = a.take(lookahead, mode="clip") == b.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            matches & (lookahead < ends[active, None]), axis=1
        ).sum(axis=1)
        rows[active] += match_lengths
        active = active[match_lengths == lookahead.shape[1]]
        stride = 4 * lookahead.shape[1]
    return rows
