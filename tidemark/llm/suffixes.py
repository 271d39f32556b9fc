"""Bounded-depth suffix arrays and the longest previous factor (LPF) arrays derived from them.

See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications"
(2008). Among the suffixes that start earlier than a given suffix, the one with the longest common
prefix (LCP) is the nearest such suffix on either side of it in suffix order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sort order, as indices into
    ``starts``, and the LCP array: the common prefix length of each suffix and its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP with any suffix that has a smaller index.

    Lengths below ``floor`` become 0. ``order`` and ``lcp`` are the outputs of :func:`suffix_array`.
    """
    left_lcp = _lcp_with_previous_smaller(order, lcp, floor)
    right_lcp = _lcp_with_previous_smaller(order[::-1], np.roll(lcp, -1)[::-1], floor)[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return np.where(factors >= floor, factors, 0)


def _lcp_with_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller index.

    Uses vectorized pointer jumping, stopping early for suffixes whose LCP falls below ``floor``.
    """
    nearest = np.arange(len(order)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= floor)
    while len(active):
        active = active[
            (lcp[active] >= floor) & (order[nearest[active]] > order[active])
        ]
        skipped = nearest[active]
        lcp[active], nearest[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            nearest[skipped],
        )
    return lcp
