"""Suffix array and longest previous factor (LPF) construction for a block of suffixes (Crochemore and Ilie, 2008)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_len`` bytes. Each must be at least that long.

    Returns the sort order and the longest common prefix (LCP) array: the number of leading bytes each sorted suffix
    shares with its predecessor, capped at ``prefix_len``.
    """
    prefixes = sliding_window_view(data, prefix_len)
    sort_keys = pa.Array.from_buffers(
        pa.binary(prefix_len), len(starts), [None, pa.py_buffer(prefixes[starts])]
    )
    order = pc.sort_indices(sort_keys).to_numpy().view(np.int64)
    sorted_prefixes = prefixes[starts[order]]
    is_mismatch = np.ones((len(starts), prefix_len + 1), bool)
    np.not_equal(
        sorted_prefixes[1:], sorted_prefixes[:-1], out=is_mismatch[1:, :prefix_len]
    )
    return order, is_mismatch.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each suffix, the length of its longest prefix that also occurs earlier, and that match's suffix rank.

    ``positions`` and ``lcp`` are in suffix array order. The best earlier match is the nearest suffix on either side
    in that order with a smaller position. Factors shorter than ``at_least`` get length 0 and rank -1.
    """
    prev_lcp, prev_ranks = _previous_smaller(positions, lcp, at_least)
    next_lcp, next_reverse_ranks = (
        values[::-1]
        for values in _previous_smaller(
            positions[::-1], np.roll(lcp[::-1], 1), at_least
        )
    )
    lengths = np.maximum(prev_lcp, next_lcp)
    match_ranks = np.where(
        prev_lcp >= next_lcp, prev_ranks, len(positions) - 1 - next_reverse_ranks
    )
    return np.where(lengths >= at_least, lengths, 0), np.where(
        lengths >= at_least, match_ranks, -1
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and rank of each suffix's nearest predecessor with a smaller position.

    Uses vectorised pointer jumping. The search for a suffix stops early once its LCP drops below ``at_least``.
    """
    min_lcp = lcp.copy()
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(min_lcp >= at_least)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
        active = active[min_lcp[active] >= at_least]
    return min_lcp, pointers
