"""Bounded-depth suffix arrays and longest previous factors (LPF).

Based on Crochemore and Ilie (2008): among all earlier text positions, a suffix's longest match is its nearest
predecessor or successor in suffix order. The match length is the minimum of the longest common prefix (LCP)
values between the two.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, which must all lie within ``data``.

    Returns the sort order as indices into ``starts``, and the LCP length of each sorted suffix with its predecessor.
    """
    windows = sliding_window_view(data, depth)
    prefixes = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(windows[starts])]
    )
    order = pc.sort_indices(prefixes).to_numpy().astype(np.int64)
    sorted_prefixes = windows[starts[order]]
    is_mismatch = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=is_mismatch[1:, :depth])
    return order, is_mismatch.argmax(axis=1)


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's nearest predecessor with a smaller position, and their LCP length, by pointer jumping."""
    source = np.arange(-1, len(positions) - 1)
    length = lcp.copy()
    active = np.flatnonzero(length >= shortest)
    while len(active := active[positions[source[active]] >= positions[active]]):
        skipped = source[active]
        length[active], source[active] = (
            np.minimum(length[active], length[skipped]),
            source[skipped],
        )
        active = active[length[active] >= shortest]
    return source, np.where(length >= shortest, length, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, shortest: int = 1
) -> tuple[np.ndarray, ...]:
    """Return the length and suffix array index of each sorted suffix's longest match at an earlier position.

    ``lcp`` holds the LCP lengths of adjacent suffixes. Matches shorter than ``shortest`` (which must be at least 1)
    are pruned: their length is 0 and their index is undefined.
    """
    left, left_length = _previous_smaller(positions, lcp, shortest)
    right, right_length = _previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), shortest
    )
    right = len(positions) - 1 - right[::-1]
    right_length = right_length[::-1]
    return np.maximum(left_length, right_length), np.where(
        left_length >= right_length, left, right
    )
