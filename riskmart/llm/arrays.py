"""Vectorized byte, word and hash operations on batches of text, using flat NumPy arrays."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_SIZE = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 finaliser constants."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets delimiting each string."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the ``values`` buffer as an Arrow binary array, split at the element ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


@cache
def _powers(base: int) -> np.ndarray:
    """Return the powers of ``base`` for exponents 1 through `_BLOCK_SIZE`, modulo 2**64."""
    return np.cumprod(np.full(_BLOCK_SIZE, base, np.uint64))


def _multiply_by_powers(values: np.ndarray, base: int) -> np.ndarray:
    """Multiply each ``values[i]`` in place by ``base ** (i + 1)``, modulo 2**64."""
    for start in range(0, len(values), _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE]
        block *= _powers(base)[: len(block)]
        if start:
            block *= np.uint64(pow(base, start, 1 << 64))
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a polynomial hash of each ``data[start:end]``. Runtime is independent of span length."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.add(data, np.uint64(1), out=prefix_sums[1:], dtype=np.uint64)
    np.cumsum(_multiply_by_powers(prefix_sums, _HASH_BASE), out=prefix_sums)
    hashes = prefix_sums[ends] - prefix_sums[starts]
    prefix_sums.fill(1)
    hashes *= _multiply_by_powers(prefix_sums, pow(_HASH_BASE, -1, 1 << 64))[starts]
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes: space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Words stored as byte spans of ``data``. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_separator=is_space) -> "Words":
        data, text_offsets = flatten_to_bytes(texts)
        in_word = ~is_separator(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        return mix64(hash_spans(self.data, self.starts, self.ends))

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_row_indices(self.bounds)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` at ``offsets`` and return each segment's distinct values in ascending order."""
    sets = []
    for segment in np.split(values, offsets[1:-1]):
        sorted_values = np.sort(segment)
        is_first = np.ones(len(sorted_values), bool)
        np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
        sets.append(sorted_values[is_first])
    return sets
