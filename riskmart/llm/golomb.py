"""Golomb-Rice coding of sorted unsigned 64-bit integers.

The deltas between ``n`` uniform hashes in a range of size ``u`` are roughly geometrically distributed. Encoding each
delta as a unary quotient and a fixed-width remainder takes about ``log2(u / n) + 1.5`` bits per hash, close to the
theoretical minimum.
"""

import struct

import numpy as np

# Header fields: first value, number of deltas, remainder width in bits.
_HEADER = struct.Struct("<QIB")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty ascending array as a header, followed by all remainders and then all quotients."""
    deltas = np.diff(values)
    width = max(
        (int(values[-1] - values[0]) // max(len(deltas), 1)).bit_length() - 1, 0
    )
    remainders = (deltas[:, None] >> np.arange(width, dtype=np.uint64)).astype(
        np.uint8
    ) & 1
    unary_lengths = (deltas >> np.uint64(width)).astype(np.int64) + 1
    unary = np.zeros(unary_lengths.sum(), np.uint8)
    unary[np.cumsum(unary_lengths) - 1] = 1
    return (
        _HEADER.pack(values[0], len(deltas), width)
        + np.packbits(np.append(remainders, unary)).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    first_value, count, width = _HEADER.unpack_from(payload)
    bits = np.unpackbits(np.frombuffer(payload, np.uint8)[_HEADER.size :])
    weights = np.uint64(1) << np.arange(width, dtype=np.uint64)
    remainders = bits[: count * width].reshape(count, width) @ weights
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    deltas = quotients.astype(np.uint64) << np.uint64(width) | remainders
    return np.cumsum(np.concatenate([np.array([first_value], np.uint64), deltas]))
