"""Golomb coding of sorted integers with a power-of-two modulus (Rice coding).

A message contains a header, the low bits of every delta, then the high part of every delta in unary.
Storing the two sections separately allows vectorized decoding of both.
"""

import struct

import numpy as np

# Header fields: value count, first value and number of low bits.
_HEADER_FORMAT = "<IQB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, ascending integers using about log2(mean delta) + 1.5 bits per value."""
    first = int(values[0]) if len(values) else 0
    deltas = np.diff(values, prepend=first).astype(np.int64)
    low_bits = max((int(deltas.sum()) // max(len(deltas), 1)).bit_length() - 1, 0)
    bits = np.unpackbits(
        deltas.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    unary_ends = np.cumsum((deltas >> low_bits) + 1)
    unary = np.zeros(unary_ends.max(initial=0), np.uint8)
    unary[unary_ends - 1] = 1
    body = np.packbits(np.concatenate([bits[:, :low_bits].ravel(), unary]))
    return struct.pack(_HEADER_FORMAT, len(values), first, low_bits) + body.tobytes()


def decode(message: bytes) -> np.ndarray:
    """Decode a message produced by ``encode`` into the original values."""
    count, first, low_bits = struct.unpack_from(_HEADER_FORMAT, message)
    body = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :low_bits] = body[: count * low_bits].reshape(count, low_bits)
    remainders = np.packbits(bits, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(body[count * low_bits :]), prepend=-1) - 1
    return first + np.cumsum((quotients << low_bits) | remainders)
