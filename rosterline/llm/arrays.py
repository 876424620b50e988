"""NumPy and Arrow helpers for executor-side code.

Ragged arrays are stored flat with ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    return mix64(left * 0x9E3779B97F4A7C15 + right + 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges and concatenate them into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each unsigned 32-bit value."""
    # Sorting packed (value, index) pairs is several times faster than argsort.
    packed = (values.astype(np.uint64) << 32) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    ranks = np.empty(len(values), np.int64)
    ranks[packed.astype(np.uint32)] = np.cumsum(run_starts(packed >> 32)) - 1
    return ranks


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into offsets and values of type ``dtype``."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.zeros(1, np.int64), np.empty(0, dtype)
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(packed) + 1, packed.offset * 8
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def slices_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split a column into slices that exceed ``size`` bytes by at most one row."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(run_starts(lengths_to_offsets(row_bytes)[:-1] // size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches so that each holds up to about ``size`` bytes in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slices_by_bytes(batch["text"], size)
    )


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int
) -> pa.Array:
    """Apply ``func`` to slices of about ``size`` bytes of text to bound memory usage."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in slices_by_bytes(texts, size)] or [func(texts)]
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split the texts on ASCII whitespace and return the offsets and flattened words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return lengths_to_offsets(is_word)[tokens.offsets.to_numpy()], tokens.values.filter(
        is_word
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = pc.dictionary_encode(strings)
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]
