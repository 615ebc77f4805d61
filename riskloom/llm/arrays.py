"""Helpers for integer hashing and ragged arrays (variable-length runs stored in one flat array)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd number whose multiples are evenly distributed.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values (SplitMix64)."""
    values = values.astype(np.uint64)
    values += GOLDEN_GAMMA
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Hash the inputs element-wise, returning one hash per tuple of integers."""
    hashes = splitmix64(first)
    for other in others:
        hashes = splitmix64(hashes + np.asarray(other).astype(np.uint64))
    return hashes


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray, breaks: np.ndarray | int = 0) -> np.ndarray:
    """Return the indices where any of the equal-length ``keys`` arrays takes a new value.

    A new run also starts at each index in ``breaks`` that is before the end of the arrays.
    """
    is_start = np.zeros(len(keys[0]) + 1, bool)
    is_start[0] = is_start[breaks] = True
    for key in keys:
        is_start[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start[:-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one byte string per run of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of ``packed``. Inverse of :func:`binary_array`."""
    single_list = list_array(
        [0, len(packed)], packed.cast(pa.binary()).combine_chunks()
    )
    values = np.frombuffer(pc.binary_join(single_list, b"")[0].as_py(), dtype)
    return run_offsets(pc.binary_length(packed).to_numpy()) // values.itemsize, values
