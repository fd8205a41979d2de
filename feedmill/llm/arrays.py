"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each window of ``width`` values. Inputs must be unsigned and well mixed."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    shift = 1 if width % 2 else width // 2
    head = rolling_hashes(hashes, width - shift)
    tail = hashes if width % 2 else head
    factor = hashes.dtype.type(pow(int(_GOLDEN_GAMMA), shift, 1 << 8 * hashes.itemsize))
    return head[:-shift] * factor + tail[width - shift :]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span to 64 bits by summing its 8-byte chunk hashes, salted by distance from the span's end."""
    uint64_windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = uint64_windows[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    salts = mix64(np.arange(lengths.max(initial=0) + 1))
    return sum_segments(
        mix64(values ^ salts[remaining]), lengths_to_offsets(chunk_counts)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def flatten(blobs: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary array, which must not contain nulls."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one row per segment; the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one row per segment. Views uint64 as int64, since Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)
