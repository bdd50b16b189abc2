"""NumPy helpers for the flat arrays that tasks work on.

Many short lists are held as one array of values and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of SplitMix64.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """The sum of every list; zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort every list in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return begins


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column. A null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the raw bytes of every list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring items, from hashes that cover ``covered`` items each."""
    while covered < width:
        step = min(covered, width - covered)
        longer = hashes[:-step] * _GOLDEN_RATIO
        longer ^= longer >> 29
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return hashes


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` neighbouring bytes."""
    first = min(width, 8)
    heads = _uint64_windows(data)[: max(len(data) - first + 1, 0)] & _BYTE_MASKS[first]
    return window_hashes(mix64(heads), width, first)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``."""
    eight = _uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        (eight[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO
    )
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    skipped = 8 * ranges(1, n_more)
    left = np.minimum(np.repeat(lengths[long], n_more) - skipped, 8)
    more = mix64(
        mix64(eight[np.repeat(starts[long], n_more) + skipped] & _BYTE_MASKS[left])
        + skipped.astype(np.uint64)
    )
    hashes[long] = mix64(
        hashes[long] + list_sums(more, lengths_to_offsets(n_more), np.uint64)
    )
    return hashes


def sliding_min_or_max(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered = covered + step
    return values


class KeyIndex:
    """Sorted hashes to look others up in. A table of their low bits turns most misses away before the search."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 6, 22)) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[keys & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the probes that are keys, and the first position of each among the keys."""
        likely = np.flatnonzero(self._present[(probes & self._mask).astype(np.intp)])
        places = np.minimum(
            np.searchsorted(self.keys, probes[likely]), len(self.keys) - 1
        )
        found = self.keys[places] == probes[likely]
        return likely[found], places[found]


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes that start there as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
