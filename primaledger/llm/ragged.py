"""Ragged arrays: variable-length sequences stored as flat values and offsets, for vectorised work within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ``(start, end)`` batches whose total size exceeds ``limit`` by at most one item."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    )


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array (the inverse of ``to_byte_buffers``). ``offsets`` count elements of ``data``."""
    buffers = [
        None,
        pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list. Nulls are treated as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Pack up to eight bytes from each offset in ``starts`` into a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(
        (salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_to_slots(values: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Hash integers to slots in a table of size ``2 ** bits``."""
    return (splitmix64(values, salt) >> (64 - bits)).view(np.int64)


def hash_words_to_slots(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bits: int
) -> np.ndarray:
    """Hash words to table slots using their length and their first and last eight bytes."""
    suffixes = pack_bytes(data, starts + np.maximum(lengths - 8, 0), lengths)
    return hash_to_slots(
        (splitmix64(pack_bytes(data, starts, lengths)) ^ suffixes)
        + lengths.astype(np.uint64),
        bits,
    )


class TimeMajorLayout:
    """A packed, time-major layout for recurrences: step 0 of every sequence, then step 1, and so on.

    Sequences are assigned to lanes by descending length, so the active sequences at each step occupy the leading
    lanes and no padding is needed.
    """

    def __init__(self, lengths: np.ndarray):
        self.sequences = np.argsort(-lengths, kind="stable")
        self._lanes = np.argsort(self.sequences)
        self._offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = list(pairwise(self._offsets.tolist()))
        self.size = int(self._offsets[-1])

    def place(self, sequence_ids: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return the flat index of each (sequence, step) pair."""
        return self._offsets[steps] + self._lanes[sequence_ids]
