"""Chunk-level cache for byte-level BPE tokenizers, to avoid re-encoding repeated words.

These tokenizers split text with ``SPLIT_PATTERN`` and encode each match independently. Splitting text at guaranteed
match boundaries therefore leaves the token ids unchanged, and the resulting chunks repeat as often as words do.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from primaledger.llm import ragged

# The pre-tokenisation pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_HASH_BITS = 22
_OTHER, _ALPHANUMERIC, _PUNCTUATION, _WHITE, _MAYBE_WHITE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = _WHITE
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_WHITE


def find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus additional split points that preserve the ``SPLIT_PATTERN`` matches.

    Splits fall before a word's leading space, at the end of a run of ASCII alphanumerics or punctuation, and after
    a single newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    classes = _BYTE_CLASSES[data]
    left, right = classes[:-1], classes[1:]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (right < _WHITE) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (left == _ALPHANUMERIC) & (
        (right == _PUNCTUATION) | (right == _WHITE)
    )
    is_boundary[1:-1] |= (left == _PUNCTUATION) & (right == _WHITE)
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & (right < _WHITE)
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Encodes texts as lists of token ids, calling ``encode`` only for chunks that are not cached.

    The cache is cleared once it exceeds ``capacity`` bytes. When broadcast, it lives as long as the Python worker,
    so later tasks reuse entries from earlier ones. Results do not depend on that reuse.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], capacity: int = 48 << 20
    ):
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.int32)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        data, offsets = ragged.to_byte_buffers(distinct)
        hashes = ragged.hash_words_to_slots(
            data, offsets[:-1], np.diff(offsets), _HASH_BITS
        ).astype(np.int32)
        # Most cached chunks are not in this batch, so prefilter by hash to avoid comparing their bytes.
        is_requested = np.zeros(1 << _HASH_BITS, bool)
        is_requested[hashes] = True
        candidates = np.flatnonzero(is_requested[self._hashes])
        indices = np.append(candidates, -1)[
            pc.index_in(distinct, self._chunks.take(candidates))
            .fill_null(-1)
            .to_numpy()
        ]

        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct.take(misses)
        encoded = self._encode(
            new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._ids = pa.concat_arrays([self._ids, encoded])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._hashes = np.append(self._hashes, hashes[misses])
        return self._ids.take(indices)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = ragged.to_byte_buffers(texts)
        split_offsets = find_safe_split_offsets(data, offsets)
        chunks = ragged.binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return ragged.list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )
