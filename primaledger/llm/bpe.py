"""Rank-based byte-level BPE, vectorised over matrices of pre-tokenised pieces.

Pieces of similar length are bucketed into a padded matrix of token ids, one piece per row. Each iteration merges
the leftmost lowest-rank pair in every row, shifts the remaining tokens left, and drops rows with nothing to merge.
Pair ranks come from an open-addressing hash table that is probed for all rows at once.
"""

import base64
import heapq
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from primaledger.llm import ragged, tasks
from primaledger.llm.chunk_cache import SPLIT_PATTERN, ChunkCache

# Used both as row padding and as the rank of a pair that cannot be merged.
SENTINEL_ID = np.iinfo(np.int32).max
# Matrix merging is quadratic in row width, so wider pieces use an equivalent heap-based algorithm.
MAX_ROW_WIDTH = 1024
_CHUNKS_PER_CALL = 1 << 15


class MergeTable:
    """Hash table mapping a pair of adjacent token ids to the merged token's id, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, SENTINEL_ID, np.int32)

        slots = ragged.hash_to_slots(keys, self._bits)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = ragged.hash_to_slots(keys, self._bits)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


def merge_rows(ids: np.ndarray, merge_table: MergeTable) -> np.ndarray:
    """Apply BPE merges to each row of a padded matrix until none remain. The last column must be padding."""
    result = np.full_like(ids, SENTINEL_ID)
    source_rows = np.arange(len(ids))
    # ranks[row, i] is the rank of the pair starting at ids[row, i].
    ranks = np.column_stack([merge_table(ids[:, :-1], ids[:, 1:]), ids[:, -1]])
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), merge_pos]
        done = merged == SENTINEL_ID
        result[source_rows[done], : ids.shape[1]] = ids[done]
        ids, ranks, source_rows, merge_pos, merged = (
            arr[~done] for arr in (ids, ranks, source_rows, merge_pos, merged)
        )

        shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
        ids, ranks = (
            np.where(shift_mask, arr[:, 1:], arr[:, :-1]) for arr in (ids, ranks)
        )
        rows = np.arange(len(ids))
        ids[rows, merge_pos] = merged
        ranks[rows, merge_pos] = merge_table(merged, ids[rows, merge_pos + 1])
        # For a merge at position 0, index -1 wraps around to the padding column.
        ranks[rows, merge_pos - 1] = merge_table(ids[rows, merge_pos - 1], merged)
    return result


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a single piece of any length in ``O(n log n)`` time, using a heap of candidate merges."""
    size = len(piece)
    end_by_start = dict(zip(range(size), range(1, size + 1)))
    start_by_end = {end: start for start, end in end_by_start.items()}
    candidates = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(candidates)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            for span in (
                (start_by_end.get(start), start, end),
                (start, end, end_by_start.get(end)),
            ):
                if None not in span and (pair := piece[span[0] : span[2]]) in ranks:
                    heapq.heappush(candidates, (ranks[pair], *span))
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]


class Vocabulary:
    """A BPE vocabulary of tokens and their ranks. It must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pairs = MergeTable(ranks)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()), np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        """Encode each piece. An exact vocabulary match yields that token, even if no merge sequence produces it."""
        data, offsets = ragged.to_byte_buffers(pa.array(pieces, pa.string()))
        lengths = np.diff(offsets)
        # A piece never has more tokens than bytes, so its token ids are written in place and padded.
        ids = self._byte_ids[data]
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        vocab_indices = (
            pc.index_in(ragged.binary_array(data, offsets), value_set=self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        exact_matches = np.flatnonzero(vocab_indices >= 0)
        ids[ragged.concat_ranges(offsets[exact_matches], lengths[exact_matches])] = (
            SENTINEL_ID
        )
        ids[offsets[exact_matches]], widths[exact_matches] = (
            self._token_ids[vocab_indices[exact_matches]],
            0,
        )

        for width in np.unique(
            widths[(widths > 0) & (widths <= MAX_ROW_WIDTH)]
        ).tolist():
            bucket = np.flatnonzero(widths == width)
            positions = ragged.concat_ranges(offsets[bucket], lengths[bucket])
            is_filled = np.arange(width + 1) < lengths[bucket, None]
            matrix = np.full(is_filled.shape, SENTINEL_ID, np.int32)
            matrix[is_filled] = ids[positions]
            ids[positions] = merge_rows(matrix, self._pairs)[is_filled]
        for i in np.flatnonzero(widths > MAX_ROW_WIDTH):
            merged = merge_long_piece(pieces[i].encode(), self._ranks)
            ids[offsets[i] : offsets[i + 1]] = merged + [SENTINEL_ID] * (
                lengths[i] - len(merged)
            )
        is_token = ids != SENTINEL_ID
        return ragged.list_array(
            ids[is_token], ragged.lengths_to_offsets(is_token)[offsets]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Split each text with ``SPLIT_PATTERN`` and return the concatenated token ids of its pieces."""
        split = regex.compile(SPLIT_PATTERN).findall
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch in batched(texts, _CHUNKS_PER_CALL):
            matches = list(map(split, batch))
            ids = self._encode_pieces([piece for pieces in matches for piece in pieces])
            piece_offsets = ragged.lengths_to_offsets(list(map(len, matches)))
            encoded.append(
                ragged.list_array(ids.values, ids.offsets.to_numpy()[piece_offsets])
            )
        return pa.concat_arrays(encoded)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file containing one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def decode_token_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    piece_offsets = ragged.lengths_to_offsets(ragged.get_list_lengths(id_lists))
    return pc.binary_join(
        ragged.list_array(pieces, piece_offsets, id_lists.is_null()), pa.scalar(b"")
    )


class BytePairCodec:
    """Column functions for BPE encoding and decoding. The rank file is read once and broadcast.

    Rows are processed independently, so duplicate rows get the same result and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, ranks_file: str):
        ranks = read_ranks(ranks_file)
        by_id = {rank: token for token, rank in ranks.items()}
        self._encoder = tasks.broadcast_model(
            spark, ChunkCache(Vocabulary(ranks).encode)
        )
        self._tokens = tasks.broadcast_model(
            spark,
            pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length without truncation or special tokens. Null or empty text yields no ids."""
        encoder = self._encoder
        return tasks.map_texts(lambda texts: encoder.value(texts), "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        tokens = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decode_token_ids(tokens.value, id_lists)

        return F.arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and ``decoded`` bytes, using one Python worker instead of two."""
        encoder, tokens = self._encoder, self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_token_ids(tokens.value, ids)], ["ids", "decoded"]
            )

        return tasks.map_texts(
            encode_and_decode, "ids array<int>, decoded binary", text
        )
