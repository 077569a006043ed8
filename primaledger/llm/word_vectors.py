"""Train word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Every token has a fixed, sparse index vector of signs. Its word vector is the sum of the index vectors of its
neighbours throughout the corpus. A token is a run of letters and digits, or a run of ASCII punctuation. Tokens
are hashed into a fixed-size table, so there is no vocabulary to collect and no token is out of vocabulary.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from primaledger.llm import ragged, tasks
from primaledger.llm.count_tables import aggregate_count_table

TABLE_BITS = 15
DIMENSIONS = 64
INDEX_SIGNS = (1, -1, 1, -1)
# Upweight the few summary features so that the many per-dimension features do not dominate them.
POOLED_FEATURE_WEIGHTS = np.repeat([0.25, 2.0], [2 * DIMENSIONS, 4])
POOLED_WIDTH = len(POOLED_FEATURE_WEIGHTS)

_TOKENS_AT_ONCE = 1 << 15
_WHITE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _WHITE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash table slot, and each text's offset into the token array."""
    data, offsets = ragged.to_byte_buffers(texts)
    classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] != _WHITE
    starts = boundaries[:-1][is_token]
    return ragged.hash_words_to_slots(
        data, starts, np.diff(boundaries)[is_token], TABLE_BITS
    ), np.searchsorted(starts, offsets)


def generate_index_positions(seed: int) -> np.ndarray:
    """Generate the position of each entry of ``INDEX_SIGNS`` in each slot's index vector."""
    slots = np.arange(1 << TABLE_BITS)
    hashes = [
        ragged.splitmix64(slots, seed * len(INDEX_SIGNS) + sign_idx)
        for sign_idx in range(len(INDEX_SIGNS))
    ]
    return (np.array(hashes) % DIMENSIONS).astype(np.uint8)


def compute_context_sums(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Sum neighbouring tokens' index vectors per slot over ``docs``, rotating right neighbours' vectors by one."""

    def accumulate_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        flat_table = table.reshape(-1)
        positions = generate_index_positions(seed)
        for texts in tasks.iter_text_batches(batch["text"]):
            slots, offsets = hash_tokens(texts)
            in_same_text = np.diff(ragged.owners(np.diff(offsets))) == 0
            left = slots[:-1][in_same_text]
            right = slots[1:][in_same_text]
            for targets, neighbours, rotation in ((right, left, 0), (left, right, 1)):
                row_offsets = targets * DIMENSIONS
                for sign, sign_positions in zip(
                    INDEX_SIGNS, (positions + rotation) % DIMENSIONS
                ):
                    np.add.at(
                        flat_table, row_offsets + sign_positions[neighbours], sign
                    )

    texts = docs.select(tasks.sanitise_text("text").alias("text"))
    return aggregate_count_table(
        texts, accumulate_contexts, (1 << TABLE_BITS, DIMENSIONS)
    )


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def train_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Train unit word vectors on ``docs``, mean-centred to remove the common component added by frequent words."""
    vectors = _l2_normalise_rows(compute_context_sums(docs, seed).astype(np.float64))
    is_seen = vectors.any(axis=1)
    vectors[is_seen] -= vectors.sum(axis=0) / max(is_seen.sum(), 1)
    return _l2_normalise_rows(vectors).astype(np.float32)


def pool_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool each text's token vectors into one row of ``POOLED_WIDTH`` features.

    The features are the per-dimension mean and standard deviation, the mean cosine similarity of all token pairs
    and of pairs at lags 1 and 2, and the log token count. A text with no tokens yields all zeros.
    """
    slots, offsets = hash_tokens(texts)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    cosine_sums = np.zeros((len(texts), 2))
    for text_idx, (start, end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for chunk_start in range(start, end, _TOKENS_AT_ONCE):
            with_lookahead = vectors.take(
                slots[chunk_start : min(chunk_start + _TOKENS_AT_ONCE + 2, end)], axis=0
            )
            chunk = with_lookahead[:_TOKENS_AT_ONCE]
            sums[text_idx] += np.einsum("ij->j", chunk)
            sum_squares[text_idx] += np.einsum("ij,ij->j", chunk, chunk)
            for lag in (1, 2):
                shifted = with_lookahead[lag : lag + len(chunk)]
                cosine_sums[text_idx, lag - 1] += np.einsum(
                    "ij,ij->", chunk[: len(shifted)], shifted
                )

    counts = np.diff(offsets)[:, None]
    means = sums / np.maximum(counts, 1)
    std_devs = np.sqrt(np.maximum(sum_squares / np.maximum(counts, 1) - means**2, 0))
    pairwise_similarity = (sums**2 - sum_squares).sum(
        axis=1, keepdims=True
    ) / np.maximum(counts * (counts - 1), 1)
    lagged_similarity = cosine_sums / np.maximum(counts - [1, 2], 1)
    return np.column_stack(
        [means, std_devs, pairwise_similarity, lagged_similarity, np.log1p(counts)]
    )
