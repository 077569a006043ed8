"""Simple-8b word-aligned encoding of unsigned 32-bit ids (Anh and Moffat, 2010).

A 64-bit word holds a selector in its top four bits and, from the lowest bit up, as many values of equal width as
fit in the other sixty. Ids are encoded in word-aligned blocks of ``IDS_PER_BLOCK``, and each block's offset is
stored, so any range of blocks can be decoded independently.

A single large outlier would reduce the number of values that fit in its word. Ids of ``ESCAPE`` or more are therefore
written as ``ESCAPE``, and the excess goes to a second stream with the same blocks. Every full word holds at least
four ids.
"""

from typing import NamedTuple

import numpy as np

# Indexed by selector: the number of values in a word, and their bit width.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = (60 // VALUES_PER_WORD).tolist()

IDS_PER_BLOCK = 512
ESCAPE = (1 << 15) - 1


class EncodedBlocks(NamedTuple):
    """The main and escape streams. Offsets are in words, with one entry per block plus a final end offset."""

    words: np.ndarray
    offsets: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray


def _find_densest_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values without crossing a block boundary."""
    remaining_in_block = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(values))
    selectors = np.full(len(values), 15, np.uint8)
    window_max = values
    # If a selector fits, so do all sparser ones, so counting the selectors that fit gives the densest.
    for selector in range(14, -1, -1):
        n_extra = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:-n_extra], window_max[n_extra:])
        fits = (window_max < 1 << BIT_WIDTHS[selector]) & (
            remaining_in_block[: len(window_max)] >= VALUES_PER_WORD[selector]
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a word. Vectorised across blocks, one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions, block_ends = bounds[:-1], bounds[1:]
    while (is_active := positions < block_ends).any():
        positions = positions[is_active]
        block_ends = block_ends[is_active]
        is_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values`` in blocks delimited by ``bounds``, and return the words and block offsets."""
    selectors = _find_densest_selectors(values, bounds)
    starts = _find_word_starts(selectors, bounds)
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        packed_words = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(VALUES_PER_WORD[selector]):
            packed_words |= values[slot:][value_starts].astype(np.uint64) << (
                slot * BIT_WIDTHS[selector]
            )
        words[word_indices] = packed_words
    return words, np.searchsorted(starts, bounds)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack ``words`` into values. Words with the same selector are unpacked together."""
    selectors = (words >> 60).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(VALUES_PER_WORD[selectors])])
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        packed_words = words[word_indices]
        width = BIT_WIDTHS[selector]
        for slot in range(VALUES_PER_WORD[selector]):
            values[slot:][value_starts] = (packed_words >> (slot * width)) & (
                (1 << width) - 1
            )
    return values


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode a sequence of ids, which may be empty."""
    ids = ids.astype(np.uint32, copy=False)
    bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    return EncodedBlocks(
        *pack(np.minimum(ids, ESCAPE), bounds),
        *pack(ids[escape_indices] - ESCAPE, np.searchsorted(escape_indices, bounds)),
    )


def decode(
    encoded: EncodedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the ids from ``first_block`` up to but excluding ``end_block``. Defaults to all blocks."""
    ids = unpack(
        encoded.words[encoded.offsets[first_block] : encoded.offsets[end_block]]
    )
    escape_words = encoded.escape_words[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    ids[ids == ESCAPE] += unpack(escape_words)
    return ids
