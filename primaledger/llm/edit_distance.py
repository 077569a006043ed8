"""Exact edit distance up to a limit, using bit-parallel (Myers, 1999), banded (Ukkonen, 1985) dynamic programming.

Each column of the DP matrix is stored as two bit vectors that mark the rows with a vertical delta of +1 or -1.
Only rows that can still reach the final cell within the limit are kept, so the band narrows as edits accumulate
and comparisons of unrelated texts terminate early.
"""

from bisect import bisect_left, bisect_right

import numpy as np

_COLUMNS_AT_ONCE = 256
_MAX_NGRAM_LENGTH = 24


def _common_prefix_length(longer: np.ndarray, shorter: np.ndarray) -> int:
    """Return the length of the common prefix. Requires ``len(shorter) <= len(longer)``."""
    mismatches = longer[: len(shorter)] != shorter
    return int(mismatches.argmax()) if mismatches.any() else len(shorter)


def _advance_bit_vectors(
    pos_deltas: int, neg_deltas: int, rows: np.ndarray, columns: np.ndarray
) -> tuple[int, int]:
    """Advance the vertical delta vectors over the characters in ``columns``. Bits beyond ``rows`` are undefined."""
    characters = columns.tolist()
    alphabet = list(set(characters))
    bits = np.packbits(
        np.array(alphabet, rows.dtype)[:, None] == rows, axis=1, bitorder="little"
    )
    packed_masks = bits.view(f"V{bits.shape[1]}").ravel().tolist()
    match_masks = {
        character: int.from_bytes(mask, "little")
        for character, mask in zip(alphabet, packed_masks)
    }
    for match_mask in map(match_masks.__getitem__, characters):
        diagonal_zero = (
            ((match_mask & pos_deltas) + pos_deltas) ^ pos_deltas
            | match_mask
            | neg_deltas
        )
        horizontal_nonpos = ((pos_deltas | diagonal_zero) ^ neg_deltas) << 1
        overlap = diagonal_zero & horizontal_nonpos
        pos_deltas = (pos_deltas & diagonal_zero) << 1 | horizontal_nonpos ^ overlap
        neg_deltas = diagonal_zero ^ overlap
    return pos_deltas, neg_deltas


def _banded(longer: np.ndarray, shorter: np.ndarray, limit: int) -> int | None:
    """Return the edit distance, or None above ``limit``. Requires ``0 <= len(longer) - len(shorter) <= limit``."""
    # The band starts at row ``top``, whose score is ``base``. The final cell's diagonal is at band offset ``target``.
    top, base, target = 0, 0, len(longer) - len(shorter)
    height = min((limit + target) // 2, len(longer))
    pos_deltas, neg_deltas = (1 << height) - 1, 0

    def get_score(row: int) -> int:
        prefix_mask = (1 << row) - 1
        return (
            base
            + (pos_deltas & prefix_mask).bit_count()
            - (neg_deltas & prefix_mask).bit_count()
        )

    def get_lower_bound(row: int) -> int:
        return get_score(row) + abs(target - row)

    for start in range(0, len(shorter), _COLUMNS_AT_ONCE):
        first, last = 0, height
        if start:
            first = bisect_left(
                range(target), -limit, key=lambda row: -get_lower_bound(row)
            )
            last = (
                bisect_right(range(height + 1), limit, target, key=get_lower_bound) - 1
            )
        columns = shorter[start : start + _COLUMNS_AT_ONCE]
        rows = longer[top + first : top + last + len(columns)]
        top, base, target, height = (
            top + first,
            get_score(first) + len(columns),
            target - first + len(columns),
            len(rows),
        )
        keep_mask = (1 << last - first) - 1
        new_mask = (1 << height) - 1 - keep_mask
        pos_deltas, neg_deltas = _advance_bit_vectors(
            pos_deltas >> first & keep_mask | new_mask,
            neg_deltas >> first & keep_mask,
            rows,
            columns,
        )
        if get_score(target) > limit:
            return None
    return get_score(target)


def _distance_lower_bound(longer: np.ndarray, shorter: np.ndarray, limit: int) -> float:
    """Compute a lower bound on the edit distance, given that one edit changes at most ``n`` n-grams of ``longer``.

    Hash collisions between n-grams can only lower the bound.
    """
    n = max(min(4 * len(longer) // (5 * limit), _MAX_NGRAM_LENGTH), 1)
    hashes = []
    for text in (longer, shorter):
        hashes.append(np.zeros(max(len(text) - n + 1, 0), np.uint64))
        for offset in range(n):
            hashes[-1] = (
                hashes[-1] * np.uint64(0x100000001B3)
                + text[offset : offset + len(hashes[-1])]
            )
    ngrams, counts = np.unique(hashes[0], return_counts=True)
    other_ngrams = np.sort(hashes[1])
    return (
        np.maximum(
            counts
            - other_ngrams.searchsorted(ngrams, "right")
            + other_ngrams.searchsorted(ngrams),
            0,
        ).sum()
        / n
    )


def bounded_levenshtein(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two texts, or None if it exceeds ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return None
    shorter, longer = (
        np.frombuffer(text.encode("utf-32-le"), "<u4")
        for text in sorted((left, right), key=len)
    )
    prefix_len = _common_prefix_length(longer, shorter)
    suffix_len = _common_prefix_length(
        longer[prefix_len:][::-1], shorter[prefix_len:][::-1]
    )
    longer = longer[prefix_len : len(longer) - suffix_len]
    shorter = shorter[prefix_len : len(shorter) - suffix_len]
    if (
        limit > _COLUMNS_AT_ONCE
        and _distance_lower_bound(longer, shorter, limit) > limit
    ):
        return None
    # Try narrower bands first: they are faster, and most near duplicates are far below the limit.
    for trial_limit in (limit >> 6, limit >> 3):
        if trial_limit >= max(len(longer) - len(shorter), _COLUMNS_AT_ONCE):
            if (distance := _banded(longer, shorter, trial_limit)) is not None:
                return distance
    return _banded(longer, shorter, limit)
