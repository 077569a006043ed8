"""Re-Pair grammar compression (Larsson and Moffat, 2000), which repeatedly replaces the most frequent symbol pairs.

Pairs are counted once per pass, as in the variant of Claude and Navarro (2010). Each pass processes all repeated
pairs by descending frequency and skips occurrences that overlap a replaced one, so it needs only a few array
operations.
"""

from typing import NamedTuple

import numpy as np

from primaledger.llm.ragged import splitmix64


class Grammar(NamedTuple):
    """Production rules ``n_terminals + r -> left[r] right[r]`` and all their occurrences in the derivation.

    ``size`` is the expansion length of each symbol, in terminals. The first ``n_repeated`` rules come from Re-Pair.
    The others are used once each and combine the remaining symbols of a sequence into a balanced tree.
    """

    n_terminals: int
    n_repeated: int
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    used_rule: np.ndarray
    used_at: np.ndarray


def _steps_since(is_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(np.where(is_start, indices, 0))


def _select_non_overlapping_pairs(
    priority: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping pairs, chosen greedily by descending ``priority`` and then left to right.

    This selects each local maximum and every second pair along the descending runs on either side of it.
    """
    is_descending = overlaps_next & (priority[:-1] >= priority[1:])
    is_ascending = overlaps_next & ~is_descending
    left_distance = _steps_since(np.r_[True, ~is_descending])
    right_distance = _steps_since(np.r_[True, ~is_ascending[::-1]])[::-1]
    return (left_distance | right_distance) & 1 == 0


class _GrammarBuilder:
    """Builds a grammar in passes. Boundaries between adjacent symbols are terminal offsets, so they stay stable."""

    def __init__(self, ids: np.ndarray):
        self.n_terminals = self.n_symbols = int(ids.max(initial=-1)) + 1
        self.before = np.r_[0, ids].astype(np.int64)
        self.after = np.r_[ids, 0].astype(np.int64)
        self.size = np.ones(self.n_terminals + len(ids), np.int64)
        self.passes = [(np.empty(0, np.int64),) * 4]

    def join(self, boundaries: np.ndarray, rule_ids: np.ndarray) -> None:
        """Replace the non-overlapping pairs at ``boundaries`` with new rules. ``rule_ids`` start at 0 in each call."""
        left, right = np.empty((2, rule_ids.max(initial=-1) + 1), np.int64)
        left[rule_ids], right[rule_ids] = (
            self.before[boundaries],
            self.after[boundaries],
        )
        starts = boundaries - self.size[left[rule_ids]]
        ends = boundaries + self.size[right[rule_ids]]
        self.after[starts] = self.before[ends] = symbols = self.n_symbols + rule_ids
        self.size[symbols] = ends - starts
        self.n_symbols += len(left)
        self.passes.append((left, right, symbols - self.n_terminals, starts))

    def replace_repeated(self, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass. Return the boundaries for the next pass and those of unique pairs, which can never repeat."""
        pairs, pair_ids = np.unique(
            self.before[boundaries] << 32 | self.after[boundaries], return_inverse=True
        )
        overlaps_next = (boundaries + self.size[self.after[boundaries]])[
            :-1
        ] == boundaries[1:]
        # In a run of identical symbols only every second pair can be replaced, so count only those.
        is_counted = (
            _steps_since(np.r_[True, ~overlaps_next | (np.diff(pair_ids) != 0)]) & 1
            == 0
        )
        counts = np.bincount(pair_ids[is_counted], minlength=len(pairs))
        priority = counts << 32 | (splitmix64(pairs) >> 32).view(np.int64)

        is_selected = _select_non_overlapping_pairs(priority[pair_ids], overlaps_next)
        is_rule = np.bincount(pair_ids[is_selected], minlength=len(pairs)) > 1
        is_selected &= is_rule[pair_ids]
        self.join(
            boundaries[is_selected], np.cumsum(is_rule)[pair_ids[is_selected]] - 1
        )
        is_repeated = (counts[pair_ids] > 1) & is_selected.any()
        return boundaries[is_repeated & ~is_selected], boundaries[~is_repeated]


def build_re_pair_grammar(ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar for the sequences in ``ids`` delimited by ``offsets``. No rule spans two sequences."""
    builder = _GrammarBuilder(ids)
    is_boundary = np.ones(len(ids) + 1, bool)
    is_boundary[offsets] = False
    boundaries = np.flatnonzero(is_boundary)
    is_boundary[:] = False
    while len(boundaries):
        boundaries, unique_pair_boundaries = builder.replace_repeated(boundaries)
        is_boundary[unique_pair_boundaries] = True
    n_repeated = builder.n_symbols - builder.n_terminals

    boundaries = np.flatnonzero(is_boundary)
    while len(boundaries):
        builder.join(boundaries[::2], np.arange(len(boundaries[::2])))
        boundaries = boundaries[1::2]
    left, right, used_rule, used_at = map(np.concatenate, zip(*builder.passes))
    return Grammar(
        builder.n_terminals,
        n_repeated,
        left,
        right,
        builder.size[: builder.n_symbols],
        used_rule,
        used_at,
    )
