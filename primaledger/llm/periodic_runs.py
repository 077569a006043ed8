"""Detect and collapse consecutively repeated word sequences, as found in degenerate model output and broken pages.

The word ids of a batch of texts are compressed into a grammar. Every run has a smallest enclosing rule and crosses
the boundary between that rule's two children. Each rule is therefore searched once, only at its boundary, however
often it is used. Matches are mapped to every occurrence of the rule and merged into maximal intervals. All periods
are checked and no shuffle is needed. The cost scales with the word count times the grammar depth.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from primaledger.llm import ragged, tasks
from primaledger.llm.expressions import pack_row, unpack_row
from primaledger.llm.grammar import Grammar, build_re_pair_grammar

RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Number of (rule, period) candidates evaluated per batch.
PERIODS_PER_STEP = 1 << 18
# (prime, base) for two Karp-Rabin fingerprints. The chance of a collision in both is about 1 in 2 ** 62.
ROLLING_HASH_PARAMS = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_132_489_760))


class _SubstringMatcher:
    """Uses rolling hashes to compare arbitrary-length substrings of ``ids`` with those one period later."""

    def __init__(self, ids: np.ndarray):
        self.ids, self._tables = ids, []
        for prime, base in ROLLING_HASH_PARAMS:
            powers = np.ones(1, np.int64)
            while len(powers) < len(ids):
                powers = np.r_[
                    powers,
                    powers[: len(ids) - len(powers)]
                    * pow(base, len(powers), prime)
                    % prime,
                ]
            self._tables.append(
                (prime, powers, ragged.lengths_to_offsets(ids * powers % prime))
            )

    def _recur(
        self, start: np.ndarray, length: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(start), bool)
        for prime, powers, prefix_sums in self._tables:
            shifted_hash = (
                (prefix_sums[start + length] - prefix_sums[start])
                % prime
                * powers[period]
            )
            is_match &= (
                shifted_hash
                - prefix_sums[start + period + length]
                + prefix_sums[start + period]
            ) % prime == 0
        return is_match

    def reach(
        self,
        position: np.ndarray,
        period: np.ndarray,
        max_length: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Return the longest common extension of ``position`` and ``position + period``, capped at ``max_length``.

        Matches extend to the left if ``backwards`` is set, and to the right otherwise.
        """
        first_index = np.where(max_length > 0, position - backwards, 0)
        low = (
            (max_length > 0) & (self.ids[first_index] == self.ids[first_index + period])
        ).astype(np.int64)
        high = low * max_length
        # Most rules inside a long run are fully periodic, so try the maximum length before binary searching.
        active = np.flatnonzero(low < high)
        probe_length = high[active]
        while len(active):
            is_match = self._recur(
                position[active] - backwards * probe_length,
                probe_length,
                period[active],
            )
            low[active[is_match]], high[active[~is_match]] = (
                probe_length[is_match],
                probe_length[~is_match] - 1,
            )
            active = active[low[active] < high[active]]
            probe_length = (low[active] + high[active] + 1) // 2
        return low


def _find_crossing_runs(
    grammar: Grammar, ids: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield (rule, offset in rule, length, period) rows for runs crossing a rule's boundary, clipped to that rule."""
    matcher = _SubstringMatcher(ids)
    rule_sizes = grammar.size[grammar.n_terminals :]
    rule_starts = np.empty(len(rule_sizes), np.int64)
    rule_starts[grammar.used_rule] = grammar.used_at
    rule_boundaries = rule_starts + grammar.size[grammar.left]
    rules = np.flatnonzero(rule_sizes >= max(min_length, min_repeats))
    n_periods = rule_sizes[rules] // min_repeats

    for start, end in ragged.runs(n_periods, PERIODS_PER_STEP):
        candidate_rules = np.repeat(rules[start:end], n_periods[start:end])
        periods = ragged.concat_ranges(1, n_periods[start:end])
        boundaries = rule_boundaries[candidate_rules]
        # If a run crosses the boundary, the id just after the boundary recurs one period earlier or later.
        for anchors in (boundaries - periods, boundaries):
            matches = np.flatnonzero(
                ids[anchors.clip(0)] == ids.take(anchors + periods, mode="clip")
            )
            rule, anchor, period = (
                candidate_rules[matches],
                anchors[matches],
                periods[matches],
            )
            max_left = anchor - rule_starts[rule]
            max_right = rule_sizes[rule] - max_left - period - 1
            in_bounds = (max_left >= 0) & (max_right >= 0)
            rule, anchor, period, max_left, max_right = (
                values[in_bounds]
                for values in (rule, anchor, period, max_left, max_right)
            )
            left_extension = matcher.reach(anchor, period, max_left, backwards=True)
            length = (
                left_extension
                + 1
                + period
                + matcher.reach(anchor + 1, period, max_right, backwards=False)
            )
            is_run = length >= np.maximum(min_length, min_repeats * period)
            yield np.column_stack([rule, max_left - left_extension, length, period])[
                is_run
            ]


def _deduplicate_runs(found: np.ndarray) -> np.ndarray:
    """Keep the smallest period of each run, since multiples of it also match. The result is sorted by rule."""
    found = found[np.lexsort(found.T[::-1])]
    return found[np.diff(found[:, :3], axis=0, prepend=-1).any(axis=1)]


def find_maximal_runs(
    ids: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Find the maximal runs of the sequences in ``ids`` delimited by ``offsets``.

    Return (start, length, period) rows sorted by start and period.
    """
    grammar = build_re_pair_grammar(ids, offsets)
    crossing_runs = map(
        _deduplicate_runs, _find_crossing_runs(grammar, ids, min_length, min_repeats)
    )
    rule_runs = _deduplicate_runs(
        np.concatenate([np.empty((0, 4), np.int64), *crossing_runs])
    )

    runs_per_rule = np.bincount(rule_runs[:, 0], minlength=len(grammar.left))
    runs_per_use = runs_per_rule[grammar.used_rule]
    _, start, length, period = rule_runs[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(runs_per_rule)[grammar.used_rule], runs_per_use
        )
    ].T
    start = start + np.repeat(grammar.used_at, runs_per_use)

    # The smallest enclosing rule yields the full run, so each partial interval is contained in one of the same period.
    intervals = np.column_stack([start, length, period])[
        np.lexsort([-length, start, period])
    ]
    running_max_end = np.maximum.accumulate(
        intervals[:, 2] << 32 | intervals[:, 0] + intervals[:, 1]
    )
    merged = intervals[np.diff(running_max_end, prepend=0) > 0]
    return merged[np.lexsort([merged[:, 2], merged[:, 0]])]


def _detect_runs_in_batch(
    texts: pa.Array, min_length: int, min_repeats: int
) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word)
    offsets = ragged.lengths_to_offsets(is_word)[
        ragged.lengths_to_offsets(ragged.get_list_lengths(tokens))
    ]
    ids = words.dictionary_encode().indices.to_numpy()
    start, length, period = find_maximal_runs(ids, offsets, min_length, min_repeats).T

    run_offsets = np.searchsorted(start, offsets)
    relative_start = start - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    start_counts, end_counts = (
        np.bincount(start + shift, minlength=len(ids) + 1) for shift in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = ragged.list_array(
        words.filter(keep_mask), ragged.lengths_to_offsets(keep_mask)[offsets]
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays(
        [ragged.list_array(runs, run_offsets), collapsed], ["runs", "collapsed"]
    )


def detect_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``runs``, sorted by start and period, and ``collapsed``, the text with each run reduced to one period.

    A run is a maximal word sequence with smallest ``period`` q and a length of at least ``min_length`` and
    ``min_repeats`` * q words. Word positions are zero-based and words are compared exactly. ``collapsed`` drops
    the words of each run after its first period and joins the remaining words with single spaces.

    Rows are processed independently on their full text, so duplicates are preserved and ids may be null. A null or
    blank text has no runs and collapses to an empty string. Empty input produces empty output. Other columns are
    preserved unless they share a name with a result column.
    """
    if min_repeats < 2:
        raise ValueError("A run must hold its period at least twice")
    result_col = tasks.map_texts(
        lambda texts: _detect_runs_in_batch(texts, min_length, min_repeats),
        RESULT_SCHEMA,
        "text",
    )
    return unpack_row(
        pack_row(docs, result_col.alias("found")).select("row", "found.*"),
        "runs",
        "collapsed",
    )
