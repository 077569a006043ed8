import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from primaledger.llm import periodic_runs, ragged
from primaledger.llm.grammar import build_re_pair_grammar
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    split_words,
)


def reference_runs(words, min_length: int = 6, min_repeats: int = 4) -> list[tuple]:
    """Find periodic runs by brute force, comparing the sequence with itself shifted by each candidate period."""
    ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(ids) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(np.r_[False, ids[:-period] == ids[period:], False])
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period
            >= max(min_length, min_repeats * period)
        ].tolist():
            period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped_positions
    )


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int32), ragged.lengths_to_offsets(
        list(map(len, sequences))
    )


def assert_same_runs(
    sequences: list[list[int]], min_length: int = 6, min_repeats: int = 4
) -> None:
    ids, offsets = flatten_sequences(sequences)
    expected = [
        [offset + start, length, period]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in reference_runs(sequence, min_length, min_repeats)
    ]
    assert (
        periodic_runs.find_maximal_runs(ids, offsets, min_length, min_repeats).tolist()
        == expected
    )


def repeated(parts):
    return st.lists(
        st.tuples(parts, st.integers(1, 6), st.integers(0, 4)), max_size=3
    ).map(
        lambda specs: [
            symbol
            for pattern, n_repeats, prefix_length in specs
            for symbol in pattern * n_repeats + pattern[:prefix_length]
        ]
    )


# Generates sequences with nested repeats.
SEQUENCES_STRATEGY = st.lists(
    st.recursive(st.lists(st.integers(0, 2), max_size=5), repeated, max_leaves=6),
    max_size=4,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SEQUENCES_STRATEGY, st.integers(1, 8), st.integers(2, 4))
def test_runs_match_brute_force_reference(sequences, min_length, min_repeats):
    assert_same_runs(sequences, min_length, min_repeats)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(SEQUENCES_STRATEGY)
def test_grammar_expands_to_input_and_leaves_no_repeated_pairs(sequences):
    ids, offsets = flatten_sequences(sequences)
    grammar = build_re_pair_grammar(ids, offsets)
    expansions = [[symbol] for symbol in range(grammar.n_terminals)]
    compressed = [
        [symbol] for symbol in range(grammar.n_terminals + grammar.n_repeated)
    ]
    for rule, (left, right) in enumerate(zip(grammar.left, grammar.right)):
        expansions.append(expansions[left] + expansions[right])
        if rule >= grammar.n_repeated:
            compressed.append(compressed[left] + compressed[right])

    outermost_symbols = {}
    for symbol, position in zip(
        grammar.used_rule + grammar.n_terminals, grammar.used_at
    ):
        assert (
            ids[position : position + grammar.size[symbol]].tolist()
            == expansions[symbol]
        )
        outermost_symbols[position] = symbol
    roots = [
        outermost_symbols[offset]
        for offset, sequence in zip(offsets, sequences)
        if len(sequence) > 1
    ]
    assert [expansions[root] for root in roots] == [
        sequence for sequence in sequences if len(sequence) > 1
    ]
    assert all(
        n > 1
        for rule, n in Counter(grammar.used_rule.tolist()).items()
        if rule < grammar.n_repeated
    )
    compressed_text = "\n".join(
        "".join(chr(0x100 + symbol) for symbol in compressed[root]) for root in roots
    )
    assert not re.search(r"(..)[\s\S]*\1", compressed_text)


def test_most_frequent_pair_is_replaced_first():
    grammar = build_re_pair_grammar(
        *flatten_sequences([[0, 1, 2], [0, 1, 2], [3, 1, 2]])
    )
    assert list(zip(grammar.left, grammar.right))[: grammar.n_repeated] == [
        (1, 2),
        (0, 4),
    ]


@pytest.mark.parametrize("min_repeats", [2, 4])
def test_handles_highly_repetitive_and_hash_collision_prone_sequences(
    min_repeats, monkeypatch
):
    monkeypatch.setattr(periodic_runs, "PERIODS_PER_STEP", 500)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 4_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(1 << 13)]
    prefixes = [symbol for n in range(80) for symbol in range(n)]
    noise = random.Random(1).choices([0, 1], k=4_000)
    assert_same_runs(
        [fibonacci, thue_morse, prefixes, noise, ([0] * 70 + [1]) * 50],
        min_repeats=min_repeats,
    )


def test_detects_and_collapses_runs_in_known_example(spark):
    text = (
        "go " * 6
        + "then a b\ta b\na b a b a end no no no no no "
        + "x x x x x x y " * 4
    )
    (row,) = periodic_runs.detect_runs(make_corpus(spark, [text])).collect()
    nested_runs = [(22, 6, 1), (22, 28, 7), (29, 6, 1), (36, 6, 1), (43, 6, 1)]
    assert row.runs == [(0, 6, 1), (7, 9, 2), *nested_runs]
    assert row.collapsed == "go then a b end no no no no no x y"


def test_detects_runs_of_any_length_and_period_at_end_of_long_text(spark):
    prefix = split_words(prose(1, 20_000)) + ["<"]
    passage = split_words(prose(2, 30_000)) + [">"]
    texts = [
        " ".join(prefix + passage * 4 + passage[:7]),
        " ".join(prefix + ["ha"] * 300_000),
    ]
    rows = (
        periodic_runs.detect_runs(make_corpus(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.runs for row in rows] == [
        [(20_001, 120_011, 30_001)],
        [(20_001, 300_000, 1)],
    ]
    assert [row.collapsed for row in rows] == [
        " ".join(prefix + passage),
        " ".join([*prefix, "ha"]),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = periodic_runs.detect_runs(
        make_edge_case_corpus(spark).selectExpr("*", "1 AS Runs"),
        min_length=2,
        min_repeats=2,
    )
    assert "Exchange" not in get_executed_plan(result_df)
    expected = []
    for doc_id, text in make_edge_case_rows():
        runs = reference_runs(split_words(text), 2, 2)
        expected.append(
            (doc_id, runs, reference_collapse(split_words(text), runs), "theirs")
        )
    rows = [
        (row.doc_id, list(map(tuple, row.runs)), row.collapsed, row["row"])
        for row in result_df.collect()
    ]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert [
        row.collapsed
        for row in periodic_runs.detect_runs(make_corpus(spark, [None])).collect()
    ] == [""]
    assert periodic_runs.detect_runs(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        periodic_runs.detect_runs(make_corpus(spark, []), min_repeats=1)
