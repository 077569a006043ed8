import random
import re
from collections import Counter

from primaledger.llm import quality_rules, queries
from primaledger.llm.quality_rules import Rule
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    stored,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#| "], k=n)) for n in range(120)
    ]
    result_df = quality_rules.apply_quality_rules(
        make_corpus(spark, EDGE_CASE_TEXTS + random_texts),
        report=COUNT_COLUMNS,
        sample_size=20,
    )
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS + random_texts)
    ]
    assert_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_counts_handle_whitespace_variants_and_very_long_words(spark):
    rng = random.Random(2)
    parts = [*" \t\n\x0b\x0c\r", "\x1c", "\x85", "\xa0", " ", "🌎", *["a "] * 12]
    texts = ["".join(rng.choices(parts, k=n)) for n in range(150)]
    texts += ["a b c d e " * 2 + "x" * 1_000_000, f"{'y' * 100_000}\t" * 6]
    result_df = quality_rules.apply_quality_rules(
        make_corpus(spark, texts), report=COUNT_COLUMNS, sample_size=20
    )
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )


def test_each_rule_rejects_matching_text_and_accepts_prose(spark):
    # The low-quality examples are synthetic.
    cases = {
        prose(1): None,
        prose(1, language="cc"): None,
        prose(1, 9): "too_short",
        f"{prose(2, 30)} " * 2: "repeated_phrases",
        "".join(f"Menu\nMenu\nMenu\nitem{n}\n" for n in range(9)): "repeated_lines",
        prose(4).replace(" ", " | "): "symbols",
        prose(5).upper(): "shouting",
        " ".join(map(str, range(100, 150))): "few_letters",
        " ".join(
            prose(n, 9).replace(" ", "").replace("\n", "") for n in range(12)
        ): "odd_word_lengths",
    }
    result_df = quality_rules.apply_quality_rules(make_corpus(spark, cases))
    assert_rows(
        result_df.select("text", "rejected_by", "kept"),
        [(*case, not case[1]) for case in cases.items()],
    )


def test_rules_are_ordered_by_conditional_rejection_rate_per_unit_cost(spark):
    rules = [
        Rule(
            "costly", "{n_repeat_words} >= 0 AND {n_chars} % 10 IN (0, 1, 2, 3, 4, 5)"
        ),
        Rule("shadowed", "{n_chars} % 10 IN (0, 1)"),
        Rule("narrow", "{n_chars} % 10 = 9"),
        Rule("broad", "{n_chars} % 10 IN (0, 1, 2)"),
    ]
    steps = quality_rules.plan(
        make_corpus(spark, ["x" * n for n in range(1000, 1100)]), rules
    )
    assert [(step.rule.name, round(step.rejected_share, 2)) for step in steps] == [
        ("broad", 0.3),
        ("narrow", 0.14),
        ("costly", 0.5),
        ("shadowed", 0),
    ]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    rules = [
        quality_rules.TOO_SHORT,
        Rule("fails", "IF({n_words} < 10, raise_error(text), false)"),
    ]
    monkeypatch.setattr(
        quality_rules,
        "plan",
        lambda *_: [quality_rules.CascadeStep(rule, 0, 1) for rule in rules],
    )
    result_df = quality_rules.apply_quality_rules(
        make_corpus(spark, ["short", prose(1)]).repartition(1), rules
    )
    assert_rows(result_df.select("rejected_by"), [("too_short",), (None,)])


def test_preserves_extra_columns_on_edge_case_rows_and_handles_empty_input(spark):
    rows = quality_rules.apply_quality_rules(
        make_edge_case_corpus(spark), sample_size=1
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and {
        (row.row, row.words, row["a.b"]) for row in rows
    } == {("theirs",) * 3}
    assert not any(row.kept for row in rows if len(split_words(row.text)) < 10)
    assert quality_rules.apply_quality_rules(make_corpus(spark, [])).count() == 0


def test_rejects_low_quality_text_and_keeps_prose_in_sample_corpus(spark, tables):
    result_df = queries.rule_verdicts(spark, tables)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    docs = stored(tables)
    labels = stored(tables, "labels")
    rows = result_df.collect()
    assert len(rows) == len(docs)
    for row in rows:
        n_words, *_, n_repeated = counts = reference_counts(docs[row.doc_id]["text"])
        assert row[1:7] == (*counts, n_words < 10 or 100 * n_repeated > 20 * n_words)
        assert not (row.base_failed and row.kept)
    confusion = Counter(
        (labels[r.doc_id]["quality"], r.kept)
        for r in rows
        if r.doc_id in labels and not r.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
