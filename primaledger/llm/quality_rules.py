"""Heuristic quality rules, applied as a cascade that stops at the first rule that rejects a document.

The order comes from a sample: of the rules not yet placed, the next is the one that rejects the most documents
per unit of work among those that got past the earlier ones. It decides how much work is done and which rule a
rejection is put down to, but never which documents are kept. Only built-in functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.llm.expressions import (
    TEXT,
    WORD_PATTERN,
    WORD_COUNT,
    let,
    pack_row,
    deterministic_uniform,
    unpack_row,
)
from primaledger.operators.rows import with_columns_evaluated_once

WINDOW_WORDS = 5

# The text with one space after each word. A lone space is no match, so prose costs a scan and not a step per word.
_NORMALISED_TEXT = (
    rf"ltrim(regexp_replace(concat({TEXT}, ' '), r'\s(?:\s++|(?<! ))', ' '))"
)


def _count_characters_sql(characters: str) -> str:
    return f"bigint(length({TEXT}) - length(regexp_replace({TEXT}, r'[{characters}]+', '')))"


def _count_repeated_window_words_sql() -> str:
    """Sorting a text's windows puts equal ones side by side. Each then covers the words up to the next one."""
    in_order = "sort_array(transform(windows, (phrase, i) -> named_struct('phrase', phrase, 'at', i)))"
    has_twin = (
        "w.phrase = get(sorted, k - 1).phrase OR w.phrase = get(sorted, k + 1).phrase"
    )
    starts = let(
        "sorted", in_order, f"sort_array(filter(sorted, (w, k) -> {has_twin}).at)"
    )
    covered = f"aggregate(transform(starts, (i, k) -> least({WINDOW_WORDS}, get(starts, k + 1) - i)), 0L, (a, b) -> a + b)"
    count = f"IF(size(array_distinct(windows)) = size(windows), 0L, {let('starts', starts, covered)})"
    # A match looks a window ahead and moves on by one word. The anchor keeps long last words from being rescanned.
    word = "[^ ]++ "
    return let(
        "windows",
        rf"regexp_extract_all({_NORMALISED_TEXT}, r'\G(?=({word * WINDOW_WORDS})){word}', 1)",
        count,
    )


class Measure(NamedTuple):
    """SQL for a count over ``text``, and for the work it takes on a text of ``bytes``, ``words`` and ``lines``."""

    value: str
    work: str


_NON_BLANK_LINES = rf"filter(split({TEXT}, '\n'), line -> line RLIKE {WORD_PATTERN})"
_SPACE_COUNT = let(
    "spaced",
    _NORMALISED_TEXT,
    "bigint(octet_length(spaced) - octet_length(replace(spaced, ' ')))",
)

# Work is counted in scanned bytes. Dropping a space costs about 5, cutting out a line 20, and hashing a window 60.
MEASURES = {
    "n_words": Measure(_SPACE_COUNT, "bytes + 5 * words"),
    "word_chars": Measure(
        f"bigint(length(replace({_NORMALISED_TEXT}, ' ')))", "bytes + 5 * words"
    ),
    "n_non_letters": Measure(
        _count_characters_sql(r"^\p{IsAlphabetic}\s"), "2 * bytes"
    ),
    "n_capitals": Measure(_count_characters_sql(r"\p{Lu}"), "2 * bytes"),
    "n_symbols": Measure(_count_characters_sql("#*$%&|<>"), "bytes"),
    "n_chars": Measure(f"bigint(length({TEXT}))", "bytes / 8"),
    "n_lines": Measure(f"bigint(size({_NON_BLANK_LINES}))", "bytes / 2 + 20 * lines"),
    "n_dup_lines": Measure(
        let("l", _NON_BLANK_LINES, "bigint(size(l) - size(array_distinct(l)))"),
        "bytes + 20 * lines",
    ),
    "n_repeat_words": Measure(_count_repeated_window_words_sql(), "bytes + 60 * words"),
}


class Rule(NamedTuple):
    """A condition that rejects a document. It names measures in braces, as in ``{n_words} < 10``."""

    name: str
    rejects: str

    def condition(self, at_hand: Sequence[str] = ()) -> str:
        """The condition as SQL. Measures ``at_hand`` are read from their columns, and others are computed."""
        values = {
            name: name if name in at_hand else measure.value
            for name, measure in MEASURES.items()
        }
        return f"coalesce({self.rejects.format(**values)}, false)"

    def work(self, at_hand: Sequence[str] = ()) -> str:
        """SQL for the work of ``condition``."""
        needed = [
            name
            for name in MEASURES
            if f"{{{name}}}" in self.rejects and name not in at_hand
        ]
        return " + ".join(["1D", *(MEASURES[name].work for name in needed)])


TOO_SHORT = Rule("too_short", "{n_words} < 10")
REPEATED_PHRASES = Rule("repeated_phrases", "100 * {n_repeat_words} > 20 * {n_words}")
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", "2 * {n_dup_lines} > {n_lines}"),
    Rule("symbols", "100 * {n_symbols} > 4 * {n_chars}"),
    Rule("shouting", "100 * {n_capitals} > 40 * {n_chars}"),
    Rule("few_letters", "100 * {n_non_letters} > 60 * {word_chars}"),
    Rule("odd_word_lengths", "abs(try_divide({word_chars}, {n_words}) - 11) > 9"),
)


class CascadeStep(NamedTuple):
    """A rule's place in a cascade, with its figures on the sampled documents that reach it."""

    rule: Rule
    rejected_share: float
    mean_work: float

    @property
    def merit(self) -> float:
        return self.rejected_share / self.mean_work


def plan(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    at_hand: Sequence[str] = (),
    sample_size: int = 2_000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per work on about ``sample_size`` documents. Ties go to the cheaper rule.

    Measures ``at_hand`` cost nothing. One row is collected for each combination of verdicts in the sample.
    """
    sample = docs.filter(
        deterministic_uniform(seed, "doc_id") < sample_size / max(docs.count(), 1)
    ).selectExpr(
        f"array({', '.join(rule.condition() for rule in rules)}) AS rejected",
        f"bigint(octet_length({TEXT})) AS bytes",
        f"{WORD_COUNT} AS words",
        rf"bigint(size(split({TEXT}, '\n'))) AS lines",
    )
    work = F.array(*(F.sum(F.expr(rule.work(at_hand))) for rule in rules))
    reaching = (
        sample.groupBy("rejected")
        .agg(F.count("*").alias("n"), work.alias("work"))
        .collect()
    )

    def estimate(index: int) -> CascadeStep:
        documents = sum(group.n for group in reaching) or 1
        rejected = sum(group.n for group in reaching if group.rejected[index])
        return CascadeStep(
            rules[index],
            rejected / documents,
            sum(group.work[index] for group in reaching) / documents or 1,
        )

    steps, unplaced = [], list(range(len(rules)))
    while unplaced:
        estimates = {index: estimate(index) for index in unplaced}
        best = max(
            unplaced,
            key=lambda index: (estimates[index].merit, -estimates[index].mean_work),
        )
        steps.append(estimates[best])
        unplaced.remove(best)
        reaching = [group for group in reaching if not group.rejected[best]]
    return steps


def _combined_measures_sql(measures: Sequence[str]) -> str:
    """SQL for an array of one struct of ``measures``, for which the text's spacing is evened out only once."""
    fields = ", ".join(
        f"'{name}', {MEASURES[name].value.replace(_NORMALISED_TEXT, 'shared_text')}"
        for name in measures
    )
    return (
        f"transform(array({_NORMALISED_TEXT}), shared_text -> named_struct({fields}))"
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    **sampling,
) -> DataFrame:
    """Add ``rejected_by``, the first rule of the cascade that rejects a document or null, and ``kept``.

    The measures named in ``report`` are added for every document, and the rules reuse them. Any other measure is
    computed only for documents that reach a rule that needs it. Every row is judged alone on its whole text, so
    repeated rows agree; a null text is empty, and too short. An empty table stays empty.
    """
    steps = plan(docs, rules, report, **sampling)
    branches = " ".join(
        f"WHEN {step.rule.condition(report)} THEN '{step.rule.name}'" for step in steps
    )
    texts = pack_row(docs, "text")
    measured = (
        texts.selectExpr("*", f"inline_outer({_combined_measures_sql(report)})")
        if report
        else texts
    )
    judged = with_columns_evaluated_once(
        measured, rejected_by=f"CASE {branches} END"
    ).withColumn("kept", F.isnull("rejected_by"))
    return unpack_row(judged, *report, "rejected_by", "kept")
