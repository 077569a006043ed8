"""Finding keys, tokens and passwords in texts, with built-in functions alone and without a shuffle.

Rules find the secrets that announce themselves. Every other long token is put to two Markov chains, one of random
strings and one of ordinary identifiers, and is a secret if the first explains it far better.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.formulas import literal
from primaledger.llm import tasks
from primaledger.llm.character_chains import TOKEN_CHARACTER, TransitionLogRatios
from primaledger.llm.expressions import let, pack_row, unpack_row
from primaledger.operators.rows import with_columns_evaluated_once

RANDOM_KIND = "random"


class Rule(NamedTuple):
    """A ``kind`` of secret: the leftmost, non-overlapping matches of ``pattern`` that fit ``requirement`` too."""

    kind: str
    pattern: str
    requirement: str = ""


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
RULES = (
    Rule("assign", f"{_ASSIGNMENT}{_VALUE}+", f"^{_ASSIGNMENT}{_VALUE}{{8}}"),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)


def _prefix_sums_sql(values: str, combined: str) -> str:
    """SQL for the running totals of an array of longs, where ``combined`` adds ``own`` to ``earlier``.

    The stride doubles in each step. Appending to an array instead would cost the square of its length.
    """
    strides = (
        "transform(sequence(0, int(log2(size(start) + 1))), bit -> shiftleft(1, bit))"
    )
    step = f"zip_with(totals, array_repeat(0L, stride) || totals, (own, earlier) -> {combined})"
    return let(
        "start",
        values,
        f"aggregate({strides}, start, (totals, stride) -> slice({step}, 1, size(start)))",
    )


def _match_spans_sql(pattern: str, rank: int, is_secret: str, evidence: str) -> str:
    """SQL for a pattern's matches in ``text``, placed by the lengths of all gaps and matches before them."""
    strides = f"zip_with(split(text, {literal(pattern)}), found, (gap, value) -> bigint(length(gap) + length(value)))"
    span = f"struct(stop - length(value) AS start, {rank} AS rank, stop, {is_secret} AS holds, {evidence} AS evidence)"
    stops = _prefix_sums_sql(f"slice({strides}, 1, size(found))", "own + earlier")
    placed = f"IF(size(found) = 0, array(), zip_with(found, {stops}, (value, stop) -> {span}))"
    return let("found", f"regexp_extract_all(text, {literal(pattern)}, 0)", placed)


def scan(
    docs: DataFrame,
    model: TransitionLogRatios,
    min_length: int = 16,
    min_evidence: float = 16,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each, in code points from 0 with the end excluded.

    All matches of the ``rules`` are listed. A token of ``min_length`` characters or more that none of them covers
    is listed as ``random`` if its ``evidence``, the log-likelihood ratio of the chains, reaches ``min_evidence``.
    Spans are ordered by start, and ties by the order of the rules. The secrets themselves are not returned.

    Every row is scanned alone, on its whole text, so repeated rows stay and ids may be null. A null or empty text
    has an empty list. An empty table gives an empty one, and a column named ``secrets`` is the only one replaced.
    """
    ruled = (
        _match_spans_sql(
            rule.pattern,
            rank,
            f"value RLIKE {literal(rule.requirement)}",
            "double(NULL)",
        )
        for rank, rule in enumerate(rules)
    )
    scored = _match_spans_sql(
        f"{TOKEN_CHARACTER}{{{min_length},}}={{0,2}}",
        len(rules),
        "true",
        model.evidence("value"),
    )
    is_found = f"span.holds AND coalesce(span.evidence >= {float(min_evidence)}D, true)"
    found = (
        f"sort_array(filter(concat({', '.join([*ruled, scored])}), span -> {is_found}))"
    )

    by_rule = f"span.rank < {len(rules)}"
    covered_to = _prefix_sums_sql(
        f"transform(spans, span -> IF({by_rule}, span.stop, 0L))",
        "greatest(own, earlier)",
    )
    uncovered = let(
        "reach",
        covered_to,
        f"filter(spans, (span, n) -> {by_rule} OR span.stop > reach[n])",
    )
    kind = f"{literal([*(rule.kind for rule in rules), RANDOM_KIND])}[span.rank]"
    secret = f"named_struct('kind', {kind}, 'start', span.start, 'end', span.stop, 'evidence', span.evidence)"
    secrets = let("spans", found, f"transform({uncovered}, span -> {secret})")
    return unpack_row(
        with_columns_evaluated_once(
            pack_row(docs, tasks.sanitise_text("text").alias("text")), secrets=secrets
        ),
        "secrets",
    )


def format_spans(secrets: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
