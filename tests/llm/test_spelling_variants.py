"""The misspellings here are made up for the tests."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from primaledger.llm import spelling_variants
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import make_corpus, make_edge_case_corpus, make_edge_case_rows

VOCABULARY_SCHEMA = "word string, n long"


def are_one_edit_apart(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] == b[prefix_len + 1 :]
        or a[prefix_len + 1 :] == b[prefix_len:]
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def reference_groups(counts: dict[str, int], candidates=None) -> list[tuple]:
    """Compute the expected groups by comparing each word with ``candidates(word)``, or with all words by default."""
    neighbours = {
        w: [
            other
            for other in (candidates(w) if candidates else counts)
            if are_one_edit_apart(w, other)
        ]
        for w in counts
    }
    top_neighbours = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbours.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def letter_runs(text: str | None) -> list[str]:
    return re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


@pytest.mark.parametrize("n_symbols", [1, 4])
def test_groups_match_brute_force_for_any_reduced_alphabet(
    spark, n_symbols, monkeypatch
):
    monkeypatch.setattr(spelling_variants, "LETTERS_PER_STEP", 300)
    rng = random.Random(3)
    words = (
        "".join(rng.choices("aabbcéÉ￮🌎", k=rng.randint(0, 7))) for _ in range(1_200)
    )
    counts = {word: rng.choice([1, 4, 5, 5, 25, 125, 124, 700]) for word in words}
    grouped_df = spelling_variants.group(
        frame(spark, VOCABULARY_SCHEMA, counts.items()), n_symbols=n_symbols
    )
    assert_rows(grouped_df, reference_groups(counts))


def test_groups_variants_end_to_end(spark):
    counts = {
        "Receive": 130,
        "receve": 25,
        "recevee": 5,
        "deceive": 130,
        "eceive": 5,
        "recieve": 5,
        "receiv": 4,
    }
    docs = make_corpus(
        spark, [f"{word}, " * n for word, n in counts.items()] + ["short " * 9]
    )
    assert_rows(
        spelling_variants.group(
            spelling_variants.vocabulary(
                spelling_variants.extract_word_occurrences(docs)
            )
        ),
        [
            ("receive", None, "receive", 130, 3, None),
            ("deceive", None, "deceive", 130, 2, None),
            ("eceive", "deceive", "deceive", 5, 2, 130),
            ("receve", "receive", "receive", 25, 3, 130),
            ("recevee", "receve", "receive", 5, 1, 25),
            ("recieve", "receve", "receive", 5, 1, 25),
        ],
    )


def test_long_chains_and_very_long_words(spark):
    long_word = "".join(random.Random(5).choices("abcdefgh", k=100_000))
    counts = {"z" * (6 + n): 5**n for n in range(20)} | {
        long_word: 50,
        long_word[:70_000] + long_word[70_001:]: 5,
        "x" + long_word[1:]: 11,
    }
    assert_rows(
        spelling_variants.group(frame(spark, VOCABULARY_SCHEMA, counts.items())),
        reference_groups(counts),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    vocab_df = spelling_variants.vocabulary(
        spelling_variants.extract_word_occurrences(make_edge_case_corpus(spark), 3),
        3,
        1,
    )
    assert_rows(
        vocab_df,
        Counter(
            word
            for _, text in make_edge_case_rows()
            for word in letter_runs(text)
            if len(word) >= 3
        ).items(),
    )

    rows = [
        ("colour", 20),
        ("colour", 5),
        ("color", 5),
        (None, 9),
        ("colours", None),
        ("colon", 0),
    ]
    name_collision_df = frame(spark, VOCABULARY_SCHEMA, rows).selectExpr(
        "1 AS id", "*", "2 AS key", "3 AS root", "4 AS near"
    )
    assert_rows(
        spelling_variants.group(name_collision_df),
        reference_groups({"colour": 25, "color": 5}),
    )
    empty_df = spelling_variants.vocabulary(
        spelling_variants.extract_word_occurrences(make_corpus(spark, []))
    )
    assert spelling_variants.group(empty_df).collect() == []
    with pytest.raises(ValueError, match="more frequent"):
        spelling_variants.group(empty_df, min_ratio=1)
