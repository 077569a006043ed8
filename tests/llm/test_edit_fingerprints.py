import random
from collections import Counter
from itertools import combinations, zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from primaledger.llm import edit_distance, edit_fingerprints
from primaledger.llm.edit_fingerprints import (
    MAX_EDIT_RATIO,
    SEGMENT_LENGTH,
    EditEmbedding,
    likeness,
)
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_simhash import reference_components


def reference_embedding(text: str, random_bits: list[list[int]]) -> bytes:
    embedded = []
    for start in range(0, len(text), SEGMENT_LENGTH):
        segment = [
            ord(character) % 255 + 1
            for character in text[start : start + SEGMENT_LENGTH]
        ] + [0]
        position = 0
        for step in range(edit_fingerprints._count_walk_steps(len(segment) - 1)):
            embedded.append(segment[position])
            position += random_bits[step][segment[position]]
        assert embedded[-1] == 0
    stride_exponent = next(
        exponent
        for exponent in range(64)
        if len(embedded[:: 1 << exponent]) <= edit_fingerprints.MAX_SAMPLES
    )
    stride_exponent = min(stride_exponent, edit_fingerprints.MAX_STRIDE_EXPONENT)
    return bytes([stride_exponent, *embedded[:: 1 << stride_exponent]])


def add_typos(text: str, n_edits: int, seed: int = 0) -> str:
    """``text`` with typing errors made up for the test."""
    rng = random.Random(f"{seed}{text}")
    for _ in range(n_edits):
        position, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "x"), (1, ""), (1, "x")]
        )
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def compare_fingerprints(spark, pairs: list[tuple]) -> list:
    embedding = EditEmbedding()
    is_candidate = F.arrays_overlap(
        embedding.band_keys("a"), embedding.band_keys("b")
    ).alias("candidate")
    pairs_df = frame(spark, "a string, b string", pairs)
    fingerprints_df = pairs_df.select(
        is_candidate, *(embedding.fingerprint(name).alias(name) for name in "ab")
    )
    return fingerprints_df.withColumn("likeness", likeness("a", "b")).collect()


def test_fingerprints_match_reference_random_walk():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        prose(3, 2_000)[: SEGMENT_LENGTH + delta] for delta in (-1, 0, 1)
    ]
    embedding = EditEmbedding(seed=3)
    random_bits = embedding.coins().tolist()
    assert embedding.embed(pa.array(texts)).to_pylist() == [
        reference_embedding(text, random_bits) for text in texts
    ]
    assert embedding.embed(pa.array([""])).to_pylist() == [b"\x00"]


def test_similarity_is_fraction_of_matching_samples(spark):
    text = prose(1, 2_000)
    pairs = [
        (text[:a], add_typos(text[:b], 2))
        for a in (0, 30, 700, 9_000)
        for b in (30, 900, 9_000)
    ]
    for row in compare_fingerprints(spark, pairs):
        left_samples, right_samples = (
            fingerprint[1 :: 1 << max(row.a[0], row.b[0]) - fingerprint[0]]
            for fingerprint in (row.a, row.b)
        )
        matches = [
            a == b
            for a, b in zip_longest(left_samples, right_samples, fillvalue=0)
            if a or b
        ]
        assert row.likeness == pytest.approx(np.mean(matches))


@pytest.mark.parametrize("length", [25, 100, 2_000, 20_000])
def test_lsh_bands_have_high_recall_at_threshold_and_few_false_positives(length):
    texts = [prose(n, length // 3)[:length] for n in range(60)]
    copies = [add_typos(text, int(MAX_EDIT_RATIO * length)) for text in texts]
    original_bands, copy_bands = (
        EditEmbedding().banded(pa.array(batch), MAX_EDIT_RATIO).to_pylist()
        for batch in (texts, copies)
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(original_bands, copy_bands)])
        > 0.9
    )
    # The shortest texts have about four words built from eight syllables, so some are similar by chance.
    assert np.mean(
        [bool(set(a) & set(b)) for a, b in combinations(original_bands, 2)]
    ) <= (0.1 if length == 25 else 0)


def test_near_duplicates_match_brute_force_pairwise_comparison(spark):
    originals = [prose(n, 10 * n) for n in range(1, 16)]
    texts = [
        add_typos(text, int(edit_ratio * len(text)))
        for text in originals
        for edit_ratio in (0, 0.02, 0.04, 0.09)
    ]
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if edit_distance.bounded_levenshtein(
            texts[a], texts[b], max(len(texts[a]), len(texts[b])) // 20
        )
        is not None
    ]
    expected = [
        (doc_id, min(component))
        for doc_id, component in reference_components(
            range(len(texts)), close_pairs
        ).items()
    ]
    assert_rows(
        edit_fingerprints.find_near_duplicates(make_corpus(spark, texts)), expected
    )


def test_long_unrelated_texts_are_rejected_without_quadratic_dp(monkeypatch):
    text, unrelated_text = (prose(seed, 200_000)[:1_000_000] for seed in (1, 2))
    assert (
        edit_distance.bounded_levenshtein(
            text[:20_000], add_typos(text[:20_000], 1_000), 1_000
        )
        is not None
    )
    monkeypatch.delattr(edit_distance, "_banded")
    assert edit_distance.bounded_levenshtein(text, unrelated_text, 50_000) is None


def test_similarity_decreases_with_edit_distance(spark):
    texts = [prose(n, 300) for n in range(30)]
    pairs = [
        (text, add_typos(text, n_edits)) for n_edits in (0, 1, 8, 100) for text in texts
    ]
    rows = compare_fingerprints(spark, pairs + list(zip(texts, texts[1:] + texts[:1])))
    identical, one_edit, few_edits, many_edits, unrelated = np.reshape(
        [row.likeness for row in rows], (5, -1)
    ).mean(axis=1)
    chance_match_rate = sum(
        (n / len(texts[0])) ** 2 for n in Counter(texts[0]).values()
    )
    assert (
        1 == identical > one_edit > few_edits > many_edits > unrelated
        and one_edit > 0.9
        and unrelated < 2 * chance_match_rate
    )
    assert not any(row.candidate for row in rows[-30:])


def test_fingerprints_cover_long_text_suffix_and_compare_across_strides(spark):
    long_text = prose(1, 30_000)
    short_text = prose(2, 300)
    changed_suffix_row, *extended_rows = compare_fingerprints(
        spark,
        [
            (long_text, long_text[:-18_000] + prose(5, 4_000)[:18_000]),
            *((short_text[:n], short_text[: n + 1]) for n in (853, 854)),
        ],
    )
    assert 0.85 < changed_suffix_row.likeness < 0.95
    assert any(row.a[0] != row.b[0] for row in extended_rows) and all(
        row.candidate and row.likeness > 0.95 for row in extended_rows
    )


def test_every_segment_of_very_long_text_affects_fingerprint(spark):
    text = prose(1, 100_000)
    passage = prose(2, 100, "bb")[:300]
    starts = range(100 * SEGMENT_LENGTH + 2_000, 112 * SEGMENT_LENGTH, SEGMENT_LENGTH)
    rows = compare_fingerprints(
        spark,
        [
            (text, text[:start] + passage + text[start + len(passage) :])
            for start in starts
        ],
    )
    assert all(
        row.a != row.b and 0.99 < row.likeness < 1 and row.candidate for row in rows
    )


def test_verification_keeps_near_duplicates_and_rejects_false_positives(spark):
    originals = [prose(n, 200) for n in range(25)]
    large_cluster = [add_typos(originals[0], 2, seed) for seed in range(40)]
    shared_prefix_texts = [originals[1][:-60] + prose(n, 20)[:60] for n in (100, 101)]
    texts = (
        originals
        + [add_typos(text, 3) for text in originals]
        + large_cluster
        + shared_prefix_texts
    )
    expected = [*range(25), *range(25), *[0] * 40, 90, 91]
    assert_rows(
        edit_fingerprints.find_near_duplicates(make_corpus(spark, texts), max_edits=6),
        enumerate(expected),
    )


def test_reworded_copies_are_clustered_up_to_max_edit_ratio(spark):
    def replace_every_nth_word(text: str, interval: int) -> str:
        # The replacement word is synthetic.
        return " ".join(
            word if n % interval else "xyzzyx" for n, word in enumerate(text.split(" "))
        )

    originals = [prose(1, 60, "aa"), prose(2, 300, "bb"), prose(3, 3_000, "cc")]
    texts = originals + [
        replace_every_nth_word(text, interval)
        for interval in (8, 2)
        for text in originals
    ]
    result_df = edit_fingerprints.find_near_duplicates(
        make_corpus(spark, texts), max_share=0.2
    )
    assert_rows(result_df, enumerate([0, 1, 2, 0, 1, 2, 6, 7, 8]))


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        (doc_id, {1: 0, 10: 9}.get(doc_id, doc_id))
        for doc_id, _ in make_edge_case_rows()
    ]
    assert_rows(
        edit_fingerprints.find_near_duplicates(make_edge_case_corpus(spark)), expected
    )
    assert edit_fingerprints.find_near_duplicates(make_corpus(spark, [])).count() == 0
    assert [
        row.likeness for row in compare_fingerprints(spark, [(None, ""), ("", "text")])
    ] == [1, 0]
