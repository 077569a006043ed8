import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from primaledger.llm import crf, language_id, queries, ragged
from tests.builders import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    prose,
    stored,
    with_clashing_columns,
)

LENGTHS = [3, 0, 1, 4]
LABELS = np.array([0, 0, 2, 1, 2, 1, 1, 0])


def make_small_crf() -> tuple[crf.Weights, crf.SequenceBatch]:
    rng = np.random.default_rng(0)
    weights = crf.Weights(
        *(rng.normal(size=shape) for shape in ((3, 4), (2, 3), (3, 3)))
    )
    word_ids, feature_word_ids, feature_ids = (
        rng.integers(high, size=size) for high, size in ((5, 8), (5, 9), (4, 9))
    )
    return weights, crf.SequenceBatch(
        np.array(LENGTHS),
        word_ids,
        feature_word_ids,
        feature_ids,
        rng.normal(size=(5, 2)),
    )


def enumerate_labellings(weights: crf.Weights, batch: crf.SequenceBatch):
    """Yield each sequence's word positions and the probability of every possible labelling."""
    scores = batch.evidence @ weights.evidence
    np.add.at(scores, batch.owners, weights.features.T[batch.features])
    for positions in np.split(np.arange(sum(LENGTHS)), np.cumsum(LENGTHS)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        potentials = np.exp(
            [
                scores[batch.words[positions], p].sum()
                + weights.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        yield positions, dict(zip(map(tuple, paths), potentials / potentials.sum()))


def test_posteriors_match_brute_force_marginals():
    expected = np.zeros((sum(LENGTHS), 3))
    for positions, path_probs in enumerate_labellings(*make_small_crf()):
        for path, prob in path_probs.items():
            expected[positions, list(path)] += prob
    assert crf.compute_posteriors(*make_small_crf()) == pytest.approx(
        expected, abs=1e-5
    )


def test_gradients_match_finite_differences():
    weights, batch = make_small_crf()

    def compute_loss() -> float:
        return -sum(
            np.log(path_probs[tuple(LABELS[positions])])
            for positions, path_probs in enumerate_labellings(weights, batch)
        )

    baseline_loss = compute_loss()
    for param, gradient in zip(weights, crf.compute_gradients(weights, batch, LABELS)):
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-6


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    rows = [
        (n, prose(n, 60, language), language)
        for n, language in enumerate([*SYLLABLES] * 150)
    ]
    edge_case_rows = [
        (1000, None, "aa"),
        (1001, "123", "bb"),
        (None, prose(1), "aa"),
        (1002, prose(2), None),
        rows[0],
    ]
    return language_id.fit(
        with_clashing_columns(frame(spark, DOCUMENT_SCHEMA, rows + edge_case_rows))
    )


def test_crf_learns_to_prefer_same_language_transitions(model):
    transitions = model.weights.transitions
    assert (
        model.languages == sorted(SYLLABLES)
        and (transitions.argmax(axis=1) == range(3)).all()
    )


def test_code_switched_text_is_split_into_language_spans(spark, model):
    code_switched_text = f" 1. {prose(900, 10, 'aa')} - {prose(901, 30, 'bb')} {prose(902, 10, 'cc').upper()}"
    late_switch_text = f"{prose(903, 4_000, 'aa')} {prose(904, 6_000, 'cc')}"
    first, second = (
        language_id.identify_languages(
            make_corpus(spark, [code_switched_text, late_switch_text]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, first.spans)) == [
        (1, 10, "aa"),
        (12, 30, "bb"),
        (42, 10, "cc"),
    ]
    assert [(row.lang_pred, round(row.score, 1)) for row in (first, second)] == [
        ("bb", 0.6),
        ("cc", 0.6),
    ]


@pytest.mark.parametrize("rows_per_batch", [1, 100])
def test_only_texts_without_letters_are_undetermined(
    spark, setting, model, rows_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rows = language_id.identify_languages(make_edge_case_corpus(spark), model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark):
    empty_model = language_id.fit(make_corpus(spark, []))
    assert (
        language_id.identify_languages(make_corpus(spark, ["text"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language_id.identify_languages(make_corpus(spark, []), empty_model).count() == 0
    )


def test_predictions_match_brute_force_scoring(spark, model):
    def hash_feature(ngram: bytes, family: int) -> int:
        return ragged.hash_to_slots(
            np.array([int.from_bytes(ngram, "little")]),
            language_id.FEATURE_BITS,
            family,
        )[0]

    def compute_emissions(word: str) -> np.ndarray:
        word_bytes = word.encode()
        families = [
            [affix] * (len(word_bytes) >= n)
            for n in (1, 2, 3, 4)
            for affix in (word_bytes[:n], word_bytes[-n:])
        ]
        families += [
            [word_bytes[start : start + n] for start in range(len(word_bytes) - n + 1)]
            for n in (2, 3)
        ]
        feature_ids = [
            hash_feature(ngram, family)
            for family, ngrams in enumerate(families)
            for ngram in ngrams
        ]
        counts = model.lexicon[
            language_id._hash_to_lexicon_rows(pa.array([word]), model.lexicon)
        ]
        lexicon_scores = (
            language_id._compute_lexicon_features(counts, model.lexicon)[0]
            @ model.weights.evidence
        )
        return lexicon_scores + model.weights.features[:, feature_ids].sum(axis=1)

    texts = ["kalo schung да", "ei tu sa keit", "x kaei ниpo", "berpf"]
    for text, row in zip(
        texts,
        language_id.identify_languages(make_corpus(spark, texts), model)
        .orderBy("doc_id")
        .collect(),
    ):
        emissions = np.array(list(map(compute_emissions, text.split())))
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        potentials = np.exp(
            [
                emissions[range(len(emissions)), p].sum()
                + model.weights.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        mean_posteriors = [
            potentials @ (paths == label).mean(axis=1) / potentials.sum()
            for label in range(3)
        ]
        assert (row.lang_pred, row.score) == (
            model.languages[np.argmax(mean_posteriors)],
            pytest.approx(max(mean_posteriors), abs=1e-4),
        )


def test_ties_are_broken_alphabetically_by_language(spark, model):
    zero_weight_model = model._replace(
        weights=crf.Weights(*map(np.zeros_like, model.weights))
    )
    assert (
        language_id.identify_languages(
            make_corpus(spark, [prose(1, 9, "cc")]), zero_weight_model
        )
        .first()
        .lang_pred
        == "aa"
    )


def test_training_passages_cover_every_word_of_sampled_documents():
    texts = [prose(1, 5_000), "", prose(2, 7, "bb")]
    passages = language_id._split_into_passages(
        pa.table({"label": [0, 1, 2], "text": texts}), seed=0
    ).to_pylist()
    actual = [
        (passage["label"], word)
        for passage in passages
        for word in passage["passage"].split()
    ]
    assert sorted(actual) == sorted(
        (label, word) for label, text in enumerate(texts) for word in text.split()
    )


def test_distinguishes_100_languages(spark):
    def generate_text(language: int, seed: int) -> str:
        syllables = [
            "".join(
                random.Random(f"{language} {n}").choices("abcdefghiklmnoprstuvz", k=3)
            )
            for n in range(6)
        ]
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)
        )

    rows = [(n, generate_text(n % 100, n), f"l{n % 100}") for n in range(400)]
    model = language_id.fit(frame(spark, DOCUMENT_SCHEMA, rows[:300]))
    assert (
        language_id.identify_languages(frame(spark, DOCUMENT_SCHEMA, rows[300:]), model)
        .filter("lang_pred = lang")
        .count()
        == 100
    )


def test_held_out_accuracy_on_sample_corpus(spark, tables):
    rows = queries.document_languages(spark, tables).collect()
    docs = stored(tables)
    assert len(rows) == len(docs)
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        > 0.98
    )
