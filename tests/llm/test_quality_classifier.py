import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from primaledger.llm import network, quality_classifier, queries, word_vectors
from tests.builders import frame
from tests.llm.corpus import (
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    prose,
    stored,
    split_words,
)

LABEL_SCHEMA = "doc_id long, label int"


def junk(seed: int) -> str:
    """Spam made up for the test."""
    words = split_words(prose(seed))
    return ("$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30))[
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark) -> quality_classifier.QualityModel:
    docs = make_corpus(
        spark, [prose(n) if n % 2 else junk(n) for n in range(400)] + [None, ""]
    )
    labels = [(n, n % 2) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
        (999, 0),
        (400, 0),
    ]
    return quality_classifier.fit(
        docs.union(docs.limit(3)), frame(spark, LABEL_SCHEMA, labels), max_labelled=300
    )


def test_context_vectors_sum_neighbour_index_vectors_across_documents(spark):
    texts = ["a b, a", None, "b", "a b"]
    positions = word_vectors.generate_index_positions(0)
    expected = np.zeros((1 << word_vectors.TABLE_BITS, 64), np.int64)
    a, b, comma = word_vectors.hash_tokens(pa.array(["a", "b", ","]))[0]
    for left, right in [(a, b), (b, comma), (comma, a), (a, b)]:
        np.add.at(expected[right], positions[:, left], word_vectors.INDEX_SIGNS)
        np.add.at(
            expected[left], (positions[:, right] + 1) % 64, word_vectors.INDEX_SIGNS
        )
    assert (
        word_vectors.compute_context_sums(make_corpus(spark, texts)) == expected
    ).all()


def test_pooling_covers_every_token_of_a_long_text(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(1 << word_vectors.TABLE_BITS, 64))
    texts = pa.array([prose(1, 500)])
    embeddings = vectors[word_vectors.hash_tokens(texts)[0]]
    cosines = [
        (embeddings[:-lag] * embeddings[lag:]).sum(axis=1).mean() for lag in (1, 2)
    ]
    mean_similarity = (embeddings @ embeddings.T)[
        np.triu_indices(len(embeddings), 1)
    ].mean()
    expected = [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        mean_similarity,
        *cosines,
        np.log1p(len(embeddings)),
    ]
    monkeypatch.setattr(word_vectors, "_TOKENS_AT_ONCE", 7)
    assert word_vectors.pool_vectors(vectors, texts)[0] == pytest.approx(expected)


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    fitted = network.fit(
        features[:6_000], (rng.random(6_000) < true_probs[:6_000]).astype(int)
    )
    assert (
        np.abs(fitted.probabilities(features[6_000:]) - true_probs[6_000:]).mean()
        < 0.04
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = [prose(900), junk(900), prose(901, 8), f"{prose(902, 40)} {junk(902)}"]
    net = model.network
    expected = []
    for features in word_vectors.pool_vectors(model.vectors, pa.array(texts)).tolist():
        inputs = [
            (value - centre) / scale
            for value, centre, scale in zip(features, net.centre, net.scale)
        ]
        activations = [
            max(math.sumprod(inputs, w) + b, 0)
            for w, b in zip(net.hidden_weights.T, net.hidden_bias)
        ]
        logit = math.sumprod(activations, net.output_weights) + net.output_bias[0]
        expected.append(1 / (1 + math.exp(-logit / net.temperature)))
    rows = (
        quality_classifier.score(make_corpus(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.calibrate_temperature(3 * logits, labels) == pytest.approx(
        3, rel=0.1
    )


def test_separates_unseen_spam_from_prose_even_with_clean_prefix(spark, model):
    texts = [
        *map(prose, range(1000, 1020)),
        *map(junk, range(1000, 1020)),
        prose(1, 2_000) + f" {junk(3)}" * 400,
    ]
    scored = (
        quality_classifier.score(make_corpus(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * 20 + [0] * 21


def test_scores_all_edge_case_rows(spark, model):
    rows = quality_classifier.score(make_edge_case_corpus(spark), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and len(
        {(row.text, row.score) for row in rows}
    ) == len({r.text for r in rows})
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.7)
        and row["a.b"] == "theirs"
        for row in rows
    )
    assert {row.score for row in rows if not split_words(row.text)} == {0}


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    empty_model = quality_classifier.fit(
        make_corpus(spark, []), frame(spark, LABEL_SCHEMA, [])
    )
    assert (
        quality_classifier.score(make_corpus(spark, ["text"]), empty_model)
        .first()
        .score
        == 0.5
    )
    assert quality_classifier.score(make_corpus(spark, []), empty_model).count() == 0


def test_held_out_recall_on_sample_corpus_meets_thresholds(spark, tables):
    rows = queries.quality_scores(spark, tables).collect()
    labels = stored(tables, "labels")
    assert len(rows) == len(stored(tables))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels.get(row.doc_id, {}).get("quality") == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
