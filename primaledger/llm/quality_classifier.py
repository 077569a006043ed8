"""Document quality classifier: a calibrated neural network over pooled random-indexing word vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.llm import network, ragged, tasks, word_vectors
from primaledger.llm.expressions import deterministic_uniform
from primaledger.storage import staged


class QualityModel(NamedTuple):
    """Word vectors (8 MB regardless of corpus size) and the network trained on them."""

    vectors: np.ndarray
    network: network.Network


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labelled: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    valid_labels = staged(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample first so that the input to the final top-k merge does not grow with the number of tasks.
    randomised = valid_labels.withColumn("draw", deterministic_uniform(seed, "doc_id"))
    downsampled = randomised.filter(
        F.col("draw") * valid_labels.count() < 2 * max_labelled
    )
    return downsampled.orderBy("draw", "doc_id").limit(max_labelled)


def _build_training_data(
    docs: DataFrame, sample: DataFrame, vectors: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the full-text features, excerpt features and labels of the sampled documents.

    Short labelled documents are rare, so short excerpts of positive examples teach the network how noisy their
    pooled vectors are. Negative examples use the full text instead, since an excerpt of a bad text may look fine.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        pooled = word_vectors.pool_vectors(vectors.value, texts).astype(np.float32)
        return ragged.binary_array(
            pooled.ravel(), np.arange(len(texts) + 1) * word_vectors.POOLED_WIDTH
        )

    length = "shiftleft(16, int(pmod(xxhash64(draw, 1), 5)))"
    excerpt = F.expr(
        f"substr(text, int(1 + pmod(xxhash64(draw, 2), greatest(length(text) - {length}, 1))), {length})"
    )
    augmented_text = F.when(F.col("label") == 1, excerpt).otherwise(F.col("text"))
    combined_features = F.concat(
        *(
            tasks.map_texts(extract_features, "binary", text)
            for text in ("text", augmented_text)
        )
    )
    featurised = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("features", combined_features)
    )
    table = (
        featurised.groupBy("draw", "doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    table = table.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    feature_pairs = np.frombuffer(
        b"".join(table["features"].to_pylist()), np.float32
    ).reshape(-1, 2, word_vectors.POOLED_WIDTH)
    return feature_pairs[:, 0], feature_pairs[:, 1], table["label"].to_numpy()


def fit(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all ``docs``, and the network on a seeded sample of at most ``max_labelled`` of them.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good, 0 for bad). Other labels, nulls and unknown ids are
    ignored. Ids are deduplicated, keeping the lowest label. If either class is missing, all texts score the same.
    """
    vectors = word_vectors.train_word_vectors(docs, seed)
    sample = _sample_labelled_docs(docs, labels, max_labelled, seed)
    features, excerpt_features, targets = _build_training_data(
        docs, sample, tasks.broadcast_model(docs.sparkSession, vectors)
    )
    return QualityModel(
        vectors,
        network.fit(
            features,
            targets,
            [excerpt_features],
            word_vectors.POOLED_FEATURE_WEIGHTS,
            seed,
        ),
    )


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score``, the probability that a document is good, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the full text, so duplicate texts get the same score. Null, empty and whitespace-only
    texts score 0. Empty input gives empty output.
    """
    broadcast_model = tasks.broadcast_model(docs.sparkSession, model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        features = word_vectors.pool_vectors(broadcast_model.value.vectors, texts)
        return pa.array(
            broadcast_model.value.network.probabilities(features) * features.any(axis=1)
        )

    scored = docs.withColumn("score", tasks.map_texts(predict_proba, "double", "text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
