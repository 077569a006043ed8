"""A linear-chain conditional random field over hashed word features (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from primaledger.llm import ragged

# Label scores are clipped to within this gap of the best score, so that no sequence's weight underflows to zero.
_MAX_SCORE_GAP = 30


class SequenceBatch(NamedTuple):
    """A batch of dictionary-encoded word sequences, with features stored once per distinct word.

    ``words`` holds the dictionary indices of the concatenated sequences, whose sizes are given by ``lengths``.
    Hashed feature ``features[i]`` belongs to distinct word ``owners[i]``, and ``evidence`` holds one row of
    real-valued features per distinct word.
    """

    lengths: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    features: np.ndarray
    evidence: np.ndarray


class Weights(NamedTuple):
    """CRF weights, indexed by (label, hashed feature), (real-valued feature, label) and (label, next label)."""

    features: np.ndarray
    evidence: np.ndarray
    transitions: np.ndarray


def _compute_potentials(weights: Weights, sequences: SequenceBatch) -> np.ndarray:
    scores = sequences.evidence @ weights.evidence
    for label, label_weights in enumerate(weights.features):
        scores[:, label] += np.bincount(
            sequences.owners, label_weights[sequences.features], len(scores)
        )
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_SCORE_GAP)
    ).astype(np.float32)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the scaled forward and backward messages for each word and label.

    Each time step is vectorised across sequences, so the number of Python iterations depends only on the longest one.
    """
    layout = ragged.TimeMajorLayout(lengths)
    positions = layout.place(ragged.owners(lengths), ragged.concat_ranges(0, lengths))
    emissions = np.empty_like(potentials)
    emissions[positions] = potentials
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    transitions, ones = transitions.astype(potentials.dtype), np.ones_like(
        transitions, potentials.dtype
    )

    step_pairs = [
        (slice(a, a + end - b), slice(b, end))
        for (a, _), (b, end) in zip(layout.steps, layout.steps[1:])
    ]
    for prev_step, next_step in step_pairs:
        alpha = forward[prev_step].dot(transitions) * emissions[next_step]
        forward[next_step] = alpha / alpha.dot(ones)
    for prev_step, next_step in reversed(step_pairs):
        beta = (backward[next_step] * emissions[next_step]).dot(transitions.T)
        backward[prev_step] = beta / beta.dot(ones)
    return forward.take(positions, axis=0), backward.take(positions, axis=0)


def compute_posteriors(weights: Weights, sequences: SequenceBatch) -> np.ndarray:
    """Compute each word's marginal label probabilities, conditioned on its full sequence."""
    potentials = _compute_potentials(weights, sequences).take(sequences.words, axis=0)
    forward, backward = forward_backward(
        potentials, sequences.lengths, np.exp(weights.transitions)
    )
    return _normalise_rows(forward * backward)


def compute_gradients(
    weights: Weights, sequences: SequenceBatch, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the negative log-likelihood of ``labels``: expected minus observed feature counts."""
    potentials = _compute_potentials(weights, sequences)[sequences.words].astype(
        np.float64
    )
    transitions = np.exp(weights.transitions)
    forward, backward = forward_backward(potentials, sequences.lengths, transitions)
    observed = np.eye(len(transitions))[labels]
    errors = _normalise_rows(forward * backward) - observed
    word_errors = np.array(
        [np.bincount(sequences.words, row, len(sequences.evidence)) for row in errors.T]
    )

    next_positions = np.flatnonzero(ragged.concat_ranges(0, sequences.lengths))
    alpha = forward[next_positions - 1]
    weighted_beta = (backward * potentials)[next_positions]
    weighted_beta /= (alpha @ transitions * weighted_beta).sum(axis=1, keepdims=True)
    return Weights(
        np.array(
            [
                np.bincount(
                    sequences.features, row[sequences.owners], weights.features.shape[1]
                )
                for row in word_errors
            ]
        ),
        sequences.evidence.T @ word_errors.T,
        transitions * (alpha.T @ weighted_beta)
        - observed[next_positions - 1].T @ observed[next_positions],
    )


def fit(
    get_batches: Callable[[], Iterable[tuple[SequenceBatch, np.ndarray]]],
    initial_weights: Weights,
    epochs: int = 3,
) -> Weights:
    """Train with AdaGrad on batches of labelled sequences. Sparse hashed features use the lowest learning rate."""
    weights = Weights(*(param.astype(np.float64) for param in initial_weights))
    accumulators = [np.ones_like(param) for param in weights]
    for sequences, labels in (batch for _ in range(epochs) for batch in get_batches()):
        for param, grad, acc, lr in zip(
            weights,
            compute_gradients(weights, sequences, labels),
            accumulators,
            (0.05, 0.1, 0.5),
        ):
            nonzero = np.nonzero(grad)
            acc[nonzero] += grad[nonzero] ** 2
            param[nonzero] -= lr * grad[nonzero] / np.sqrt(acc[nonzero])
    return weights
