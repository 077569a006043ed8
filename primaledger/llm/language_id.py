"""Word- and document-level language identification with a conditional random field (CRF).

Word features are prefixes, suffixes, byte n-grams and per-language lexicon frequencies. Each training document
has a single language label, so training concatenates passages from different languages into code-switched
sequences, from which the CRF also learns the transition weights between languages.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.llm import crf, ragged, tasks
from primaledger.llm.count_tables import aggregate_count_table
from primaledger.llm.expressions import deterministic_uniform

UNDETERMINED = "und"
# The lexicon has 2 ** LEXICON_BITS rows, or fewer if needed to fit all languages in 2 ** LEXICON_CELL_BITS cells.
LEXICON_BITS, LEXICON_CELL_BITS = 18, 24
FEATURE_BITS = 16
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (2, 3)

_MAX_PASSAGE_WORDS = 40
_PASSAGES_PER_CHAIN = 3
_PASSAGES_PER_BATCH = 150
# Inference memory scales with words times languages, so the batch size shrinks as the language count grows.
_LANGUAGES_PER_BATCH = 8
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Hashed word counts per language (``lexicon``) and CRF ``weights``, together up to 3 MB per language."""

    languages: list[str]
    lexicon: np.ndarray
    weights: crf.Weights


class _TokenizedWords(NamedTuple):
    """Words that contain letters, each with its text index, word position in that text and index into ``spellings``."""

    texts: np.ndarray
    positions: np.ndarray
    numbers: np.ndarray
    spellings: pa.Array


def _tokenize_words(texts: pa.Array) -> _TokenizedWords:
    """Split texts on ASCII whitespace, lowercase the words and strip non-letter characters."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    counts = ragged.get_list_lengths(tokens)
    encoded = tokens.flatten().dictionary_encode()
    spellings = pc.utf8_lower(encoded.dictionary)
    has_non_letters = pc.invert(pc.utf8_is_alpha(spellings))
    letters = pc.replace_substring_regex(
        spellings.filter(has_non_letters), r"\P{L}+", ""
    )
    spellings = pc.replace_with_mask(spellings, has_non_letters, letters)

    word_ids = encoded.indices.to_numpy()
    word_indices = np.flatnonzero(
        (pc.binary_length(spellings).to_numpy() > 0)[word_ids]
    )
    text_ids = ragged.owners(counts)[word_indices]
    return _TokenizedWords(
        text_ids,
        word_indices - ragged.lengths_to_offsets(counts)[text_ids],
        word_ids[word_indices],
        spellings,
    )


def _hash_to_lexicon_rows(spellings: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    data, offsets = ragged.to_byte_buffers(spellings)
    return ragged.hash_words_to_slots(
        data, offsets[:-1], np.diff(offsets), len(lexicon).bit_length() - 1
    )


def _extract_spelling_features(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and hashed prefix, suffix and n-gram features."""
    data, offsets = ragged.to_byte_buffers(spellings)
    lengths = np.diff(offsets)
    feature_groups = []
    for size in AFFIX_LENGTHS:
        word_ids = np.flatnonzero(lengths >= size)
        feature_groups += [
            (word_ids, offsets[word_ids], size),
            (word_ids, offsets[word_ids + 1] - size, size),
        ]
    for size in NGRAM_LENGTHS:
        counts = np.maximum(lengths - size + 1, 0)
        feature_groups.append(
            (ragged.owners(counts), ragged.concat_ranges(offsets[:-1], counts), size)
        )
    features = [
        ragged.hash_to_slots(ragged.pack_bytes(data, starts, size), FEATURE_BITS, salt)
        for salt, (_, starts, size) in enumerate(feature_groups)
    ]
    return np.concatenate(
        [word_ids for word_ids, _, _ in feature_groups]
    ), np.concatenate(features)


def _compute_lexicon_features(counts: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Return mean-centred log frequencies per language.

    Smoothing is applied to frequencies rather than counts, so unseen words favour no language.
    """
    totals = np.maximum(lexicon.sum(axis=0), 1)
    log_freqs = np.log(counts / totals + max(1 / totals.min(), 1e-6))
    return (log_freqs - log_freqs.mean(axis=1, keepdims=True)) / 4


def _build_lexicon(train_df: DataFrame, n_languages: int) -> np.ndarray:
    def accumulate_word_counts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = batch["label"].to_numpy()
        for texts in tasks.iter_text_batches(batch["text"]):
            words = _tokenize_words(texts)
            cells = (
                _hash_to_lexicon_rows(words.spellings, table)[words.numbers]
                * n_languages
                + labels[words.texts]
            )
            np.add.at(table.reshape(-1), cells, 1)
            labels = labels[len(texts) :]

    bits = min(LEXICON_BITS, LEXICON_CELL_BITS - (n_languages - 1).bit_length())
    return aggregate_count_table(
        train_df.select("text", "label"),
        accumulate_word_counts,
        (1 << bits, n_languages),
    )


def _sample_documents(
    train_df: DataFrame, doc_counts: list[int], max_documents: int, seed: int
) -> pa.Table:
    """Sample up to ``max_documents`` distinct rows per language, taking those with the lowest seeded hashes.

    A pre-filter keeps slightly more rows than needed, which avoids sorting all rows of a language on one node.
    """
    hashed_df = train_df.select(
        "label", "text", deterministic_uniform(seed, "doc_id", "text").alias("draw")
    )
    candidates_df = hashed_df.filter(
        F.col("draw") * F.lit(doc_counts)[F.col("label")] < 1.25 * max_documents
    )
    rows = (
        candidates_df.distinct()
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    return rows.filter(
        ragged.concat_ranges(0, np.bincount(rows["label"].to_numpy())) < max_documents
    )


def _split_into_passages(documents: pa.Table, seed: int) -> pa.Table:
    """Split the full text of ``documents`` into random-length passages and shuffle them."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(documents["text"].combine_chunks())
    )
    words = tokens.flatten()
    offsets = ragged.lengths_to_offsets(ragged.get_list_lengths(tokens))
    rng = np.random.default_rng(seed)
    split_points = np.cumsum(rng.integers(1, _MAX_PASSAGE_WORDS + 1, len(words)))
    split_points = np.union1d(split_points[split_points < len(words)], offsets)
    labels = documents["label"].to_numpy()[
        np.searchsorted(offsets, split_points[:-1], "right") - 1
    ]
    passages = pc.binary_join(
        ragged.list_array(words, split_points), pa.scalar(" ", words.type)
    )
    return pa.table({"label": labels, "passage": passages}).take(
        rng.permutation(len(labels))
    )


def _build_training_sequences(
    passages: pa.Table, lexicon: np.ndarray
) -> tuple[crf.SequenceBatch, np.ndarray]:
    """Concatenate groups of shuffled passages into training sequences and return them with per-word labels."""
    words = _tokenize_words(passages["passage"].combine_chunks())
    labels = passages["label"].to_numpy()[words.texts]
    spellings = words.spellings.take(words.numbers)
    # Use leave-one-out counts to avoid label leakage, which would teach the CRF that the lexicon is always right.
    counts = (
        lexicon[_hash_to_lexicon_rows(spellings, lexicon)]
        - np.eye(lexicon.shape[1])[labels]
    )
    lengths = np.bincount(words.texts // _PASSAGES_PER_CHAIN)
    lexicon_features = _compute_lexicon_features(np.maximum(counts, 0), lexicon)
    return (
        crf.SequenceBatch(
            lengths,
            np.arange(len(labels)),
            *_extract_spelling_features(spellings),
            lexicon_features
        ),
        labels,
    )


def fit(docs: DataFrame, max_documents: int = 100, seed: int = 0) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows with a null ``lang`` are ignored, and duplicate rows each count.

    Any number of languages is supported. The lexicon covers every word of every document. The CRF is trained on
    the full texts of a seeded sample of at most ``max_documents`` per language. A model fitted on empty input
    predicts only ``und``.
    """
    labelled_df = docs.filter("lang IS NOT NULL")
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect())) or {
        UNDETERMINED: 0
    }
    languages, n = list(doc_counts), len(doc_counts)
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    train_df = labelled_df.select(
        "doc_id", tasks.sanitise_text("text").alias("text"), label.alias("label")
    )

    lexicon = _build_lexicon(train_df, n)
    passages = _split_into_passages(
        _sample_documents(train_df, list(doc_counts.values()), max_documents, seed),
        seed,
    )

    def iter_batches() -> Iterator[tuple[crf.SequenceBatch, np.ndarray]]:
        for start in range(0, len(passages), _PASSAGES_PER_BATCH):
            yield _build_training_sequences(
                passages.slice(start, _PASSAGES_PER_BATCH), lexicon
            )

    initial_weights = crf.Weights(
        np.zeros((n, 1 << FEATURE_BITS)), np.zeros((n, n)), np.zeros((n, n))
    )
    return LanguageModel(languages, lexicon, crf.fit(iter_batches, initial_weights))


def _build_language_spans(
    words: _TokenizedWords, labels: np.ndarray, languages: pa.Array, n_texts: int
) -> pa.ListArray:
    starts = np.flatnonzero(
        np.diff(words.texts, prepend=-1) | np.diff(labels, prepend=-1)
    )
    ends = np.append(starts, len(labels))[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.positions[starts],
            words.positions[ends] - words.positions[starts] + 1,
            languages.take(labels[starts]),
        ],
        ["first_word", "n_words", "lang"],
    )
    return ragged.list_array(
        spans, np.searchsorted(words.texts[starts], np.arange(n_texts + 1))
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = _tokenize_words(texts)
    lengths = np.bincount(words.texts, minlength=len(texts))
    lexicon_features = _compute_lexicon_features(
        model.lexicon[_hash_to_lexicon_rows(words.spellings, model.lexicon)],
        model.lexicon,
    )
    sequences = crf.SequenceBatch(
        lengths,
        words.numbers,
        *_extract_spelling_features(words.spellings),
        lexicon_features
    )
    posteriors = crf.compute_posteriors(model.weights, sequences)

    expected_counts = np.array(
        [
            np.bincount(words.texts, lang_probs, len(texts))
            for lang_probs in posteriors.T
        ]
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    predictions = np.where(
        lengths > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    scores = np.minimum(expected_counts.max(axis=0) / np.maximum(lengths, 1), 1).round(
        5
    )
    spans = _build_language_spans(
        words, posteriors.argmax(axis=1), languages, len(texts)
    )
    return pa.StructArray.from_arrays(
        [languages.take(predictions), scores, spans], ["lang_pred", "score", "spans"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language with the largest expected share of words), ``score`` (that share) and ``spans``.

    A span covers ``n_words`` consecutive words, starting at the zero-based ``first_word``, whose most likely
    language is ``lang``. Every word is labelled and predictions depend only on the text, so duplicate texts get
    identical results. Ties resolve to the first language by name. A text that is null or has no letters gets
    ``und``, score 0 and no spans. Empty input produces empty output.
    """
    broadcast = tasks.broadcast_model(docs.sparkSession, model)
    batch_bytes = tasks.BATCH_BYTES * _LANGUAGES_PER_BATCH // len(model.languages)

    def predict_in_batches(texts: pa.Array) -> pa.Array:
        batch_ranges = ragged.runs(pc.binary_length(texts).to_numpy(), batch_bytes)
        return pa.concat_arrays(
            [
                _predict_languages(broadcast.value, texts[start:end])
                for start, end in batch_ranges
            ]
        )

    result_col = tasks.map_texts(predict_in_batches, _RESULT_SCHEMA, "text")
    return docs.withColumns(
        {name: result_col[name] for name in ("lang_pred", "score", "spans")}
    )
