"""Edit-distance fingerprints based on the CGK random-walk embedding (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a walk emits its current character and then advances or stays according to a random bit that depends
only on the step and the character. All texts share these bits, so walks misaligned by an edit tend to resynchronise,
and a small edit distance maps to a small Hamming distance. Walks restart every ``SEGMENT_LENGTH`` characters, which
bounds both the number of steps per task and the impact of a walk that fails to resynchronise.

A fingerprint samples the full embedding at a fixed power-of-two stride. Its first byte is the stride exponent, and
each remaining byte is the hash of a sampled character, or 0 if the walk had already ended.

Locality-sensitive hashing (LSH) over bands of sampled steps generates near-duplicate candidates, which are verified
by exact edit distance (Zhang and Zhang, KDD 2017). Hamming distance grows quadratically with the number of edits
a walk has passed, so each band uses a short walk starting at a content-defined anchor, which is robust to shifts
caused by earlier edits.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.llm import edit_distance, ragged, tasks
from primaledger.operators.components import connected_components
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import top_k
from primaledger.storage import staged

SEGMENT_LENGTH = 4_096
# The stride doubles until this many samples cover the text, up to 2 ** MAX_STRIDE_EXPONENT (73 samples per segment).
# Longer texts get more samples, so that every part of the text is represented.
MAX_SAMPLES = 128
MAX_STRIDE_EXPONENT = 7
# Maximum fraction of a text's characters that may be edited in a near duplicate.
MAX_EDIT_RATIO = 0.05
# Expected number of edits within a band's walk for texts at the maximum allowed edit distance.
_EDITS_PER_WALK = 2.2
_MAX_WALK_LENGTH = 256
_ANCHOR_CHARACTERS = 4
_MAX_PIVOTS = 512


def _count_walk_steps(n_chars):
    """Return the number of steps in a walk: twice ``n_chars``, plus a margin of over seven standard deviations."""
    return np.where(
        n_chars > 0, 2 * n_chars + n_chars // 4 + np.minimum(8 * n_chars + 16, 128), 0
    )


_SEGMENT_STEPS = int(_count_walk_steps(SEGMENT_LENGTH))


def _hash_characters(texts: pa.Array) -> np.ndarray:
    """Hash each code point to a non-zero byte. Latin-1 characters other than NUL do not collide with each other."""
    code_points = np.frombuffer(
        ragged.to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return (code_points % 255 + 1).astype(np.uint8)


def _get_stride_exponents(fingerprints: pa.Array) -> np.ndarray:
    data, offsets = ragged.to_byte_buffers(fingerprints)
    return data[offsets[:-1]].astype(np.int64)


def _min_stride_exponents(lengths: np.ndarray) -> np.ndarray:
    """Return the smallest stride exponent that yields at most ``MAX_SAMPLES`` samples for each length."""
    return np.ceil(np.log2(np.maximum(lengths / MAX_SAMPLES, 1))).astype(np.int64)


def _count_samples(fingerprints: pa.Array, exponents: np.ndarray) -> np.ndarray:
    """Count the samples in each fingerprint at strides of ``2 ** exponents``."""
    return -(
        1 - np.diff(ragged.to_byte_buffers(fingerprints)[1])
        >> exponents - _get_stride_exponents(fingerprints)
    )


def _resample_fingerprints(
    fingerprints: pa.Array, exponents: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Downsample fingerprints to strides of ``2 ** exponents``, zero-pad to ``counts`` samples, and concatenate."""
    data, offsets = ragged.to_byte_buffers(fingerprints)
    row_ids = ragged.owners(counts)
    positions = (
        offsets[row_ids]
        + 1
        + (
            ragged.concat_ranges(0, counts)
            << (exponents - _get_stride_exponents(fingerprints))[row_ids]
        )
    )
    in_bounds = positions < offsets[row_ids + 1]
    return data[np.where(in_bounds, positions, 0)] * in_bounds


def _fingerprint_or_empty(fingerprint: Column | str) -> Column:
    return F.coalesce(fingerprint, F.lit(b"\x00"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, at the coarser stride and ignoring shared padding.

    Identical texts score 1. Unrelated texts score slightly above the probability of two characters matching,
    because walks on equal characters stay aligned. A null fingerprint is treated as that of the empty text.
    """

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        exponents = np.maximum(
            _get_stride_exponents(left_batch), _get_stride_exponents(right_batch)
        )
        counts = np.maximum(
            _count_samples(left_batch, exponents),
            _count_samples(right_batch, exponents),
        )
        lhs = _resample_fingerprints(left_batch, exponents, counts)
        rhs = _resample_fingerprints(right_batch, exponents, counts)
        row_ids = ragged.owners(counts)
        n_mismatches, n_active = (
            np.bincount(row_ids, mask, len(counts))
            for mask in (lhs != rhs, (lhs | rhs) > 0)
        )
        return pa.array(1 - n_mismatches / np.maximum(n_active, 1))

    return F.arrow_udf(compute_similarity, "double")(
        _fingerprint_or_empty(left), _fingerprint_or_empty(right)
    )


def bounded_edit_distance(
    left: Column | str,
    right: Column | str,
    max_share: float,
    max_edits: int | None = None,
) -> Column:
    """Return the edit distance between two texts, or null if it exceeds ``max_share`` of the longer text's length.

    ``max_edits``, if given, is an additional absolute limit. Null text is treated as empty.
    """

    def compute_distance(lhs: str, rhs: str) -> int | None:
        limit = int(round(max_share * max(len(lhs), len(rhs)), 6))
        return edit_distance.bounded_levenshtein(
            lhs, rhs, limit if max_edits is None else min(limit, max_edits)
        )

    def compute_distances(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_distance(lhs.as_py(), rhs.as_py())
                for lhs, rhs in zip(left_batch, right_batch)
            ],
            pa.int32(),
        )

    return F.arrow_udf(compute_distances, "int")(
        tasks.sanitise_text(left), tasks.sanitise_text(right)
    )


class EditEmbedding(NamedTuple):
    """A CGK embedding with ``bands`` LSH bands of ``band_width`` sampled steps. All randomness comes from ``seed``."""

    seed: int = 0
    bands: int = 64
    band_width: int = 24

    def coins(self) -> np.ndarray:
        """Return random bits by step and character, where 1 means advance. Walks stop at the segment terminator, 0."""
        random_words = ragged.splitmix64(
            np.arange(_SEGMENT_STEPS * 4), self.seed
        ).astype("<u8")
        advance_bits = np.unpackbits(random_words.view(np.uint8)).reshape(
            _SEGMENT_STEPS, 256
        )
        advance_bits[:, 0] = 0
        return advance_bits

    def embed(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprints of ``texts``, vectorising the walks across all segments."""
        n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
        n_segments = -(-n_chars // SEGMENT_LENGTH)
        sizes = np.minimum(
            np.repeat(n_chars, n_segments)
            - ragged.concat_ranges(0, n_segments) * SEGMENT_LENGTH,
            SEGMENT_LENGTH,
        )
        char_hashes = np.insert(_hash_characters(texts), np.cumsum(sizes), 0)

        layout = ragged.TimeMajorLayout(_count_walk_steps(sizes))
        cursors = ragged.lengths_to_offsets(sizes + 1)[layout.sequences]
        embedding = np.empty(layout.size, np.uint8)
        for advance_bits, (start, end) in zip(self.coins(), layout.steps):
            cursors = cursors[: end - start]
            embedding[start:end] = current_chars = char_hashes.take(cursors)
            cursors += advance_bits.take(current_chars)

        lengths = n_chars // SEGMENT_LENGTH * _SEGMENT_STEPS + _count_walk_steps(
            n_chars % SEGMENT_LENGTH
        )
        exponents = np.minimum(_min_stride_exponents(lengths), MAX_STRIDE_EXPONENT)
        counts = -(-lengths >> exponents)
        row_ids = ragged.owners(counts)
        segments, steps = np.divmod(
            ragged.concat_ranges(0, counts) << exponents[row_ids], _SEGMENT_STEPS
        )
        samples = embedding[
            layout.place(
                ragged.lengths_to_offsets(n_segments)[row_ids] + segments, steps
            )
        ]
        fingerprint_bytes = np.insert(
            samples, ragged.lengths_to_offsets(counts)[:-1], exponents
        )
        return ragged.binary_array(
            fingerprint_bytes, ragged.lengths_to_offsets(counts + 1)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a deterministic binary fingerprint of the full text, of any length. Null text is treated as empty."""
        return tasks.map_texts(self.embed, "binary", text)

    def banded(self, texts: pa.Array, max_share: float) -> pa.Array:
        """Compute the LSH band keys of ``texts``, vectorised across all walks.

        Texts are treated as circular, so even a short text has a full window at every position. Each position is
        assigned to a band by the hash of the n-gram starting there, and a band's anchor is its minimum-hash position.
        """
        texts = pc.utf8_rpad(texts, 1)
        n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
        char_hashes = _hash_characters(texts)
        offsets = ragged.lengths_to_offsets(n_chars)
        row_ids = ragged.owners(n_chars)
        positions = np.arange(len(char_hashes))
        ngrams = ragged.pack_bytes(
            char_hashes,
            positions,
            np.minimum(offsets[1:][row_ids] - positions, _ANCHOR_CHARACTERS),
        )
        ngram_hashes = (ragged.splitmix64(ngrams, self.seed) >> 33).view(np.int64)
        anchors = np.full(len(texts) * self.bands, sentinel := np.iinfo(np.int64).max)
        np.minimum.at(
            anchors,
            row_ids * self.bands + ngram_hashes % self.bands,
            ngram_hashes << 32 | positions,
        )
        text_ids, band_ids = np.divmod(
            occupied := np.flatnonzero(anchors != sentinel), self.bands
        )

        # Near duplicates have similar lengths. Each band quantises the log length with a different offset.
        scale = np.floor(2 * np.log2(n_chars[text_ids]) + band_ids / self.bands)
        window_sizes = np.minimum(
            2 ** ((scale - band_ids / self.bands) / 2) / 2,
            _EDITS_PER_WALK / max(max_share, 1e-9),
        )
        n_steps = np.ceil(np.minimum(2 * window_sizes, _MAX_WALK_LENGTH)).astype(
            np.int64
        )
        cursors = anchors[occupied] & 0xFFFFFFFF
        starts = offsets[text_ids]
        ends = offsets[text_ids + 1]
        embedding = np.empty((n_steps.max(), len(cursors)), np.uint8)
        for current_chars, advance_bits in zip(embedding, self.coins()):
            cursors += advance_bits.take(char_hashes.take(cursors, out=current_chars))
            np.copyto(cursors, starts, where=cursors == ends)

        keys = ragged.splitmix64(
            scale.astype(np.int64) * self.bands + band_ids, self.seed
        )
        walk_ids = np.arange(len(cursors))
        for fractions in np.random.default_rng(self.seed).random(
            (self.band_width, self.bands)
        ):
            keys = (
                keys * np.uint64(0x100000001B3)
                + embedding[(fractions[band_ids] * n_steps).astype(np.int64), walk_ids]
            )
        return ragged.list_array(
            keys.view(np.int64), np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )

    def band_keys(
        self, text: Column | str, max_share: float = MAX_EDIT_RATIO
    ) -> Column:
        """Return the LSH band keys of the full text. Texts that share a key form a candidate pair.

        Identical texts always share a key. Recall is above 90% for pairs of any length in which ``max_share`` of
        the characters have been edited at random positions. Null text is treated as empty.
        """
        return tasks.map_texts(
            lambda texts: self.banded(texts, max_share), "array<long>", text
        )


def _filter_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``members`` of buckets that span multiple components, with a ``component`` column added."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    unresolved = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(component) != max(component) AS is_mixed"))
        .filter("is_mixed")
    )
    return staged(join_per_key(labelled, unresolved, ["bucket"], "left_semi"))


def _find_verified_components(
    members: DataFrame, texts: DataFrame, max_edits: int | None, max_share: float
) -> DataFrame:
    """Find the connected components of verified pairs that share a bucket, without enumerating all pairs.

    Each iteration compares a few pivots per bucket with that bucket's members from other components, then removes
    the pivots. A bucket of near duplicates collapses to one component after its first pivot and is dropped. For the
    remaining buckets, the pivot count doubles each iteration, up to ``_MAX_PIVOTS``.
    """
    components = members.selectExpr("node", "node AS component").limit(0)
    n_pivots = 1
    while not (
        members := _filter_unresolved_buckets(
            members.select("bucket", "node"), components
        )
    ).isEmpty():
        pivots = staged(top_k(members, ["bucket"], ["node"], n_pivots))
        with_pivots = join_per_key(
            members,
            pivots.selectExpr("bucket", "node AS b", "component AS other"),
            ["bucket"],
        )
        pairs = with_pivots.filter("component != other").selectExpr(
            "least(node, b) AS a", "greatest(node, b) AS b"
        )
        text_pairs = (
            pairs.distinct()
            .join(texts.toDF("a", "ours"), "a")
            .join(texts.toDF("b", "theirs"), "b")
        )
        edges = text_pairs.filter(
            bounded_edit_distance("ours", "theirs", max_share, max_edits).isNotNull()
        ).select("a", "b")
        components = staged(connected_components(edges.union(components)))
        members = members.join(pivots, ["bucket", "node"], "left_anti")
        n_pivots = min(2 * n_pivots, _MAX_PIVOTS)
    return components


def find_near_duplicates(
    docs: DataFrame,
    max_edits: int | None = None,
    max_share: float = MAX_EDIT_RATIO,
    bands: int = 64,
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id`` and ``component_id`` (the smallest id in its cluster).

    Texts are candidates if they share a key in any of the LSH ``bands``. A candidate pair is linked if its edit
    distance is at most ``max_share`` of the longer text's length, and at most ``max_edits`` if given. Links are
    verified exactly, so there are no false positives. LSH is randomised and misses a few pairs near the threshold;
    more bands improve recall. Identical texts are deduplicated before comparison. Null text is treated as empty,
    duplicate rows are all returned, and other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select("doc_id", tasks.sanitise_text("text").alias("text"))
    texts = texts.withColumn("node", F.expr("substr(unhex(sha2(text, 256)), 1, 16)"))
    keys = EditEmbedding(bands=bands).band_keys("text", max_share)
    distinct_texts = staged(texts.select("node", "text").distinct())
    members = staged(
        distinct_texts.select("node", F.explode_outer(keys).alias("bucket"))
    )

    components = _find_verified_components(
        members, distinct_texts, max_edits, max_share
    )
    assignments = staged(
        texts.join(components, "node", "left").selectExpr(
            "doc_id", "coalesce(component, node) AS component"
        )
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_per_key(assignments, component_ids, ["component"]).select(
        "doc_id", "component_id"
    )
