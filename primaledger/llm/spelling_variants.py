"""Group the misspellings in a corpus under frequent words at edit distance 1.

Letters are hashed to a reduced alphabet (Boytsov, 2011). A word's full one-edit neighbourhood over that alphabet
has only a few members per letter, whatever the script. The neighbourhoods are joined to the reduced vocabulary, and
the candidate pairs are verified against the original words. There are no false negatives.

Many words share a reduced form. An edit leaves one half of a word unchanged, so the original letters of that half are
part of the join key, which splits up hot keys. Keys are rolling hashes, so the cost per word is linear in its length
rather than quadratic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.llm import ragged, tasks
from primaledger.llm.expressions import let
from primaledger.storage import staged

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS_PER_STEP = 1 << 18
# The multiplier is odd, so it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


class _NeighbourhoodKeys:
    """Computes join keys for a batch of words and their neighbours, as pairs of arrays: word indices and keys."""

    def __init__(self, words: pa.Array, n_symbols: int):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = ragged.lengths_to_offsets(self.lengths)
        self.n_symbols = n_symbols
        letter_hashes = ragged.splitmix64(
            np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        )
        self.powers, self.inverse_powers = (
            np.uint64(base) ** np.arange(self.lengths.max() + 2, dtype=np.uint64)
            for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        )
        weights = self.powers[ragged.concat_ranges(0, self.lengths)]
        self.original, self.reduced = (
            np.r_[np.uint64(0), np.cumsum(values * weights)]
            for values in (letter_hashes, letter_hashes % n_symbols + 1)
        )

    def _hash(
        self,
        prefix_sums: np.ndarray,
        word_idx: np.ndarray,
        start: np.ndarray | int,
        end: np.ndarray,
    ) -> np.ndarray:
        return (
            prefix_sums[self.offsets[word_idx] + end]
            - prefix_sums[self.offsets[word_idx] + start]
        ) * self.inverse_powers[start]

    def _keys(
        self,
        word_idx: np.ndarray,
        form_hash: np.ndarray,
        length: np.ndarray,
        use_prefix: np.ndarray,
    ) -> np.ndarray:
        """Build join keys from reduced forms of ``length`` and the prefix or suffix half shared with each word."""
        start = np.where(use_prefix, 0, self.lengths[word_idx] - (length - length // 2))
        half_hash = self._hash(
            self.original,
            word_idx,
            start,
            np.where(use_prefix, length // 2, self.lengths[word_idx]),
        )
        return (ragged.splitmix64(half_hash + use_prefix) + form_hash).view(np.int64)

    def own_keys(self) -> tuple[np.ndarray, np.ndarray]:
        word_idx, use_prefix = np.divmod(np.arange(2 * len(self.lengths)), 2)
        length = self.lengths[word_idx]
        return word_idx, self._keys(
            word_idx,
            self._hash(self.reduced, word_idx, 0, length),
            length,
            use_prefix == 1,
        )

    def neighbour_keys(self) -> tuple[np.ndarray, np.ndarray]:
        key_chunks = []
        # Deletions, substitutions and insertions, as the number of symbols removed and added at each position.
        for n_removed, n_added in ((1, 0), (1, 1), (0, 1)):
            n_positions = self.lengths + 1 - n_removed
            word_idx = ragged.owners(n_positions)
            position = ragged.concat_ranges(0, n_positions)
            suffix_hash = (
                self._hash(
                    self.reduced, word_idx, position + n_removed, self.lengths[word_idx]
                )
                * self.powers[position + n_added]
            )
            partial_hash = self._hash(self.reduced, word_idx, 0, position) + suffix_hash
            length = self.lengths[word_idx] - n_removed + n_added
            for symbol in range(1, self.n_symbols + 1) if n_added else [0]:
                form_hash = partial_hash + np.uint64(symbol) * self.powers[position]
                key_chunks.append(
                    (
                        word_idx,
                        self._keys(
                            word_idx, form_hash, length, position >= length // 2
                        ),
                    )
                )
        word_idx, keys = map(np.concatenate, zip(*key_chunks))
        order = np.lexsort([keys, word_idx])
        word_idx, keys = word_idx[order], keys[order]
        is_first = np.r_[True, (np.diff(word_idx) != 0) | (np.diff(keys) != 0)]
        return word_idx[is_first], keys[is_first]


def _generate_join_keys(
    indexed_words: DataFrame,
    n_symbols: int,
    key_fn: Callable[[_NeighbourhoodKeys], tuple],
) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in (batch.columns for batch in batches):
            for start, end in ragged.runs(
                pc.binary_length(words).to_numpy(), LETTERS_PER_STEP
            ):
                word_idx, keys = key_fn(_NeighbourhoodKeys(words[start:end], n_symbols))
                yield pa.record_batch(
                    [ids[start:end].to_numpy()[word_idx], keys], ["id", "key"]
                )

    return indexed_words.select("id", "word").mapInArrow(
        generate_keys, "id long, key long"
    )


def _one_edit_apart_sql(a: str, b: str) -> str:
    """Build a SQL check that two distinct words match after their first mismatch, located by binary search."""
    steps = f"transform(sequence(int(log2(length({a}) + 1)), 0, -1), bit -> shiftleft(1, bit))"
    prefix_length = f"aggregate({steps}, 0, (n, step) -> IF(left({a}, n + step) = left({b}, n + step), n + step, n))"
    suffix_a, suffix_b = (
        f"substr({x}, same + IF(length({x}) < length({y}), 1, 2))"
        for x, y in ((a, b), (b, a))
    )
    return f"abs(length({a}) - length({b})) <= 1 AND {let('same', prefix_length, f'{suffix_a} = {suffix_b}')}"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 6, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``(doc_id, word)`` row per maximal run of ``min_length`` or more ``letters``, with A-Z lowercased.

    Texts are read in full. Null and empty texts yield no words, and duplicate rows are counted again.
    """
    matches = F.regexp_extract_all(
        tasks.sanitise_text("text"), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    occurrences = docs.select("doc_id", F.explode_outer(matches).alias("run")).filter(
        "run IS NOT NULL"
    )
    word_sql = f"IF(octet_length(run) = length(run), lower(run), translate(run, '{CAPITALS}', '{CAPITALS.lower()}'))"
    return occurrences.selectExpr("doc_id", f"{word_sql} AS word")


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def _assign_word_ids(word_counts: DataFrame) -> DataFrame:
    """Add an ``id`` per word, staging enough files to generate the much larger neighbourhoods in parallel."""
    valid_counts = word_counts.select("word", "n").filter("word IS NOT NULL AND n > 0")
    n_partitions = int(
        word_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    words = (
        valid_counts.repartition(n_partitions, "word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return staged(words.withColumn("id", F.monotonically_increasing_id()))


def _find_neighbour_pairs(indexed_words: DataFrame, n_symbols: int) -> DataFrame:
    """Pair each word's ``id`` with every word at edit distance 1 (``near``) and its count (``near_n``)."""
    neighbour_keys = _generate_join_keys(
        indexed_words, n_symbols, _NeighbourhoodKeys.neighbour_keys
    )
    word_keys = _generate_join_keys(
        indexed_words, n_symbols, _NeighbourhoodKeys.own_keys
    ).withColumnRenamed("id", "near_id")
    # Force a shuffle join: Spark estimates the neighbourhoods to be as small as their input and might broadcast them.
    candidates = neighbour_keys.join(word_keys.hint("shuffle_hash"), "key").filter(
        "id < near_id"
    )
    # Each pair matches in both directions. Verify it once, then emit it for both words.
    with_word = (
        candidates.select("id", "near_id")
        .repartition("id")
        .distinct()
        .join(indexed_words, "id")
    )
    pairs = with_word.join(
        indexed_words.toDF("near", "near_n", "near_id"), "near_id"
    ).filter(_one_edit_apart_sql("word", "near"))
    return pairs.selectExpr(
        "stack(2, id, near, near_n, near_id, word, n) AS (id, near, near_n)"
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the path length per iteration."""
    while True:
        with_next = links.join(links.toDF("root", "next"), "root", "left")
        if with_next.filter("next IS NOT NULL").isEmpty():
            return links
        links = staged(
            with_next.select("word", F.coalesce("next", "root").alias("root"))
        )


def group(
    word_counts: DataFrame, min_ratio: float = 5, n_symbols: int = 4
) -> DataFrame:
    """Map each ``word`` in a vocabulary with counts ``n`` to its canonical spelling.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour, with ties broken by code point order, if its count
    (``form_n``) is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the
    chain of ``form`` links.

    The result has these six columns and doesn't depend on ``n_symbols``. Rows with a null word or without a
    positive count are dropped, and counts of duplicate words are summed. Words may be of any length. Empty input
    gives empty output.
    """
    if min_ratio <= 1 or n_symbols < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and the alphabet needs a symbol"
        )
    indexed_words = _assign_word_ids(word_counts)
    agg_exprs = ("count(*) AS n_near", "min(struct(-near_n AS rank, near)) AS best")
    neighbour_stats = (
        _find_neighbour_pairs(indexed_words, n_symbols)
        .groupBy("id")
        .agg(*map(F.expr, agg_exprs))
    )
    is_variant = F.expr("-best.rank") >= F.col("n") * min_ratio
    with_forms = staged(
        indexed_words.join(neighbour_stats, "id", "left").select(
            "word",
            F.when(is_variant, F.col("best.near")).alias("form"),
            "n",
            F.expr("coalesce(n_near, 0) AS n_near"),
            F.when(is_variant, F.expr("-best.rank")).alias("form_n"),
        )
    )
    roots = _resolve_roots(
        with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    with_roots = with_forms.join(roots, "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
