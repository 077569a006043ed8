"""Group near-duplicates by SimHash (Charikar, 2002), using exact search in sharded BK-trees.

Two fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bands. Distinct
fingerprints are therefore sharded by each band, and a shard that is too large for one tree is split again by bands
of its remaining bits. This bounds the size of every tree without missing a match, even for a huge corpus or a dense
cluster of near-duplicates. Trees are sent to the search tasks, which emit a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.llm import bk_trees, tasks
from primaledger.llm.expressions import long_array_sql
from primaledger.operators.components import connected_components, rank
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import keep_first
from primaledger.storage import staged

HASH_SEED = 42
MAX_BROADCAST_BYTES = 8 << 20
LINKS_PER_TASK = 250_000

_NODE_BYTES = 8 * len(bk_trees.BKForest._fields)
_SHINGLES_AT_ONCE = 1 << 16
_SEARCHES_PER_FOREST = 4
_FAN_IN = 8


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLES_AT_ONCE]
                for offset in range(width)
            )
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a long column of the bits set in over half of a text's XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a
    single shingle of all its words. Null texts and texts without words have the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                simhash(text_bytes, shingle_words)
                for text_bytes in texts.cast(pa.large_binary()).to_pylist()
            ],
            pa.int64(),
        )

    return tasks.map_texts(compute_fingerprints, "long", text)


def refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by each of ``radius + 1`` bands of its unset bits. Masks are signed, like longs."""
    unset_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _build_bounded_shards(
    values: DataFrame, radius: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Return ``(shard, value)`` rows and their count. Close values share a shard of 2 to ``tree_size`` rows."""
    oversized, masks = values.withColumn("mask", F.lit(0).cast("long")), [0]
    bounded_shards, n_rows = [], 0
    while masks:
        refined_masks_sql = ", ".join(
            f"{mask}L, {long_array_sql(refine_mask(mask, radius))}" for mask in masks
        )
        subshards = oversized.selectExpr(
            "value", f"explode(map({refined_masks_sql})[mask]) AS mask"
        )
        # Deduplicate, because two oversized shards may produce the same subshard.
        subshards = (subshards.distinct() if bounded_shards else subshards).withColumn(
            "shard", F.expr("xxhash64(mask, value & mask)")
        )
        shard_sizes = subshards.groupBy("mask", "shard").count().filter("count > 1")
        with_sizes = staged(join_per_key(subshards, shard_sizes, ["mask", "shard"]))

        is_oversized = F.col("count") > tree_size
        masks, n_bounded = with_sizes.agg(
            F.collect_set(F.when(is_oversized, F.col("mask"))),
            F.count_if(~is_oversized),
        ).first()
        oversized = with_sizes.filter(is_oversized)
        n_rows = n_rows + n_bounded
        bounded_shards.append(with_sizes.filter(~is_oversized).select("shard", "value"))
    return reduce(DataFrame.union, bounded_shards), n_rows


def _build_forest(members: pa.Table) -> pa.Table:
    forest = bk_trees.build_forest(
        members["shard"].to_numpy(), members["value"].to_numpy()
    )
    return pa.table(
        {"forest": members["forest"][:1], "nodes": [np.array(forest, "<i8").tobytes()]}
    )


def find_hamming_edges(
    values: DataFrame, radius: int = 3, tree_size: int = 2_048
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect the longs in ``value`` within Hamming distance ``radius``.

    Small trees are grouped into forests of about ``tree_size`` nodes. The forests are broadcast if they total at
    most ``MAX_BROADCAST_BYTES``, and are otherwise matched to their queries with a sort-merge join.
    """
    if not 1 << radius <= tree_size or radius >= 64:
        raise ValueError("A tree must have room for 2 ** radius fingerprints.")
    members, n_nodes = _build_bounded_shards(values, radius, tree_size)
    members = members.withColumn(
        "forest", F.pmod("shard", F.lit(n_nodes // tree_size + 1))
    )
    forests = members.groupBy("forest").applyInArrow(
        _build_forest, "forest long, nodes binary"
    )
    forests = (
        F.broadcast(forests)
        if n_nodes * _NODE_BYTES <= MAX_BROADCAST_BYTES
        else forests.hint("merge")
    )
    query_batches = members.groupBy(
        "forest", F.pmod(F.xxhash64("value"), F.lit(_SEARCHES_PER_FOREST))
    ).agg(F.collect_list(F.struct("shard", "value")).alias("queries"))

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, queries in zip(batch["nodes"], batch["queries"]):
                forest = bk_trees.BKForest(
                    *np.frombuffer(nodes.as_py(), "<i8").reshape(3, -1)
                )
                matches = bk_trees.search(
                    forest,
                    *(field.to_numpy() for field in queries.values.flatten()),
                    radius,
                )
                yield pa.record_batch(
                    list(bk_trees.compute_spanning_edges(*matches)), ["a", "b"]
                )

    return (
        query_batches.join(forests, "forest")
        .select("nodes", "queries")
        .mapInArrow(search_forests, "a long, b long")
    )


def _contract_edges_per_partition(links: DataFrame, step: int) -> DataFrame:
    """Replace each partition's ``links`` with edges from each value to the lowest-ranked one in its local component.

    The first contraction step uses all cores. Later steps use fewer partitions to co-locate the remaining edges,
    but enough to limit each task to about ``LINKS_PER_TASK``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        ranks, first_indices = np.unique(columns[2:], return_index=True)
        values = columns[:2].ravel()[first_indices]
        endpoints = bk_trees.compute_spanning_edges(*columns[2:])
        yield pa.record_batch(
            [values[ranks.searchsorted(endpoint)] for endpoint in endpoints], ["a", "b"]
        )

    n_cores = links.sparkSession.sparkContext.defaultParallelism
    repartitioned = links.repartition(
        max(-(-links.count() // LINKS_PER_TASK), n_cores // _FAN_IN**step)
    )
    ranked = repartitioned.select(
        "a", "b", rank("a", step).alias("rank_a"), rank("b", step).alias("rank_b")
    )
    return staged(ranked.mapInArrow(contract_partition, "a long, b long"))


def _row_key() -> Column:
    """Return a composite key that distinguishes rows even when ids are duplicated or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key (``identity``) and fingerprint (``value``), and the smallest key in each value's group."""
    fingerprints = staged(
        docs.select(
            _row_key().alias("identity"),
            fingerprint("text", shingle_words).alias("value"),
        )
    )
    min_keys = staged(
        fingerprints.groupBy("value").agg(F.min("identity").alias("leader"))
    )
    edges = find_hamming_edges(min_keys.select("value"), radius, tree_size)
    components = staged(connected_components(edges, _contract_edges_per_partition))
    members = staged(
        min_keys.join(components.withColumnRenamed("node", "value"), "value")
    )
    representatives = members.groupBy("component").agg(F.min("leader").alias("first"))
    representative_by_value = staged(
        join_per_key(members, representatives, ["component"]).select("value", "first")
    )
    return fingerprints, min_keys.join(
        representative_by_value, "value", "left"
    ).selectExpr("value", "coalesce(first, leader) AS leader")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 2_048
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    A group is a connected component of documents linked within Hamming distance ``radius``. Null texts and texts
    without words have the fingerprint 0 and are linked like any others. Duplicate rows are all returned, a null id
    sorts first, and other columns are ignored. Empty input gives empty output. ``tree_size`` bounds memory use and
    does not affect the result.
    """
    fingerprints, representatives = _find_group_representatives(
        docs, shingle_words, radius, tree_size
    )
    return join_per_key(fingerprints, representatives, ["value"]).selectExpr(
        "identity.doc_id",
        "lower(lpad(hex(value), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = 2_048
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` from each ``find_near_duplicates`` group, with all its columns."""
    _, representatives = _find_group_representatives(
        docs, shingle_words, radius, tree_size
    )
    # The join reuses the deduplication shuffle, but only if the join key types match, including field nullability.
    rows = docs.select(
        F.struct("*").alias("row"),
        _row_key().cast(representatives.schema["leader"].dataType).alias("leader"),
    )
    return (
        keep_first(rows, ["leader"], ["leader"])
        .join(representatives, "leader", "left_semi")
        .select("row.*")
    )
