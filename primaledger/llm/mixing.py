"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

The mix is a sequence of blocks, each assigned to the source with the highest quotient ``target / (2 * blocks + 1)``.
Shards are contiguous ranges of that sequence, so every shard has integer quotas close to the weights.
Each source's documents are concatenated in seeded order, repeated per epoch and split into blocks; its quotas are
filled from that stream. Only built-in functions are used, and no task or collected value holds all sources.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.llm.expressions import pack_row, unpack_row
from primaledger.llm.totals import with_exclusive_prefix_sum
from primaledger.operators.ranking import rank_all
from primaledger.storage import staged

# Null-safe join key: structs compare equal even when their fields are null, so a null source still matches.
_SOURCE_KEY_SQL = "struct(source) AS key"


class MixResult(NamedTuple):
    """The output DataFrames of ``mix``.

    ``documents``: every input row, with its source's ``source_size`` and ``target`` and the number of tokens
    ``taken`` from the row, including repeats.
    ``quotas``: the ``n_blocks`` that each ``source`` contributes to each ``shard``, starting at ``first_block``.
    ``pieces``: the ``n_tokens`` that a row contributes to a ``shard`` in an ``epoch``, starting at ``first_token``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, with sources in code point order, null last."""
    sources_df = docs.select("source", F.lit(0).alias("corpus")).distinct()
    ranked_df = rank_all(sources_df, ["corpus"], [F.asc_nulls_last("source")])
    pattern_index = ((F.col("rank_no") - 1) % len(pattern)).cast("int")
    return ranked_df.select(
        "source",
        F.lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
    )


def compute_capped_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed until none exceeds its cap.
    """
    budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * tokens_per_weight > cap
        n_capped, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, F.col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def apportion_blocks(targets_df: DataFrame, block_size: int, shards: int) -> DataFrame:
    """Return Sainte-Laguë quotas (``key``, ``shard``, ``first_block``, ``n_blocks``) for each positive ``target``.

    The method is house-monotone (raising the total never reduces a source's allocation), so a shard's quota is the
    difference between the cumulative apportionments at its end and start. For ``h`` blocks and ``n`` sources, the
    common divisor corresponds to an exact division of between ``h - n/2`` and ``h + n/2`` blocks. Allocations below
    that range are guaranteed, so only the few quotients per source inside it are ranked, regardless of block count.
    """
    targets_df = targets_df.filter("target > 0").select("key", "target")
    n_sources, total_tokens = targets_df.agg(
        F.count("*"), F.sum(F.col("target").cast("decimal(38, 6)"))
    ).first()
    total_tokens = float(total_tokens or 1)
    total_blocks = round(total_tokens / block_size)
    bounds_df = targets_df.selectExpr(
        "*", f"explode(sequence(0, {shards})) AS boundary"
    ).selectExpr(
        "*",
        f"{total_blocks}L * boundary DIV {shards} AS house",
        f"greatest(floor((house - {n_sources / 2}D) * target / {total_tokens}D - 0.5D), 0) AS certain",
        f"floor((house + {n_sources / 2}D) * target / {total_tokens}D + 0.5D) AS most",
    )
    unallocated_df = bounds_df.groupBy("boundary").agg(
        (F.max("house") - F.sum("certain")).alias("contested")
    )
    quotients_df = bounds_df.selectExpr(
        "*", "explode(sequence(certain, most)) AS held"
    ).selectExpr("key", "boundary", "certain", "target / (2 * held + 1) AS quotient")
    cumulative_blocks_df = (
        rank_all(quotients_df, ["boundary"], [F.desc("quotient"), "key"])
        .join(unallocated_df, "boundary")
        .groupBy("key", "boundary")
        .agg(F.expr("max(certain) + count_if(rank_no <= contested) AS seats"))
    )
    return (
        cumulative_blocks_df.selectExpr(
            "key", "seats", "explode(array(boundary - 1, boundary)) AS shard"
        )
        .filter(F.col("shard").between(0, shards - 1))
        .groupBy("key", "shard")
        .agg(
            F.expr("min(seats) AS first_block"),
            F.expr("max(seats) - min(seats) AS n_blocks"),
        )
    )


def _intersect_shard_ranges(
    doc_offsets_df: DataFrame, shard_ranges_df: DataFrame, max_epochs: int
) -> DataFrame:
    """Intersect document ranges with shard ranges in each source's token stream.

    Both sides are exploded into bins about one shard range wide, turning the range join into a balanced equi-join.
    """
    explode_bins_sql = (
        "explode(sequence(start DIV cell_size, (stop - 1) DIV cell_size)) AS cell"
    )
    doc_ranges_df = (
        doc_offsets_df.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr(
            "*",
            "before + epoch * source_size AS start",
            "least(start + size, allotted) AS stop",
        )
        .filter("start < stop")
        .selectExpr(
            "row", "key", "epoch", "start", "stop", "cell_size", explode_bins_sql
        )
    )
    shard_ranges_df = shard_ranges_df.selectExpr(
        "key", "shard", "start AS shard_start", "stop AS shard_stop", explode_bins_sql
    )
    overlaps_df = doc_ranges_df.join(shard_ranges_df, ["key", "cell"]).selectExpr(
        "*",
        "greatest(shard_start - start, 0) AS first_token",
        "least(stop, shard_stop) - start - first_token AS n_tokens",
    )
    deduplicated_df = overlaps_df.filter(
        "n_tokens > 0 AND (start + first_token) DIV cell_size = cell"
    )
    return unpack_row(deduplicated_df, "shard", "epoch", "first_token", "n_tokens")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 64,
    shards: int = 40,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` of all tokens according to the source ``weights``, using each at most ``max_epochs`` times.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in tokens, and ``weights`` has ``source`` and ``weight``. Each
    source ends within about one block of its target, and only the document at the end of its last block is truncated.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple weights
    for one source are summed. Null and negative sizes count as 0. Duplicate rows are mixed as separate documents.
    Tied quotients resolve to the first source by name. The result depends on ``seed``, but not on partitioning.
    Empty input produces an empty mix.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    packed_df = pack_row(
        docs,
        F.expr(_SOURCE_KEY_SQL),
        F.expr("greatest(bigint(size), 0) AS size"),
        sort_key,
    )
    sizes_df = packed_df.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights_df = weights.groupBy(F.expr(_SOURCE_KEY_SQL)).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = sizes_df.join(source_weights_df, "key", "left").withColumn(
        "weight", F.expr("greatest(double(weight), 0)")
    )
    targets_df = compute_capped_targets(staged(sources_df), share, max_epochs)
    quotas_df = staged(apportion_blocks(targets_df, block_size, shards))

    block_counts_df = quotas_df.groupBy("key").agg(F.sum("n_blocks").alias("blocks"))
    allocations_df = staged(
        targets_df.join(block_counts_df, "key", "left").selectExpr(
            "key",
            "source_size",
            "target",
            f"least(coalesce(blocks, 0) * {block_size}, source_size * {max_epochs}) AS allotted",
            f"greatest(allotted DIV {shards}, {block_size}) AS cell_size",
        )
    )
    doc_offsets_df = with_exclusive_prefix_sum(packed_df, ["key"], "size", "draw").join(
        allocations_df, "key"
    )
    last_epoch_tokens_sql = "least(greatest(allotted % source_size - before, 0), size)"
    sampled_tokens_sql = (
        f"IF(size = 0, 0, allotted DIV source_size * size + {last_epoch_tokens_sql})"
    )
    shard_ranges_df = (
        quotas_df.filter("n_blocks > 0")
        .join(allocations_df, "key")
        .selectExpr(
            "key",
            "shard",
            "cell_size",
            f"first_block * {block_size} AS start",
            f"start + n_blocks * {block_size} AS stop",
        )
    )
    return MixResult(
        unpack_row(
            doc_offsets_df.withColumn("taken", F.expr(sampled_tokens_sql)),
            "source_size",
            "target",
            "taken",
        ),
        quotas_df.select("key.source", "shard", "first_block", "n_blocks"),
        _intersect_shard_ranges(doc_offsets_df, shard_ranges_df, max_epochs),
    )


def replicate_documents(documents: DataFrame) -> DataFrame:
    """Emit one row per sampled copy of each document in a mix. A partial copy counts if it is at least half complete."""
    n_copies_sql = "int((2 * taken + size) DIV (2 * size))"
    replicated_df = pack_row(
        documents.filter("taken > 0"),
        F.expr(f"explode(array_repeat(0, {n_copies_sql})) AS copy"),
    )
    return unpack_row(replicated_df)
