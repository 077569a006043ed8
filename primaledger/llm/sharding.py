"""Assign documents to evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents get a seeded initial assignment. In each round a join counts every document's neighbours by shard,
and each document proposes a move to the shard with the most. Moves are approved subject to the shard quotas (Ugander
and Backstrom, WSDM 2013). No two neighbours move in the same round, so every move reduces the edge cut.
After the first round, only documents with a previous proposal and neighbours of moved documents are re-evaluated.
A full shard can only swap documents, so the initial assignment balances each shard's inflow and outflow. Unlinked
documents are assigned last to even out shard sizes. Only built-in Spark functions are used.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.concurrency import run_concurrently
from primaledger.llm.expressions import long_array_sql, pack_row, unpack_row
from primaledger.llm.totals import with_exclusive_prefix_sum
from primaledger.operators.joins import join_per_key
from primaledger.storage import staged

# Moves are approved in batches. Each round collects one row per batch to the driver: up to this many, or one per
# shard pair if that is more, plus at most as many again for groups that are larger than a shard.
MAX_MOVE_BATCHES = 1 << 14
# Documents above this fraction of a shard are too large for final balancing and are assigned with the linked ones.
COARSE_SHARE = 1 / 8
_NODE_COLUMNS = ("node", "size", "degree", "has_crowd", "shard")


class MoveBatch(NamedTuple):
    """Proposed moves with the same source and target shard, and their total edge cut reduction (``gain``).

    A ``crowded`` batch is moving towards a group larger than a shard, which will be split regardless of approvals.
    """

    lot: int
    shard: int
    target: int
    size: int
    gain: int
    crowded: bool = False


def build_edges_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Build edges ``(a, b)`` from each ``doc_id`` to the smallest one with the same ``key``. Null keys are ignored."""
    hubs = (
        docs.groupBy(key)
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return (
        join_per_key(docs.select(key, F.col("doc_id").alias("a")), hubs, [key])
        .filter("a != b")
        .select("a", "b")
    )


def approve_moves(
    batches: Sequence[MoveBatch],
    loads: Sequence[int],
    min_load: float,
    capacity: float,
    filler: int,
) -> list[MoveBatch]:
    """Return the batches that may move, by approving all and then rejecting those with the lowest gain per byte.

    No shard may grow beyond ``capacity``, and the total deficit below ``min_load`` may not grow beyond the
    ``filler`` bytes that are still unassigned. Opposite moves cancel out, so full shards can still swap documents.
    Crowded batches are rejected first, to leave capacity for groups that fit in one shard. Next come batches whose
    rejection does not unbalance the other shard involved, because any other rejection cascades to that shard.
    """
    projected_loads = list(loads)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    approved = set(batches)
    for batch in sorted(
        batches, key=lambda batch: (batch.crowded, batch.size / batch.gain, batch.lot)
    ):
        projected_loads[batch.shard] -= batch.size
        projected_loads[batch.target] += batch.size
        incoming[batch.target].append(batch)
        outgoing[batch.shard].append(batch)

    def compute_deficit(sizes: Sequence[int]) -> float:
        return sum(max(min_load - size, 0) for size in sizes)

    def find_queues_to_trim() -> list[list[MoveBatch]]:
        overloaded = [
            incoming[shard]
            for shard, load in enumerate(loads)
            if projected_loads[shard] > max(capacity, load)
        ]
        if overloaded or compute_deficit(projected_loads) <= max(
            filler, compute_deficit(loads)
        ):
            return overloaded
        return [
            outgoing[shard]
            for shard, load in enumerate(loads)
            if projected_loads[shard] < min(min_load, load)
        ]

    def compute_violation(shard: int, delta: int = 0) -> float:
        size = projected_loads[shard] + delta
        load = loads[shard]
        return max(size - max(capacity, load), min(min_load, load) - filler - size, 0)

    def is_preferred_rejection(batch: MoveBatch) -> bool:
        load_deltas = ((batch.shard, batch.size), (batch.target, -batch.size))
        return batch.crowded or all(
            compute_violation(shard, delta) <= compute_violation(shard)
            for shard, delta in load_deltas
        )

    while queues := find_queues_to_trim():
        for queue, length in [(queue, len(queue)) for queue in queues]:
            if len(queue) == length:
                batch = next(filter(is_preferred_rejection, reversed(queue)), queue[-1])
                approved.remove(batch)
                incoming[batch.target].remove(batch)
                outgoing[batch.shard].remove(batch)
                projected_loads[batch.shard] += batch.size
                projected_loads[batch.target] -= batch.size
    return sorted(approved)


def _compute_fill_quotas(loads: Sequence[int], amount: int) -> list[float]:
    """Split ``amount`` across shards by water-filling: raise the least loaded shards to a common level."""
    level = min(
        (amount + cumulative_load) / n_filled
        for n_filled, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0) for load in loads]


def _assign_shards_by_quota(
    rows: DataFrame, quotas: Sequence[float], size: str = "size"
) -> DataFrame:
    """Prefix-sum row sizes in seeded order and assign each row the ``shard`` whose quota range holds its midpoint."""
    boundaries = long_array_sql(round(2 * end) for end in accumulate(quotas[:-1]))
    strides = long_array_sql(
        1 << bit for bit in reversed(range(len(quotas).bit_length()))
    )
    is_past_boundary = (
        f"get({boundaries}, int(found + stride - 1)) <= 2 * before + {size}"
    )
    shard = F.expr(
        f"int(aggregate({strides}, 0L, (found, stride) -> IF({is_past_boundary}, found + stride, found)))"
    )
    return (
        with_exclusive_prefix_sum(rows, [], size, "draw")
        .withColumn("shard", shard)
        .drop("before")
    )


def _compute_shard_loads(nodes: DataFrame, shards: int) -> list[int]:
    load_by_shard = dict(nodes.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(shards)]


def _move_order(seed: int, round_no: int) -> Column:
    """Return the sort key that resolves conflicting proposals: of two neighbours, the one with the lower key moves.

    Low-degree nodes go first, so that a hub attracts its whole group in one round. Reversing the order in
    alternate rounds lets a hub leave a shard that has no capacity for its group.
    """
    tiebreaker = F.xxhash64(F.lit(seed + round_no + 1), "node")
    return F.struct(
        (F.col("degree") * (-1) ** round_no).alias("rank"),
        tiebreaker.alias("draw"),
        "node",
    )


def _assign_initial_shards(
    initial_nodes: DataFrame, edges: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Assign each node an initial ``shard``, so that loads are balanced both now and after the first round.

    A *follower* has one neighbour and will propose moving to its shard in that round. The other nodes are assigned
    by their own size plus their followers'. Followers then fill the remaining capacity, regardless of where their
    neighbours are.
    """
    priorities = initial_nodes.select(
        "node", "size", "degree", "has_crowd", _move_order(seed, 0).alias("turn")
    )
    leaders = priorities.filter("NOT has_crowd").selectExpr(
        "node AS other", "turn AS later"
    )
    follower_edges = staged(
        priorities.filter("degree = 1")
        .join(edges, "node")
        .join(leaders, "other")
        .filter("turn < later")
    )
    size_deltas = follower_edges.selectExpr(
        "stack(2, other, size, false, node, -size, true) AS (node, shift, follows)"
    )
    net_deltas = size_deltas.groupBy("node").agg(
        F.sum("shift").alias("shift"), F.max("follows").alias("follows")
    )
    nodes = staged(
        initial_nodes.join(net_deltas, "node", "left").fillna(
            {"shift": 0, "follows": False}
        )
    )
    total_size, follower_size = (
        n or 0
        for n in nodes.selectExpr("sum(size)", "sum(IF(follows, size, 0))").first()
    )

    weighted = nodes.filter("NOT follows").withColumn(
        "weight", F.col("size") + F.col("shift")
    )
    non_followers = staged(
        _assign_shards_by_quota(
            weighted, _compute_fill_quotas([0] * shards, total_size), "weight"
        ).select(*_NODE_COLUMNS)
    )
    followers = _assign_shards_by_quota(
        nodes.filter("follows"),
        _compute_fill_quotas(
            _compute_shard_loads(non_followers, shards), follower_size
        ),
    )
    return non_followers.union(staged(followers.select(*_NODE_COLUMNS)))


def _propose_moves(nodes: DataFrame, edges: DataFrame, seed: Column) -> DataFrame:
    """Return the nodes that have more neighbours in another shard, with the best ``target`` and its ``gain``."""
    neighbours = edges.join(
        nodes.selectExpr("node AS other", "shard AS target", "has_crowd"), "other"
    )
    neighbour_counts = neighbours.groupBy("node", "target").agg(
        F.count("*").alias("count"), F.max("has_crowd").alias("crowded")
    )
    is_current_shard = F.col("target") == F.col("shard")
    best_target = F.max(
        F.when(
            ~is_current_shard,
            F.struct("count", F.xxhash64(seed, "node", "target"), "target", "crowded"),
        )
    )
    return (
        neighbour_counts.join(nodes, "node")
        .groupBy("node", "shard", "size", "degree")
        .agg(
            best_target.alias("best"),
            F.sum(F.when(is_current_shard, F.col("count")).otherwise(0)).alias("own"),
        )
        .selectExpr(
            "node",
            "shard",
            "size",
            "degree",
            "best.target",
            "best.crowded",
            "best.count - own AS gain",
        )
        .filter("gain > 0")
    )


def _resolve_move_conflicts(
    wishes: DataFrame, edges: DataFrame, priority: Column
) -> DataFrame:
    """Keep the proposed moves for which no neighbour has a proposal that sorts earlier by ``priority``."""
    priorities = wishes.select("node", priority.alias("turn"))
    neighbour_priorities = (
        edges.join(priorities.toDF("other", "rival"), "other")
        .groupBy("node")
        .agg(F.min("rival").alias("rival"))
    )
    return (
        wishes.join(neighbour_priorities, "node", "left")
        .filter(F.isnull("rival") | (priority < F.col("rival")))
        .drop("rival")
    )


def _frontier(edges: DataFrame, wishes: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the edges of nodes still active after ``moves``: those with a proposal, and neighbours of moved nodes.

    Every other node had no better shard, and its neighbours have not moved. Once the active set is small
    enough for Spark to broadcast, the other edges are no longer shuffled.
    """
    affected_neighbours = edges.join(moves, "node", "left_semi").select("other")
    active_nodes = staged(wishes.select("node").union(affected_neighbours).distinct())
    return edges.join(active_nodes, "node", "left_semi")


def _all_moves_blocked(
    wishes: DataFrame, loads: Sequence[int], capacity: float
) -> bool:
    """Check if each proposing node has all its neighbours in one shard that can't fit it and has no outgoing moves."""
    routes = (
        wishes.groupBy("shard", "target")
        .agg(F.min("size"), F.max(F.expr("gain < degree")))
        .collect()
    )
    source_shards = {route.shard for route in routes}
    return not any(
        has_alternative
        or target in source_shards
        or size <= max(capacity - loads[target], 0)
        for _, target, size, has_alternative in routes
    )


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    loads: list[int],
    filler: int,
    slack: float,
    max_rounds: int | None,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    """Move nodes until all proposals are blocked, or a hub round and the following member round both move nothing.

    Every move reduces the edge cut, so this terminates even without ``max_rounds``.
    """
    shards, loads = len(loads), list(loads)
    mean_load = (sum(loads) + filler) / shards
    batches_per_pair = max(MAX_MOVE_BATCHES // shards**2, 1)
    hubs_moved, frontier = True, edges
    for round_no in islice(count(), max_rounds):
        proposals = staged(_propose_moves(nodes, frontier, F.lit(seed + round_no + 1)))
        if _all_moves_blocked(proposals, loads, mean_load * (1 + slack)):
            break
        priority = _move_order(seed, round_no)
        batch_id = F.expr(
            f"(bigint(shard) * {shards} + target) * {batches_per_pair}"
        ) + F.pmod(priority.draw, F.lit(batches_per_pair))
        candidates = staged(
            _resolve_move_conflicts(proposals, frontier, priority).withColumn(
                "lot", 2 * batch_id + F.col("crowded").cast("int")
            )
        )

        batch_totals = candidates.groupBy("lot", "shard", "target").agg(
            F.sum("size"), F.sum("gain"), F.max("crowded")
        )
        batches = [MoveBatch(*row) for row in batch_totals.collect()]
        approved = approve_moves(
            batches, loads, mean_load * (1 - slack), mean_load * (1 + slack), filler
        )
        approval_flags = bytearray(2 * shards**2 * batches_per_pair)
        for batch in approved:
            approval_flags[batch.lot] = 1
            loads[batch.shard] -= batch.size
            loads[batch.target] += batch.size
        is_approved = F.substring(
            F.lit(bytes(approval_flags)), (F.col("lot") + 1).cast("int"), 1
        ) == F.lit(b"\x01")
        if approved:
            moves = candidates.filter(is_approved).select("node", "target")
            updated_nodes = (
                nodes.join(moves, "node", "left")
                .withColumn("shard", F.coalesce("target", "shard"))
                .drop("target")
            )
            jobs = partial(staged, updated_nodes), partial(
                _frontier, edges, proposals, moves
            )
            nodes, frontier = run_concurrently(nodes.sparkSession, *jobs)

        if round_no % 2:
            hubs_moved = bool(approved)
        elif not (hubs_moved or approved):
            break
    return nodes, loads


def assign(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    max_rounds: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive index in its shard's seeded order. Both are zero-based.

    ``docs`` has ``doc_id`` and ``size``, and is read several times, so it should be narrow and materialised.
    ``links`` has two ids, ``a`` and ``b``. No move takes a shard more than ``slack`` above the mean size, so a group
    that is larger than a shard is split. Any further imbalance arises only because documents are indivisible.
    Documents move for as long as that reduces the edge cut, or until ``max_rounds`` is reached.

    Null and negative sizes count as 0. Duplicate links, self-loops and links with a null or unknown id are ignored.
    Duplicate rows each get a slot, and rows with the same linked id share a shard. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.expr("greatest(bigint(size), 0) AS size")
    rows = pack_row(
        docs,
        F.col("doc_id").alias("node"),
        size,
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    edges = staged(
        links.filter("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .distinct()
    )

    node_sizes = (
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("size").alias("size"), F.min("draw").alias("draw"))
    )
    neighbours = join_per_key(
        edges, node_sizes.selectExpr("node AS other", "size"), ["other"]
    )
    degrees = neighbours.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("size").alias("around")
    )
    exceeds_capacity = F.col("size") + F.col("around") > total_size / shards * (
        1 + slack
    )
    is_linked_or_large = F.isnotnull("degree") | (
        F.col("size") > total_size / shards * COARSE_SHARE
    )
    initial_nodes = staged(
        node_sizes.join(degrees, "node", "left")
        .filter(is_linked_or_large)
        .withColumn("has_crowd", exceeds_capacity)
    )

    nodes = _assign_initial_shards(initial_nodes, edges, shards, seed)
    loads = _compute_shard_loads(nodes, shards)
    unassigned_size = total_size - sum(loads)
    nodes, loads = _propagate_labels(
        nodes, edges, loads, unassigned_size, slack, max_rounds, seed
    )

    partially_assigned = staged(
        rows.join(nodes.select("node", "shard"), "node", "left")
    )
    filler_rows = _assign_shards_by_quota(
        partially_assigned.filter("shard IS NULL").drop("shard"),
        _compute_fill_quotas(loads, unassigned_size),
    )
    assigned = staged(
        partially_assigned.filter("shard IS NOT NULL").unionByName(filler_rows)
    )
    # Quota assignment gave each shard a contiguous hash range, so rehash before numbering its slots.
    rehashed = assigned.withColumns({"one": F.lit(1), "draw": F.xxhash64("draw")})
    numbered = with_exclusive_prefix_sum(
        rehashed, ["shard"], "one", "draw"
    ).withColumnRenamed("before", "slot")
    return unpack_row(numbered, "shard", "slot")
