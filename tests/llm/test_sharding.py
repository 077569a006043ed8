import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from primaledger.llm import queries, sharding
from primaledger.llm.sharding import MoveBatch
from tests.builders import frame
from tests.llm.corpus import stored, with_clashing_columns

SIZED_DOC_SCHEMA = "doc_id long, size long, content string"
LINK_SCHEMA = "a long, b long"


def get_shard_sizes(rows: list) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row.size or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_full_shards_allow_swaps_but_reject_one_way_moves():
    forward = MoveBatch(0, 0, 1, 10, 5)
    reverse = MoveBatch(1, 1, 0, 10, 5)
    extra = MoveBatch(2, 0, 1, 10, 1)
    assert sharding.approve_moves(
        [forward, reverse, extra], [100, 100], 99, 101, filler=0
    ) == [forward, reverse]
    assert sharding.approve_moves([forward], [100, 100], 99, 101, filler=0) == []


def test_outgoing_moves_are_limited_by_available_filler():
    batches = [MoveBatch(shard, 0, shard, 10, shard) for shard in (1, 2)]
    assert (
        sharding.approve_moves(batches, [100, 100, 100], 90, 110, filler=0)
        == batches[1:]
    )
    assert (
        sharding.approve_moves(batches, [100, 100, 100], 90, 110, filler=10) == batches
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(1, 3), st.integers(0, 30), st.integers(1, 5)
        ),
        max_size=25,
    )
)
def test_approved_moves_respect_shard_size_bounds(moves):
    batches = [
        MoveBatch(n, shard, (shard + step) % 4, size, gain)
        for n, (shard, step, size, gain) in enumerate(moves)
    ]
    shard_sizes = [100] * 4
    for batch in sharding.approve_moves(batches, shard_sizes, 90, 110, filler=0):
        shard_sizes[batch.shard] -= batch.size
        shard_sizes[batch.target] += batch.size
    assert 90 <= min(shard_sizes) and max(shard_sizes) <= 110


def test_label_propagation_reduces_edge_cut_when_every_document_is_linked(spark):
    rng = random.Random(2)
    edges = [(n, n - n % 10 + rng.randrange(10)) for n in range(1200) for _ in range(2)]
    docs = frame(spark, SIZED_DOC_SCHEMA, [(n, 10) for n in range(1200)])

    def count_cut_edges(max_rounds: int) -> int:
        rows = sharding.assign(
            docs, frame(spark, LINK_SCHEMA, edges), 4, slack=0.02, max_rounds=max_rounds
        ).collect()
        assert all(abs(size - 3000) <= 60 for size in get_shard_sizes(rows).values())
        assignment = {row.doc_id: row.shard for row in rows}
        return sum(assignment[a] != assignment[b] for a, b in edges)

    assert count_cut_edges(4) < 0.4 * count_cut_edges(0)


def test_frontier_shrinks_and_assignment_matches_full_recompute(spark, monkeypatch):
    rng = random.Random(4)
    edges_df = frame(
        spark, LINK_SCHEMA, [(n, n - n % 6 + rng.randrange(6)) for n in range(900)]
    )
    docs = frame(spark, SIZED_DOC_SCHEMA, [(n, 10) for n in range(1_500)])
    edge_counts = []
    frontier = sharding._frontier

    def spy_frontier(*args):
        edges = frontier(*args)
        edge_counts.append(edges.count())
        return edges

    monkeypatch.setattr(sharding, "_frontier", spy_frontier)
    rows = sharding.assign(docs, edges_df, 4, max_rounds=4).collect()
    assert (
        edge_counts == sorted(edge_counts, reverse=True)
        and edge_counts[-1] < edge_counts[0] / 4
    )

    monkeypatch.setattr(sharding, "_frontier", lambda edges, proposals, moves: edges)
    assert set(sharding.assign(docs, edges_df, 4, max_rounds=4).collect()) == set(rows)


def test_splits_hot_key_and_colocates_small_groups_regardless_of_partitioning(
    spark, setting
):
    docs = frame(
        spark,
        SIZED_DOC_SCHEMA,
        [
            (n, 10, "hot" if n < 800 else str(n // 3 if n < 1100 else -n))
            for n in range(2400)
        ],
    )
    edges_df = sharding.build_edges_by_key(docs, "content")
    rows = sharding.assign(docs, edges_df, 8, max_rounds=2).collect()
    assert all(abs(size - 3000) <= 30 for size in get_shard_sizes(rows).values())
    shards_per_key = Counter(
        content for content, _ in {(row.content, row.shard) for row in rows}
    )
    assert (
        shards_per_key.pop("hot") >= 3
        and sum(n > 1 for n in shards_per_key.values()) <= 12
    )

    setting("spark.sql.shuffle.partitions", 7)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert set(
        sharding.assign(docs.repartition(5), edges_df, 8, max_rounds=2).collect()
    ) == set(rows)


def test_oversized_group_does_not_split_small_groups(spark):
    hot_rows = [(n, 2, "hot") for n in range(8000)]
    small_group_rows = [(n, 10, str(n // 3)) for n in range(9000, 9600)]
    docs = frame(
        spark,
        SIZED_DOC_SCHEMA,
        hot_rows + small_group_rows + [(n, 10, None) for n in range(10_000, 14_200)],
    )
    rows = sharding.assign(
        docs, sharding.build_edges_by_key(docs, "content"), 8
    ).collect()
    assert all(abs(size - 8000) <= 80 for size in get_shard_sizes(rows).values())
    shards_per_key = Counter(
        content for content, _ in {(row.content, row.shard) for row in rows}
    )
    assert {content for content, n in shards_per_key.items() if n > 1} == {"hot", None}

    [(hottest_shard, _)] = Counter(
        row.shard for row in rows if row.content == "hot"
    ).most_common(1)
    assert (
        sum(row.size for row in rows if row.shard == hottest_shard and row.content)
        > 7800
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, -4),
        (None, 7),
        (None, 7),
        (4, 10**12),
        (5, 0),
    ]
    edges_df = frame(spark, LINK_SCHEMA, [(1, 2), (2, 1), (3, 3), (None, 4), (5, 99)])
    rows = sharding.assign(
        with_clashing_columns(frame(spark, SIZED_DOC_SCHEMA, docs)), edges_df, 3
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(docs) and set(
        get_shard_sizes(rows)
    ) <= {0, 1, 2}
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert {(row.row, row.draw, row["a.b"]) for row in rows} == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign(
            frame(spark, SIZED_DOC_SCHEMA, []), frame(spark, LINK_SCHEMA, []), 1
        ).count()
        == 0
    )


def test_sample_corpus_shards_are_balanced_and_duplicates_are_colocated(spark, tables):
    rows = queries.shard_assignment(spark, tables).collect()
    docs = stored(tables)
    texts = {doc_id: (doc["text"] or "").encode() for doc_id, doc in docs.items()}
    assert sorted(row[:3] for row in rows) == [
        (n, len(t) + 16, zlib.crc32(t)) for n, t in sorted(texts.items())
    ]
    shard_sizes = get_shard_sizes(rows)
    assert (
        set(shard_sizes) == set(range(40))
        and max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 40
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_edge_cut_is_within_tolerance_of_sequential_baseline(spark):
    edges = [(n, n - n % 4) for n in range(600) if n % 4]
    docs = frame(spark, SIZED_DOC_SCHEMA, [(n, 1) for n in range(600)])
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)

    def assign_shards(max_rounds: int | None) -> dict[int, int]:
        rows = sharding.assign(
            docs, frame(spark, LINK_SCHEMA, edges), 3, slack=0.1, max_rounds=max_rounds
        ).collect()
        return {row.doc_id: row.shard for row in rows}

    def count_cut_edges(assignment: dict[int, int]) -> int:
        return sum(assignment[a] != assignment[b] for a, b in edges)

    baseline = assign_shards(0)
    for node in [*neighbours] * 5:
        neighbour_counts = Counter(map(baseline.get, neighbours[node]))
        shard_sizes = Counter(baseline.values())
        ((best_shard, n),) = neighbour_counts.most_common(1)
        if (
            n > neighbour_counts[baseline[node]]
            and shard_sizes[best_shard] < 220
            and shard_sizes[baseline[node]] > 180
        ):
            baseline[node] = best_shard
    assert count_cut_edges(assign_shards(None)) <= count_cut_edges(
        baseline
    ) + 0.01 * len(edges)


def test_rejects_batch_whose_source_shard_has_capacity_to_keep_it():
    forward = MoveBatch(0, 1, 0, 10, 1)
    reverse = MoveBatch(1, 0, 1, 10, 5)
    extra = MoveBatch(2, 2, 0, 5, 5)
    assert sharding.approve_moves(
        [forward, reverse, extra], [100, 100, 105], 99, 101, filler=0
    ) == [forward, reverse]


def test_colocates_pairs_in_one_round_without_filler_documents(spark):
    docs = frame(
        spark,
        SIZED_DOC_SCHEMA,
        [(n, 30 + len(str(n // 2)), str(n // 2)) for n in range(4_000)],
    )
    rows = sharding.assign(
        docs, sharding.build_edges_by_key(docs, "content"), 40, max_rounds=1
    ).collect()
    shard_sizes = get_shard_sizes(rows)
    assert all(
        abs(size - shard_sizes.total() / 40) <= 34 for size in shard_sizes.values()
    )
    assert len({(row.content, row.shard) for row in rows}) < 1.01 * 2_000
