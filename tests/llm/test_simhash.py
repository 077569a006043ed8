import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from primaledger.llm import bk_trees, queries, simhash
from primaledger.operators import components
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    make_edge_case_rows,
    get_executed_plan,
    stored,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(
            {codepoint: codepoint + 32 for codepoint in range(65, 91)}
        )
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def reference_close_pairs(values, radius: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= radius
    ]


def make_clustered_fingerprints() -> list[int]:
    """Generate signed 64-bit fingerprints: a dense cluster, a long chain extending from it, and isolated pairs."""
    rng = random.Random(5)

    def flip_bits(value: int, n_bits: int, prefix_bits: int = 64) -> int:
        return value ^ sum(
            1 << 63 - bit for bit in rng.sample(range(prefix_bits), n_bits)
        )

    values = [flip_bits(0, rng.randint(1, 7), prefix_bits=24) for _ in range(400)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 3))
    for _ in range(150):
        values += [base := rng.getrandbits(64), flip_bits(base, rng.randint(2, 4))]
    return np.unique(np.array(values, np.uint64)).view(np.int64).tolist()


def test_fingerprints_match_reference(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    for text in [*EDGE_CASE_TEXTS, "a b c d"]:
        assert simhash.simhash((text or "").encode(), 3) % (
            1 << 64
        ) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_bk_tree_search_returns_exactly_the_same_shard_pairs_within_radius(radius):
    values = np.array(make_clustered_fingerprints())
    left, right = bk_trees.search(
        bk_trees.build_forest(values % 3, values), values % 3, values, radius
    )
    expected = [
        (a, b)
        for a, b in reference_close_pairs(values.tolist(), radius)
        if a % 3 == b % 3
    ]
    assert (
        sorted((a, b) for a, b in zip(left.tolist(), right.tolist()) if a < b)
        == expected
    )

    edges = list(
        zip(
            *(
                endpoints.tolist()
                for endpoints in bk_trees.compute_spanning_edges(left, right)
            )
        )
    )
    assert len(edges) < len(values) and reference_components(
        values.tolist(), edges
    ) == reference_components(values.tolist(), expected)


@pytest.mark.parametrize("tree_size, broadcast_bytes", [(32, 0), (2_048, 1 << 20)])
def test_hamming_edges_preserve_connectivity_for_any_tree_size(
    spark, monkeypatch, tree_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = make_clustered_fingerprints()
    edges_df = simhash.find_hamming_edges(
        frame(spark, "value long", zip(values)), 3, tree_size
    )
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(broadcast_bytes)
    assert reference_components(values, edges_df.collect()) == reference_components(
        values, reference_close_pairs(values)
    )


def test_groups_all_edge_case_rows_and_keeps_one_row_per_group(spark):
    canonical_ids = {1: 0, 2: 0, 10: 9}
    expected = [
        (n, f"{reference_fingerprint(text):016x}", canonical_ids.get(n, n))
        for n, text in make_edge_case_rows()
    ]
    assert_rows(simhash.find_near_duplicates(make_edge_case_corpus(spark)), expected)

    deduped_df = simhash.deduplicate(make_edge_case_corpus(spark))
    assert deduped_df.columns == make_edge_case_corpus(spark).columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in make_edge_case_rows() if row[0] not in canonical_ids},
    )


def test_deduplication_shuffles_the_texts_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_parts = get_executed_plan(
        simhash.deduplicate(make_corpus(spark, ["a b c", "a b c", "d"]))
    ).partition("Partial")
    assert plan_parts[1] and plan_parts[0].count("Exchange") == 1


def test_small_graph_uses_distributed_contraction(spark, monkeypatch):
    original_contract = components._contract
    calls = []
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: calls.append(args) or original_contract(*args),
    )
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text_col, _: F.col(text_col).cast("long")
    )
    values = make_clustered_fingerprints()
    groups = reference_components(values, reference_close_pairs(values))
    result_df = simhash.find_near_duplicates(
        make_corpus(spark, map(str, values))
    ).select("doc_id", "component_id")
    assert_rows(
        result_df, enumerate(min(map(values.index, groups[value])) for value in values)
    )
    assert calls


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("links_per_task", [1, simhash.LINKS_PER_TASK])
def test_sample_corpus_groups_match_brute_force(
    spark, tables, monkeypatch, links_per_task
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", links_per_task)
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in stored(tables).items()
    }
    min_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    groups = reference_components(min_ids, reference_close_pairs(min_ids))
    expected = [
        (doc_id, f"{value:016x}", min(map(min_ids.get, groups[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.simhash_groups(spark, tables), expected)
