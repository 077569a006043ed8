import heapq
import random
from collections import Counter, defaultdict

import pytest

from primaledger.llm import mixing, queries
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.corpus import stored, with_clashing_columns, split_words

SIZED_DOC_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def reference_apportionment(targets: dict[str, float], n_blocks: int) -> list[str]:
    quotient_heap = sorted((-target, source, 0) for source, target in targets.items())
    block_sources = []
    for _ in range(n_blocks):
        _, source, n_allocated = quotient_heap[0]
        heapq.heapreplace(
            quotient_heap,
            (-targets[source] / (2 * n_allocated + 3), source, n_allocated + 1),
        )
        block_sources.append(source)
    return block_sources


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        tokens_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped_weights
            if uncapped_weights[source] * tokens_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * tokens_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_quotas_match_highest_quotient_apportionment(spark):
    rng = random.Random(3)
    targets = {
        f"s{n:02}": float(rng.choice([1, 4, 300, 300, 900, 40_000])) for n in range(30)
    }
    block_sources = reference_apportionment(targets, round(sum(targets.values()) / 10))
    shard_offsets = [len(block_sources) * shard // 7 for shard in range(8)]
    expected = [
        (
            source,
            shard,
            block_sources[: shard_offsets[shard]].count(source),
            block_sources[shard_offsets[shard] : shard_offsets[shard + 1]].count(
                source
            ),
        )
        for source in targets
        for shard in range(7)
    ]
    assert_rows(
        mixing.apportion_blocks(
            frame(spark, "key string, target double", targets.items()), 10, 7
        ),
        expected,
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources_df = frame(
        spark,
        "source_size long, weight double",
        [(10, 5.0), (100, 2.0), (890, 1.0), (0, 5.0), (0, 0.0)],
    )
    targets_df = mixing.compute_capped_targets(sources_df, 1.0, 3).select("target")
    assert_rows(targets_df, zip([30.0, 300.0, 670.0, 0.0, 0.0]))
    assert_rows(
        mixing.compute_capped_targets(sources_df, 9.0, 2).select("target"),
        zip([20.0, 200.0, 1780.0, 0.0, 0.0]),
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    docs_df = frame(
        spark, "source string", zip(["b", None, "é", "Z", "b", "src10", "src2"])
    )
    expected = zip(["Z", "b", "src10", "src2", "é", None], [5.0, 2.0, 1.0] * 2)
    assert_rows(mixing.assign_cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_mix_fills_shard_quotas_and_is_deterministic(spark, setting):
    rng = random.Random(4)
    rows = [
        (n, rng.choice(["hot"] * 6 + ["b", None]), rng.choice([0, 3, 40, 700]))
        for n in range(400)
    ]
    docs_df = frame(spark, SIZED_DOC_SCHEMA, rows)
    weights_df = frame(spark, WEIGHT_SCHEMA, [("hot", 3.0), ("b", 1.0), (None, 1.0)])
    mix = mixing.mix(docs_df, weights_df, block_size=16, shards=5)

    tokens_by_source_shard = Counter()
    tokens_by_doc = Counter()
    positions_by_doc_epoch = defaultdict(list)
    for piece in mix.pieces.collect():
        tokens_by_source_shard[piece.source, piece.shard] += piece.n_tokens
        tokens_by_doc[piece.doc_id] += piece.n_tokens
        positions_by_doc_epoch[piece.doc_id, piece.epoch] += range(
            piece.first_token, piece.first_token + piece.n_tokens
        )
    assert tokens_by_source_shard == {
        (quota.source, quota.shard): 16 * quota.n_blocks
        for quota in mix.quotas.collect()
    }
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_doc_epoch.values()
    )
    expected = [(doc_id, tokens_by_doc[doc_id]) for doc_id, *_ in rows]
    assert_rows(mix.documents.select("doc_id", "taken"), expected)

    setting("spark.sql.shuffle.partitions", 11)
    repartitioned_mix = mixing.mix(
        docs_df.repartition(4), weights_df, block_size=16, shards=5
    )
    assert_rows(repartitioned_mix.documents.select("doc_id", "taken"), expected)


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "a", -5),
        (4, "b", 900),
        (5, "c", 0),
    ]
    weights_df = frame(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("a", 1.0), ("c", 1.0), ("absent", 9.0)]
    )
    result_df = mixing.mix(
        with_clashing_columns(frame(spark, SIZED_DOC_SCHEMA, rows)),
        weights_df,
        block_size=1,
    ).documents
    expected = [(doc_id, 30 if size == 10 else 0, "theirs") for doc_id, _, size in rows]
    assert_rows(result_df.select("doc_id", "taken", "key"), expected)


def test_replication_rounds_partial_copies_half_up(spark):
    docs_df = frame(
        spark,
        "doc_id long, size long, taken long",
        [(1, 10, 4), (2, 10, 5), (3, 10, 24), (4, 0, 0)],
    )
    assert_rows(mixing.replicate_documents(docs_df).select("doc_id"), zip([2, 3, 3]))


def test_empty_input_returns_empty_mix(spark):
    empty_df = frame(spark, SIZED_DOC_SCHEMA, [])
    assert [
        df.count()
        for df in mixing.mix(empty_df, mixing.assign_cyclic_weights(empty_df, [1]))
    ] == [0, 0, 0]


def test_sample_corpus_mix_is_within_one_block_of_targets(spark, tables):
    docs = stored(tables)
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    rows = queries.source_mix(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            len(split_words(docs[row.doc_id]["text"])),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 64 for source, target in targets.items()
    )
