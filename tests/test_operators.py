import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.operators import grid
from primaledger.operators.components import connected_components
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import forward_fill, keep_first, rank_all, top_k
from primaledger.operators.rows import (
    format_for_display,
    melt,
    profile,
    require_columns,
)
from tests.builders import cells, frame
from tests.compare import assert_rows

SCORES_SCHEMA = "team string, score int, name string"
SORT_COLUMNS = ["score", "name"]


@pytest.fixture
def skewed_scores() -> list[tuple]:
    """Return rows skewed towards one team, with many tied scores and some null team keys."""
    choice = random.Random(1).choice
    return [
        (choice(["a", "a", "a", "b", None]), choice([1, 1, 1, 2, 3]), f"n{n:03}")
        for n in range(400)
    ]


def compute_expected_ranks(rows: list[tuple]) -> list[tuple]:
    rows_by_team = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:]):
        rows_by_team[row[0]].append(row)
    return [
        (*row, rank, len(team_rows))
        for team_rows in rows_by_team.values()
        for rank, row in enumerate(team_rows, 1)
    ]


def test_ranks_are_consecutive_across_partitions_of_skewed_group(
    spark, setting, skewed_scores
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(
        rank_all(frame(spark, SCORES_SCHEMA, skewed_scores), ["team"], SORT_COLUMNS),
        compute_expected_ranks(skewed_scores),
    )


def test_rank_all_handles_empty_input(spark):
    assert_rows(rank_all(frame(spark, SCORES_SCHEMA, []), ["team"], SORT_COLUMNS), [])


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_k_is_independent_of_window_group_limit_threshold(
    spark, setting, skewed_scores, threshold
):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    scores_df = frame(spark, SCORES_SCHEMA, skewed_scores)
    assert_rows(
        top_k(scores_df, ["team"], SORT_COLUMNS, 5),
        [r[:4] for r in compute_expected_ranks(skewed_scores) if r[3] <= 5],
    )


def test_keep_first_treats_null_keys_as_equal(spark, skewed_scores):
    deduplicated_df = keep_first(
        frame(spark, SCORES_SCHEMA, skewed_scores).repartition(5),
        ["team"],
        SORT_COLUMNS,
    )
    assert_rows(
        deduplicated_df,
        [row[:3] for row in compute_expected_ranks(skewed_scores) if row[3] == 1],
    )


def test_join_per_key_splits_skewed_key_when_too_large_to_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, -1, id % 1000) AS key", "id"
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def count_hot_key_rows_per_partition(joined_df) -> list[int]:
        rows = joined_df.select(F.spark_partition_id(), "count").collect()
        assert len(rows) == 90_000
        return list(
            Counter(
                partition_id for partition_id, key_count in rows if key_count == 45_000
            ).values()
        )

    assert count_hot_key_rows_per_partition(skewed_df.join(key_counts_df, "key")) == [
        45_000
    ]
    partition_counts = count_hot_key_rows_per_partition(
        join_per_key(skewed_df, key_counts_df, ["key"])
    )
    assert sum(partition_counts) == 45_000 and max(partition_counts) < 15_000


def test_forward_fill_propagates_across_all_null_blocks(spark):
    headings = {("a", 4): "first", ("a", 30): "second", ("b", 0): "other"}
    rows = [
        (sheet, row, headings.get((sheet, row)))
        for sheet in "ab"
        for row in range(0, 60, 2)
    ]
    filled_df = forward_fill(
        frame(spark, "sheet string, at int, heading string", rows),
        ["sheet"],
        "at",
        ["heading"],
        7,
    )
    expected = [
        (
            s,
            r,
            "other" if s == "b" else None if r < 4 else "first" if r < 30 else "second",
        )
        for s, r, _ in rows
    ]
    assert_rows(filled_df, expected)


def test_connected_components_handles_shuffled_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (5, 5),
        (7000, 7000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_size_estimates_stay_bounded_across_iterations(spark):
    steps = []

    def check_size_estimate(edges_df, step):
        steps.append(step)
        assert (
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            < 1_000_000
        )
        return edges_df

    labels = connected_components(
        spark.range(70_000).selectExpr("id AS a", "id + 1 AS b"), check_size_estimate
    ).collect()
    assert sorted(node for node, _ in labels) == list(range(70_001))
    assert len({component for _, component in labels}) == 1 and len(steps) >= 15


def test_connected_components_handles_empty_input(spark):
    assert_rows(connected_components(frame(spark, "a long, b long", [])), [])


def test_sheet_rows_are_indexed_by_column_despite_gaps(spark):
    sheet_cells = cells(
        "d/f/x", {"s": {0: ["a", "b"], 3: [None, None, "c", None, 4.0]}}
    )
    rows_df = grid.sheet_rows(
        frame(spark, "sheet_cells", reversed(sheet_cells)), grid.FILE_KEYS
    )
    assert_rows(
        rows_df.select(
            "row_no", "cells.cell_text", grid.parse_cell_number(grid.cell_at(4))
        ),
        [(0, ["a", "b"], None), (3, [None, None, "c", None, None], 4.0)],
    )


def test_cell_to_string_avoids_scientific_notation(spark):
    numeric_strings = [
        "2020",
        "-12345678.25",
        "0.00001",
        "0",
        "1" + "0" * 25,
        "-0." + "0" * 19 + "123",
        "12345678",
        "0.1",
    ]
    cells_df = frame(
        spark,
        "sheet_cells",
        cells("d/f/x", {"s": [[*map(float, numeric_strings), " 7 ", float("nan")]]}),
    )
    formatted_df = cells_df.select("col_no", grid.cell_to_string(grid.current_cell()))
    assert_rows(formatted_df, enumerate([*numeric_strings, " 7 ", None]))


def test_melt_drops_only_nulls(spark):
    wide_df = frame(
        spark, "id int, a double, `b c` double", [(1, 0.0, None), (2, 1.5, -2.0)]
    )
    assert_rows(
        melt(wide_df, ["id"], ["a", "b c"], "name", "v"),
        [(1, "a", 0.0), (2, "a", 1.5), (2, "b c", -2.0)],
    )


def test_profile_includes_total_row(spark):
    scores_df = frame(
        spark, SCORES_SCHEMA, [("a", 1, "x"), ("a", 3, "x"), ("b", 2, None)]
    )
    assert_rows(
        profile(
            scores_df, ["team"], {"n_names": "name"}, period="score", with_total=True
        ),
        [("a", 2, 1, 1, 3), ("b", 1, 0, 2, 2), (None, 3, 1, 1, 3)],
    )


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(InputError, match="mes, ano"):
        require_columns(frame(spark, SCORES_SCHEMA, []), ["team", "mes", "ano"])


def test_format_for_display_formats_dates_and_rounds_doubles(spark):
    formatted_df = format_for_display(
        frame(spark, "d date, v double, n int", [(date(2025, 3, 31), 1.239, 7)])
    )
    assert_rows(formatted_df, [("2025-03-31", 1.24, 7)])
