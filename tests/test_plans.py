"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from primaledger.indicators.extracts import history, build_combined_extracts
from primaledger.ledger.regulators import aggregate_by_year
from primaledger.plans import (
    files,
    indicators,
    ledger,
    monitoring,
    provider,
    questions,
    regulators,
    report,
)
from primaledger.sources.folders import TableFolder


@pytest.fixture
def plan(spark, tables, setting, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast off to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 2000)

    def explain_query(query) -> str:
        df: DataFrame = query(spark, tables)
        df.explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        files.group_map_read,
        regulators.ar_sheet_headers,
        regulators.pe_company_blocks,
        provider.provider_file_rates,
        provider.mx_balance_load,
        provider.full_income_wide_parse,
        ledger.gold_coverage,
        indicators.group_metrics,
        indicators.leader_history,
        indicators.quality_flags,
        indicators.regional_history,
        questions.entity_latest_value,
        questions.top_entities_in_year,
        report.audit_market_totals,
        monitoring.missing_periods,
        monitoring.unmapped_label_suggestions,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    plan, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|SinglePartition", plan(query)
    )


@pytest.mark.parametrize(
    "query", [files.workbook_cells_read, files.provider_sheet_read]
)
def test_workbook_reads_use_one_scan_and_no_shuffle(plan, query):
    plan_text = plan(query)
    assert plan_text.count("FileScan") == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize("query", [files.ar_csv_read, files.co_csv_read])
def test_csv_payloads_are_repartitioned_by_block_before_field_parsing(plan, query):
    post_shuffle, pre_shuffle = plan(query).split("Exchange", 1)
    assert (
        pre_shuffle.count("landed_files.parquet") == 1
        and "position" in pre_shuffle.splitlines()[0]
    )
    assert (
        "record#" in post_shuffle
        and "record#" not in pre_shuffle
        and not re.search("Python|Arrow", post_shuffle + pre_shuffle)
    )


def test_combined_extracts_use_one_scan_and_one_shuffle(plan):
    plan_text = plan(
        lambda spark, folder: build_combined_extracts(
            TableFolder(spark, folder).table("annual_ledger"), history(2025)
        )
    )
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        1,
        1,
    ) and "GreaterThanOrEqual(anio,2021)" in plan_text


@pytest.mark.parametrize(
    "query, costly", [(ledger.gold_ar, "WindowGroupLimit"), (ledger.gold_co, "Expand")]
)
def test_unmapped_accounts_are_filtered_before_deduplication_or_melt(
    plan, query, costly
):
    assert "LeftSemi" in plan(query).rpartition(costly)[2]


def test_only_mapped_chilean_columns_are_melted(plan):
    assert (
        "account_map"
        in plan(ledger.gold_cl)
        .rpartition("partial_collect_list")[2]
        .partition("FileScan")[2]
    )
    assert plan(ledger.gold_cl).count("account_map.parquet") == 2


def test_annual_totals_use_hash_aggregation(plan):
    plan_text = plan(
        lambda spark, folder: aggregate_by_year(ledger.gold_mx(spark, folder))
    )
    assert "HashAggregate" in plan_text and not re.search(
        "collect_set|ObjectHash|Sort", plan_text
    )


def test_peruvian_rows_are_materialized_before_forward_fill(plan):
    assert not re.search("sheet_cells|collect_list", plan(ledger.gold_pe))


@pytest.mark.parametrize(
    "query",
    [report.audit_top_companies, report.audit_fx_consistency, report.audit_summary],
)
def test_audit_scans_ledger_at_most_twice(plan, query):
    plan_text = plan(query)
    reads_company_totals = "primaledger-" in plan_text
    assert plan_text.count("annual_ledger.parquet") + reads_company_totals <= 2


def test_company_metrics_use_one_pruned_scan_and_one_shuffle(plan):
    plan_text = plan(indicators.company_metrics)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert (
        "GreaterThanOrEqual(anio,2021)" in plan_text
        and "valor_local" not in plan_text
        and "partial_sum" in plan_text
    )


@pytest.mark.parametrize(
    "query",
    [
        ledger.gold_ar,
        ledger.gold_cl,
        indicators.leader_history,
        monitoring.top_unmapped_labels,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query))


def test_full_rankings_have_no_window_over_companies(plan):
    windows = re.findall(r"Window \[.*", plan(indicators.company_rankings))
    assert windows and not any("empresa" in window for window in windows)


def test_header_join_key_includes_row_number_to_avoid_skew(plan):
    (join,) = re.findall("SortMergeJoin .*", plan(regulators.ar_sheet_headers))
    assert "row_no" in join.split("Inner")[0]


def test_file_names_are_parsed_per_file_not_per_cell(plan):
    scan_filters = re.findall(
        r"Filter .*\n.*FileScan", plan(monitoring.latest_complete_period)
    )
    assert scan_filters and not any("regexp" in condition for condition in scan_filters)
