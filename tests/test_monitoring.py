import re
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq

from primaledger.monitoring import identity, labels, periods
from primaledger.plans.monitoring import coverage_profile_approx
from tests.builders import cells, make_chilean_workbook, frame
from tests.compare import assert_rows


def test_freshness_reports_lag_in_quarters(spark):
    landed_at = datetime(2025, 12, 31, 23, 30)
    files = [
        ("f", "x", period, landed_at, b"")
        for period in (date(2024, 11, 15), date(2025, 12, 1), date(2026, 2, 28), None)
    ]
    assert_rows(
        periods.compute_freshness(frame(spark, "landed_files", files)).select(
            "quarters_behind"
        ),
        zip([4, 0, -1, None]),
    )


def test_filing_is_present_only_with_standard_name_in_same_delivery(spark):
    sheet_cells = [
        *make_chilean_workbook("cmf_fecu_sg_2025Q1.xls", 1, "a"),
        *make_chilean_workbook("cmf_fecu_sv_2025Q1 (2).xls", 1, "a"),
        *cells("b/pe_premiums/S-345-di2024.XLS", {"s": [["x"]]}),
    ]
    missing_df = periods.find_missing_filings(
        frame(spark, "sheet_cells", sheet_cells), date(2025, 6, 30), years=1
    )
    expected = [
        ("a", "cmf_fecu_sg_2025Q2.xls", 1),
        ("a", "cmf_fecu_sv_2025Q2.xls", 1),
        ("a", "cmf_fecu_sv_2025Q1.xls", 2),
        ("b", "S-345-di2023.XLS", 1),
    ]
    assert_rows(missing_df.select("delivery", "file_name", "fetch_order"), expected)


def test_latest_complete_period_excludes_incomplete_and_stale_periods(spark):
    sheet_cells = [
        *make_chilean_workbook("cmf_fecu_sg_2026Q2.xls", 4),
        *make_chilean_workbook("cmf_fecu_sv_2026Q1.xls", 9),
        *make_chilean_workbook("cmf_fecu_sg_2025Q1.xls", 5),
        *cells("d1/pe_statements/a", {"P001": {1: ["30 de abril de 2026"]}}),
        *cells("d1/ar_statements/a", {"Indice": {1: ["30 de junio de 2025"]}}),
        *cells("d1/ar_statements/b", {"Indice": {1: ["31 de mayo de 2026"]}}),
    ]
    latest_df = periods.get_latest_complete_periods(
        frame(spark, "sheet_cells", sheet_cells), date(2026, 8, 11)
    ).drop("delivery")
    assert_rows(
        latest_df,
        [
            ("cl_statements", date(2025, 3, 31)),
            ("pe_statements", None),
            ("ar_statements", date(2025, 6, 30)),
        ],
    )


def test_mapping_suggestions_respect_feed_and_max_edit_distance(spark):
    account_map = [
        ("a", "PRIMAS TÉCNICAS", "x"),
        ("a", "Primas Técnicas", "y"),
        ("b", "GASTOS", "z"),
    ]
    unmapped = [
        ("a", label, 1)
        for label in ("primas tecnicas", "Primas Tecni", "Primas Tecn", "GASTO")
    ]
    suggestions_df = labels.suggest_mappings(
        frame(spark, "feed string, cuenta_source string, n_rows long", unmapped),
        frame(spark, "account_map", account_map),
    )
    assert_rows(
        suggestions_df.select("cuenta_source", "suggested_code", "distance"),
        [
            ("primas tecnicas", "x", 0),
            ("Primas Tecni", "x", 3),
            ("Primas Tecn", None, None),
            ("GASTO", None, None),
        ],
    )


def test_profile_estimates_are_within_tolerance_of_exact_counts(spark, tables):
    groups = defaultdict(list)
    for row in pq.read_table(f"{tables}/provider_rows.parquet").to_pylist():
        year_match = re.search("[0-9]{4}", row["anio"] or "")
        groups[row["feed"], year_match and int(year_match[0])].append(row)
    profile = coverage_profile_approx(spark, tables).collect()
    assert {row[:2]: row.n_rows for row in profile} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in profile:
        for estimate, column in zip(
            row[3:], ("file_path", "empresa", "cuenta", "ramo")
        ):
            exact_count = len(
                {(record[column] or "").strip() for record in groups[row[:2]]} - {""}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_profile_estimates_handle_high_cardinality_and_empty_columns(spark):
    raw_df = spark.range(300_000).selectExpr(
        "'f' AS feed",
        "'2024' AS anio",
        "'one' AS file_path",
        "'Andes ' || id AS empresa",
        "' ' AS cuenta",
        "string(NULL) AS ramo",
    )
    profile = labels.profile_raw_rows(raw_df).first()
    assert (profile.n_files, profile.n_accounts, profile.n_lobs) == (1, 0, 0)
    assert abs(profile.n_companies - 300_000) <= 15_000


def test_insurers_are_linked_by_shared_ids_and_names(spark):
    pairs = [
        ("30", "Andes"),
        (" 30.0", "Andes Sur "),
        ("12", "Andes Sur"),
        ("12", "Austral"),
        ("40", "Austral"),
        ("5", "andes"),
    ]
    records = [
        {"cia_id": company_id, "cia_denominacion": name}
        for company_id, name in [*pairs, *pairs, ("x", "Andes"), ("5", " ")]
    ]
    linked_pairs = [
        (30, "Andes"),
        (30, "Andes Sur"),
        (12, "Andes Sur"),
        (12, "Austral"),
        (40, "Austral"),
    ]
    links_df = identity.insurer_links(frame(spark, "ar_balances", records))
    assert_rows(
        links_df, [*((*pair, 12, 3, 3) for pair in linked_pairs), (5, "andes", 5, 1, 1)]
    )
