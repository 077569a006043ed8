from collections import defaultdict
from datetime import date

import pytest

from primaledger.domain.metrics import RANKED_RATIOS
from primaledger.indicators import (
    companies,
    extracts,
    lines,
    markets,
    questions,
    rankings,
)
from primaledger.plans import indicators as queries
from tests.builders import frame, make_ledger_rows
from tests.compare import assert_rows

YEARS = extracts.history(2025)
INCOME_CONCEPTS = (
    "gross_premiums",
    "net_retained_premiums",
    "claims_incurred",
    "net_acquisition_costs",
)
INCOME_CONCEPTS += ("technical_profit_loss", "net_income_loss", "admin_expenses")

# A is the baseline. B has no admin expenses, net income only on its balance sheet, and too little equity. C hits the ratio caps.
MARKET_LEDGER_ROWS = [
    *make_ledger_rows("A", **dict(zip(INCOME_CONCEPTS, (100, 80, 48, 16, 8, 6, 8)))),
    *make_ledger_rows(
        "A", "balance", net_income_loss=9, shareholders_equity=40, total_assets=100
    ),
    *make_ledger_rows("A", "balance", total_assets=300),
    *make_ledger_rows("A", line="Life", gross_premiums=70),
    *make_ledger_rows("B", **dict(zip(INCOME_CONCEPTS, (50, 40, 20, 4, 10, 0)))),
    *make_ledger_rows(
        "B", "balance", net_income_loss=3, shareholders_equity=1, total_assets=60
    ),
    *make_ledger_rows("C", **dict(zip(INCOME_CONCEPTS, (10, 20, 70, 30, -90, -5, 10)))),
    *make_ledger_rows("C", "balance", shareholders_equity=-2, total_assets=30),
    *make_ledger_rows("Dormant", "balance", total_assets=7),
    *make_ledger_rows(" Total de Mercado", gross_premiums=160),
    *make_ledger_rows(None, gross_premiums=5),
]
EXPECTED_METRICS = {
    "retention_rate": (0.8, 0.8, 1.5, 0.875),
    "loss_ratio_gross": (0.6, 0.5, 3.0, 0.914286),
    "net_acq_cost_ratio": (0.2, 0.1, 1.0, 0.285714),
    "admin_expense_ratio": (0.1, None, 0.5, 0.128571),
    "combined_ratio_gross": (0.9, 0.75, 4.0, 1.328571),
    "technical_margin": (0.08, 0.2, -2.0, -0.45),
    "net_income_usd_mm": (6, 3, -5, 4),
    "roe": (0.15, None, 2.0, 0.102564),
    "asset_leverage": (5.0, 50.0, None, 7.435897),
}


def metrics_of(spark, rows, **options):
    return companies.compute_metrics(
        companies.pivot_statements(
            frame(spark, "annual_ledger", rows), YEARS, **options
        )
    )


def test_company_and_market_ratios(spark):
    metrics_df = metrics_of(spark, MARKET_LEDGER_ROWS)
    actual_rows = [
        *metrics_df.orderBy("empresa").collect(),
        *markets.metrics(metrics_df).collect(),
    ]
    for metric, expected in EXPECTED_METRICS.items():
        assert tuple(row[metric] for row in actual_rows) == pytest.approx(
            expected, abs=1e-6
        ), metric


def test_include_market_rows_double_counts_premiums(spark):
    market_df = markets.metrics(
        metrics_of(spark, MARKET_LEDGER_ROWS, include_market_rows=True)
    )
    assert_rows(market_df.select("n_insurers", "gwp_usd_mm"), [(4, 320.0)])


def test_mexico_sums_lines_of_business_and_uses_net_claims(spark):
    accounts = {
        "net_retained_premiums": 10,
        "claims_incurred": 9,
        "net_claims_and_policy_obligations": 4,
        "net_earned_premiums": 2,
    }
    rows = [
        row
        for line in ("Life", "Motor")
        for row in make_ledger_rows("M", pais="MX", line=line, **accounts)
    ]
    metrics_df = metrics_of(
        spark, [*rows, *make_ledger_rows("M", pais="MX", net_retained_premiums=999)]
    )
    assert_rows(
        metrics_df.select("net_premiums_usd_mm", "loss_ratio_gross", "loss_ratio_net"),
        [(20.0, 0.4, None)],
    )


def test_group_aggregation_recomputes_ratios_and_includes_members_without_income(spark):
    groups_df = frame(
        spark,
        "insurer_groups",
        [("A", "CL", "G"), ("C", "CL", "G"), ("Dormant", "CL", "G"), ("B", "PE", "G")],
    )
    statements_df = companies.aggregate_by_group(
        companies.pivot_statements(
            frame(spark, "annual_ledger", MARKET_LEDGER_ROWS), YEARS
        ),
        groups_df,
    )
    ranked_df = rankings.rank_by_premiums(
        companies.compute_metrics(statements_df), 2025, "grupo"
    )
    assert_rows(
        ranked_df.select(
            "rank_no",
            "grupo",
            "loss_ratio_gross",
            "total_assets_usd_mm",
            "market_share",
        ),
        [(1, "G", 1.18, 237.0, 0.6875), (2, "B", 0.5, 60.0, 0.3125)],
    )


def test_market_share_denominator_includes_companies_outside_top_k(spark):
    top_k_df = rankings.largest(metrics_of(spark, MARKET_LEDGER_ROWS), 2025, k=2)
    assert_rows(
        top_k_df.select("empresa", "n_insurers", "market_share"),
        [("A", 3, 0.625), ("B", 3, 0.3125)],
    )


def test_rankings_use_indicator_sort_order_and_break_ties_by_name(spark):
    ranking_by_metric = defaultdict(str)
    for row in (
        rankings.rank_by_indicator(metrics_of(spark, MARKET_LEDGER_ROWS), 2025)
        .orderBy("rank_no")
        .collect()
    ):
        ranking_by_metric[row.metric] += row.empresa
    assert (
        ranking_by_metric["loss_ratio_gross"],
        ranking_by_metric["retention_rate"],
        ranking_by_metric["gwp_usd_mm"],
    ) == ("BAC", "CAB", "ABC")


def test_yoy_growth_requires_consecutive_years_and_empty_years_are_flagged(spark):
    premiums = {2020: 1, 2021: 10, 2022: 15, 2024: 30, 2025: 0}
    annual_df = markets.metrics(
        metrics_of(
            spark,
            [
                row
                for year, gwp in premiums.items()
                for row in make_ledger_rows("A", anio=year, gross_premiums=gwp)
            ],
        )
    )
    assert_rows(
        markets.build_regional_history(annual_df, YEARS).select(
            "anio", "pais", "total_gwp_usd_mm", "gwp_yoy"
        ),
        [
            (2021, "CL", 10.0, None),
            (2022, "CL", 15.0, 0.5),
            (2023, None, 0.0, None),
            (2024, "CL", 30.0, None),
            (2025, "CL", 0.0, None),
        ],
    )
    quality_flags_df = markets.compute_quality_flags(annual_df, YEARS).select(
        "anio", "status"
    )
    assert_rows(quality_flags_df, zip(YEARS, ["PASS", "PASS", "WARN", "PASS", "WARN"]))


def test_growth_contribution_of_existing_and_new_lines_of_business(spark):
    premiums = {
        (2024, "Life"): 100,
        (2025, "Life"): 120,
        (2024, "P&C"): 300,
        (2025, "P&C"): 270,
        (2025, "A&H"): 10,
    }
    rows = [
        row
        for (year, line), gwp in premiums.items()
        for row in make_ledger_rows(
            "A", "income", anio=year, line=line, gross_premiums=gwp
        )
    ]
    growth_df = lines.compute_market_mix_with_growth(
        extracts.by_line(frame(spark, "annual_ledger", rows), YEARS), 2025
    )
    assert_rows(
        growth_df.select("rank_no", "lob_l1_en", "market_mix", "gwp_yoy", "vpp"),
        [
            (1, "P&C", 0.675, -0.1, -0.075),
            (2, "Life", 0.3, 0.2, 0.05),
            (3, "A&H", 0.025, None, None),
        ],
    )


def test_mean_fx_rate_rounds_half_to_even_and_is_one_for_ecuador(spark):
    rates = {"AR": (19.2887, 19.2888), "CL": (1.0002, 1.0003), "EC": (3.0, 3.0)}
    rows = [
        {"vista": "income", "pais": country, "anio": 2025, "fx_rate": rate}
        for country in rates
        for rate in rates[country]
    ]
    rates_df = extracts.summarise_exchange_rates(
        frame(spark, "annual_ledger", rows)
    ).select("pais", "rate", "n_rates")
    assert_rows(rates_df, [("AR", 19.2888, 2), ("CL", 1.0002, 2), ("EC", 1.0, 1)])


def test_quartiles_are_within_rank_error_tolerance(spark, tables):
    values_by_group = defaultdict(list)
    for row in queries.company_metrics(spark, tables).collect():
        for metric in (metric for metric in RANKED_RATIOS if row[metric] is not None):
            values_by_group[row.pais, row.anio, metric].append(row[metric])
    quartiles = queries.peer_ratio_quartiles(spark, tables).collect()
    assert {row[:3]: row.n_companies for row in quartiles} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for row in quartiles:
        sorted_values, n = sorted(values_by_group[row[:3]]), row.n_companies
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert any(
                value == estimate and abs(rank - quantile * n) <= 0.01 * n + 1
                for rank, value in enumerate(sorted_values, 1)
            )


def test_queries_use_correct_latest_reporting_date(spark):
    profit = questions.OPERATING_PROFIT
    march = date(2025, 3, 31)
    june = date(2025, 6, 30)
    rows = [
        ("Current", june, 2025, profit, -1.004),
        ("Current", june, 2025, profit, -2.0),
        ("Current", march, 2025, profit, 9.0),
        ("Stopped", march, 2025, profit, -4.0),
        ("Partial", march, 2025, profit, 5.0),
        ("Partial", june, 2025, "Primas", 6.0),
        (None, june, 2025, profit, -3.0),
    ]
    income_df = frame(
        spark,
        "entidad string, fecha_corte date, anio_corte int, descripcion string, importe double",
        rows,
    )
    assert_rows(
        questions.get_losses_at_latest_date(income_df),
        [(1, "Current", june, -3.0), (2, None, june, -3.0)],
    )
    assert_rows(
        questions.get_latest_per_insurer(income_df),
        [("Current", june, -3.0), ("Stopped", march, -4.0)],
    )
    assert_rows(
        questions.get_top_in_year(income_df, 2025, k=2),
        [(1, "Current", 6.0), (2, "Partial", 5.0)],
    )
    assert_rows(
        questions.get_top_at_latest_date(income_df, "Primas"),
        [(1, "Partial", june, 6.0)],
    )
