"""Tests that every named query with a SQL equivalent exactly matches the DuckDB result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from primaledger.plans import (
    files,
    files_sql,
    incremental,
    incremental_sql,
    indicators,
    indicators_sql,
    ledger,
    ledger_sql,
    monitoring,
    monitoring_sql,
    provider,
    provider_sql,
    questions,
    questions_sql,
    regulators,
    regulators_sql,
    report,
    report_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    files.payload_validation: files_sql.PAYLOAD_VALIDATION,
    files.filing_routes: files_sql.FILING_ROUTES,
    regulators.workbook_dates: regulators_sql.WORKBOOK_DATES,
    regulators.ar_sheet_headers: regulators_sql.AR_SHEET_HEADERS,
    regulators.pe_company_blocks: regulators_sql.PE_COMPANY_BLOCKS,
    regulators.ar_statements_load: regulators_sql.AR_STATEMENTS,
    regulators.ar_balances_load: regulators_sql.AR_BALANCES,
    regulators.cl_statements_load: regulators_sql.CL_STATEMENTS,
    regulators.co_filing_load: regulators_sql.CO_FILINGS,
    regulators.co_lines_silver: regulators_sql.CO_LINES,
    regulators.ec_ranking_load: regulators_sql.EC_FIGURES,
    regulators.ec_insurer_extract: regulators_sql.EC_INSURER_EXTRACT,
    regulators.mx_results_load: regulators_sql.MX_RESULTS,
    regulators.pe_statements_load: regulators_sql.PE_STATEMENTS,
    regulators.pe_premiums_load: regulators_sql.PE_PREMIUMS,
    regulators.table_write_modes: regulators_sql.EC_RANKING_AFTER_THREE_LOADS,
    regulators.table_version_history: regulators_sql.EC_RANKING_IN_FOUR_VERSIONS,
    provider.provider_file_status: provider_sql.FILE_STATUS,
    provider.provider_file_rates: provider_sql.FILE_RATES,
    provider.provider_income_load: provider_sql.INCOME_LEDGER,
    provider.provider_balance_load: provider_sql.BALANCE_LEDGER,
    provider.mx_balance_load: provider_sql.MX_BALANCE_LEDGER,
    provider.full_income_wide_parse: provider_sql.FULL_INCOME_WIDE_ROWS,
    provider.full_income_load: provider_sql.FULL_INCOME_STATEMENTS,
    provider.mx_income_annual: provider_sql.MX_INCOME_ANNUAL,
    provider.provider_income_annual: provider_sql.INCOME_ANNUAL,
    provider.provider_balance_annual: provider_sql.BALANCE_ANNUAL,
    provider.full_income_annual: provider_sql.FULL_INCOME_ANNUAL,
    provider.country_views_refresh: provider_sql.VIEW_CONTENTS,
    provider.provider_to_indicators: provider_sql.INDICATORS_FROM_RAW_FILES,
    ledger.gold_ar: ledger_sql.ARGENTINA_LEDGER,
    ledger.gold_cl: ledger_sql.CHILE_LEDGER,
    ledger.gold_co: ledger_sql.COLOMBIA_LEDGER,
    ledger.gold_mx: ledger_sql.MEXICO_LEDGER,
    ledger.gold_pe: ledger_sql.PERU_LEDGER,
    ledger.gold_ledger: ledger_sql.LEDGER,
    ledger.ledger_detail: ledger_sql.LEDGER_DETAIL,
    ledger.ledger_annual: ledger_sql.LEDGER_ANNUAL,
    ledger.gold_coverage: ledger_sql.LEDGER_COVERAGE,
    indicators.company_income_extract: indicators_sql.COMPANY_INCOME_EXTRACT,
    indicators.company_lob_extract: indicators_sql.COMPANY_LOB_EXTRACT,
    indicators.company_balance_extract: indicators_sql.COMPANY_BALANCE_EXTRACT,
    indicators.fx_rate_table: indicators_sql.EXCHANGE_RATES,
    indicators.company_accounts: indicators_sql.COMPANY_ACCOUNTS,
    indicators.company_metrics: indicators_sql.COMPANY_METRICS,
    indicators.company_lob_mix: indicators_sql.COMPANY_LOB_MIX,
    indicators.company_rankings: indicators_sql.COMPANY_RANKINGS,
    indicators.top_insurers: indicators_sql.TOP_INSURERS,
    indicators.leader_history: indicators_sql.LEADER_HISTORY,
    indicators.group_metrics: indicators_sql.GROUP_METRICS,
    indicators.group_market_share: indicators_sql.GROUP_MARKET_SHARE,
    indicators.group_rankings: indicators_sql.GROUP_RANKINGS,
    indicators.market_metrics: indicators_sql.MARKET_METRICS,
    indicators.market_growth: indicators_sql.MARKET_GROWTH,
    indicators.market_lob_mix: indicators_sql.MARKET_LOB_MIX,
    indicators.lob_growth_contribution: indicators_sql.LOB_GROWTH_CONTRIBUTION,
    indicators.regional_share: indicators_sql.REGIONAL_SHARE,
    indicators.regional_history: indicators_sql.REGIONAL_HISTORY,
    indicators.quality_flags: indicators_sql.QUALITY_FLAGS,
    questions.top_entities_in_year: questions_sql.TOP_IN_YEAR,
    questions.top_entities_latest: questions_sql.TOP_AT_LATEST_DATE,
    questions.loss_makers_latest: questions_sql.LOSS_MAKERS_AT_LATEST_DATE,
    questions.entity_latest_value: questions_sql.LATEST_PROFIT_PER_COMPANY,
    questions.compare_entities: questions_sql.COMPARED_PROFITS,
    questions.filed_results_latest: questions_sql.PROFIT_IN_LAST_WORKBOOK,
    report.bulletin_headlines: report_sql.HEADLINES,
    report.market_report_publish: report_sql.REPORT_HEADLINE_FIGURES,
    report.report_snapshot_replay: report_sql.SNAPSHOT_CONTENTS,
    report.report_audit: report_sql.ALL_CHECKS,
    report.audit_market_totals: report_sql.MARKET_TOTAL_CHECKS,
    report.audit_market_ratios: report_sql.MARKET_RATIO_CHECKS,
    report.audit_top_companies: report_sql.COMPANY_CHECKS,
    report.audit_fx_consistency: report_sql.RATE_CHECKS,
    report.audit_summary: report_sql.AUDIT_SUMMARY,
    monitoring.filing_freshness: monitoring_sql.FILING_FRESHNESS,
    monitoring.missing_periods: monitoring_sql.MISSING_FILINGS,
    monitoring.latest_complete_period: monitoring_sql.LATEST_COMPLETE_PERIODS,
    monitoring.mapping_coverage: monitoring_sql.MAPPING_COVERAGE,
    monitoring.top_unmapped_labels: monitoring_sql.TOP_UNMAPPED_LABELS,
    monitoring.unmapped_label_suggestions: monitoring_sql.LABEL_SUGGESTIONS,
    monitoring.company_name_variants: monitoring_sql.NAME_VARIANTS,
    monitoring.insurer_identity_links: monitoring_sql.INSURER_LINKS,
    monitoring.restated_figures: monitoring_sql.RESTATED_FIGURES,
    incremental.ar_balances_stream: regulators_sql.AR_DEDUPLICATED_FILINGS,
    incremental.co_annual_stream: incremental_sql.CO_YEARLY_TOTALS,
    incremental.cl_backfill_resume: incremental_sql.CHILEAN_BACKFILL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Yield a comparison future per selected query. They run concurrently because one query leaves most cores idle."""

    def compare_with_sql(query) -> None:
        assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
