"""Tests that queries match their reference SQL on tables with nulls, duplicate rows and duplicate keys."""

import pytest

from primaledger.plans import indicators, ledger, monitoring, provider, report
from tests.compare import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

QUERIES = [
    ledger.ledger_annual,
    provider.provider_income_annual,
    indicators.group_metrics,
    monitoring.latest_complete_period,
    report.audit_summary,
    report.market_report_publish,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_tables, query):
    assert_matches_sql(query(spark, odd_tables), SQL_BY_QUERY[query], odd_tables)
