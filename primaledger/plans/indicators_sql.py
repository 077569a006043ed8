"""Reference SQL for the indicator queries, for focus year 2025 and the 2021-2025 history."""

from primaledger.domain.accounts import INCOME_ACCOUNTS
from primaledger.domain.metrics import AMOUNTS, PUBLISHED_METRICS, PUBLISHED_AMOUNTS
from primaledger.plans.terms_sql import COMPANY_TOTAL, IS_LOB_ROW, NOT_MARKET, rounded


def income_extract_sql(ledger_table: str) -> str:
    return f"""
    SELECT pais, empresa, anio, cuenta_code, sum(valor_usd) AS valor_usd, sum(valor_local) AS valor_local,
           avg(fx_rate) AS fx_rate, max(moneda_local) AS moneda_local
    FROM {ledger_table}
    WHERE vista = 'full_income' AND anio BETWEEN 2021 AND 2025 AND {COMPANY_TOTAL}
      AND cuenta_code IN {INCOME_ACCOUNTS}
    GROUP BY pais, empresa, anio, cuenta_code
    """


def balance_extract_sql(ledger_table: str) -> str:
    return f"""
    SELECT pais, empresa, anio, cuenta_code, avg(valor_usd) AS valor_usd FROM {ledger_table}
    WHERE vista = 'balance' AND anio BETWEEN 2021 AND 2025 AND cuenta_code IN (
        'total_assets', 'total_investments', 'technical_reserves', 'unearned_premium_reserve', 'claims_reserve',
        'shareholders_equity', 'paid_in_capital', 'retained_earnings', 'net_income_loss',
        'financial_and_investment_result')
    GROUP BY pais, empresa, anio, cuenta_code
    """


def accounts_sql(
    income_query: str, balance_query: str, entity_col: str = "empresa"
) -> str:
    result_accounts = ("net_income_loss", "financial_and_investment_result")
    balance_accounts = (
        "total_assets",
        "total_investments",
        "technical_reserves",
        "shareholders_equity",
    )

    def pivot_sql(extract_query: str, codes: tuple[str, ...]) -> str:
        columns = ", ".join(
            f"max(valor_usd) FILTER (cuenta_code = '{code}') AS {code}"
            for code in codes
        )
        return f"SELECT pais, {entity_col}, anio, {columns} FROM ({extract_query}) GROUP BY pais, {entity_col}, anio"

    income_exprs = (
        f"coalesce(nullif(i.{c}, 0), b.{c}) AS {c}" if c in result_accounts else c
        for c in INCOME_ACCOUNTS
    )
    return f"""
    SELECT pais, {entity_col}, anio, {", ".join((*income_exprs, *balance_accounts))}
    FROM ({pivot_sql(income_query, INCOME_ACCOUNTS)}) i
    LEFT JOIN ({pivot_sql(balance_query, balance_accounts + result_accounts)}) b USING (pais, {entity_col}, anio)
    """


def filter_companies_sql(extract_query: str) -> str:
    return f"SELECT * FROM ({extract_query}) WHERE empresa IS NOT NULL AND {NOT_MARKET}"


def _aggregate_by_group_sql(extract_query: str) -> str:
    return f"""
    SELECT pais, coalesce(g.grupo, empresa) AS grupo, anio, cuenta_code, sum(valor_usd) AS valor_usd
    FROM ({filter_companies_sql(extract_query)}) LEFT JOIN insurer_groups g USING (pais, empresa) GROUP BY 1, 2, 3, 4
    """


def _clamp_sql(value: str, low: float, high: float) -> str:
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"({numerator} / IF({denominator} > 0, {denominator}, NULL))"


def metrics_sql(accounts_query: str, leading_cols: str) -> str:
    gross = "gross_premiums"
    net = "net_retained_premiums"
    claims = "net_claims_and_policy_obligations"
    net_loss_ratio = _safe_divide_sql(claims, "net_earned_premiums")
    margin = _safe_divide_sql("technical_profit_loss", net)
    combined_ratio = f"coalesce(loss_ratio_gross + net_acq_cost_ratio + admin_expense_ratio, 1 - {margin})"
    return f"""
    SELECT {leading_cols}, {", ".join(f"{rounded(f'{code} / 1e6')} AS {name}" for name, code in AMOUNTS.items())},
           {_clamp_sql(_safe_divide_sql(net, gross), 0, 1.5)} AS retention_rate,
           {_clamp_sql(_safe_divide_sql("ceded_premiums", gross), 0, 1.5)} AS cession_rate,
           {_clamp_sql(_safe_divide_sql(f"IF(pais = 'MX', {claims}, claims_incurred)", net), 0, 3)} AS loss_ratio_gross,
           CASE WHEN {net_loss_ratio} < 0 THEN 0 WHEN {net_loss_ratio} < 2 THEN {net_loss_ratio} END AS loss_ratio_net,
           {_clamp_sql(_safe_divide_sql("agent_commissions", net), 0, 1)} AS commission_ratio,
           {_clamp_sql(_safe_divide_sql("net_acquisition_costs", net), 0, 1)} AS net_acq_cost_ratio,
           {_clamp_sql(_safe_divide_sql("admin_expenses", net), 0, 1)} AS admin_expense_ratio,
           {_clamp_sql(combined_ratio, 0, 4)} AS combined_ratio_gross,
           {_clamp_sql(_safe_divide_sql("technical_profit_loss", gross), -2, 1)} AS technical_margin,
           {_clamp_sql(_safe_divide_sql("total_assets", "shareholders_equity"), 0, 50)} AS asset_leverage,
           {_clamp_sql(_safe_divide_sql("technical_reserves", gross), 0, 10)} AS reserves_to_premiums,
           IF(abs(shareholders_equity) > 1e6, {_clamp_sql("net_income_loss / shareholders_equity", -2, 2)}, NULL) AS roe
    FROM ({accounts_query})
    """


def _rankings_sql(metrics_query: str, entity_col: str) -> str:
    return f"""
    WITH held AS (
        UNPIVOT (SELECT * FROM ({metrics_query}) WHERE anio = 2025)
        ON gwp_usd_mm, loss_ratio_gross, combined_ratio_gross, technical_margin, retention_rate, total_assets_usd_mm
        INTO NAME metric VALUE figure
    )
    SELECT pais, metric, {entity_col}, {rounded("figure", 6)} AS metric_value,
           row_number() OVER (
               PARTITION BY pais, metric
               ORDER BY IF(metric LIKE '%ratio_gross', metric_value, NULL), metric_value DESC, {entity_col}
           ) AS rank_no,
           count(*) OVER (PARTITION BY pais, metric) AS universe
    FROM held
    """


def _rank_by_premiums_sql(metrics_query: str, entity_col: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY pais ORDER BY gwp_usd_mm DESC NULLS LAST, {entity_col}) AS rank_no,
           count(*) OVER (PARTITION BY pais) AS n_insurers,
           {rounded(_safe_divide_sql("gwp_usd_mm", "sum(gwp_usd_mm) OVER (PARTITION BY pais)"))} AS market_share
    FROM ({metrics_query}) WHERE anio = 2025
    """


COMPANY_INCOME_EXTRACT = income_extract_sql("annual_ledger")
COMPANY_BALANCE_EXTRACT = balance_extract_sql("annual_ledger")

COMPANY_LOB_EXTRACT = f"""
SELECT pais, empresa, anio, lob_l1_en, lob_l1_es,
       sum(valor_usd) FILTER (cuenta_code = 'gross_premiums') AS gwp_usd,
       sum(valor_usd) FILTER (cuenta_code = 'net_retained_premiums') AS net_premiums_usd,
       sum(valor_usd) FILTER (cuenta_code = 'claims_incurred') AS claims_usd
FROM annual_ledger
WHERE vista = 'income' AND anio BETWEEN 2021 AND 2025 AND {IS_LOB_ROW}
  AND cuenta_code IN ('gross_premiums', 'net_retained_premiums', 'claims_incurred')
GROUP BY ALL
"""

EXCHANGE_RATES = """
SELECT vista, pais, anio, max(moneda_local) AS moneda_local,
       IF(pais = 'EC', 1, round_even(sum(fx_rate::DECIMAL(22, 10) * 10000)::DOUBLE / count(*), 0) / 1e4) AS rate,
       count(DISTINCT fx_rate) AS n_rates, min(fx_rate) AS min_rate, max(fx_rate) AS max_rate
FROM annual_ledger WHERE anio IS NOT NULL GROUP BY vista, pais, anio
"""

COMPANY_ACCOUNTS = accounts_sql(
    filter_companies_sql(COMPANY_INCOME_EXTRACT), COMPANY_BALANCE_EXTRACT
)
COMPANY_METRICS = metrics_sql(COMPANY_ACCOUNTS, "pais, empresa, anio")
COMPANY_RANKINGS = _rankings_sql(COMPANY_METRICS, "empresa")

GROUP_METRICS = metrics_sql(
    accounts_sql(
        _aggregate_by_group_sql(COMPANY_INCOME_EXTRACT),
        _aggregate_by_group_sql(COMPANY_BALANCE_EXTRACT),
        "grupo",
    ),
    "pais, grupo, anio",
)
GROUP_RANKINGS = _rankings_sql(GROUP_METRICS, "grupo")

GROUP_MARKET_SHARE = f"""
SELECT pais, grupo, rank_no, gwp_usd_mm, market_share, loss_ratio_gross, combined_ratio_gross
FROM ({_rank_by_premiums_sql(GROUP_METRICS, "grupo")})
"""

TOP_INSURERS = f"""
SELECT pais, empresa, rank_no::INT AS rank_no, n_insurers, gwp_usd_mm, market_share, loss_ratio_gross,
       combined_ratio_gross, roe
FROM ({_rank_by_premiums_sql(COMPANY_METRICS, "empresa")}) WHERE rank_no <= 60
"""

LEADER_HISTORY = f"""
SELECT pais, empresa, anio, rank_no, {", ".join(f"m.{name}" for name in PUBLISHED_METRICS)}
FROM ({COMPANY_METRICS}) m JOIN ({TOP_INSURERS}) USING (pais, empresa) WHERE rank_no <= 7
"""

COMPANY_LOB_MIX = f"""
SELECT pais, empresa, lob_l1_en, lob_l1_es,
       (row_number() OVER (company ORDER BY gwp_usd DESC NULLS LAST, lob_l1_en, lob_l1_es))::INT AS rank_no,
       {rounded("nullif(gwp_usd, 0) / 1e6")} AS gwp_usd_mm,
       {rounded("gwp_usd / nullif(sum(gwp_usd) OVER (PARTITION BY pais, empresa), 0)")} AS gwp_mix,
       {rounded("net_premiums_usd / nullif(gwp_usd, 0)")} AS retention_rate,
       {rounded("claims_usd / nullif(gwp_usd, 0)")} AS loss_ratio_gross
FROM ({filter_companies_sql(COMPANY_LOB_EXTRACT)}) WHERE anio = 2025
WINDOW company AS (PARTITION BY pais, empresa)
"""


def _bounded_ratio(numerator: str, denominator: str, low: float, high: float) -> str:
    ratio = f"{numerator} / nullif({denominator}, 0)"
    return f"IF({ratio} BETWEEN {low} AND {high}, {ratio}, NULL)"


MARKET_METRICS = f"""
WITH totals AS (
    SELECT pais, anio,
           {", ".join(f"coalesce(sum({name}::DECIMAL(30, 4)), 0)::DOUBLE AS {name}" for name in PUBLISHED_AMOUNTS)},
           sum(coalesce(m.loss_ratio_gross * m.net_premiums_usd_mm, 0)) AS losses,
           sum(coalesce(m.net_acq_cost_ratio * m.net_premiums_usd_mm, 0)) AS acquisition,
           sum(coalesce(m.admin_expense_ratio * m.net_premiums_usd_mm, 0)) AS administration
    FROM ({COMPANY_METRICS}) m GROUP BY pais, anio
)
SELECT pais, anio, {", ".join(PUBLISHED_AMOUNTS)},
       {_bounded_ratio("net_premiums_usd_mm", "gwp_usd_mm", 0, 1.5)} AS retention_rate,
       {_bounded_ratio("ceded_premiums_usd_mm", "gwp_usd_mm", 0, 1.5)} AS cession_rate,
       nullif({_bounded_ratio("losses", "net_premiums_usd_mm", 0, 3)}, 0) AS loss_ratio_gross,
       {_bounded_ratio("acquisition", "net_premiums_usd_mm", 0, 1)} AS net_acq_cost_ratio,
       {_bounded_ratio("administration", "net_premiums_usd_mm", 0, 1)} AS admin_expense_ratio,
       nullif(list_sum([loss_ratio_gross, net_acq_cost_ratio, admin_expense_ratio]), 0) AS combined_ratio_gross,
       {_bounded_ratio("technical_result_usd_mm", "gwp_usd_mm", -2, 1)} AS technical_margin,
       IF(equity_usd_mm > 1, {_bounded_ratio("total_assets_usd_mm", "equity_usd_mm", 0, 50)}, NULL) AS asset_leverage,
       IF(gwp_usd_mm > 0, {_bounded_ratio("technical_reserves_usd_mm", "gwp_usd_mm", 0, 10)}, NULL) AS reserves_to_premiums,
       IF(equity_usd_mm > 1, {_bounded_ratio("net_income_usd_mm", "equity_usd_mm", -2, 2)}, NULL) AS roe
FROM totals
"""

MARKET_GROWTH = f"""
WITH markets AS ({MARKET_METRICS}), counts AS (
    SELECT pais, anio, count(*) AS n_insurers FROM ({COMPANY_ACCOUNTS}) GROUP BY ALL
)
SELECT m.pais, m.anio, n_insurers, m.gwp_usd_mm,
       {rounded("(nullif(m.gwp_usd_mm, 0) - p.gwp_usd_mm) / nullif(p.gwp_usd_mm, 0)")} AS gwp_yoy
FROM markets m JOIN counts USING (pais, anio) LEFT JOIN markets p ON p.pais = m.pais AND p.anio = m.anio - 1
"""

MARKET_LOB_MIX = f"""
WITH sums AS (
    SELECT pais, lob_l1_en, lob_l1_es, coalesce(sum(gwp_usd), 0) AS gross,
           coalesce(sum(net_premiums_usd), 0) AS net, coalesce(sum(claims_usd), 0) AS claims
    FROM ({COMPANY_LOB_EXTRACT}) WHERE anio = 2025 AND {NOT_MARKET} GROUP BY ALL
), lines AS (SELECT *, sum(gross) OVER (PARTITION BY pais) AS total FROM sums)
SELECT pais, lob_l1_en, lob_l1_es,
       (row_number() OVER (PARTITION BY pais ORDER BY gross DESC, lob_l1_en, lob_l1_es))::INT AS rank_no,
       {rounded("nullif(gross, 0) / 1e6")} AS gwp_usd_mm, {rounded("total / 1e6")} AS total_gwp_usd_mm,
       {rounded("gross / nullif(total, 0)")} AS market_mix, {rounded("net / nullif(gross, 0)")} AS retention_rate,
       {rounded("claims / nullif(gross, 0)")} AS loss_ratio_gross
FROM lines
"""

LOB_GROWTH_CONTRIBUTION = f"""
WITH before AS (
    SELECT pais, lob_l1_en, sum(gwp_usd) AS prior, sum(prior) OVER (PARTITION BY pais) AS prior_total
    FROM ({COMPANY_LOB_EXTRACT}) WHERE anio = 2024 AND {NOT_MARKET} GROUP BY pais, lob_l1_en
), grown AS (
    SELECT *, (coalesce(gwp_usd_mm, 0) * 1e6 - prior) / nullif(prior, 0) AS growth
    FROM ({MARKET_LOB_MIX}) LEFT JOIN before USING (pais, lob_l1_en)
)
SELECT pais, lob_l1_en, lob_l1_es, gwp_usd_mm, {rounded("growth")} AS gwp_yoy,
       {rounded("growth * prior / nullif(prior_total, 0)")} AS vpp
FROM grown
"""

REGIONAL_SHARE = f"""
WITH markets AS (
    SELECT pais, gwp_usd_mm, sum(gwp_usd_mm) OVER () AS total, count(*) OVER () AS n_countries
    FROM ({MARKET_METRICS}) WHERE anio = 2025
)
SELECT pais, (row_number() OVER (ORDER BY gwp_usd_mm DESC, pais))::INT AS rank_no, gwp_usd_mm,
       {rounded("gwp_usd_mm / nullif(total, 0)")} AS regional_share, {rounded("total")} AS total_gwp_usd_mm,
       n_countries
FROM markets
"""

REGIONAL_HISTORY = f"""
WITH years AS (
    SELECT anio, pais, m.gwp_usd_mm, gwp_yoy, loss_ratio_gross, combined_ratio_gross, roe,
           coalesce(sum(m.gwp_usd_mm) OVER (PARTITION BY anio), 0) AS total
    FROM (SELECT unnest(range(2021, 2026))::INT AS anio)
    LEFT JOIN ({MARKET_METRICS}) m USING (anio) LEFT JOIN ({MARKET_GROWTH}) USING (pais, anio)
)
SELECT anio, pais, {rounded("total")} AS total_gwp_usd_mm, * EXCLUDE (anio, pais, total) FROM years
"""

QUALITY_FLAGS = f"""
WITH markets AS ({MARKET_METRICS}), flags AS (
    SELECT pais, anio, coalesce(gwp_usd_mm <= 0, true) AS no_gwp_data,
           coalesce(loss_ratio_gross > 2, false) AS loss_ratio_implausible,
           coalesce(combined_ratio_gross > 3, false) AS combined_ratio_implausible
    FROM (SELECT DISTINCT pais, unnest(range(2021, 2026))::INT AS anio FROM markets)
    LEFT JOIN markets USING (pais, anio)
)
SELECT *, NOT bool_or(no_gwp_data) OVER (PARTITION BY anio) AS publication_allowed,
       IF(publication_allowed, 'PASS', 'WARN') AS status
FROM flags
"""
