"""Reference SQL for the expected report figures, news headlines and audit results."""

from primaledger.plans import indicators_sql as indicators
from primaledger.plans.terms_sql import (
    COMPANY_TOTAL,
    IS_LOB_ROW,
    NOT_MARKET,
    rounded,
    trimmed,
)
from primaledger.report.news import FLAGS

_LINK_PATTERN = r'href="([^"]*)\?new=\d+"([^>]*)>([^<]+)</a>'

# Parse links in page order. A headline link ends an article, whose country comes from its first country link.
HEADLINES = rf"""
WITH latest AS (
    SELECT coalesce(max(n::BIGINT), 6292) AS issue
    FROM (SELECT unnest(regexp_extract_all(html, '\?new=(\d+)', 1)) AS n FROM bulletin_pages WHERE issue IS NULL)
), pages AS (
    SELECT issue, page_id, regexp_extract_all(html, '{_LINK_PATTERN}') AS links FROM bulletin_pages
    WHERE (FROM latest) - issue BETWEEN 0 AND 6
), links AS (
    SELECT issue, page_id, generate_subscripts(links, 1) AS place,
           regexp_extract(unnest(links), '{_LINK_PATTERN}', ['url', 'marks', 'caption']) AS link
    FROM pages
), numbered AS (
    SELECT *, link.marks LIKE '%style="line-height%' AS is_headline,
           link.marks LIKE '%class="text-dark"%' AND link.url LIKE 'https://boletin.example/%' AS is_country,
           count(*) FILTER (is_headline) OVER (PARTITION BY page_id ORDER BY place DESC) AS articles_left
    FROM links
), articles AS (
    SELECT issue, page_id, min(place) AS place, arg_min(link.url, place) FILTER (is_country) AS url,
           {trimmed("arg_min(link.caption, place) FILTER (is_country)")} AS country,
           {trimmed("max(link.caption) FILTER (is_headline)")} AS headline
    FROM numbered WHERE articles_left > 0 GROUP BY issue, page_id, articles_left HAVING bool_or(is_country)
), first_seen AS (
    FROM articles QUALIFY row_number() OVER (PARTITION BY issue, country, headline ORDER BY page_id, place) = 1
)
SELECT issue, DATE '2026-08-11' + (issue - 6292) AS issue_date,
       (row_number() OVER (PARTITION BY issue ORDER BY page_id, place))::INT AS article_no, country,
       coalesce((MAP {FLAGS})[country], '🌎') AS flag, headline, url
FROM first_seen
"""

REPORT_HEADLINE_FIGURES = f"""
WITH growth AS ({indicators.MARKET_GROWTH}), listed AS ({indicators.TOP_INSURERS}),
     parents AS ({indicators.GROUP_MARKET_SHARE}), lines AS ({indicators.MARKET_LOB_MIX})
SELECT pais, coalesce((SELECT n_insurers FROM growth g WHERE g.pais = c.pais AND anio = 2025), 0) AS n_insurers,
       (SELECT count(*) FROM listed l WHERE l.pais = c.pais) AS n_listed,
       (SELECT count(*) FROM parents p WHERE p.pais = c.pais) AS n_groups,
       (SELECT count(*) FROM lines l WHERE l.pais = c.pais) AS n_lobs,
       (SELECT count(*) FROM growth g WHERE g.pais = c.pais) AS n_history_years,
       {rounded("m.gwp_usd_mm", 6)} AS gwp_usd_mm, {rounded("m.combined_ratio_gross", 6)} AS combined_ratio_gross,
       regional_share, (SELECT empresa FROM listed l WHERE l.pais = c.pais AND l.rank_no = 1) AS top_insurer,
       (SELECT grupo FROM parents p WHERE p.pais = c.pais AND p.rank_no = 1) AS top_group,
       (SELECT bool_and(q.publication_allowed) FROM ({indicators.QUALITY_FLAGS}) q WHERE q.anio = 2025)
           AS publication_allowed,
       (SELECT count(*) FROM ({HEADLINES})) AS n_articles
FROM (SELECT DISTINCT pais FROM growth WHERE pais IN ('AR', 'CL', 'CO', 'EC', 'MX', 'PE')) c
LEFT JOIN (FROM ({indicators.MARKET_METRICS}) WHERE anio = 2025) m USING (pais)
LEFT JOIN ({indicators.REGIONAL_SHARE}) USING (pais)
"""

SNAPSHOT_CONTENTS = f"""
SELECT snapshot, pais, anio, count(*) AS n_rows, count(DISTINCT empresa) AS n_companies, sum(valor_usd) AS total_usd
FROM (
    SELECT 'pl' AS snapshot, pais, empresa, anio, valor_usd FROM ({indicators.COMPANY_INCOME_EXTRACT})
    UNION ALL SELECT 'lob', pais, empresa, anio, gwp_usd FROM ({indicators.COMPANY_LOB_EXTRACT})
    UNION ALL SELECT 'bs', pais, empresa, anio, valor_usd FROM ({indicators.COMPANY_BALANCE_EXTRACT})
)
GROUP BY ALL
"""

_SOURCE = f"""
SELECT * FROM annual_ledger
WHERE anio = 2025 AND {NOT_MARKET} AND pais IN (SELECT pais FROM ({indicators.COMPANY_ACCOUNTS}))
"""
_MARKETS = f"SELECT * FROM ({indicators.MARKET_METRICS}) WHERE anio = 2025"


def _with_check_status(checks_sql: str) -> str:
    return f"""
    SELECT *, IF(abs(source_value) < 1e-9, NULL, {rounded("(published_value - source_value) / abs(source_value)", 6)})
               AS delta_pct,
           CASE WHEN published_value IS NULL AND source_value IS NULL THEN 'SKIP'
                WHEN published_value IS NULL OR source_value IS NULL THEN 'WARN'
                WHEN abs(source_value) < 1e-9 THEN IF(abs(published_value - source_value) < 0.1, 'PASS', 'FAIL')
                WHEN abs(delta_pct) <= 0.005 THEN 'PASS'
                WHEN abs(delta_pct) <= 0.02 THEN 'WARN' ELSE 'FAIL' END AS status
    FROM ({checks_sql})
    """


MARKET_TOTAL_CHECKS = _with_check_status(f"""
WITH sums AS (
    SELECT pais, sum(valor_usd) / 1e6 AS source_value,
           CASE WHEN vista = 'balance' AND cuenta_code = 'total_assets' THEN 'balance_sheet'
                WHEN vista = 'income' AND cuenta_code = 'gross_premiums' AND {COMPANY_TOTAL} THEN 'gwp_market'
           END AS category
    FROM ({_SOURCE}) WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT pais, sum(valor_usd) / 1e6, 'lob_gwp_sum' FROM ({_SOURCE})
    WHERE vista = 'income' AND cuenta_code = 'gross_premiums' AND {IS_LOB_ROW} GROUP BY pais
)
SELECT pais, category,
       CASE category WHEN 'gwp_market' THEN gwp_usd_mm WHEN 'balance_sheet' THEN total_assets_usd_mm
                     ELSE total_gwp_usd_mm END AS published_value,
       source_value
FROM sums LEFT JOIN ({_MARKETS}) USING (pais)
LEFT JOIN (SELECT DISTINCT pais, total_gwp_usd_mm FROM ({indicators.MARKET_LOB_MIX})) USING (pais)
""")

MARKET_RATIO_CHECKS = _with_check_status(f"""
WITH uses AS (
    SELECT pais, cuenta_code, valor_usd, unnest([
        {{category: 'loss_ratio', below: 'net_retained_premiums',
          above: IF(pais = 'MX', 'net_claims_and_policy_obligations', 'claims_incurred')}},
        {{category: 'retention_rate', below: 'gross_premiums', above: 'net_retained_premiums'}},
        {{category: 'technical_margin', below: 'gross_premiums', above: 'technical_profit_loss'}}
    ], recursive := true)
    FROM ({_SOURCE}) WHERE vista = 'income' AND {COMPANY_TOTAL}
), ratios AS (
    SELECT pais, category,
           sum(valor_usd) FILTER (cuenta_code = above) / nullif(sum(valor_usd) FILTER (cuenta_code = below), 0)
               AS source_value
    FROM uses WHERE cuenta_code IN (above, below) GROUP BY pais, category
)
SELECT pais, category,
       CASE category WHEN 'loss_ratio' THEN {rounded("loss_ratio_gross", 6)}
                     WHEN 'retention_rate' THEN {rounded("retention_rate", 6)}
                     ELSE {rounded("technical_margin", 6)} END AS published_value,
       source_value
FROM ratios LEFT JOIN ({_MARKETS}) USING (pais)
""")

COMPANY_CHECKS = _with_check_status(f"""
WITH largest AS (
    SELECT pais, empresa, sum(valor_usd) / 1e6 AS source_value FROM ({_SOURCE})
    WHERE vista = 'income' AND cuenta_code = 'gross_premiums' AND {COMPANY_TOTAL} AND empresa IS NOT NULL
    GROUP BY pais, empresa QUALIFY row_number() OVER (PARTITION BY pais ORDER BY source_value DESC, empresa) <= 3
)
SELECT pais, empresa, gwp_usd_mm AS published_value, source_value
FROM largest LEFT JOIN (FROM ({indicators.TOP_INSURERS}) WHERE rank_no <= 5) USING (pais, empresa)
""")

RATE_CHECKS = f"""
SELECT pais, avg(fx_rate) AS avg_fx, min(fx_rate) AS min_fx, max(fx_rate) AS max_fx,
       count(DISTINCT fx_rate) AS n_distinct, IF(n_distinct <= 2, 'PASS', 'WARN') AS status
FROM ({_SOURCE}) WHERE vista = 'income' AND cuenta_code = 'gross_premiums' AND is_total_lob GROUP BY pais
"""

ALL_CHECKS = f"""
SELECT pais, category, empresa, unit, published_value, source_value, delta_pct, status FROM (
    SELECT *, 'usd_mm' AS unit FROM ({MARKET_TOTAL_CHECKS})
    UNION ALL BY NAME SELECT *, 'ratio' AS unit FROM ({MARKET_RATIO_CHECKS})
    UNION ALL BY NAME SELECT *, 'gwp_company' AS category, 'usd_mm' AS unit FROM ({COMPANY_CHECKS})
    UNION ALL BY NAME SELECT *, 'fx_rate' AS category, 'fx_rate' AS unit, avg_fx AS source_value FROM ({RATE_CHECKS})
)
"""

AUDIT_SUMMARY = f"""
SELECT 2025 AS anio, count(*) AS total, count(*) FILTER (status = 'PASS') AS passed,
       count(*) FILTER (status = 'WARN') AS warned, count(*) FILTER (status = 'FAIL') AS failed,
       count(*) FILTER (status = 'SKIP') AS skipped,
       CASE WHEN failed > 0 THEN 'FAIL' WHEN warned > 2 THEN 'WARN' ELSE 'PASS' END AS overall
FROM ({ALL_CHECKS})
"""
