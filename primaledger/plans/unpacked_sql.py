"""Reference SQL for the expected output of landed-file loads, defined over the tables extracted from those files."""

from primaledger.plans import indicators_sql, provider_sql, regulators_sql, report_sql
from primaledger.plans.files_sql import FULL_INCOME_COUNTRY
from primaledger.plans.terms_sql import DELIVERY

COMBINED_BALANCE_LEDGER = f"FROM ({provider_sql.BALANCE_LEDGER}) UNION ALL FROM ({provider_sql.MX_BALANCE_LEDGER})"

_WITH_CODES_AS_TEXT = """
WITH sheet_cells AS (
    SELECT * REPLACE (IF(col_no < 2, coalesce(cell_text, regexp_replace(cell_num::text, '[.]0$', '')), cell_text)
                      AS cell_text)
    FROM main.sheet_cells
)
"""
FULL_INCOME_WITH_NUMERIC_CODES = (
    f"{_WITH_CODES_AS_TEXT} FROM ({provider_sql.FULL_INCOME_STATEMENTS})"
)

FULL_INCOME_DELIVERY_VALIDATION = f"""
{_WITH_CODES_AS_TEXT}, files AS (
    SELECT {DELIVERY} AS delivery, {FULL_INCOME_COUNTRY} AS pais, file_path,
           IF(pais = 'AR', file_path IN (SELECT file_path FROM sheet_cells WHERE sheet = 'Cuadros'),
              file_path IN (SELECT file_path FROM provider_rows)) AS is_readable
    FROM landed_files WHERE feed = 'full_income'
), tallies AS (
    SELECT delivery, pais, count(file_path) AS n_files, count(*) FILTER (is_readable) AS n_readable
    FROM (SELECT DISTINCT delivery, unnest(['AR', 'CL', 'CO', 'EC', 'PE']) AS pais FROM files)
    LEFT JOIN files USING (delivery, pais) GROUP BY ALL
), stops AS (
    SELECT delivery, min(pais) AS stopped_at FROM tallies WHERE n_readable = 0 GROUP BY delivery
), gate AS (
    SELECT delivery, pais,
           CASE WHEN n_files = 0 THEN 'no_files' WHEN n_readable = 0 THEN 'all_failed'
                WHEN stopped_at < pais THEN 'not_reached' ELSE 'loaded' END AS status,
           stopped_at IS NULL AS delivery_complete, n_files, n_readable
    FROM tallies LEFT JOIN stops USING (delivery)
), figures AS (
    SELECT delivery, pais, count(DISTINCT (empresa, ano, mes, cuenta, ramo)) FILTER (row_no >= 0) AS n_rows,
           count(row_no) - n_rows AS n_removed, count(DISTINCT empresa) AS n_companies,
           count(DISTINCT cuenta) AS n_accounts, min(ano) AS first_year, max(ano) AS last_year
    FROM gate LEFT JOIN (SELECT *, {DELIVERY} AS delivery FROM ({provider_sql.FULL_INCOME_FILINGS}))
    USING (delivery, pais) WHERE status = 'loaded' GROUP BY delivery, pais
)
FROM gate LEFT JOIN figures USING (delivery, pais)
"""

NORMALIZED_WORKBOOK_FEEDS = f"""
SELECT 'cl_statements' AS feed, fecha_corte, razon_social AS empresa, tipo_compania AS seccion, cuenta, valor
FROM ({regulators_sql.CL_STATEMENTS})
UNION ALL SELECT 'pe_statements', fecha_corte, empresa, hoja, cuenta, total FROM ({regulators_sql.PE_STATEMENTS})
UNION ALL SELECT 'pe_premiums', fecha_corte, empresa, lob_l1, cuenta, valor FROM ({regulators_sql.PE_PREMIUMS})
UNION ALL SELECT 'mx_results', fecha_corte, entidad, operacion, descripcion, importe FROM ({regulators_sql.MX_RESULTS})
"""

ANNUAL_LEDGER = f"""
SELECT *, 'income' AS vista FROM ({provider_sql.INCOME_ANNUAL})
UNION ALL SELECT *, 'balance' FROM ({provider_sql.BALANCE_ANNUAL})
UNION ALL SELECT *, 'full_income' FROM ({_WITH_CODES_AS_TEXT} FROM ({provider_sql.FULL_INCOME_ANNUAL}))
"""

AUDITED_HEADLINE_FIGURES = f"""
SELECT pais, n_insurers, n_groups, n_lobs, n_history_years, gwp_usd_mm, total_assets_usd_mm, combined_ratio_gross,
       regional_share, top_insurer, publication_allowed, count(category) AS n_checks,
       count(*) FILTER (status = 'WARN' AND category != 'fx_rate') AS n_warned,
       count(*) FILTER (status = 'FAIL' AND category != 'fx_rate') AS n_failed
FROM ({report_sql.REPORT_HEADLINE_FIGURES})
LEFT JOIN (SELECT pais, total_assets_usd_mm FROM ({indicators_sql.MARKET_METRICS}) WHERE anio = 2025) USING (pais)
LEFT JOIN ({report_sql.ALL_CHECKS}) USING (pais)
GROUP BY ALL
"""
