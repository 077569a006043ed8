"""Reference SQL for the expected results of the monitoring queries as of 2026-08-11."""

from primaledger.plans.provider_sql import (
    BALANCE_LEDGER,
    FULL_INCOME_FILINGS,
    INCOME_LEDGER,
)
from primaledger.plans.regulators_sql import AR_FILINGS, CL_FILINGS, WORKBOOK_DATES
from primaledger.plans.terms_sql import (
    DELIVERY,
    FILE_NAME,
    WHITESPACE,
    number,
    quarter_end,
    trimmed,
    to_integer,
)

FILING_FRESHNESS = f"""
SELECT file_path, feed, landed_at::DATE AS landed_on,
       date_trunc('quarter', landed_on + 1)::DATE - 1 AS latest_quarter_end,
       date_trunc('quarter', landed_on)::DATE - 1 AS strict_quarter_end,
       {quarter_end("period_end")} AS period_quarter_end,
       date_diff('quarter', period_quarter_end, latest_quarter_end)::INT AS quarters_behind
FROM landed_files
"""

MISSING_FILINGS = f"""
WITH held AS (SELECT DISTINCT {DELIVERY} AS delivery, feed, {FILE_NAME} AS file_name FROM sheet_cells), quarters AS (
    SELECT last_day(unnest(generate_series(DATE '2017-03-01', DATE '2026-06-01', INTERVAL 3 MONTH))) AS day
), expected(feed, series, period_end, file_name) AS (
    SELECT 'cl_statements', 'cl_generales', day, printf('cmf_fecu_sg_%dQ%d.xls', year(day), quarter(day)) FROM quarters
    UNION ALL
    SELECT 'cl_statements', 'cl_vida', day, printf('cmf_fecu_sv_%dQ%d.xls', year(day), quarter(day)) FROM quarters
    UNION ALL
    SELECT 'pe_premiums', 'pe_premiums', make_date(y, 12, 31), printf('S-345-di%d.XLS', y) FROM range(2015, 2026) r(y)
)
SELECT delivery, series, period_end, file_name,
       (row_number() OVER (PARTITION BY delivery, series ORDER BY period_end DESC))::INT AS fetch_order
FROM (SELECT DISTINCT delivery, feed FROM held) JOIN expected USING (feed)
ANTI JOIN held USING (delivery, feed, file_name)
"""

CHILEAN_COMPANY_COUNTS = rf"""
WITH cells AS (FROM sheet_cells WHERE feed = 'cl_statements'), company_rows AS (
    SELECT file_path, row_no FROM cells WHERE sheet_idx = 0 GROUP BY ALL
    HAVING bool_or(col_no = 1) AND count(*) FILTER (col_no = 0 AND cell_text LIKE '%Total%') = 0
), counts AS (
    SELECT file_path, (min(row_no) - 6)::INT AS n_companies
    FROM (SELECT DISTINCT file_path, unnest(range(6, 41)) AS row_no FROM (SELECT DISTINCT file_path FROM cells))
    ANTI JOIN (FROM company_rows WHERE row_no < 40) USING (file_path, row_no) GROUP BY file_path
), named AS (
    SELECT *, regexp_extract({FILE_NAME}, '^cmf_fecu_(sg|sv)_(\d{{4}})Q([1-4])\.xls$', ['kind', 'y', 'q']) AS part
    FROM counts
)
SELECT file_path, part.kind AS kind, n_companies,
       last_day(make_date(try_cast(part.y AS INT), try_cast(part.q AS INT) * 3, 1)) AS period_end
FROM named
"""

LATEST_COMPLETE_PERIODS = f"""
WITH files AS (
    SELECT file_path, feed, fecha_corte AS day,
           IF(feed = 'ar_statements',
              day::VARCHAR IN ('2025-06-30', '2025-09-30', '2025-12-31', '2026-03-31', '2026-06-30'),
              day BETWEEN DATE '2026-05-01' AND DATE '2026-08-31') AS qualifies
    FROM ({WORKBOOK_DATES}) WHERE feed <> 'pe_premiums'
    UNION ALL
    SELECT file_path, 'cl_statements', period_end,
           kind = 'sg' AND n_companies >= 5 AND period_end BETWEEN DATE '2025-03-31' AND DATE '2026-06-30'
    FROM ({CHILEAN_COMPANY_COUNTS})
)
SELECT {DELIVERY} AS delivery, feed, max(day) FILTER (qualifies) AS period_end FROM files GROUP BY ALL
"""

_PROVIDER_LEDGERS = f"""
SELECT 'provider_income' AS feed, * FROM ({INCOME_LEDGER})
UNION ALL SELECT 'provider_balance', * FROM ({BALANCE_LEDGER})
"""

MAPPING_COVERAGE = f"""
SELECT feed, pais, anio, count(cuenta_code) AS n_mapped, count(*) - count(cuenta_code) AS n_unmapped,
       count(DISTINCT cuenta_source) FILTER (cuenta_code IS NULL) AS n_unmapped_labels
FROM ({_PROVIDER_LEDGERS}) GROUP BY ALL
"""

_UNMAPPED = f"""
SELECT feed, cuenta_source, count(*) AS n_rows FROM ({_PROVIDER_LEDGERS})
WHERE cuenta_source IS NOT NULL AND cuenta_code IS NULL GROUP BY ALL
"""

TOP_UNMAPPED_LABELS = f"""
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY n_rows DESC, cuenta_source))::INT AS rank_no,
       cuenta_source, n_rows
FROM ({_UNMAPPED}) QUALIFY rank_no <= 20
"""

# DuckDB measures edit distance in bytes, so replace each remaining non-ASCII character with a single-byte placeholder.
LABEL_SUGGESTIONS = rf"""
WITH labels AS ({_UNMAPPED}), nearest AS (
    SELECT feed, cuenta_source, source_key AS suggested_key, cuenta_code AS suggested_code,
           levenshtein(regexp_replace(strip_accents(lower(cuenta_source)), '[^\x00-\x7f]', '~', 'g'),
                       regexp_replace(strip_accents(lower(source_key)), '[^\x00-\x7f]', '~', 'g'))::INT AS distance
    FROM labels JOIN account_map ON vocabulary = feed WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY feed, cuenta_source ORDER BY distance, source_key) = 1
)
SELECT * FROM labels LEFT JOIN nearest USING (feed, cuenta_source)
"""

_CANONICAL_COMPANY_NAME = trimmed(
    "replace(empresa, 'Quelvarán de Seguros', 'Seguros Quelvarán S.A.')"
)
NAME_VARIANTS = f"""
SELECT lower(strip_accents(regexp_replace({_CANONICAL_COMPANY_NAME}, '{WHITESPACE}+', ' ', 'g'))) AS clean_name,
       first(empresa ORDER BY n DESC, empresa) AS usual_spelling, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows
FROM (SELECT empresa, count(*) AS n FROM provider_rows WHERE {trimmed("empresa")} IS NOT NULL GROUP BY empresa)
GROUP BY clean_name
"""

INSURER_LINKS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT {to_integer(number("r.cia_id"))} AS id, {trimmed("cia_denominacion")} AS empresa
    FROM ar_balances r WHERE id IS NOT NULL AND empresa IS NOT NULL
), links AS (SELECT DISTINCT id AS a, min(id) OVER (PARTITION BY empresa) AS b FROM pairs), reached(id, origin) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = id WHERE origin < b
), members AS (
    SELECT id, empresa, insurer_id
    FROM pairs JOIN (SELECT id, min(origin) AS insurer_id FROM reached GROUP BY id) USING (id)
)
SELECT id AS cia_id, empresa, insurer_id, count(DISTINCT id) OVER (PARTITION BY insurer_id) AS n_ids,
       count(DISTINCT empresa) OVER (PARTITION BY insurer_id) AS n_names
FROM members
"""

RESTATED_FIGURES = f"""
WITH figures AS (
    SELECT 'ar_balances' AS feed, 'AR' AS pais, cia_id::VARCHAR AS entidad, anio, month(fecha_corte)::INT AS mes,
           subramo_id AS ramo, cuenta_id AS cuenta, importe AS valor, file_path,
           row_number() OVER (ORDER BY file_path, line_no) AS turn
    FROM ({AR_FILINGS})
    UNION ALL
    SELECT 'cl_statements', 'CL', rut, ano, month(fecha_corte)::INT, NULL, cuenta, valor, file_path,
           row_number() OVER (ORDER BY contains({FILE_NAME}, '_sg_') DESC, {FILE_NAME} DESC, file_path, col_no, row_no)
    FROM ({CL_FILINGS})
    UNION ALL
    SELECT 'full_income', pais, empresa, ano, mes, ramo, cuenta, valor, file_path,
           row_number() OVER (ORDER BY file_path, col_no, row_no)
    FROM ({FULL_INCOME_FILINGS})
), keys AS (
    SELECT feed, pais, entidad, anio, mes, ramo, cuenta, count(*) AS n_filings, count(DISTINCT file_path) AS n_files,
           list(struct_pack(valor, file_path) ORDER BY turn) AS filings
    FROM figures GROUP BY ALL
), compared AS (
    SELECT *, list_filter(filings, lambda f: f.valor IS DISTINCT FROM filings[1].valor)[1] AS other FROM keys
)
SELECT * EXCLUDE (filings, other), filings[1].valor AS kept_valor, filings[1].file_path AS kept_file,
       other.valor AS other_valor, other.file_path AS other_file, other_valor - kept_valor AS difference
FROM compared WHERE other.file_path IS NOT NULL
"""
