"""Reference SQL for the landed-file queries that can be expressed in SQL."""

from primaledger.plans.terms_sql import FILE_NAME

PAYLOAD_VALIDATION = """
WITH files AS (
    SELECT file_path, feed, octet_length(payload) AS n_bytes, hex(payload) AS digits
    FROM landed_files WHERE feed IN ('ar_statements', 'pe_statements', 'cl_statements')
), checked AS (
    SELECT *, CASE
        WHEN feed = 'pe_statements' AND n_bytes < 5000 OR feed = 'cl_statements' AND n_bytes < 10000
            THEN 'too_small'
        WHEN feed = 'cl_statements' AND regexp_matches(digits, '^(..)*' || hex('No se encuentran datos'))
            THEN 'no_data'
        WHEN starts_with(digits, IF(feed = 'ar_statements', '504B0304', 'D0CF11E0')) THEN NULL
        WHEN feed = 'cl_statements' AND regexp_matches(digits[:600], '^(..)*' || hex('SGFECUB')) THEN NULL
        ELSE 'bad_signature' END AS reason
    FROM files
)
SELECT file_path, feed, n_bytes, reason IS NULL AS accepted, reason FROM checked
"""

FULL_INCOME_COUNTRY = f"""CASE
    WHEN {FILE_NAME} LIKE 'Argentina ER __.xlsx' THEN 'AR' WHEN {FILE_NAME} LIKE 'Chile ER __.xlsx' THEN 'CL'
    WHEN {FILE_NAME} LIKE 'Colombia ER __.xlsx' THEN 'CO' WHEN {FILE_NAME} LIKE 'Ecuador ER __.xlsx' THEN 'EC'
    WHEN {FILE_NAME} LIKE 'Peru ER __.xlsx' THEN 'PE' END"""

FILING_ROUTES = f"""
WITH files AS (
    SELECT file_path, feed, {FILE_NAME} AS file_name,
           IF(feed = 'full_income', {FULL_INCOME_COUNTRY}, NULL) AS country
    FROM landed_files WHERE feed IN ('full_income', 'provider_income', 'provider_balance')
)
SELECT file_path, feed, file_name,
       CASE WHEN country = 'AR' THEN 'wide'
            WHEN country IS NOT NULL THEN 'long'
            WHEN feed = 'full_income' OR file_name NOT LIKE '%.xlsx' THEN 'ignored'
            WHEN feed = 'provider_income' THEN 'income'
            WHEN contains(file_name, 'SIO') OR contains(lower(file_name), 'balance_general') THEN 'mx_balance'
            ELSE 'balance' END AS route,
       IF(route = 'mx_balance', 'MX', country) AS pais
FROM files
"""
