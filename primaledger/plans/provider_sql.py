"""Reference SQL for the expected results of the data provider queries."""

from primaledger.plans.files_sql import FULL_INCOME_COUNTRY
from primaledger.plans.indicators_sql import (
    accounts_sql,
    balance_extract_sql,
    income_extract_sql,
    metrics_sql,
    filter_companies_sql,
)
from primaledger.plans.terms_sql import (
    COUNTRY_METADATA,
    DELIVERY,
    FILE_NAME,
    MONTH_LABELS,
    WHITESPACE,
    parse_amount,
    cell_number,
    parse_iso_date,
    mxn_rate,
    number,
    rounded,
    spanish_lob_label,
    trimmed,
    to_integer,
)

_PARSED_ROWS = rf"""
SELECT *, {parse_amount("valor")} AS amount,
       coalesce(amount IS NOT NULL AND regexp_matches(lower(periodo), '^dic{WHITESPACE}+\d{{4}}'), false) AS usable
FROM provider_rows WHERE feed IN ('provider_income', 'provider_balance')
"""

FILE_STATUS = f"""
WITH files AS (
    SELECT file_path, feed, count(*) AS n_rows, count(*) FILTER (usable) AS n_usable,
           first(upper({trimmed("pais")}) ORDER BY row_no) FILTER (usable) AS name
    FROM ({_PARSED_ROWS}) GROUP BY file_path, feed
), aliases(place, spelling, code) AS (
    VALUES (1, 'ARGENTINA', 'AR'), (2, 'CHILE', 'CL'), (3, 'COLOMBIA SUPER', 'CO'), (4, 'COLOMBIA', 'CO'),
           (5, 'ECUADOR', 'EC'), (6, 'PERU', 'PE')
), placed AS (
    SELECT file_path, feed, n_rows, n_usable, first(code ORDER BY spelling = name DESC, place) AS pais
    FROM files LEFT JOIN aliases ON contains(spelling, name) OR contains(name, spelling) GROUP BY ALL
)
SELECT file_path, feed, n_rows, n_usable,
       CASE WHEN n_usable = 0 THEN 'no_december' WHEN pais IS NULL THEN 'unknown_country' ELSE 'accepted' END
           AS status,
       pais, regulador, moneda_local
FROM placed LEFT JOIN {COUNTRY_METADATA} USING (pais)
"""

FILE_RATES = rf"""
WITH cells AS (SELECT * FROM sheet_cells WHERE sheet = 'Cotización'), decembers AS (
    SELECT file_path, min(row_no) AS row_no FROM cells WHERE col_no = 0 AND cell_text ILIKE '%dic%' GROUP BY 1
), rates AS (
    SELECT file_path, feed, {DELIVERY} AS delivery, {FILE_NAME} AS name,
           coalesce(cell_num, {number("replace(cell_text, ',', '.')")}) AS rate
    FROM cells JOIN decembers USING (file_path, row_no) WHERE col_no = 1
), lenders AS (SELECT * FROM rates WHERE feed = 'provider_income' AND rate <> 1), files AS (
    SELECT *, {DELIVERY} AS delivery, nullif(regexp_extract({FILE_NAME}, '(\d+)\.\w+$', 1), '') || '.xlsx' AS ending
    FROM ({FILE_STATUS}) WHERE status = 'accepted'
)
SELECT f.file_path, f.feed, pais,
       CASE WHEN pais = 'EC' THEN 1
            WHEN f.feed = 'provider_balance' AND pais IN ('CL', 'CO') THEN coalesce(a.rate, b.rate, 1)
            ELSE coalesce(own.rate, 1) END AS fx_rate,
       fx_rate = 1 AND pais <> 'EC' AS defaulted
FROM files f LEFT JOIN rates own ON own.file_path = f.file_path
LEFT JOIN lenders a ON a.delivery = f.delivery AND a.name = IF(pais = 'CL', 'Chile ', 'Colombia ') || ending
LEFT JOIN lenders b ON b.delivery = f.delivery AND b.name = IF(pais = 'CO', 'Colombia SUPER ', NULL) || ending
"""


def _classify_lob(label_expr: str, total_labels: str) -> str:
    return f"""CASE WHEN upper({label_expr}) IN ({total_labels}) THEN 'Total Portfolio'
        WHEN upper({label_expr}) IN ('VIDA INDIVIDUAL', 'VIDA GRUPO', 'OTROS VIDA') THEN 'Life'
        WHEN upper({label_expr}) = 'PENSIONES' THEN 'Pension'
        WHEN upper({label_expr}) IN ('ACCIDENTES PERSONALES', 'SALUD') THEN 'A&H' ELSE 'P&C' END"""


def _build_ledger_query(feed: str, account_join_key: str, in_millions_expr: str) -> str:
    return rf"""
    WITH kept AS (
        SELECT file_path, row_no, amount, {trimmed("empresa")} AS empresa, {trimmed("codigo")} AS id_empresa,
               {trimmed("ramo")} AS lob_source, {trimmed("cuenta")} AS cuenta_source,
               try_cast(regexp_extract(periodo, '\d{{4}}') || '-12-31' AS DATE) AS periodo,
               try_cast(regexp_extract(anio, '\d{{4}}') AS INT) AS anio,
               arg_min(moneda, row_no) FILTER (moneda IS NOT NULL) OVER (PARTITION BY file_path) AS unit
        FROM ({_PARSED_ROWS}) WHERE usable AND feed = '{feed}'
    )
    SELECT file_path, row_no, pais, regulador, empresa, id_empresa, periodo, anio, lob_source,
           {_classify_lob("lob_source", "'SUMA TODOS'")} AS lob_l1_en, {spanish_lob_label("lob_l1_en")} AS lob_l1_es,
           lob_l1_en = 'Total Portfolio' AS is_total_lob, cuenta_source, cuenta_code, cuenta_group, cuenta_en,
           IF({in_millions_expr}, amount * 1e6 / coalesce(nullif(fx_rate, 0), 1), amount * 1000) AS valor, fx_rate,
           moneda_local, IF({in_millions_expr}, amount * 1e6, valor * fx_rate) AS valor_local
    FROM kept JOIN ({FILE_RATES}) USING (file_path) JOIN {COUNTRY_METADATA} USING (pais)
    LEFT JOIN (FROM account_map WHERE vocabulary = '{feed}') ON source_key = {account_join_key}
    """


INCOME_LEDGER = _build_ledger_query("provider_income", "upper(cuenta_source)", "false")
BALANCE_LEDGER = _build_ledger_query(
    "provider_balance", "cuenta_source", "unit ILIKE '%millones%'"
)

MX_BALANCE_LEDGER = f"""
WITH cells AS (
    SELECT *, {trimmed("cell_text")} AS txt FROM sheet_cells
    WHERE feed = 'provider_balance' AND sheet = 'Balance General'
      AND (contains({FILE_NAME}, 'SIO') OR contains(lower({FILE_NAME}), 'balance_general'))
), headers AS (
    SELECT file_path, txt AS name, min(col_no) AS col_no FROM cells
    WHERE row_no = 0 AND txt IN ('FECHA_CORTE', 'NOMBRE_CORTO', 'ID_NIVEL', 'DESCRIPCION', 'IMPORTE')
    GROUP BY file_path, txt QUALIFY count(*) OVER (PARTITION BY file_path) = 5
), filed AS (
    SELECT file_path, row_no, max({parse_iso_date("txt")}) FILTER (name = 'FECHA_CORTE') AS periodo,
           max(txt) FILTER (name = 'NOMBRE_CORTO') AS empresa, max(txt) FILTER (name = 'DESCRIPCION') AS cuenta_source,
           max({to_integer(cell_number("c"))}) FILTER (name = 'ID_NIVEL') AS level,
           max(coalesce(cell_num, {parse_amount("txt")})) FILTER (name = 'IMPORTE') * 1e6 AS valor_local,
           coalesce({mxn_rate("year(periodo)")}, 20.45) AS fx_rate
    FROM cells c JOIN headers USING (file_path, col_no) WHERE row_no > 0 GROUP BY file_path, row_no
)
SELECT file_path, row_no, 'MX' AS pais, 'CNSF' AS regulador, empresa, empresa AS id_empresa, periodo,
       year(periodo)::INT AS anio, 'TOTAL' AS lob_source, 'Total Portfolio' AS lob_l1_en, 'Total' AS lob_l1_es,
       true AS is_total_lob, cuenta_source, cuenta_code, cuenta_group, cuenta_en, valor_local / fx_rate AS valor,
       fx_rate, 'MXN' AS moneda_local, valor_local
FROM filed LEFT JOIN (FROM account_map WHERE vocabulary = 'mx_balance') ON source_key = level::VARCHAR
WHERE month(periodo) = 12 AND valor_local IS NOT NULL
"""

FULL_INCOME_WIDE_ROWS = rf"""
WITH cells AS (
    SELECT *, {trimmed("cell_text")} AS txt FROM sheet_cells WHERE feed = 'full_income' AND sheet = 'Cuadros'
), headers AS (
    SELECT file_path, col_no, max(txt) FILTER (row_no = 0) AS empresa, max(txt) FILTER (row_no = 1) AS periodo_str,
           regexp_split_to_array(lower(periodo_str), '{WHITESPACE}+') AS words
    FROM cells WHERE col_no >= 2 GROUP BY file_path, col_no
), labels AS (
    SELECT file_path, row_no, max(txt) FILTER (col_no = 0) AS cuenta, max(txt) FILTER (col_no = 1) AS descripcion
    FROM cells WHERE row_no >= 4 GROUP BY file_path, row_no
)
SELECT file_path, row_no, col_no, 'AR' AS pais, empresa, try_cast(words[2] AS INT) AS ano,
       list_position({MONTH_LABELS}, words[1])::INT AS mes, periodo_str, cuenta, descripcion, 'TOTAL' AS ramo,
       {cell_number("c")} AS valor
FROM headers JOIN labels USING (file_path) LEFT JOIN cells c USING (file_path, row_no, col_no)
WHERE empresa IS NOT NULL AND len(words) = 2 AND mes > 0 AND regexp_full_match(words[2], '\d+')
"""

FULL_INCOME_FILINGS = f"""
SELECT * FROM ({FULL_INCOME_WIDE_ROWS}) WHERE {FULL_INCOME_COUNTRY} = 'AR'
UNION ALL
SELECT file_path, row_no, 0, {FULL_INCOME_COUNTRY} AS country, empresa, {to_integer(number("anio"), "INT")},
       list_position({MONTH_LABELS}, regexp_split_to_array(lower({trimmed("periodo")}), '{WHITESPACE}+')[1])::INT,
       periodo, {trimmed("codigo")}, cuenta, ramo, {number("valor")}
FROM provider_rows WHERE feed = 'full_income' AND country <> 'AR'
"""

FULL_INCOME_STATEMENTS = f"""
SELECT * EXCLUDE (file_path, row_no, col_no) FROM ({FULL_INCOME_FILINGS})
QUALIFY row_number() OVER (PARTITION BY pais, empresa, ano, mes, cuenta, ramo ORDER BY file_path, col_no, row_no) = 1
"""


def _build_annual_query(ledger_sql: str, agg_func: str) -> str:
    return f"""
    SELECT pais, regulador, empresa, id_empresa, anio, lob_l1_en, lob_l1_es, lob_source, is_total_lob, cuenta_code,
           cuenta_group, cuenta_en, cuenta_source, 'USD' AS moneda, moneda_local,
           {agg_func}(valor) AS valor_usd, {rounded(f"{agg_func}(valor) / 1e6")} AS valor_mm_usd,
           {agg_func}(l.valor_local) AS valor_local, {rounded(f"{agg_func}(l.valor_local) / 1e6")} AS valor_mm_local,
           avg(l.fx_rate) AS fx_rate, count(DISTINCT empresa) AS n_empresas, min(periodo) AS periodo_inicio,
           max(periodo) AS periodo_fin
    FROM ({ledger_sql}) l WHERE cuenta_code IS NOT NULL AND valor <> 0 GROUP BY ALL
    """


def _build_mx_annual_query(premium_label: str) -> str:
    ledger_sql = f"""
    SELECT 'MX' AS pais, 'CNSF' AS regulador, entidad AS empresa, NULL::VARCHAR AS id_empresa, anio_corte AS anio,
           coalesce(lob_group_global, lob_level_1_en, 'Total Portfolio') AS lob_l1_en,
           coalesce(lob_level_1_es, 'Total') AS lob_l1_es, operacion_original AS lob_source, is_total AS is_total_lob,
           IF(business_concept_code = 'direct_business', 'gross_premiums', business_concept_code) AS cuenta_code,
           business_concept_group AS cuenta_group,
           IF(business_concept_code = 'direct_business', '{premium_label}', business_concept_en) AS cuenta_en,
           descripcion_original AS cuenta_source, 'MXN' AS moneda_local, {mxn_rate("anio_corte")} AS fx_rate,
           importe / fx_rate AS valor, importe AS valor_local, fecha_corte AS periodo
    FROM mx_income
    WHERE month(fecha_corte) = 12 AND lob_level_2_en IS NULL AND operacion_original NOT LIKE '%Total%'
      AND anio_corte BETWEEN 2015 AND 2025
    """
    return _build_annual_query(ledger_sql, "sum")


MX_INCOME_ANNUAL = _build_mx_annual_query("Gross Written Premiums (Direct)")
INCOME_ANNUAL = (
    f"{_build_annual_query(INCOME_LEDGER, 'sum')} UNION ALL {MX_INCOME_ANNUAL}"
)
BALANCE_ANNUAL = _build_annual_query(
    f"FROM ({BALANCE_LEDGER}) UNION ALL FROM ({MX_BALANCE_LEDGER})", "avg"
)

_FULL_INCOME_LEDGER = f"""
SELECT pais, regulador, empresa, NULL::VARCHAR AS id_empresa, ano AS anio,
       {_classify_lob(trimmed("ramo"), "'SUMA TODOS', 'TOTAL', 'TOTALES'")} AS lob_l1_en,
       {spanish_lob_label("lob_l1_en")} AS lob_l1_es, ramo AS lob_source, lob_l1_en = 'Total Portfolio' AS is_total_lob,
       cuenta_code, cuenta_group, cuenta_en, descripcion AS cuenta_source, moneda_local, s.valor * 1000 AS valor,
       s.valor * 1000 AS valor_local, 1::DOUBLE AS fx_rate,
       CASE WHEN ano BETWEEN 1 AND 9999 THEN make_date(ano, 12, 31) END AS periodo
FROM ({FULL_INCOME_STATEMENTS}) s JOIN {COUNTRY_METADATA} USING (pais)
JOIN account_map ON vocabulary = 'full_income' AND source_key = upper({trimmed("descripcion")})
WHERE mes = 12
"""
FULL_INCOME_ANNUAL = f"{_build_annual_query(_FULL_INCOME_LEDGER, 'sum')} UNION ALL {_build_mx_annual_query('Gross Written Premiums')}"

VIEW_CONTENTS = """
WITH scopes AS (
    SELECT vista, unnest(['ALL', 'AR', 'CL', 'CO', 'EC', 'MX', 'PE']) AS view_scope
    FROM (VALUES ('income'), ('balance')) AS vistas(vista)
), held AS (SELECT *, unnest(['ALL', pais]) AS view_scope FROM annual_ledger)
SELECT vista, view_scope, count(pais) AS n_rows, count(DISTINCT empresa) AS n_companies,
       count(DISTINCT cuenta_code) AS n_accounts, min(anio) AS first_year, max(anio) AS last_year
FROM scopes LEFT JOIN held USING (vista, view_scope) GROUP BY vista, view_scope
"""

_RECOMPUTED_ACCOUNTS = accounts_sql(
    filter_companies_sql(
        income_extract_sql(
            f"(SELECT *, 'full_income' AS vista FROM ({FULL_INCOME_ANNUAL}))"
        )
    ),
    balance_extract_sql(f"(SELECT *, 'balance' AS vista FROM ({BALANCE_ANNUAL}))"),
)
INDICATORS_FROM_RAW_FILES = f"""
SELECT pais, empresa, anio, gross_premiums AS gwp_usd, net_retained_premiums AS net_premiums_usd,
       total_assets AS total_assets_usd, shareholders_equity AS equity_usd, retention_rate, loss_ratio_gross,
       combined_ratio_gross, technical_margin, asset_leverage, roe
FROM ({metrics_sql(_RECOMPUTED_ACCOUNTS, "*")})
"""
