"""Reference SQL for the regulator ledger and its views."""

from primaledger.plans.regulators_sql import (
    AR_BALANCES,
    CL_STATEMENTS,
    CO_LINES,
    PE_PREMIUMS,
)
from primaledger.plans.terms_sql import WHITESPACE, rounded, spanish_lob_label

ARGENTINA_LEDGER = f"""
SELECT 'AR' AS pais, 'SSN' AS regulador, empresa, cia_id::VARCHAR AS id_empresa, fecha_corte AS periodo, anio,
       NULL::INT AS mes, trimestre, 'trimestral' AS frecuencia, subramo AS lob_source, lob_l1_en,
       {spanish_lob_label("lob_l1_en")} AS lob_l1_es, NULL::VARCHAR AS lob_l2_en, false AS is_total_lob,
       cuenta AS cuenta_source, cuenta_code, cuenta_group, cuenta_en, importe AS valor, 'ARS' AS moneda,
       'ssn_balances' AS fuente_tabla
FROM ({AR_BALANCES}) JOIN account_map ON vocabulary = 'ar' AND source_key = cuenta_id WHERE importe <> 0
"""

CHILE_LEDGER = f"""
SELECT 'CL' AS pais, 'CMF' AS regulador, razon_social AS empresa, rut AS id_empresa, fecha_corte AS periodo,
       ano AS anio, NULL::INT AS mes, trimestre, 'trimestral' AS frecuencia, tipo_compania AS lob_source,
       IF(tipo_compania = 'CIAS. DE SEGUROS GENERALES', 'P&C', 'Life') AS lob_l1_en,
       {spanish_lob_label("lob_l1_en")} AS lob_l1_es, NULL::VARCHAR AS lob_l2_en, false AS is_total_lob,
       descripcion AS cuenta_source, cuenta_code, cuenta_group, descripcion AS cuenta_en, valor, 'CLP' AS moneda,
       'cmf_fecu' AS fuente_tabla
FROM ({CL_STATEMENTS}) JOIN account_map ON vocabulary = 'cl' AND source_key = cuenta WHERE valor IS NOT NULL
"""

COLOMBIA_LEDGER = rf"""
SELECT 'CO' AS pais, 'SFC' AS regulador, regexp_replace(nombre_entidad, '^\d\d-\d\d\d?{WHITESPACE}+', '') AS empresa,
       regexp_extract(nombre_entidad, '^\d\d-\d\d\d?') AS id_empresa, periodo, ano AS anio, mes,
       NULL::INT AS trimestre, 'mensual' AS frecuencia, lob_group || ' / ' || ramo AS lob_source,
       lob_group AS lob_l1_en, {spanish_lob_label("lob_group")} AS lob_l1_es, NULL::VARCHAR AS lob_l2_en,
       false AS is_total_lob, nombre_subcuenta AS cuenta_source, cuenta_code, cuenta_group, cuenta_en, valor,
       'COP' AS moneda, 'silver_sfc_formato_290' AS fuente_tabla
FROM ({CO_LINES}) JOIN account_map ON vocabulary = 'co' AND source_key = nombre_subcuenta
"""

MEXICO_LEDGER = """
SELECT 'MX' AS pais, 'CNSF' AS regulador, entidad AS empresa, NULL::VARCHAR AS id_empresa, fecha_corte AS periodo,
       anio_corte AS anio, NULL::INT AS mes, NULL::INT AS trimestre, 'anual' AS frecuencia,
       operacion_original AS lob_source, coalesce(lob_group_global, lob_level_1_en, 'Total Portfolio') AS lob_l1_en,
       coalesce(lob_level_1_es, 'Total') AS lob_l1_es, NULL::VARCHAR AS lob_l2_en, is_total AS is_total_lob,
       descripcion_original AS cuenta_source, business_concept_code AS cuenta_code,
       business_concept_group AS cuenta_group, business_concept_en AS cuenta_en, importe AS valor, 'MXN' AS moneda,
       'gold_cnsf_estado_resultados' AS fuente_tabla
FROM mx_income WHERE month(fecha_corte) = 12 AND lob_level_2_en IS NULL AND NOT contains(operacion_original, 'Total')
"""

PERU_LEDGER = f"""
SELECT 'PE' AS pais, 'SBS' AS regulador, empresa, NULL::VARCHAR AS id_empresa, fecha_corte AS periodo, anio,
       12 AS mes, 4 AS trimestre, 'anual' AS frecuencia, concat_ws(' / ', lob_l1, lob_l2) AS lob_source,
       CASE lob_l1 WHEN 'RAMOS GENERALES' THEN 'P&C' WHEN 'RAMOS DE ACCIDENTES Y ENFERMEDADES' THEN 'A&H'
                   WHEN 'RAMOS DE VIDA' THEN 'Life' ELSE 'Total Portfolio' END AS lob_l1_en,
       {spanish_lob_label("lob_l1_en")} AS lob_l1_es,
       CASE lob_l2 WHEN 'Seguros de Vida' THEN 'Life Insurance'
                   WHEN 'Seguros del Sistema Privado de Pensiones' THEN 'Private Pension Insurance' END AS lob_l2_en,
       lob_l1 = 'TOTAL' AS is_total_lob, cuenta AS cuenta_source, coalesce(m.cuenta_code, cuenta) AS cuenta_code,
       'Premium Flow' AS cuenta_group, coalesce(m.cuenta_en, cuenta) AS cuenta_en, valor, 'PEN' AS moneda,
       'sbs_boletin_s345' AS fuente_tabla
FROM ({PE_PREMIUMS}) LEFT JOIN (FROM account_map WHERE vocabulary = 'pe') m ON source_key = cuenta
"""

LEDGER = " UNION ALL ".join(
    (MEXICO_LEDGER, PERU_LEDGER, COLOMBIA_LEDGER, CHILE_LEDGER, ARGENTINA_LEDGER)
)

LEDGER_DETAIL = f"""
SELECT * EXCLUDE (lob_source, cuenta_source, fuente_tabla), round_even(valor / 100, 0) / 1e4 AS valor_mm,
       anio || CASE frecuencia WHEN 'anual' THEN '' WHEN 'trimestral' THEN '-Q' || trimestre
                               ELSE printf('-%02d', mes) END AS periodo_label,
       'Local currency: do not add amounts across countries.' AS moneda_nota
FROM ({LEDGER}) WHERE cuenta_code IS NOT NULL AND valor <> 0
"""

LEDGER_ANNUAL = f"""
SELECT pais, regulador, empresa, id_empresa, anio, lob_l1_en, lob_l1_es, lob_l2_en, is_total_lob, cuenta_code,
       cuenta_group, cuenta_en, moneda, sum(l.valor) AS valor, {rounded("sum(l.valor) / 1e6")} AS valor_mm,
       count(DISTINCT periodo) AS n_periodos, min(periodo) AS periodo_inicio, max(periodo) AS periodo_fin
FROM ({LEDGER}) l WHERE cuenta_code IS NOT NULL AND l.valor <> 0 GROUP BY ALL
"""

LEDGER_COVERAGE = f"""
SELECT pais, anio, count(*) AS n_rows, count(DISTINCT empresa) AS n_companies,
       count(DISTINCT cuenta_code) AS n_accounts, count(DISTINCT lob_l1_en) AS n_lobs,
       count(DISTINCT periodo) AS n_periods, min(periodo) AS first_period, max(periodo) AS last_period,
       max(moneda) AS moneda
FROM ({LEDGER}) GROUP BY pais, anio
"""
