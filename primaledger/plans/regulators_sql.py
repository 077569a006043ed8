"""Reference SQL for the expected output of the regulator loads."""

from primaledger.domain.lines import COLOMBIAN_LINES
from primaledger.plans.terms_sql import (
    FILE_NAME,
    WHITESPACE,
    cell_number,
    parse_iso_date,
    number,
    quarter_end,
    trimmed,
    to_integer,
)

_TEXT = trimmed("cell_text")


def _select_cells(condition: str) -> str:
    return f"SELECT *, {_TEXT} AS txt, {cell_number('c')} AS num FROM sheet_cells c WHERE {condition}"


WORKBOOK_DATES = rf"""
WITH files AS (
    SELECT file_path, feed, CASE feed
        WHEN 'ar_statements' THEN arg_min(sheet, sheet_idx) FILTER (upper(sheet) LIKE '%NDICE%')
        WHEN 'pe_statements' THEN min(sheet) FILTER (sheet IN ('P001', 'P002'))
        ELSE 'P008' END AS sheet
    FROM sheet_cells WHERE feed IN ('ar_statements', 'pe_statements', 'pe_premiums')
    GROUP BY file_path, feed
), titles AS (
    SELECT f.file_path, f.feed, c.cell_text AS date_text,
           regexp_extract(lower(c.cell_text), '(\d\d?){WHITESPACE}+de{WHITESPACE}+([\pL\d_]+){WHITESPACE}+del?{WHITESPACE}+(\d{{4}})',
                          ['d', 'm', 'y']) AS part
    FROM files f LEFT JOIN sheet_cells c
        ON c.file_path = f.file_path AND c.sheet = f.sheet AND c.row_no = 1 AND c.col_no = 0
)
SELECT file_path, feed, date_text,
       try_cast(part.y || '-' || IF(part.m = 'setiembre', 9, list_position(
           ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
            'noviembre', 'diciembre'], part.m)) || '-' || part.d AS DATE) AS fecha_corte
FROM titles
"""

_AR_CELLS = _select_cells("feed = 'ar_statements' AND upper(sheet) NOT LIKE '%NDICE%'")

AR_SHEET_HEADERS = f"""
WITH cells AS ({_AR_CELLS}), sheets AS (
    SELECT file_path, sheet, max(col_no) AS last_col,
           min(row_no) FILTER (col_no = 0 AND trunc(num) = 1) AS first_data_row,
           coalesce(min(row_no) FILTER (col_no = 0 AND txt LIKE 'N%' AND length(txt) <= 3),
                    greatest(first_data_row - 1, 0)) AS header_row
    FROM cells GROUP BY file_path, sheet HAVING first_data_row IS NOT NULL
), names AS (
    SELECT s.*, coalesce(regexp_replace(coalesce(h.txt, t.txt), '{WHITESPACE}+', ' ', 'g'), 'col_' || s.col_no) AS name
    FROM (SELECT *, unnest(range(last_col + 1))::INT AS col_no FROM sheets) s
    LEFT JOIN cells h ON (h.file_path, h.sheet, h.col_no, h.row_no) = (s.file_path, s.sheet, s.col_no, header_row)
    LEFT JOIN cells t
        ON (t.file_path, t.sheet, t.col_no, t.row_no) = (s.file_path, s.sheet, s.col_no, greatest(header_row - 1, 2))
), uses AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, sheet, name ORDER BY col_no) AS n FROM names
)
SELECT file_path, sheet, col_no, header_row, first_data_row, IF(n = 1, name, name || '_' || n) AS column_name
FROM uses
"""

AR_STATEMENTS = f"""
WITH cells AS ({_AR_CELLS}), accounts AS (
    SELECT * FROM ({AR_SHEET_HEADERS}) WHERE col_no >= 3 AND NOT starts_with(column_name, 'col_')
), companies AS (
    SELECT file_path, sheet, row_no, trunc(max(num) FILTER (col_no = 0))::BIGINT AS nro,
           max(txt) FILTER (col_no = 1) AS nj, max(txt) FILTER (col_no = 2) AS empresa
    FROM cells LEFT JOIN accounts USING (file_path, sheet, col_no)
    GROUP BY file_path, sheet, row_no HAVING nro >= 1 AND empresa IS NOT NULL AND row_no >= max(first_data_row)
)
SELECT file_path, sheet, row_no, col_no, fecha_corte, year(fecha_corte)::INT AS anio,
       IF(month(fecha_corte) IN (3, 6, 9, 12), month(fecha_corte) // 3, 0)::INT AS trimestre, nro, nj, empresa,
       CASE WHEN sheet LIKE '%Act%' AND sheet LIKE '%Pas%' THEN 'activo_pasivo_pn'
            WHEN sheet LIKE '%EDR%' THEN 'estado_resultados'
            WHEN sheet LIKE '%Financiero%' THEN 'resultado_financiero'
            WHEN sheet LIKE '%Seg%' AND sheet LIKE '%Directos%' THEN 'resultado_tecnico_seg_directos'
            WHEN sheet LIKE '%cnico%' THEN 'resultado_tecnico'
            ELSE replace(lower(sheet), ' ', '_') END AS hoja,
       column_name AS cuenta, num AS valor
FROM companies JOIN accounts USING (file_path, sheet) JOIN ({WORKBOOK_DATES}) USING (file_path)
LEFT JOIN cells USING (file_path, sheet, row_no, col_no)
WHERE fecha_corte IS NOT NULL
"""

AR_FILINGS = f"""
WITH typed AS (
    SELECT {quarter_end(parse_iso_date("indice_tiempo"))} AS fecha_corte, {to_integer(number("r.cia_id"))} AS cia_id,
           {trimmed("cia_denominacion")} AS empresa, {trimmed("r.subramo_id")} AS subramo_id,
           {trimmed("subramo_descripcion")} AS subramo, {trimmed("r.cuenta_id")} AS cuenta_id,
           {trimmed("cuenta_descripcion")} AS cuenta, {number("r.importe")} AS importe, file_path, line_no
    FROM ar_balances r
)
SELECT fecha_corte, year(fecha_corte)::INT AS anio, quarter(fecha_corte)::INT AS trimestre, cia_id, empresa,
       subramo_id, subramo,
       CASE WHEN subramo LIKE 'Vida%' OR subramo LIKE 'Retiro%' OR subramo LIKE 'Rtas. Prev.%' THEN 'Life'
            WHEN subramo LIKE 'Acc. Personales%' OR subramo LIKE 'Salud%' THEN 'A&H' ELSE 'P&C' END AS lob_l1_en,
       cuenta_id, cuenta, importe, file_path, line_no
FROM typed WHERE fecha_corte IS NOT NULL AND subramo_id IS NOT NULL
"""

AR_DEDUPLICATED_FILINGS = f"""
FROM ({AR_FILINGS})
QUALIFY row_number() OVER (PARTITION BY fecha_corte, cia_id, subramo_id, cuenta_id ORDER BY file_path, line_no) = 1
"""

AR_BALANCES = f"SELECT * EXCLUDE (file_path, line_no) FROM ({AR_DEDUPLICATED_FILINGS})"

CL_FILINGS = rf"""
WITH cells AS ({_select_cells("feed = 'cl_statements' AND sheet_idx = 0")}), totals AS (
    SELECT file_path, max(row_no) AS total_row FROM cells
    WHERE row_no >= 6 AND col_no = 0 AND txt LIKE '%Total%' AND txt LIKE '%Seguros%' GROUP BY file_path
), labels AS (
    SELECT file_path, row_no,
           regexp_extract(max(txt) FILTER (col_no = 0), '^(\d\d?){WHITESPACE}*/{WHITESPACE}*(\d{{4}})', ['m', 'y']) AS part,
           max(txt) FILTER (col_no = 1) AS rut, max(txt) FILTER (col_no = 2) AS razon_social,
           max(txt) FILTER (col_no = 3) AS tipo_compania
    FROM cells LEFT JOIN totals USING (file_path)
    WHERE row_no >= 6 AND (total_row IS NULL OR row_no < total_row) GROUP BY file_path, row_no
), companies AS (
    SELECT *, try_cast(part.y || '-' || part.m || IF(try_cast(part.m AS INT) IN (3, 12), '-31', '-30') AS DATE)
        AS fecha_corte
    FROM labels
), headers AS (
    SELECT file_path, col_no, txt AS header,
           regexp_extract(txt, '(?s)^(\d+\.\d+\.\d+\.\d+){WHITESPACE}+(.*)', ['code', 'label']) AS split
    FROM cells WHERE row_no = 5 AND col_no >= 4 AND txt IS NOT NULL
)
SELECT fecha_corte, year(fecha_corte)::INT AS ano, quarter(fecha_corte)::INT AS trimestre, rut, razon_social,
       tipo_compania, coalesce(nullif(split.code, ''), header) AS cuenta,
       coalesce(nullif(split.label, ''), header) AS descripcion, num AS valor, file_path, col_no, row_no
FROM companies JOIN headers USING (file_path) LEFT JOIN cells USING (file_path, row_no, col_no)
WHERE fecha_corte IS NOT NULL AND rut IS NOT NULL
"""

CL_STATEMENTS = f"""
SELECT * EXCLUDE (file_path, col_no, row_no) FROM ({CL_FILINGS})
QUALIFY row_number() OVER (
    PARTITION BY fecha_corte, rut, cuenta
    ORDER BY contains({FILE_NAME}, '_sg_') DESC, {FILE_NAME} DESC, file_path, col_no, row_no
) = 1
"""

CO_FILINGS = f"""
WITH typed AS (
    SELECT * REPLACE ({to_integer(number("mes"), "INT")} AS mes), {to_integer(number("a_o"), "INT")} AS ano FROM co_filings
)
SELECT file_path, line_no, CASE WHEN ano BETWEEN 1 AND 9999 THEN try_cast(ano || '-' || mes || '-1' AS DATE) END
           AS periodo,
       ano, mes, tipo_entidad, codigo_entidad, {trimmed("nombre_entidad")} AS nombre_entidad, unidad_de_captura,
       {trimmed("nombre_unidad_de_captura")} AS nombre_unidad_de_captura, subcuenta,
       {trimmed("nombre_subcuenta")} AS nombre_subcuenta,
       {", ".join(f"{number(name)} AS {name}" for name in ("total", "subtotal_ramos", *COLOMBIAN_LINES))}
FROM typed
"""

CO_LINES = f"""
SELECT file_path, line_no, periodo, ano, mes, tipo_entidad, codigo_entidad, nombre_entidad, subcuenta,
       nombre_subcuenta, ramo,
       CASE WHEN place <= 34 THEN 'P&C' WHEN place <= 45 THEN 'Life' ELSE 'A&H' END AS lob_group, valor
FROM (
    SELECT *, list_position({list(COLOMBIAN_LINES)}, ramo) AS place
    FROM (UNPIVOT ({CO_FILINGS}) ON {", ".join(COLOMBIAN_LINES)} INTO NAME ramo VALUE valor)
)
WHERE valor <> 0
"""

_EC_DOUBLES = """
    ingresos_ventas activos patrimonio utilidad_neta impuesto_renta gastos_financieros liquidez_corriente
    end_activo apalancamiento rot_ventas margen_neto roe roa
""".split()
_EC_INSURER = rf"regexp_matches({trimmed('ciiu_n6')}, '^(K6511|K6512\.02|K6520)')"


def build_ec_figures_query(**extra_metrics: str) -> str:
    """Build the query for Ecuadorian insurers' figures, with ``extra_metrics`` derived from the ranking columns."""
    text_columns = ", ".join(
        f"{trimmed(name)} AS {name}"
        for name in ("ruc", "nombre", "provincia", "ciiu_n6")
    )
    return f"""
    WITH insurers AS (
        SELECT {"".join(f"{formula} AS {name}, " for name, formula in extra_metrics.items())}
               * REPLACE (n_empleados::DOUBLE AS n_empleados)
        FROM ec_ranking WHERE anio IS NOT NULL AND {_EC_INSURER}
    ), figures AS (
        UNPIVOT insurers ON n_empleados, {", ".join([*_EC_DOUBLES, *extra_metrics])} INTO NAME cuenta VALUE figure
    )
    SELECT anio, expediente, {text_columns}, cuenta, IF(isfinite(figure), figure, NULL) AS valor
    FROM figures LEFT JOIN ec_directory USING (expediente) WHERE NOT isnan(figure)
    """


EC_FIGURES = build_ec_figures_query()

EC_INSURER_EXTRACT = f"""
SELECT * REPLACE (
    {", ".join(f"IF(isnan({name}), NULL, {name}) AS {name}" for name in _EC_DOUBLES)},
    nullif(ciiu_n1, '') AS ciiu_n1, nullif(situacion, '') AS situacion
)
FROM ec_ranking WHERE {_EC_INSURER}
"""

EC_RANKING_AFTER_THREE_LOADS = f"""
SELECT * REPLACE ({", ".join(f"IF(isfinite({name}), {name}, NULL) AS {name}" for name in _EC_DOUBLES)})
FROM (SELECT * FROM ec_ranking UNION ALL SELECT * FROM ec_ranking WHERE anio = 2025)
"""

EC_RANKING_IN_FOUR_VERSIONS = f"""
SELECT version, operation, anio, count(*) AS n_rows, count(DISTINCT expediente) AS n_companies FROM (
    SELECT 1 AS version, 'replace' AS operation, * FROM ec_ranking WHERE anio < 2025
    UNION ALL SELECT 2, 'append', * FROM ec_ranking
    UNION ALL SELECT 3, 'replace partitions', * FROM ec_ranking WHERE anio IS DISTINCT FROM 2025 OR {_EC_INSURER}
    UNION ALL SELECT 4, 'restore 2', * FROM ec_ranking
) GROUP BY ALL
"""

MX_RESULTS = rf"""
WITH cells AS ({_select_cells("feed = 'mx_results' AND sheet_idx = 0")}), headers AS (
    SELECT file_path, min(col_no) AS col_no,
           CASE spelling WHEN 'fecha_de_corte' THEN 'fecha_corte' WHEN 'institucion' THEN 'entidad' ELSE spelling END
               AS name
    FROM (SELECT *, replace(strip_accents(lower(txt)), ' ', '_') AS spelling FROM cells WHERE row_no = 0)
    GROUP BY file_path, name
), complete AS (
    SELECT file_path FROM headers WHERE name IN ('fecha_corte', 'entidad', 'descripcion', 'operacion', 'importe')
    GROUP BY file_path HAVING count(*) = 5
), filed AS (
    SELECT file_path, row_no, max(cell_text) FILTER (name = 'fecha_corte') AS fecha_corte_raw,
           max(txt) FILTER (name = 'entidad') AS entidad, max(txt) FILTER (name = 'id_nivel') AS id_nivel,
           max(txt) FILTER (name = 'descripcion') AS descripcion, max(txt) FILTER (name = 'operacion') AS operacion,
           max(num) FILTER (name = 'importe') AS importe, max(num) FILTER (name = 'desagregado') AS desagregado
    FROM cells JOIN complete USING (file_path) LEFT JOIN headers USING (file_path, col_no)
    WHERE row_no > 0 GROUP BY file_path, row_no
)
SELECT file_path, row_no, fecha_corte_raw,
       coalesce({parse_iso_date("fecha_corte_raw")},
                try_strptime(regexp_extract({trimmed("fecha_corte_raw")}, '^\d\d/\d\d/\d{{4}}$'), '%d/%m/%Y')::DATE)
           AS fecha_corte,
       year(fecha_corte)::INT AS anio_corte, quarter(fecha_corte)::INT AS trimestre_corte,
       entidad, id_nivel, descripcion, operacion, importe, desagregado
FROM filed
"""

_PE_CELLS = _select_cells("feed = 'pe_statements' AND sheet IN ('P001', 'P002')")

PE_COMPANY_BLOCKS = rf"""
WITH cells AS ({_PE_CELLS})
SELECT t.file_path, t.sheet, t.col_no AS total_col, t.col_no - 2 AS mn_col, t.col_no - 1 AS me_col,
       regexp_replace(arg_min(n.txt, n.col_no), '{WHITESPACE}*\d+/$', '') AS empresa
FROM cells t JOIN cells n USING (file_path, sheet)
WHERE t.row_no = 5 AND t.col_no >= 2 AND t.txt = 'TOTAL'
  AND n.row_no = 4 AND n.col_no BETWEEN t.col_no - 2 AND t.col_no AND n.txt <> 'Activo'
GROUP BY t.file_path, t.sheet, t.col_no HAVING empresa <> ''
"""

PE_STATEMENTS = rf"""
WITH cells AS ({_PE_CELLS}), accounts AS (
    SELECT file_path, sheet, row_no, txt AS cuenta FROM cells WHERE row_no >= 6 AND col_no = 0 AND txt IS NOT NULL
    QUALIFY NOT bool_or(regexp_matches(lower(txt), '^(\d+/|mediante|a partir)'))
        OVER (PARTITION BY file_path, sheet ORDER BY row_no)
), grid AS (
    SELECT * FROM accounts JOIN ({PE_COMPANY_BLOCKS}) USING (file_path, sheet)
    JOIN ({WORKBOOK_DATES}) USING (file_path) WHERE fecha_corte IS NOT NULL
)
SELECT g.file_path, IF(g.sheet = 'P001', 'balance_general', 'estado_resultados') AS hoja, g.row_no, total_col,
       fecha_corte, year(fecha_corte)::INT AS anio, month(fecha_corte)::INT AS mes, empresa, cuenta,
       mn.num AS mn, me.num AS me, t.num AS total
FROM grid g
LEFT JOIN cells mn ON (mn.file_path, mn.sheet, mn.row_no, mn.col_no) = (g.file_path, g.sheet, g.row_no, mn_col)
LEFT JOIN cells me ON (me.file_path, me.sheet, me.row_no, me.col_no) = (g.file_path, g.sheet, g.row_no, me_col)
LEFT JOIN cells t ON (t.file_path, t.sheet, t.row_no, t.col_no) = (g.file_path, g.sheet, g.row_no, total_col)
"""

PE_PREMIUMS = rf"""
WITH cells AS ({_select_cells("feed = 'pe_premiums' AND sheet = 'P008'")}), companies AS (
    SELECT file_path, col_no, txt AS empresa FROM cells
    WHERE row_no = 4 AND col_no >= 1 AND txt NOT ILIKE 'total%' AND txt NOT LIKE '%(%'
), labels AS (
    SELECT file_path, row_no, txt AS cuenta FROM cells WHERE row_no >= 5 AND col_no = 0 AND txt IS NOT NULL
    QUALIFY NOT bool_or(regexp_matches(lower(txt), '^(\d+[/)]|\*|mediante|a partir)'))
        OVER (PARTITION BY file_path ORDER BY row_no)
), figures AS (
    SELECT file_path, row_no, col_no, empresa, cuenta, num AS valor
    FROM cells JOIN companies USING (file_path, col_no) JOIN labels USING (file_path, row_no) WHERE num IS NOT NULL
), headings AS (
    SELECT *, upper(cuenta) = cuenta OR cuenta LIKE 'RAMOS%' OR cuenta LIKE 'TOTAL%' AS is_first_level
    FROM labels ANTI JOIN figures USING (file_path, row_no)
)
SELECT f.file_path, f.row_no, col_no, fecha_corte, year(fecha_corte)::INT AS anio, empresa,
       section.cuenta AS lob_l1, IF(nearest.is_first_level, NULL, nearest.cuenta) AS lob_l2, f.cuenta, valor
FROM figures f JOIN ({WORKBOOK_DATES}) d ON d.file_path = f.file_path AND fecha_corte IS NOT NULL
ASOF LEFT JOIN (FROM headings WHERE is_first_level) section
    ON section.file_path = f.file_path AND f.row_no > section.row_no
ASOF LEFT JOIN headings nearest ON nearest.file_path = f.file_path AND f.row_no > nearest.row_no
"""
