"""Shared SQL expressions for the DuckDB queries, deliberately independent of the Spark implementation."""

WHITESPACE = r"[\t-\r\x{85}\pZ]"
MONTH_LABELS = "['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic']"
FILE_NAME = "string_split(file_path, '/')[-1]"
DELIVERY = "string_split(file_path, '/')[1]"
COUNTRY_METADATA = """(
    VALUES ('AR', 'SSN', 'ARS'), ('CL', 'CMF', 'CLP'), ('CO', 'SFC', 'COP'), ('EC', 'SCVS', 'USD'),
           ('PE', 'SBS', 'PEN')
) AS facts(pais, regulador, moneda_local)"""


def trimmed(expr: str) -> str:
    return (
        f"nullif(regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g'), '')"
    )


def number(expr: str) -> str:
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return f"try_cast(regexp_extract({trimmed(expr)}, '{pattern}') AS DOUBLE)"


def parse_amount(expr: str) -> str:
    without_commas = trimmed(f"replace({expr}, ',', '')")
    return rf"try_cast(regexp_extract({without_commas}, '^-?\d+(\.\d+)?$') AS DOUBLE)"


def to_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"(CASE WHEN {expr} = trunc({expr}) THEN try_cast({expr} AS {sql_type}) END)"


def cell_number(table_alias: str) -> str:
    return f"coalesce({table_alias}.cell_num, {number(f'{table_alias}.cell_text')})"


def parse_iso_date(expr: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d)($|[ T]\d\d?:\d\d)"
    return f"try_cast(regexp_extract({trimmed(expr)}, '{pattern}', 1) AS DATE)"


def quarter_end(date_expr: str) -> str:
    return f"CAST(date_trunc('quarter', {date_expr}) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)"


def rounded(expr: str, digits: int = 4) -> str:
    return f"(round_even(CAST({expr} AS DOUBLE) * 1e{digits}, 0) / 1e{digits} + 0.0)"


def mxn_rate(year_expr: str) -> str:
    rates = "[17.21, 20.73, 19.66, 19.65, 18.93, 19.91, 20.56, 19.35, 17.15, 20.37, 20.45]::DOUBLE[]"
    return f"(CASE WHEN {year_expr} >= 2015 THEN ({rates})[{year_expr} - 2014] END)"


def spanish_lob_label(lob_expr: str) -> str:
    return f"""CASE {lob_expr} WHEN 'P&C' THEN 'Ramos Generales' WHEN 'Life' THEN 'Vida'
        WHEN 'A&H' THEN 'Accidentes y Enfermedades' WHEN 'Pension' THEN 'Pensiones' ELSE 'Total' END"""


NOT_MARKET = f"""coalesce(upper({trimmed("empresa")}), '')
    NOT IN ('TOTAL DE MERCADO', 'TOTALES', 'TOTAL MERCADO', 'MERCADO TOTAL')"""
COMPANY_TOTAL = (
    "(CASE WHEN pais = 'MX' THEN lob_l1_en <> 'Total Portfolio' ELSE is_total_lob END)"
)
IS_LOB_ROW = "(is_total_lob = false AND lob_l1_en <> 'Total Portfolio')"
