"""Mexico: policy counts, income statements and balance sheets, all in sheets with headers in row 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import ACCOUNT_COLUMNS
from primaledger.domain.countries import COUNTRIES, MXN_PER_USD
from primaledger.domain.lines import PORTFOLIO, SPANISH_NAMES
from primaledger.feeds import provider
from primaledger.functions.dates import iso_date, iso_or_day_first_date
from primaledger.functions.lookups import lookup
from primaledger.functions.text import fold_case_and_accents, stripped, trimmed
from primaledger.operators import grid
from primaledger.operators.headers import HeaderRules, exact_match_pattern, field
from primaledger.operators.rows import with_columns_evaluated_once, alias_columns
from primaledger.operators.vocabulary import with_accounts
from primaledger.sources import workbooks

POLICIES_FEED = "mx_policies"
RESULTS_FEED = "mx_results"
BALANCE_SHEET = "Balance General"

POLICY_HEADERS = HeaderRules(
    {
        name: exact_match_pattern(name)
        for name in (
            "FECHA_CORTE",
            "DESC_ENTIDADFEDERATIVA",
            "DESC_RAMO",
            "NUM_ASEG_VIG",
            "NUM_SIN",
        )
    }
)
RESULT_HEADERS = HeaderRules(
    {
        "fecha_corte": exact_match_pattern("fecha_corte", "fecha_de_corte"),
        "entidad": exact_match_pattern("entidad", "institucion"),
        **{
            name: exact_match_pattern(name)
            for name in (
                "id_nivel",
                "descripcion",
                "operacion",
                "importe",
                "desagregado",
            )
        },
    },
    normalise=lambda header: F.translate(
        fold_case_and_accents(stripped(header)), " ", "_"
    ),
    optional=("id_nivel", "desagregado"),
)
BALANCE_HEADERS = HeaderRules(
    {
        name: exact_match_pattern(name)
        for name in (
            "FECHA_CORTE",
            "NOMBRE_CORTO",
            "ID_NIVEL",
            "DESCRIPCION",
            "IMPORTE",
        )
    },
    normalise=stripped,
)


def _get_cell_text(column: str) -> Column:
    return field(column)["cell_text"]


def ingest_policies(files: DataFrame) -> DataFrame:
    """Read policies in force and claims by date, state and line of business, plus a ``reason`` row per rejected file.

    Returning both in one DataFrame lets a batch or streaming job extract each workbook once. Invalid values become
    null and their rows are kept.
    """
    rows = workbooks.read_sheet_with_header(
        files.filter(F.col("feed") == POLICIES_FEED), 0, POLICY_HEADERS
    )
    return rows.withColumn(
        "fecha_corte", iso_date(_get_cell_text("FECHA_CORTE"))
    ).select(
        "file_path",
        "row_no",
        "fecha_corte",
        *alias_columns(
            anio=F.year("fecha_corte"),
            trimestre=F.quarter("fecha_corte"),
            estado=trimmed(_get_cell_text("DESC_ENTIDADFEDERATIVA")),
            ramo=trimmed(_get_cell_text("DESC_RAMO")),
            num_asegurados=grid.parse_cell_integer(field("NUM_ASEG_VIG")),
            num_siniestros=grid.parse_cell_integer(field("NUM_SIN")),
        ),
        "reason",
        "detail",
    )


def aggregate_policies(policies: DataFrame) -> DataFrame:
    """Sum policies and claims by date, state and line of business, with source row and file counts."""
    return policies.groupBy("fecha_corte", "estado", "ramo").agg(
        *alias_columns(
            num_asegurados=F.sum("num_asegurados"),
            num_siniestros=F.sum("num_siniestros"),
            n_rows=F.count("*"),
            n_files=F.count_distinct("file_path"),
        )
    )


def _filter_result_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(f"feed = '{RESULTS_FEED}' AND sheet_idx = 0")


def _filter_balance_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(
        f"feed = '{provider.BALANCE_FEED}' AND sheet = '{BALANCE_SHEET}'"
    )


def _filter_mexican_files(files: DataFrame) -> DataFrame:
    return (
        with_columns_evaluated_once(
            files, is_mexican=provider.is_mexican_balance_file()
        )
        .filter("is_mexican")
        .drop("is_mexican")
    )


def _detect_layouts(sheets: DataFrame, rules: HeaderRules) -> DataFrame:
    headers = grid.sheet_rows(sheets.filter("row_no = 0"), grid.FILE_KEYS)
    return rules.locate(
        headers.selectExpr("file_path", "cells.cell_text AS header")
    ).drop("header")


def _extract_body_rows(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    return grid.body_rows(
        sheets.filter("row_no > 0"), layouts.filter("missing = ''"), grid.FILE_KEYS
    )


def _find_rejects(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    files = cells.select("file_path").distinct().join(layouts, "file_path", "left")
    return files.filter("missing IS DISTINCT FROM ''").selectExpr(
        "file_path",
        "IF(missing IS NULL, 'missing_sheet_or_header', 'missing_columns') AS reason",
        "missing AS detail",
    )


def detect_result_layouts(cells: DataFrame) -> DataFrame:
    """Detect each income statement's column positions and ``missing`` columns, accepting either header variant."""
    return _detect_layouts(_filter_result_sheets(cells), RESULT_HEADERS)


def parse_results(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse income statement rows as reported, keeping both the raw and the parsed date."""
    dated_rows = _extract_body_rows(_filter_result_sheets(cells), layouts).withColumns(
        {
            "fecha_corte_raw": _get_cell_text("fecha_corte"),
            "fecha_corte": iso_or_day_first_date(_get_cell_text("fecha_corte")),
        }
    )
    return dated_rows.select(
        "file_path",
        "row_no",
        "fecha_corte_raw",
        "fecha_corte",
        *alias_columns(
            anio_corte=F.year("fecha_corte"), trimestre_corte=F.quarter("fecha_corte")
        ),
        *(
            trimmed(_get_cell_text(name)).alias(name)
            for name in ("entidad", "id_nivel", "descripcion", "operacion")
        ),
        *(
            grid.parse_cell_number(field(name)).alias(name)
            for name in ("importe", "desagregado")
        ),
    )


def find_result_rejects(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the income statement files that are missing required columns."""
    return _find_rejects(cells.filter(F.col("feed") == RESULTS_FEED), layouts)


def detect_balance_layouts(cells: DataFrame) -> DataFrame:
    """Detect each balance sheet's column positions and ``missing`` columns."""
    return _filter_mexican_files(
        _detect_layouts(_filter_balance_sheets(cells), BALANCE_HEADERS)
    )


def balances(cells: DataFrame, layouts: DataFrame, account_map: DataFrame) -> DataFrame:
    """Convert year-end balance sheets, reported in millions of pesos, to the provider's balance ledger schema.

    A year with no exchange rate falls back to the latest rate, even if it predates all known rates.
    """
    mexico = COUNTRIES["MX"]
    parsed_rows = with_columns_evaluated_once(
        _extract_body_rows(_filter_balance_sheets(cells), layouts),
        empresa=trimmed(_get_cell_text("NOMBRE_CORTO")),
        periodo=iso_date(_get_cell_text("FECHA_CORTE")),
        cuenta_source=trimmed(_get_cell_text("DESCRIPCION")),
        level=grid.parse_cell_integer(field("ID_NIVEL")).cast("string"),
        valor_local=grid.parse_cell_amount(field("IMPORTE")) * 1e6,
    )
    fx_rate = lookup(
        F.year("periodo"), MXN_PER_USD, default=MXN_PER_USD[max(MXN_PER_USD)]
    )
    year_end_rows = parsed_rows.filter(
        "month(periodo) = 12 AND valor_local IS NOT NULL"
    ).withColumns(
        {
            "pais": F.lit("MX"),
            "regulador": F.lit(mexico.regulator),
            "moneda_local": F.lit(mexico.currency_local),
            "id_empresa": F.col("empresa"),
            "anio": F.year("periodo"),
            "lob_source": F.lit("TOTAL"),
            "lob_l1_en": F.lit(PORTFOLIO),
            "lob_l1_es": F.lit(SPANISH_NAMES[PORTFOLIO]),
            "is_total_lob": F.lit(True),
            "fx_rate": fx_rate,
            "valor": F.col("valor_local") / fx_rate,
        }
    )
    return with_accounts(year_end_rows, account_map, "mx_balance", "level").select(
        *provider.LEDGER_COLUMNS
    )


def find_balance_rejects(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the Mexican balance workbooks that are missing the balance sheet or required columns."""
    return _filter_mexican_files(
        _find_rejects(cells.filter(F.col("feed") == provider.BALANCE_FEED), layouts)
    )


def select_year_end_lines(income: DataFrame) -> DataFrame:
    """Map the classified income statement to ledger columns without double counting.

    Amounts are year to date, so only December is kept. Only top-level lines of business are included, excluding
    duplicate totals such as ``Vida Total``.
    """
    year_end_line_filter = "month(fecha_corte) = 12 AND lob_level_2_en IS NULL AND NOT contains(operacion_original, 'Total')"
    concept_columns = (
        "business_concept_code",
        "business_concept_group",
        "business_concept_en",
    )
    return income.filter(year_end_line_filter).selectExpr(
        "entidad AS empresa",
        "fecha_corte AS periodo",
        "anio_corte AS anio",
        "operacion_original AS lob_source",
        f"coalesce(lob_group_global, lob_level_1_en, '{PORTFOLIO}') AS lob_l1_en",
        f"coalesce(lob_level_1_es, '{SPANISH_NAMES[PORTFOLIO]}') AS lob_l1_es",
        "is_total AS is_total_lob",
        "descripcion_original AS cuenta_source",
        *(
            f"{source} AS {target}"
            for source, target in zip(concept_columns, ACCOUNT_COLUMNS)
        ),
        "importe AS valor",
    )
