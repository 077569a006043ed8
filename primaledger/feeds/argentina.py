"""Argentina: quarterly statement workbooks and quarterly CSV files of balances by line of business."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primaledger.domain.lines import ARGENTINE_PREFIXES, GENERAL
from primaledger.feeds.titles import is_index_sheet, extract_workbook_dates
from primaledger.functions.dates import iso_date, quarter_end
from primaledger.functions.lookups import first_match
from primaledger.functions.numbers import to_number, to_whole
from primaledger.functions.text import (
    null_if_empty,
    collapse_whitespace,
    stripped,
    trimmed,
)
from primaledger.operators import grid
from primaledger.operators.grid import SHEET_KEYS
from primaledger.operators.headers import HeaderRules, exact_match_pattern, field
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import keep_first
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    with_columns,
    alias_columns,
    require_columns,
)
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.schemas import AR_BALANCE_COLUMNS

STATEMENTS_FEED = "ar_statements"
BALANCES_FEED = "ar_balances"

# Maps sheet-name substrings to statement types. The first rule whose substrings all match applies.
STATEMENT_NAMES = (
    (("Act", "Pas"), "activo_pasivo_pn"),
    (("EDR",), "estado_resultados"),
    (("Financiero",), "resultado_financiero"),
    (("Seg", "Directos"), "resultado_tecnico_seg_directos"),
    (("cnico",), "resultado_tecnico"),
)
SECTION_TITLE_ROW = 2
FIRST_VALUE_COLUMN = 3

BALANCE_HEADERS = HeaderRules(
    {name: exact_match_pattern(name) for name in AR_BALANCE_COLUMNS},
    normalise=lambda header: F.lower(stripped(header)),
)
BALANCE_KEY = ["cia_id", "fecha_corte", "subramo_id", "cuenta_id"]
DEDUP_ORDER = ["file_path", "line_no"]


def _filter_statement_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("feed") == STATEMENTS_FEED)


def _filter_data_sheets(sheets: DataFrame) -> DataFrame:
    return (
        with_columns_evaluated_once(sheets, is_index=is_index_sheet())
        .filter("NOT is_index")
        .drop("is_index")
    )


def _locate_headers(cells: DataFrame) -> DataFrame:
    """Find each sheet's first data row (company 1) and its header row, which starts with a label like ``N°``."""
    in_first_column = F.col("col_no") == 0
    is_first_company = in_first_column & (
        grid.parse_cell_number(grid.current_cell()).try_cast("bigint") == 1
    )
    is_header_marker = in_first_column & stripped("cell_text").rlike(r"(?s)^N.{0,2}\z")
    agg_exprs = alias_columns(
        first_data_row=grid.first_row(is_first_company),
        marked_row=grid.first_row(is_header_marker),
        last_col=F.max("col_no"),
    )
    return (
        _filter_data_sheets(cells.groupBy(*SHEET_KEYS).agg(*agg_exprs))
        .filter("first_data_row IS NOT NULL")
        .withColumn(
            "header_row",
            F.expr("coalesce(marked_row, greatest(first_data_row - 1, 0))"),
        )
    )


def extract_sheet_headers(cells: DataFrame) -> DataFrame:
    """Assign a unique ``column_name`` to each column of every sheet that lists companies.

    Blank headers fall back to the section title above, then to ``col_<number>``. Duplicates get ``_2``, ``_3``, etc.
    """
    cells = _filter_statement_cells(cells)
    header_positions = with_columns(
        _locate_headers(cells),
        title_row=f"greatest(header_row - 1, {SECTION_TITLE_ROW})",
    )
    # The first data row always has cells, so including it keeps sheets with no header in the join result.
    row_keys = with_columns(
        header_positions,
        row_no="explode(array_distinct(array(header_row, title_row, first_data_row)))",
    )
    agg_exprs = {
        name: grid.collect_cells(F.expr(f"row_no = {name}_row"))
        for name in ("header", "title")
    }
    header_rows = (
        join_per_key(cells, row_keys, [*SHEET_KEYS, "row_no"])
        .groupBy(*SHEET_KEYS, "header_row", "first_data_row", "last_col")
        .agg(*alias_columns(**agg_exprs))
        .withColumns({name: grid.index_by_column(name) for name in agg_exprs})
    )
    header_text = F.coalesce(*(grid.text_at("col_no", name) for name in agg_exprs))
    columns = header_rows.withColumn(
        "col_no", F.expr("explode(sequence(0, last_col))")
    ).select(
        *SHEET_KEYS,
        "col_no",
        "header_row",
        "first_data_row",
        F.coalesce(
            collapse_whitespace(header_text), F.expr("concat('col_', col_no)")
        ).alias("name"),
    )
    occurrence = F.row_number().over(
        Window.partitionBy(*SHEET_KEYS, "name").orderBy("col_no")
    )
    return columns.withColumn(
        "column_name", F.concat_ws("_", "name", F.nullif(occurrence, F.lit(1)))
    ).drop("name")


def detect_statement_layouts(cells: DataFrame) -> DataFrame:
    """Return one row per sheet that lists companies in a dated workbook, with its value ``columns``."""
    is_value_column = (F.col("col_no") >= FIRST_VALUE_COLUMN) & ~F.col(
        "column_name"
    ).startswith("col_")
    value_column = F.when(
        is_value_column, F.expr("struct(col_no, column_name AS cuenta)")
    )
    sheets = (
        extract_sheet_headers(cells)
        .groupBy(*SHEET_KEYS, "first_data_row")
        .agg(F.collect_list(value_column).alias("columns"))
    )
    dates = extract_workbook_dates(_filter_statement_cells(cells)).select(
        "file_path", "fecha_corte"
    )
    rules = [
        (
            F.expr(
                " AND ".join(
                    f"contains(sheet, '{substring}')" for substring in substrings
                )
            ),
            statement_name,
        )
        for substrings, statement_name in STATEMENT_NAMES
    ]
    statement_type = first_match(rules, default=F.translate(F.lower("sheet"), " ", "_"))
    return sheets.join(dates.dropna(), "file_path").withColumn("hoja", statement_type)


def parse_statements(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot statements to one row per company and account, dropping companies with no number, name or values."""
    label_columns = {
        "nro": grid.parse_cell_number(grid.cell_at(0)).try_cast("bigint"),
        "nj": grid.text_at(1),
        "empresa": grid.text_at(2),
    }
    companies = (
        grid.body_rows(
            _filter_statement_cells(cells), layouts, SHEET_KEYS, **label_columns
        )
        .filter("row_no >= first_data_row AND nro >= 1 AND empresa IS NOT NULL")
        .filter(
            F.exists(
                "columns", lambda column: grid.cell_at(column["col_no"]).isNotNull()
            )
        )
    )
    return grid.melt_rows(
        companies, *SHEET_KEYS, "row_no", "fecha_corte", "hoja", *label_columns
    ).selectExpr(
        *SHEET_KEYS,
        "row_no",
        "col_no",
        "fecha_corte",
        "year(fecha_corte) AS anio",
        "IF(month(fecha_corte) IN (3, 6, 9, 12), quarter(fecha_corte), 0) AS trimestre",
        *label_columns,
        "hoja",
        "cuenta",
        "valor",
    )


def find_statement_rejects(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return rejects for undated workbooks and for sheets in dated workbooks that list no companies."""
    dates = extract_workbook_dates(_filter_statement_cells(cells))
    data_sheets = _filter_data_sheets(
        _filter_statement_cells(cells).select(*SHEET_KEYS).distinct()
    ).join(layouts, SHEET_KEYS, "left")
    skipped_sheets = data_sheets.filter("first_data_row IS NULL").select(
        F.col("file_path").alias("holder"), "sheet"
    )
    return (
        dates.join(
            skipped_sheets,
            F.expr("holder = file_path AND fecha_corte IS NOT NULL"),
            "left",
        )
        .filter("fecha_corte IS NULL OR sheet IS NOT NULL")
        .selectExpr(
            "file_path",
            "IF(sheet IS NULL, 'undated', 'sheet_without_companies') AS reason",
            "coalesce(sheet, date_text) AS detail",
        )
    )


def balance_records(files: CsvFiles) -> DataFrame:
    """Read the eight columns of landed balance files as untrimmed strings, with each file's ``encoding``."""
    fields = (
        null_if_empty(field(name, "fields")).alias(name) for name in AR_BALANCE_COLUMNS
    )
    return files.records(BALANCE_HEADERS).select(
        "file_path", F.col("line_no").cast("int"), "encoding", *fields
    )


def typed_balances(records: DataFrame) -> DataFrame:
    """Cast balance records and add quarter-end dates and line-of-business categories. Supports streaming input.

    Drops undated records and records with no line-of-business code, which are totals of the coded records.
    """
    cleaned = with_columns_evaluated_once(
        require_columns(records, [*DEDUP_ORDER, *AR_BALANCE_COLUMNS]),
        fecha_corte=quarter_end(iso_date("indice_tiempo")),
        cia_id=to_whole("cia_id"),
        empresa=trimmed("cia_denominacion"),
        subramo_id=trimmed("subramo_id"),
        subramo=trimmed("subramo_descripcion"),
        cuenta_id=trimmed("cuenta_id"),
        cuenta=trimmed("cuenta_descripcion"),
        importe=to_number("importe"),
    )
    lob_rules = [
        (F.col("subramo").startswith(prefix), category)
        for prefix, category in ARGENTINE_PREFIXES.items()
    ]
    return cleaned.filter("fecha_corte IS NOT NULL AND subramo_id IS NOT NULL").select(
        "fecha_corte",
        *alias_columns(anio=F.year("fecha_corte"), trimestre=F.quarter("fecha_corte")),
        "cia_id",
        "empresa",
        "subramo_id",
        "subramo",
        first_match(lob_rules, default=GENERAL).alias("lob_l1_en"),
        "cuenta_id",
        "cuenta",
        "importe",
        *DEDUP_ORDER,
    )


def deduplicate_filings(balances: DataFrame) -> DataFrame:
    """Keep the first record per quarter, company, line of business and account, by file path and line number."""
    return keep_first(balances, BALANCE_KEY, DEDUP_ORDER)


def parse_balances(records: DataFrame) -> DataFrame:
    """Return one amount in pesos per quarter, company, line of business and account."""
    return deduplicate_filings(typed_balances(records)).drop(*DEDUP_ORDER)
