"""Peru: monthly statements with three columns per company, and an annual bulletin of premiums by line of business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.feeds.titles import TITLE_CELL_FILTER, extract_workbook_dates
from primaledger.functions.dates import spanish_date
from primaledger.functions.lookups import lookup
from primaledger.functions.text import stripped, trimmed
from primaledger.operators import grid
from primaledger.operators.grid import FILE_KEYS, SHEET_KEYS
from primaledger.operators.ranking import forward_fill
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    alias_columns,
    unnest,
)

STATEMENTS = "pe_statements"
PREMIUMS_FEED = "pe_premiums"
STATEMENT_SHEETS = {"P001": "balance_general", "P002": "estado_resultados"}
PREMIUM_SHEET = "P008"

COMPANY_ROW = 4
CURRENCY_ROW = 5
# Prefixes that identify the footnotes below a table.
STATEMENT_FOOTNOTE_PATTERN = r"(?i)^(?:[0-9]+/|mediante|a partir)"
PREMIUM_FOOTNOTE_PATTERN = r"(?i)^(?:[0-9]+[/)]|\*|mediante|a partir)"


def _filter_statement_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(
        (F.col("feed") == STATEMENTS) & F.col("sheet").isin(*STATEMENT_SHEETS)
    )


def _filter_premium_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(f"feed = '{PREMIUMS_FEED}' AND sheet = '{PREMIUM_SHEET}'")


def _extract_feed_dates(cells: DataFrame, feed: str) -> DataFrame:
    return extract_workbook_dates(cells.filter(F.col("feed") == feed))


def _is_footnote(pattern: str, below: int) -> Column:
    return F.expr(f"col_no = 0 AND row_no > {below}") & stripped("cell_text").rlike(
        pattern
    )


def _extract_labelled_rows(
    body: DataFrame, layouts: DataFrame, sheet_keys: list[str]
) -> DataFrame:
    """Return the rows above the footnotes that have a ``cuenta`` label, joined to their sheet's layout."""
    return grid.body_rows(body, layouts, sheet_keys, cuenta=grid.text_at(0)).filter(
        "cuenta IS NOT NULL"
    )


def _detect_statement_blocks(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its first footnote row and ``blocks`` of company name and total column index."""
    is_company_row = F.col("row_no") == COMPANY_ROW
    is_total = F.expr(f"row_no = {CURRENCY_ROW} AND col_no >= 2") & (
        stripped("cell_text") == "TOTAL"
    )
    is_footnote = _is_footnote(STATEMENT_FOOTNOTE_PATTERN, below=CURRENCY_ROW)
    company_name = F.nullif(trimmed("cell_text"), F.lit("Activo"))

    def build_block(total_col: Column) -> Column:
        name_cell = F.coalesce(
            *(grid.cell_at(total_col - offset, "names") for offset in (2, 1, 0))
        )
        clean_name = F.regexp_replace(
            stripped(name_cell["cell_text"]), r"(?U)\s*[0-9]+/\z", ""
        )
        return F.struct(*alias_columns(total_col=total_col, empresa=clean_name))

    sheets = (
        _filter_statement_sheets(cells)
        .filter((is_company_row & company_name.isNotNull()) | is_total | is_footnote)
        .groupBy(*SHEET_KEYS)
        .agg(
            grid.collect_cells(is_company_row).alias("names"),
            F.expr(
                f"collect_list(IF(row_no = {CURRENCY_ROW}, col_no, NULL)) AS total_cols"
            ),
            grid.first_row(F.col("row_no") > CURRENCY_ROW).alias("footer_row"),
        )
    )
    blocks = F.filter(
        F.transform("total_cols", build_block), lambda block: block["empresa"] != ""
    )
    return with_columns_evaluated_once(
        sheets, names=grid.index_by_column("names")
    ).select(*SHEET_KEYS, "footer_row", blocks.alias("blocks"))


def detect_company_blocks(cells: DataFrame) -> DataFrame:
    """Locate each company's domestic currency, foreign currency and total columns.

    Each ``TOTAL`` header ends a three-column block. The company name may appear above any of the three and may end
    with a footnote marker. Blocks without a name are dropped.
    """
    blocks = unnest(_detect_statement_blocks(cells), "blocks")
    return blocks.selectExpr(
        *SHEET_KEYS,
        "total_col",
        "total_col - 2 AS mn_col",
        "total_col - 1 AS me_col",
        "empresa",
    )


def statement_layouts(cells: DataFrame) -> DataFrame:
    """Return one layout row per statement sheet, excluding workbooks with no reporting date."""
    dates = (
        _extract_feed_dates(cells, STATEMENTS)
        .select("file_path", "fecha_corte")
        .dropna()
    )
    return _detect_statement_blocks(cells).join(dates, "file_path")


def statements(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the three amounts, in thousands of soles, for each labelled row and company, even if all are null."""
    accounts = _extract_labelled_rows(
        _filter_statement_sheets(cells).filter(f"row_no > {CURRENCY_ROW}"),
        layouts,
        SHEET_KEYS,
    )
    amount_positions = {
        "mn": "total_col - 2",
        "me": "total_col - 1",
        "total": "total_col",
    }
    return unnest(accounts, "blocks").select(
        "file_path",
        lookup("sheet", STATEMENT_SHEETS).alias("hoja"),
        "row_no",
        "total_col",
        "fecha_corte",
        *alias_columns(anio=F.year("fecha_corte"), mes=F.month("fecha_corte")),
        "empresa",
        "cuenta",
        *(
            grid.parse_cell_number(grid.cell_at(F.expr(position))).alias(name)
            for name, position in amount_positions.items()
        ),
    )


def statement_rejects(cells: DataFrame) -> DataFrame:
    """Return the statement workbooks that have no reporting date."""
    undated_files = _extract_feed_dates(cells, STATEMENTS).filter("fecha_corte IS NULL")
    return undated_files.selectExpr(
        "file_path", "'undated' AS reason", "date_text AS detail"
    )


def detect_premium_layouts(cells: DataFrame) -> DataFrame:
    """Return one row per dated bulletin with its first footnote row and company ``columns``.

    Total columns and memo columns, which have a note in parentheses, are excluded.
    """
    company_name = trimmed("cell_text")
    is_company = F.expr(
        f"row_no = {COMPANY_ROW} AND col_no >= 1"
    ) & ~company_name.rlike(r"(?i)^total|\(")
    is_footnote = _is_footnote(PREMIUM_FOOTNOTE_PATTERN, below=COMPANY_ROW)
    is_title = F.expr(TITLE_CELL_FILTER)
    sheets = (
        _filter_premium_sheets(cells)
        .filter(is_title | is_company | is_footnote)
        .groupBy(*FILE_KEYS)
        .agg(
            F.max(F.when(is_title, F.col("cell_text"))).alias("title"),
            F.collect_list(
                F.when(
                    F.col("col_no") >= 1,
                    F.struct("col_no", company_name.alias("empresa")),
                )
            ).alias("columns"),
            grid.first_row(F.col("row_no") > COMPANY_ROW).alias("footer_row"),
        )
    )
    return (
        with_columns_evaluated_once(sheets, fecha_corte=spanish_date("title"))
        .filter("fecha_corte IS NOT NULL")
        .drop("title")
    )


def parse_premiums(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse premiums, in thousands of soles, by company and account, with headings in ``lob_l1`` and ``lob_l2``.

    A labelled row with no amounts is a heading and is forward-filled. It is level 1 if it is uppercase or starts with
    ``RAMOS`` or ``TOTAL``, and level 2 otherwise. A level 1 heading resets the current level 2 heading.
    """

    def with_amount(column: Column) -> Column:
        return column.withField(
            "valor", grid.parse_cell_number(grid.cell_at(column["col_no"]))
        )

    amounts = F.filter(
        F.transform("columns", with_amount), lambda entry: entry["valor"].isNotNull()
    )
    rows = _extract_labelled_rows(
        _filter_premium_sheets(cells).filter(f"row_no > {COMPANY_ROW}"),
        layouts,
        FILE_KEYS,
    )
    labelled_rows = with_columns_evaluated_once(rows, figures=amounts).select(
        "file_path", "row_no", "fecha_corte", "cuenta", "figures"
    )
    is_top_level = "upper(cuenta) = cuenta OR cuenta RLIKE '^(RAMOS|TOTAL)'"
    rows_with_headings = labelled_rows.selectExpr(
        "*",
        f"IF(size(figures) = 0 AND ({is_top_level}), cuenta, NULL) AS lob_l1",
        f"IF(size(figures) = 0, IF({is_top_level}, '', cuenta), NULL) AS lob_l2",
    )
    filled_rows = forward_fill(
        rows_with_headings, FILE_KEYS, "row_no", ["lob_l1", "lob_l2"]
    )
    return unnest(filled_rows, "figures").selectExpr(
        "file_path",
        "row_no",
        "col_no",
        "fecha_corte",
        "year(fecha_corte) AS anio",
        "empresa",
        "lob_l1",
        "nullif(lob_l2, '') AS lob_l2",
        "cuenta",
        "valor",
    )


def find_premium_rejects(cells: DataFrame) -> DataFrame:
    """Return the bulletins that are missing the premium sheet or a reporting date."""
    sheets = _filter_premium_sheets(cells).select(*SHEET_KEYS).distinct()
    undated_files = (
        _extract_feed_dates(cells, PREMIUMS_FEED)
        .filter("fecha_corte IS NULL")
        .join(sheets, "file_path", "left")
    )
    return undated_files.selectExpr(
        "file_path",
        "IF(sheet IS NULL, 'missing_sheet', 'undated') AS reason",
        f"IF(sheet IS NULL, '{PREMIUM_SHEET}', date_text) AS detail",
    )
