"""Chile: one statement workbook per quarter and company type, with a row per company and a column per account."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.dates import closing_date, month_start
from primaledger.functions.text import regexp_extract_or_null, file_name, trimmed
from primaledger.operators import grid
from primaledger.operators.ranking import keep_first
from primaledger.operators.rows import with_columns_evaluated_once, alias_columns
from primaledger.operators.vocabulary import with_accounts

STATEMENTS = "cl_statements"
# Company types mapped to their codes in file names.
COMPANY_TYPES = {"generales": "sg", "vida": "sv"}
FILE_NAME_PATTERN = r"^cmf_fecu_(sg|sv)_([0-9]{4})Q([1-4])\.xls\z"

HEADER_ROW = 5
FIRST_ACCOUNT_COLUMN = 4
ROWS_PER_MASK = 62
ACCOUNT_HEADER_PATTERN = r"(?sU)^([0-9]+(?:\.[0-9]+){3})\s+(.*)"

DEDUP_KEY = ["rut", "fecha_corte", "cuenta"]
# Deduplication prefers general insurers' workbooks, then the latest workbook by file name.
FILING_ORDER = ["precedence DESC", "file_path", "col_no", "row_no"]


def company_type_from_file_name() -> Column:
    """Return the company type code from the file name, or null if it doesn't match ``FILE_NAME_PATTERN``."""
    return regexp_extract_or_null(file_name(), FILE_NAME_PATTERN)


def quarter_end_from_file_name() -> Column:
    """Return the quarter-end date from the file name, or null if it doesn't match ``FILE_NAME_PATTERN``."""
    year, quarter = (
        regexp_extract_or_null(file_name(), FILE_NAME_PATTERN, group).try_cast("int")
        for group in (2, 3)
    )
    return F.last_day(month_start(year, quarter * 3))


def filter_by_company_types(
    cells: DataFrame, company_types: Collection[str]
) -> DataFrame:
    """Keep cells from workbooks whose file name contains the code of one of ``company_types``."""
    codes = "|".join(COMPANY_TYPES[name] for name in company_types)
    return cells.filter(file_name().rlike(f"_(?:{codes})_"))


def _filter_first_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(f"feed = '{STATEMENTS}' AND sheet_idx = 0")


def statement_layouts(
    cells: DataFrame, account_map: DataFrame | None = None
) -> DataFrame:
    """Return one row per workbook that has a header, with its account ``columns`` and the row of its footer total.

    A header like ``5.31.11.10 Prima directa`` is split into code and description. Any other header is used as both.
    If ``account_map`` is given, only the columns of mapped accounts are included.
    """
    in_header = F.col("row_no") == HEADER_ROW
    header = trimmed("cell_text")
    account_code = F.regexp_replace(header, ACCOUNT_HEADER_PATTERN, "$1")
    account_fields = alias_columns(
        cuenta=account_code,
        descripcion=F.regexp_replace(header, ACCOUNT_HEADER_PATTERN, "$2"),
    )
    is_account = (
        in_header & (F.col("col_no") >= FIRST_ACCOUNT_COLUMN) & header.isNotNull()
    )
    is_total = ~in_header & F.expr(
        "contains(cell_text, 'Total') AND contains(cell_text, 'Seguros')"
    )
    label_cells = _filter_first_sheets(cells).filter(
        f"row_no = {HEADER_ROW} OR (row_no > {HEADER_ROW} AND col_no = 0)"
    )
    if account_map is not None:
        label_cells = with_accounts(
            label_cells, account_map, "cl", F.when(is_account, account_code)
        )
        is_account &= F.isnotnull("cuenta_code")
    return (
        label_cells.groupBy("file_path")
        .agg(
            F.collect_list(
                F.when(is_account, F.struct("col_no", *account_fields))
            ).alias("columns"),
            grid.last_row(is_total).alias("footer_row"),
            F.bool_or(in_header).alias("has_header"),
        )
        .filter("has_header")
    )


def extract_amounts(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract all reported amounts, in thousands of pesos, with the ``FILING_ORDER`` columns. Duplicates are kept."""
    label_columns = {
        "fecha_corte": closing_date(grid.cell_at(0)["cell_text"]),
        "rut": grid.text_at(1),
        "razon_social": grid.text_at(2),
        "tipo_compania": grid.text_at(3),
        "precedence": F.concat(file_name().contains("_sg_").cast("int"), file_name()),
    }
    body_rows = grid.body_rows(
        _filter_first_sheets(cells).filter(f"row_no > {HEADER_ROW}"),
        layouts,
        grid.FILE_KEYS,
        **label_columns,
    )
    companies = body_rows.filter("fecha_corte IS NOT NULL AND rut IS NOT NULL")
    return grid.melt_rows(companies, "file_path", "row_no", *label_columns).selectExpr(
        "fecha_corte",
        "year(fecha_corte) AS ano",
        "quarter(fecha_corte) AS trimestre",
        "rut",
        "razon_social",
        "tipo_compania",
        "cuenta",
        "descripcion",
        "valor",
        "precedence",
        "file_path",
        "col_no",
        "row_no",
    )


def statements(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one amount in thousands of pesos per date, tax ID and account, keeping the first by ``FILING_ORDER``."""
    deduplicated = keep_first(extract_amounts(cells, layouts), DEDUP_KEY, FILING_ORDER)
    return deduplicated.drop("precedence", "file_path", "col_no", "row_no")


def statement_rejects(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return rejects for workbooks with no header row."""
    files = cells.filter(F.col("feed") == STATEMENTS).select("file_path").distinct()
    files_without_header = files.join(layouts, "file_path", "left").filter(
        "has_header IS NULL"
    )
    return files_without_header.selectExpr(
        "file_path",
        "'no_header_row' AS reason",
        f"'row {HEADER_ROW} is empty' AS detail",
    )


def count_reporting_companies(cells: DataFrame, enough: int) -> DataFrame:
    """Count the leading company rows in each workbook with a standard file name, to detect incomplete quarters.

    ``n_companies`` counts rows after the header, stopping at a missing tax ID or a total, and is capped at ``enough``.
    Rows are encoded in a bitmask so that a single aggregation suffices: the count is the index of the first unset bit.
    """

    def build_first_gap_sql(offset: int) -> str:
        start_row = HEADER_ROW + 1 + offset
        in_mask_range = f"sheet_idx = 0 AND row_no BETWEEN {start_row} AND {start_row + ROWS_PER_MASK - 1}"
        tax_id_mask, total_mask = (
            f"bit_or(IF({in_mask_range} AND {condition}, shiftleft(1L, row_no - {start_row}), 0L))"
            for condition in (
                "col_no = 1",
                "col_no = 0 AND contains(cell_text, 'Total')",
            )
        )
        company_mask = f"({tax_id_mask} & ~{total_mask})"
        return f"{offset} + nullif(bit_count({company_mask} & ~({company_mask} + 1)), {ROWS_PER_MASK})"

    count_sql = f"least({enough}, {', '.join(map(build_first_gap_sql, range(0, max(enough, 1), ROWS_PER_MASK)))}) AS n_companies"
    counts = (
        cells.filter(F.col("feed") == STATEMENTS)
        .groupBy("file_path")
        .agg(F.expr(count_sql))
    )
    return with_columns_evaluated_once(
        counts,
        company_type=company_type_from_file_name(),
        period_end=quarter_end_from_file_name(),
        n_companies="n_companies",
    )
