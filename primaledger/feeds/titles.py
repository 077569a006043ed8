"""Extract reporting dates from the Spanish subtitles of Argentine and Peruvian workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.dates import spanish_date
from primaledger.functions.lookups import first_match
from primaledger.operators.rows import with_columns_evaluated_once

DATED_FEEDS = ("ar_statements", "pe_statements", "pe_premiums")
TITLE_CELL_FILTER = "row_no = 1 AND col_no = 0"


def is_index_sheet() -> Column:
    """Check whether a sheet is an Argentine workbook's table of contents, spelt ``Indice`` or ``Índice``."""
    return F.col("sheet").rlike("(?i)ndice")


def extract_workbook_dates(cells: DataFrame) -> DataFrame:
    """Return one row per workbook, with ``date_text`` from row 1, column 0 and the parsed ``fecha_corte``.

    Depending on the feed, the cell is read from the first index sheet, ``P001`` (falling back to ``P002``), or
    ``P008``. If the preferred sheet exists but the cell is empty, no other sheet is tried.
    """
    sheets = cells.filter(F.col("feed").isin(*DATED_FEEDS)).selectExpr(
        "file_path",
        "feed",
        "sheet",
        "sheet_idx",
        f"IF({TITLE_CELL_FILTER}, cell_text, NULL) AS date_text",
    )
    preference = first_match(
        [
            (F.expr("feed = 'ar_statements'") & is_index_sheet(), F.col("sheet_idx")),
            (F.expr("feed = 'pe_statements' AND sheet = 'P001'"), 0),
            (F.expr("feed = 'pe_statements' AND sheet = 'P002'"), 1),
            (F.expr("feed = 'pe_premiums' AND sheet = 'P008'"), 0),
        ]
    )
    sort_key = F.when(
        F.isnotnull("preference"), F.struct("preference", F.isnull("date_text"))
    )
    grouped_by_file = (
        sheets.distinct()
        .withColumn("preference", preference)
        .groupBy("file_path", "feed")
    )
    date_texts = grouped_by_file.agg(F.min_by("date_text", sort_key).alias("date_text"))
    return with_columns_evaluated_once(
        date_texts, fecha_corte=spanish_date("date_text")
    )
