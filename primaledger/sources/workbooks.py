"""Read XLSX workbooks as a cell table or as rows with a header. Each file is parsed once, without a shuffle."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from primaledger.functions.lookups import first_match
from primaledger.operators.headers import HeaderRules
from primaledger.sources import xlsx

# Pickle the parser module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_BLOCK_SCHEMA = """
    file_path string, feed string, sheet string, sheet_idx int, block_no int, header array<string>,
    rows array<struct<row_no: int, cell_text: array<string>, cell_num: array<double>>>, error string
"""


def read_sheets(
    files_df: DataFrame, sheets: Collection[str | int] | None = None
) -> DataFrame:
    """Read all sheets, or those selected by name or index, as blocks of rows. A corrupt file yields an ``error`` row."""
    schema = StructType.fromDDL(SHEET_BLOCK_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths, feeds, payloads in (batch.columns for batch in batches):
            rows, n_cells = [], 0
            for path, feed, payload in zip(
                paths.to_pylist(), feeds.to_pylist(), payloads
            ):
                for block in xlsx.parse_sheet_blocks(payload.as_py() or b"", sheets):
                    rows.append((path, feed, *block))
                    n_cells += xlsx.cell_count(block)
                    if n_cells >= xlsx.CELLS_PER_BLOCK:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, n_cells = [], 0
            if rows:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.select("file_path", "feed", "payload").mapInArrow(
        parse_batches, schema
    )


def extract_cells(blocks_df: DataFrame) -> DataFrame:
    """Explode sheet blocks into one row per non-empty cell."""
    return (
        blocks_df.select("file_path", "feed", "sheet", "sheet_idx", F.inline("rows"))
        .select(
            "*",
            F.posexplode(F.arrays_zip("cell_text", "cell_num")).alias("col_no", "cell"),
        )
        .select("file_path", "feed", "sheet", "sheet_idx", "row_no", "col_no", "cell.*")
        .where("cell_text IS NOT NULL OR cell_num IS NOT NULL")
    )


def find_unreadable_files(blocks_df: DataFrame) -> DataFrame:
    """Return reject records for files whose sheets could not be read."""
    return blocks_df.where("error IS NOT NULL").selectExpr(
        "file_path", "'unreadable' AS reason", "error AS detail"
    )


def find_files_without_cells(blocks_df: DataFrame) -> DataFrame:
    """Return reject records, including the feed, for readable files whose requested sheets are missing or empty."""
    return blocks_df.where("sheet IS NULL AND error IS NULL").selectExpr(
        "file_path", "feed", "'missing_sheet' AS reason"
    )


def read_sheet_with_header(
    files_df: DataFrame, sheet: str | int, rules: HeaderRules
) -> DataFrame:
    """Read the data rows of one sheet per workbook as ``row_no``, ``cells`` and the column positions ``at``.

    A rejected file yields a single row with a ``reason`` and ``detail`` instead.
    """
    reason = first_match(
        [
            (F.isnotnull("error"), "unreadable"),
            (F.isnull("sheet"), "missing_sheet"),
            (F.col("missing") != "", "missing_columns"),
        ]
    )
    detail = F.coalesce(
        "error", F.when(F.isnull("sheet"), str(sheet)), F.expr("nullif(missing, '')")
    )
    validation_df = rules.locate(read_sheets(files_df, [sheet])).withColumns(
        {"reason": reason, "detail": detail}
    )
    # For a rejected sheet, keep only the first block and drop its rows.
    rows_df = validation_df.where("reason IS NULL OR block_no = 0").select(
        "file_path",
        "feed",
        "reason",
        "detail",
        "at",
        F.inline_outer(F.expr("IF(reason IS NULL, rows, NULL)")),
    )
    return rows_df.where("row_no > 0 OR reason IS NOT NULL").select(
        "file_path",
        "feed",
        "reason",
        "detail",
        "at",
        "row_no",
        F.arrays_zip("cell_text", "cell_num").alias("cells"),
    )
