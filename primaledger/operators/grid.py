"""Layout-aware spreadsheet parsing across all files at once.

The cell table has one row per non-empty cell: ``file_path, feed, sheet, sheet_idx, row_no, col_no, cell_text,
cell_num``, with zero-based positions. Every reader processes it in the same two steps:

1. Aggregate the header and label cells into one *layout* row per sheet.
2. Call ``body_rows`` to group the body cells by sheet row and join each row to its sheet's layout.

At most a few sheet rows are ever collected into a single value, and a row has at most 16,384 cells. A long sheet
is distributed across tasks like any other data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.numbers import (
    to_amount,
    to_number,
    to_whole,
    to_exact_integer,
)
from primaledger.functions.text import trimmed
from primaledger.operators.joins import join_per_key
from primaledger.operators.rows import with_columns_evaluated_once, unnest

FILE_KEYS = ["file_path"]
SHEET_KEYS = ["file_path", "sheet"]


def current_cell() -> Column:
    """Return the current row of the cell table as a struct."""
    return F.struct("col_no", "cell_text", "cell_num")


def cell_at(col_no: Column | str | int, cells: Column | str = "cells") -> Column:
    """Return the cell at ``col_no`` in a sheet row, or null if it is empty."""
    return F.get(cells, col_no)


def text_at(col_no: Column | str | int, cells: Column | str = "cells") -> Column:
    """Return the trimmed text at ``col_no`` in a sheet row, or null for a numeric cell."""
    return trimmed(cell_at(col_no, cells)["cell_text"])


def parse_cell_number(cell: Column) -> Column:
    """Return a numeric cell's value, or parse a text cell as a number."""
    return F.coalesce(cell["cell_num"], to_number(cell["cell_text"]))


def parse_cell_amount(cell: Column) -> Column:
    """Return a numeric cell's value, or parse a text cell as an amount in plain notation."""
    return F.coalesce(cell["cell_num"], to_amount(cell["cell_text"]))


def parse_cell_integer(cell: Column) -> Column:
    """Parse a cell as an integer, returning null if it has a fractional part."""
    return F.coalesce(to_exact_integer(cell["cell_num"]), to_whole(cell["cell_text"]))


def cell_to_string(cell: Column) -> Column:
    """Return a cell's text, or its number in plain decimal notation: ``2024``, not ``2024.0`` or ``2.024E3``."""
    number = cell["cell_num"]
    # The cast preserves every digit, but uses scientific notation for very large and very small numbers.
    number_str = F.regexp_replace(F.abs(number).cast("string"), r"\.0(?=E|$)", "")
    digits = F.replace(F.substring_index(number_str, "E", 1), F.lit("."))
    n_integer_digits = F.substring_index(number_str, "E", -1).try_cast("int") + 1
    zero = F.lit("0")
    decimal_str = (
        F.when(~number_str.contains("E"), number_str)
        .when(
            n_integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -n_integer_digits), digits),
        )
        .when(
            n_integer_digits >= F.length(digits), F.rpad(digits, n_integer_digits, zero)
        )
        .otherwise(F.overlay(digits, F.lit("."), n_integer_digits + 1, 0))
    )
    sign = F.when(F.abs(number) < float("inf"), F.when(number < 0, "-").otherwise(""))
    return F.coalesce(cell["cell_text"], F.concat(sign, decimal_str))


def collect_cells(condition: Column | None = None) -> Column:
    """Aggregate the cells matching ``condition`` into an array sorted by column. They should share one sheet row."""
    cell = current_cell() if condition is None else F.when(condition, current_cell())
    return F.sort_array(F.collect_list(cell))


def index_by_column(cells_col: str) -> Column:
    """Pad gaps in the collected cells with nulls, so that each array index equals the column number."""
    cells = F.col(cells_col)

    def left_pad_with_nulls(cell: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get(cells, index - 1)["col_no"] + 1, F.lit(0))
        return F.array_append(
            F.array_repeat(F.when(F.lit(False), cell), cell["col_no"] - gap_start), cell
        )

    has_gaps = F.try_element_at(cells, F.lit(-1))["col_no"] >= F.size(cells)
    return F.when(
        has_gaps, F.flatten(F.transform(cells, left_pad_with_nulls))
    ).otherwise(cells)


def first_row(condition: Column) -> Column:
    """Return an aggregate for the lowest ``row_no`` with a cell matching ``condition``."""
    return F.min(F.when(condition, F.col("row_no")))


def last_row(condition: Column) -> Column:
    """Return an aggregate for the highest ``row_no`` with a cell matching ``condition``."""
    return F.max(F.when(condition, F.col("row_no")))


def sheet_rows(cells: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Group cells by ``sheet_keys`` and ``row_no`` into non-empty rows, with ``cells`` indexed by column."""
    rows = cells.groupBy("row_no", *sheet_keys).agg(collect_cells().alias("cells"))
    return with_columns_evaluated_once(rows, cells=index_by_column("cells"))


def body_rows(
    cells: DataFrame, layouts: DataFrame, sheet_keys: Sequence[str], **labels: Column
) -> DataFrame:
    """Group ``cells`` into sheet rows, add the ``labels`` columns, and join each row to its sheet's layout.

    Sheets without a layout are dropped, as are rows at or after the layout's ``footer_row``, if it has one.
    """
    rows = sheet_rows(cells, sheet_keys)
    rows = join_per_key(
        with_columns_evaluated_once(rows, **labels) if labels else rows,
        layouts,
        sheet_keys,
    )
    return (
        rows.filter("footer_row IS NULL OR row_no < footer_row")
        if "footer_row" in layouts.columns
        else rows
    )


def melt_rows(rows: DataFrame, *labels: Column | str) -> DataFrame:
    """Unpivot to one row per sheet row and value column, with the cell's numeric value (or null) in ``valor``.

    ``rows`` must include the layout's ``columns``: structs of a ``col_no`` and the fields parsed from its headers.
    """
    melted = unnest(rows.select(*labels, "cells", "columns"), "columns")
    return melted.withColumn("valor", parse_cell_number(cell_at("col_no"))).drop(
        "cells"
    )
