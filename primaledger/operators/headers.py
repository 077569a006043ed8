"""Resolve columns by header when spelling and column order vary between files.

Headers are matched once per file, against an array of header strings. The result is a struct of positions used
to index the body rows, which are also arrays.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.formulas import literal, quoted
from primaledger.operators.rows import with_columns_evaluated_once


def exact_match_pattern(*spellings: str) -> str:
    """Build a regex that matches headers equal to any of ``spellings``."""
    return r"^(?:" + "|".join(rf"\Q{spelling}\E" for spelling in spellings) + r")\z"


def _header_index_sql(pattern: str) -> str:
    """Build SQL for the index of the first header matching ``pattern``, or -1 if none matches."""
    return f"int(array_position(transform(header, text -> text RLIKE {literal(pattern)}), true) - 1)"


@dataclass(frozen=True)
class HeaderRules:
    """Rules for locating the expected columns in a file's header row.

    ``patterns`` maps each column to a regular expression. The column resolves to the first header that contains
    a match after ``normalise`` is applied. All columns are required unless listed in ``optional``.
    """

    patterns: Mapping[str, str]
    normalise: Callable[[Column], Column] = lambda header: header
    optional: tuple[str, ...] = ()

    def locate(self, files: DataFrame) -> DataFrame:
        """Normalise ``header``, then add column positions in ``at`` and unmatched required columns in ``missing``."""
        positions = ", ".join(
            f"{_header_index_sql(pattern)} AS {quoted(name)}"
            for name, pattern in self.patterns.items()
        )
        required = [name for name in self.patterns if name not in self.optional]
        missing_names = (
            F.expr(f"IF(at.{name} >= 0, NULL, '{name}')") for name in required
        )
        normalised = with_columns_evaluated_once(
            files, header=F.transform("header", lambda header: self.normalise(header))
        )
        return with_columns_evaluated_once(
            normalised, at=f"struct({positions})"
        ).withColumn("missing", F.concat_ws(", ", *missing_names))

    def accept(self, files: DataFrame) -> DataFrame:
        """Return the files that have every required column, with the column positions in ``at``."""
        return self.locate(files).filter("missing = ''").drop("missing")


def field(name: str, row_col: str = "cells") -> Column:
    """Return a body row's value for a located column, or null if it is missing from the row or the file."""
    return F.get(row_col, f"at.{name}")
