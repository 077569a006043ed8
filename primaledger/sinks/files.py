"""CSV and JSON exports for consumers outside Spark.

Each output is a separate file or folder, and a write overwrites only that output.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primaledger import storage
from primaledger.functions.formulas import quoted

# RFC 4180 quoting. Spark's defaults would trim text and escape quotes with a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _nan_to_null(df: DataFrame) -> DataFrame:
    double_columns = (name for name, data_type in df.dtypes if data_type == "double")
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in double_columns}
    )


def _uncompressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(maxRecordsPerFile=0, compression="none")


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write CSV with a header. Nulls, NaNs and empty strings are all written as empty fields."""
    _nan_to_null(df).write.csv(
        f"{folder}/{name}", mode="overwrite", emptyValue="", **CSV_OPTIONS
    )


def write_csv_file(df: DataFrame, path: str) -> None:
    """Like ``write_csv``, but merge the part files into one file that replaces the old one only when complete."""
    csv.writer(header := io.StringIO(), lineterminator="\n").writerow(df.columns)
    with storage.one_file(df.sparkSession, path) as parts_folder:
        _uncompressed_writer(_nan_to_null(df)).csv(
            parts_folder, emptyValue="", **CSV_OPTIONS | {"header": False}
        )
        storage.create_text(df.sparkSession, f"{parts_folder}/head", header.getvalue())


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read CSV output written by ``write_csv``."""
    return spark.read.csv(
        f"{folder}/{name}", schema, multiLine=True, mode="FAILFAST", **CSV_OPTIONS
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write a single JSON Lines file, keeping null fields. It replaces the old file only when complete."""
    with storage.one_file(df.sparkSession, path) as parts_folder:
        _uncompressed_writer(df).json(parts_folder, ignoreNullFields=False)


def write_lines(lines: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Sort in parallel and write the ``text`` column to one file that replaces the old one only when complete."""
    with storage.one_file(lines.sparkSession, path) as parts_folder:
        _uncompressed_writer(lines.orderBy(*order_by).select("text")).text(parts_folder)
