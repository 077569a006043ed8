"""Load landed files as rows and validate them to separate filings from error pages."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from primaledger.functions.lookups import first_match, lookup

# Magic bytes of a ZIP container (XLSX) and of an OLE container (XLS).
ZIP_SIGNATURE = bytes.fromhex("504B0304")
OLE_SIGNATURE = bytes.fromhex("D0CF11E0")
SIGNATURES = {
    "ar_statements": ZIP_SIGNATURE,
    "pe_statements": OLE_SIGNATURE,
    "cl_statements": OLE_SIGNATURE,
}
MIN_BYTES = {"pe_statements": 5_000, "cl_statements": 10_000}
# Markers that the Chilean portal writes on its empty-result page and near the start of its custom export format.
CL_NO_DATA = "No se encuentran datos"
CL_EXPORT_MARKER = "SGFECUB"
CL_EXPORT_MARKER_SEARCH_BYTES = 300

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landed_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read files in ``<delivery>/<feed>`` directories as ``landed_files`` rows, in batch or streaming mode."""
    files_df = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(paths)
    return files_df.selectExpr(
        "substring_index(path, '/', -3) AS file_path",
        "split_part(path, '/', -2) AS feed",
        "CAST(NULL AS date) AS period_end",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
        "content AS payload",
    )


def stream_landed_paths(reader: DataStreamReader, path_glob: str) -> DataFrame:
    """Stream the ``path`` of each landed file. Files are never opened, so they can be of any size."""
    return (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .load(path_glob)
        .select("path")
    )


def is_zip() -> Column:
    """Check whether a payload starts with the ZIP signature, as every XLSX workbook does."""
    return F.substring("payload", 1, 4) == ZIP_SIGNATURE


def validate(files_df: DataFrame) -> DataFrame:
    """Validate each regulator workbook's size, marker text and signature; ``reason`` is the first failed check."""
    payload = F.col("payload")
    is_chilean = F.col("feed") == "cl_statements"
    has_signature = F.substring(payload, 1, 4) == lookup("feed", SIGNATURES)
    # Casting to string preserves the raw bytes, and ``contains`` compares bytes.
    has_marker = (
        F.substring(payload, 1, CL_EXPORT_MARKER_SEARCH_BYTES)
        .cast("string")
        .contains(CL_EXPORT_MARKER)
    )
    reason = first_match(
        [
            (F.length(payload) < lookup("feed", MIN_BYTES), "too_small"),
            (is_chilean & payload.cast("string").contains(CL_NO_DATA), "no_data"),
            (~(has_signature | (is_chilean & has_marker)), "bad_signature"),
        ]
    )
    return (
        files_df.filter(F.col("feed").isin(*SIGNATURES))
        .select(
            "file_path",
            "feed",
            F.length(payload).cast("bigint").alias("n_bytes"),
            reason.alias("reason"),
        )
        .selectExpr(
            "file_path", "feed", "n_bytes", "reason IS NULL AS accepted", "reason"
        )
    )


def rejected(validation_df: DataFrame) -> DataFrame:
    """Return reject records for files that failed ``validate``."""
    return validation_df.filter("NOT accepted").selectExpr(
        "file_path", "reason", "concat(n_bytes, ' bytes') AS detail"
    )
