"""Ecuador: insurer data extracted from the company registry's annual all-industry ranking."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from primaledger.errors import InputError
from primaledger.functions.formulas import quoted
from primaledger.functions.numbers import to_number, to_whole
from primaledger.functions.text import regexp_extract_or_null, trimmed
from primaledger.operators.rows import melt, require_columns
from primaledger.sources.delimited import CsvExcerpt, CsvFiles
from primaledger.storage import staged

# Industry codes for life insurers, non-life insurers and reinsurers. Brokers and pension funds use other codes.
INSURER_INDUSTRY_CODES = ("K6511", "K6512.02", "K6520")
# Numeric columns that hold identifiers or filing metadata rather than business metrics.
METADATA_COLUMNS = (
    "expediente",
    "anio",
    "posicion_general",
    "cia_imvalores",
    "id_estado_financiero",
    "cod_segmento",
)
DIRECTORY_COLUMNS = ("ruc", "nombre", "provincia")
RANKING_COLUMNS = ("expediente", "anio", "ciiu_n6")
INDUSTRY_COLUMNS = ("ciiu_n1", "ciiu_n6")
INFINITY_PATTERN = r"(?iU)^\s*+([+-]?inf(?:inity)?)\s*+\z"


def insurers(ranking: DataFrame) -> DataFrame:
    """Filter the ranking to insurers and reinsurers."""
    prefixes = "|".join(rf"\Q{code}\E" for code in INSURER_INDUSTRY_CODES)
    return require_columns(ranking, ["ciiu_n6"]).filter(
        F.col("ciiu_n6").rlike(rf"(?U)^\s*(?:{prefixes})")
    )


def _parse_metric(name: str) -> Column:
    return F.coalesce(
        to_number(quoted(name)),
        regexp_extract_or_null(quoted(name), INFINITY_PATTERN).try_cast("double"),
    )


def cast_ranking_columns(texts: DataFrame) -> DataFrame:
    """Cast the ranking's company ID, year and metric columns from strings to numeric types.

    The registry adds columns from year to year, so metrics are inferred from the data: a column is a metric if every
    non-null value parses as a number or infinity. Identifier and metadata columns are never treated as metrics.
    """
    candidates = {
        name: _parse_metric(name)
        for name in texts.columns
        if name not in (*METADATA_COLUMNS, *INDUSTRY_COLUMNS)
    }
    numeric_checks = F.array(
        *(
            F.count(parsed) == F.count(quoted(name))
            for name, parsed in candidates.items()
        )
    )
    metric_flags = texts.agg(numeric_checks, F.count("*")).first()[0]
    metrics = {
        name: parsed
        for (name, parsed), is_metric in zip(candidates.items(), metric_flags)
        if is_metric
    }
    return texts.withColumns(
        {
            "expediente": to_whole("expediente"),
            "anio": to_whole("anio", "int"),
            **metrics,
        }
    )


def read_ranking(
    lines: DataFrame,
    row_filter: Callable[[DataFrame], DataFrame] = insurers,
    search_terms: Sequence[str] = INSURER_INDUSTRY_CODES,
) -> DataFrame:
    """Read insurer records from the all-industry export's blocks of ``lines``, inferring types from those records only.

    Filtering happens during a single scan of the export, so other industries' records are never parsed or stored.
    """
    return cast_ranking_columns(
        staged(row_filter(CsvExcerpt.scan(lines, search_terms).table(RANKING_COLUMNS)))
    )


def read_directory(csv_files: CsvFiles) -> DataFrame:
    """Read the company directory. Only the company ID is cast, so tax IDs keep their leading zeros."""
    return csv_files.table(("expediente", *DIRECTORY_COLUMNS)).withColumn(
        "expediente", to_whole("expediente")
    )


def figures(ranking: DataFrame, directory: DataFrame) -> DataFrame:
    """Unpivot the ranking to one row per insurer, year and metric, with company details from the directory.

    The directory is left-joined, so unmatched companies are kept and duplicate entries produce duplicate rows.
    """
    require_columns(ranking, ["expediente", "anio"])
    numeric_columns = (
        column.name
        for column in ranking.schema
        if isinstance(column.dataType, NumericType)
    )
    metrics = [
        name
        for name in numeric_columns
        if name not in (*METADATA_COLUMNS, *DIRECTORY_COLUMNS)
    ]
    if not metrics:
        raise InputError("The Ecuadorian ranking has no column of figures")
    insurer_rows = insurers(ranking).filter("anio IS NOT NULL")
    company_details = directory.select(
        "expediente", *(trimmed(name).alias(name) for name in DIRECTORY_COLUMNS)
    )
    companies = insurer_rows.select(
        "anio",
        "expediente",
        trimmed("ciiu_n6").alias("ciiu_n6"),
        *(
            F.expr(f"CAST({quoted(name)} AS double) AS {quoted(name)}")
            for name in metrics
        ),
    ).join(company_details, "expediente", "left")
    id_columns = ["anio", "expediente", *DIRECTORY_COLUMNS, "ciiu_n6"]
    return melt(companies, id_columns, metrics, "cuenta", "valor").filter(
        "NOT isnan(valor)"
    )
