"""Colombia: a monthly form with one record per company and account, and one column per line of business."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.lines import COLOMBIAN_LINES
from primaledger.errors import InputError
from primaledger.functions.dates import month_start
from primaledger.functions.formulas import literal, quoted
from primaledger.functions.lookups import lookup
from primaledger.functions.numbers import to_number, to_whole
from primaledger.functions.text import null_if_empty, slug, trimmed
from primaledger.operators.headers import HeaderRules, exact_match_pattern, field
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    melt,
    require_columns,
)
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.schemas import CO_AMOUNTS, CO_IDENTIFIERS

FILINGS_FEED = "co_filings"
RECORD_KEY = ("file_path", "line_no")
LEADING_COLUMNS = (*RECORD_KEY, "periodo", *CO_IDENTIFIERS)
NAME_COLUMNS = ("nombre_entidad", "nombre_unidad_de_captura", "nombre_subcuenta")
# Schema drift limit: beyond this, the exports are no longer the same form and the table would be too wide.
MAX_NEW_COLUMNS = 2_000


def _normalise_column_name(header: Column) -> Column:
    """Slugify a header and map ``a_o``, the open-data portal's spelling of ``Año``, to ``ano``."""
    return F.regexp_replace(slug(header), exact_match_pattern("a_o"), "ano")


HEADERS = HeaderRules(
    {name: exact_match_pattern(name) for name in CO_IDENTIFIERS}, _normalise_column_name
)


def _read_records(files: CsvFiles, rules: HeaderRules) -> DataFrame:
    return files.records(rules).withColumn("line_no", F.col("line_no").cast("int"))


def read_filing_fields(files: CsvFiles) -> DataFrame:
    """Read landed exports as strings in long format: one row per record and non-identifier column, known or not."""
    records = _read_records(files, HEADERS)
    identifiers = (
        null_if_empty(field(name, "fields")).alias(name) for name in CO_IDENTIFIERS
    )
    return (
        records.select(*RECORD_KEY, *identifiers, "header", "fields")
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .filter(~F.col("column_name").isin(*CO_IDENTIFIERS))
        .filter("array_position(header, column_name) = position + 1")
        .select(
            *RECORD_KEY,
            *CO_IDENTIFIERS,
            "column_name",
            null_if_empty(F.get("fields", "position")).alias("field_text"),
        )
    )


def detect_new_columns(files: CsvFiles) -> list[str]:
    """Return the names of columns that appear in any valid export but not in the known schema."""
    column_names = files.headers(HEADERS).select(F.explode("header").alias("name"))
    unknown_names = column_names.filter(
        ~F.col("name").isin("", *LEADING_COLUMNS, *CO_AMOUNTS)
    ).distinct()
    new_columns = [
        row.name for row in unknown_names.orderBy("name").take(MAX_NEW_COLUMNS + 1)
    ]
    if len(new_columns) > MAX_NEW_COLUMNS:
        raise InputError(
            f"The exports have over {MAX_NEW_COLUMNS} new columns; unpack-co-fields lists them all"
        )
    return new_columns


def filing_records(files: CsvFiles, more_columns: Sequence[str] = ()) -> DataFrame:
    """Read landed exports into the ``co_filings`` schema plus ``more_columns``. Missing amount columns are null."""
    field_keys = {name: name for name in (*CO_IDENTIFIERS, *CO_AMOUNTS)}
    field_keys |= {name: f"more_{index}" for index, name in enumerate(more_columns)}
    optional_keys = tuple(
        key for key in field_keys.values() if key not in CO_IDENTIFIERS
    )
    rules = HeaderRules(
        {key: exact_match_pattern(name) for name, key in field_keys.items()},
        _normalise_column_name,
        optional_keys,
    )
    records = _read_records(files, rules)
    fields = (
        null_if_empty(field(key, "fields")).alias(name)
        for name, key in field_keys.items()
    )
    return records.select(*RECORD_KEY, *fields).withColumnRenamed("ano", "a_o")


def _with_typed_identifiers(records: DataFrame) -> DataFrame:
    records = require_columns(
        records.withColumnRenamed("a_o", "ano"), [*RECORD_KEY, *CO_IDENTIFIERS]
    )
    typed_columns = {name: to_whole(name, "int") for name in ("ano", "mes")} | {
        name: trimmed(name) for name in NAME_COLUMNS
    }
    return with_columns_evaluated_once(records, **typed_columns).withColumn(
        "periodo", month_start(F.col("ano"), F.col("mes"))
    )


def parse_filings(records: DataFrame) -> DataFrame:
    """Parse filings in wide format: ``periodo`` (month start), the identifiers, then all other columns as numbers."""
    typed_records = _with_typed_identifiers(records)
    return typed_records.select(
        *LEADING_COLUMNS,
        *(
            to_number(quoted(name)).alias(name)
            for name in get_amount_columns(typed_records)
        ),
    )


def get_amount_columns(filings: DataFrame) -> list[str]:
    """Return the names of the amount columns."""
    return [name for name in filings.columns if name not in LEADING_COLUMNS]


def with_nested_amounts(filings: DataFrame) -> DataFrame:
    """Nest non-null amounts and their column names in ``amounts``, so new lines of business don't change the schema."""
    amount_columns = sorted(get_amount_columns(filings))
    entries = (
        f"named_struct('column_name', {literal(name)}, 'valor', {quoted(name)})"
        for name in amount_columns
    )
    return filings.selectExpr(
        *LEADING_COLUMNS,
        f"filter(array({', '.join(entries)}), a -> a.valor IS NOT NULL) AS amounts",
    )


def lines(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and line of business with a non-zero amount in pesos, adding ``lob_group``."""
    id_columns = [
        *RECORD_KEY,
        "periodo",
        *(name for name in CO_IDENTIFIERS if "captura" not in name),
    ]
    typed_records = _with_typed_identifiers(records)
    unpivoted = melt(
        typed_records,
        id_columns,
        [name for name in COLOMBIAN_LINES if name in records.columns],
        "ramo",
        "amount",
    )
    # Most values are the string '0', so filter them out first: comparing is cheaper than parsing.
    amounts = with_columns_evaluated_once(
        unpivoted.filter("amount != '0'"), valor=to_number("amount")
    ).filter("valor != 0")
    return amounts.select(
        *id_columns, "ramo", lookup("ramo", COLOMBIAN_LINES).alias("lob_group"), "valor"
    )
