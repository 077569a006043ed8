"""Ingest the data provider's workbooks: income by line and balance sheets, one file per country and year.

Country, unit and exchange rate are file-level metadata. They are computed per file and joined back, so the
ledger rows themselves are never grouped by file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import ACCOUNT_COLUMNS
from primaledger.domain.countries import CURRENCIES, NAMES, PROVIDER_ALIASES, REGULATORS
from primaledger.domain.lines import PROVIDER_LINES
from primaledger.functions.dates import first_year, year_end
from primaledger.functions.lookups import first_match, lookup
from primaledger.functions.numbers import is_amount, to_amount, to_number
from primaledger.functions.text import delivery, file_name, null_if_empty, trimmed
from primaledger.operators import grid
from primaledger.operators.headers import HeaderRules, exact_match_pattern, field
from primaledger.operators.joins import join_per_key
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    with_columns,
    alias_columns,
)
from primaledger.operators.vocabulary import with_accounts, with_line_classes
from primaledger.sources import workbooks

INCOME_FEED = "provider_income"
BALANCE_FEED = "provider_balance"
FULL_INCOME_FEED = "full_income"
FEEDS = (INCOME_FEED, BALANCE_FEED, FULL_INCOME_FEED)

BODY_SHEET = "Columnas"
BODY_ROUTES = ("long", "income", "balance")
RATE_SHEET = "Cotización"

# Match header fragments to tolerate the provider's inconsistent spellings and corrupted accents.
HEADERS = HeaderRules(
    {
        "pais": "^pa",
        "empresa": "empresa",
        "codigo": "digo",
        "cuenta": "ndice|ndex|nombre",
        "periodo": "odo|period",
        "anio": exact_match_pattern("año", "ano", "o"),
        "ramo": "ramo",
        "valor": "valor",
        "moneda": "moneda",
    },
    normalise=lambda header: F.lower(trimmed(header)),
    optional=("moneda",),
)
FULL_INCOME_COUNTRIES = {name: code for code, name in NAMES.items() if code != "MX"}
FULL_INCOME_FILE_PATTERN = r"(?s)^(\w+) ER ..\.xlsx\z"
DECEMBER_PATTERN = r"(?iU)^dic\s+([0-9]{4})"

# Chilean and Colombian balance files use the same year's rate from these income files, in order of precedence.
FALLBACK_RATE_SOURCES = {"Chile": "CL", "Colombia": "CO", "Colombia SUPER": "CO"}

# Warning reasons: these files are reported alongside the rejects but are still loaded.
RATE_WARNINGS = ("defaulted_rate", "zero_rate")

LEDGER_COLUMNS = (
    "file_path",
    "row_no",
    "pais",
    "regulador",
    "empresa",
    "id_empresa",
    "periodo",
    "anio",
    "lob_source",
    "lob_l1_en",
    "lob_l1_es",
    "is_total_lob",
    "cuenta_source",
    *ACCOUNT_COLUMNS,
    "valor",
    "fx_rate",
    "moneda_local",
    "valor_local",
)


def full_income_country() -> Column:
    """Return the country code of a file named ``<Country> ER ??.xlsx``, or null for any other name."""
    return lookup(
        F.regexp_extract(file_name(), FULL_INCOME_FILE_PATTERN, 1),
        FULL_INCOME_COUNTRIES,
    )


def is_mexican_balance_file() -> Column:
    """Check whether a balance file's name identifies it as an export from the Mexican regulator."""
    return file_name().rlike("SIO|(?i:balance_general)")


def resolve_route() -> Column:
    """Select the reader for a file based on its feed and name."""
    feed = F.col("feed")
    is_workbook = F.col("file_path").endswith(".xlsx")
    return first_match(
        [
            ((feed == FULL_INCOME_FEED) & (full_income_country() == "AR"), "wide"),
            ((feed == FULL_INCOME_FEED) & full_income_country().isNotNull(), "long"),
            ((feed == INCOME_FEED) & is_workbook, "income"),
            (
                (feed == BALANCE_FEED) & is_workbook & is_mexican_balance_file(),
                "mx_balance",
            ),
            ((feed == BALANCE_FEED) & is_workbook, "balance"),
        ],
        default="ignored",
    )


def route_files(files: DataFrame) -> DataFrame:
    """Assign each landed provider file a route and, where the file name identifies one, a country."""
    country = F.when(F.col("feed") == FULL_INCOME_FEED, full_income_country()).when(
        F.col("route") == "mx_balance", "MX"
    )
    routed = files.filter(F.col("feed").isin(*FEEDS)).select(
        "file_path",
        "feed",
        *alias_columns(file_name=file_name(), route=resolve_route()),
    )
    return routed.withColumn("pais", country)


def ingest_body_sheets(files: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Read body sheets into a fixed schema of untrimmed strings, plus a row with a ``reason`` per unusable file.

    ``valor`` is numeric, and numeric cells in other columns become null. With ``numbers_as_text``, all numeric
    cells are converted to strings instead, matching the format of ``provider_rows``. Wide and Mexican workbooks
    use a different layout, so they are not rejected for a missing body sheet.
    """
    if numbers_as_text:
        columns = {name: grid.cell_to_string(field(name)) for name in HEADERS.patterns}
    else:
        columns = {name: field(name)["cell_text"] for name in HEADERS.patterns}
        columns["valor"] = grid.parse_cell_amount(field("valor"))
    sheets = workbooks.read_sheet_with_header(
        files.filter(F.col("feed").isin(*FEEDS)), BODY_SHEET, HEADERS
    )
    is_expected_missing_sheet = F.col("reason").eqNullSafe(
        "missing_sheet"
    ) & resolve_route().isin("wide", "mx_balance")
    raw_rows = sheets.select(
        "file_path", "feed", "row_no", *alias_columns(**columns), "reason", "detail"
    )
    return raw_rows.filter(~is_expected_missing_sheet)


def is_usable() -> Column:
    """Match December rows with a plain decimal amount. Income is filed year to date, so other months are skipped."""
    return F.col("periodo").rlike(DECEMBER_PATTERN) & is_amount("valor")


def _resolve_country_code(name: Column) -> Column:
    substring_rules = [
        (F.lit(alias).contains(name) | name.contains(alias), code)
        for alias, code in PROVIDER_ALIASES.items()
    ]
    return F.coalesce(lookup(name, PROVIDER_ALIASES), first_match(substring_rules))


def get_file_status(rows: DataFrame) -> DataFrame:
    """Return one row per income or balance file with its load status, country and unit.

    The country comes from the first usable row, and ``in_local_millions`` from the first usable row with a unit.
    """
    # Pre-aggregate with a hash aggregate, so the sort needed to pick strings by row number runs on fewer rows.
    pre_aggregated = (
        rows.filter(F.col("feed").isin(INCOME_FEED, BALANCE_FEED))
        .withColumn("usable_row", F.when(is_usable(), F.col("row_no")))
        .groupBy("file_path", "feed", "pais", "moneda")
        .agg(
            *alias_columns(
                n_rows=F.count("*"),
                n_usable=F.count("usable_row"),
                first_row=F.min("usable_row"),
            )
        )
    )
    file_stats = pre_aggregated.groupBy("file_path", "feed").agg(
        *alias_columns(
            n_rows=F.sum("n_rows"),
            n_usable=F.sum("n_usable"),
            country_name=F.upper(trimmed(F.min_by("pais", "first_row"))),
            unit=F.expr("min_by(moneda, IF(moneda IS NULL, NULL, first_row))"),
        )
    )
    status = first_match(
        [
            (F.col("n_usable") == 0, "no_december"),
            (F.isnull("pais"), "unknown_country"),
        ],
        "accepted",
    )
    return with_columns_evaluated_once(
        file_stats, pais=_resolve_country_code(F.col("country_name"))
    ).select(
        "file_path",
        "feed",
        "n_rows",
        "n_usable",
        status.alias("status"),
        "pais",
        lookup("pais", REGULATORS).alias("regulador"),
        lookup("pais", CURRENCIES).alias("moneda_local"),
        "country_name",
        F.expr("coalesce(unit RLIKE '(?i)millones', false) AS in_local_millions"),
    )


def filter_accepted_files(file_status: DataFrame) -> DataFrame:
    """Return the files that can be loaded."""
    return file_status.filter("status = 'accepted'")


def find_status_rejects(file_status: DataFrame) -> DataFrame:
    """Return reject records for files with no year-end rows or an unknown country."""
    rejected = file_status.filter("status != 'accepted'")
    return rejected.selectExpr(
        "file_path", "status AS reason", "country_name AS detail"
    )


def _extract_sheet_rates(cells: DataFrame) -> DataFrame:
    """Extract the rate from the first December row of each file's rate sheet. Decimal commas are accepted."""
    rate = F.coalesce("cell_num", to_number(F.translate("cell_text", ",", ".")))
    periods = (
        cells.filter(
            F.col("feed").isin(INCOME_FEED, BALANCE_FEED)
            & F.expr(f"sheet = '{RATE_SHEET}' AND col_no <= 1")
        )
        .groupBy("file_path", "feed", "row_no")
        .agg(
            F.expr("bool_or(col_no = 0 AND cell_text RLIKE '(?i)dic') AS is_december"),
            F.max(F.when(F.col("col_no") == 1, rate)).alias("rate"),
        )
    )
    return (
        periods.filter("is_december")
        .groupBy("file_path", "feed")
        .agg(F.min_by("rate", "row_no").alias("rate"))
    )


def with_fx_rates(file_status: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each accepted file's year-end ``fx_rate`` to ``file_status``, in local currency units per USD.

    A missing rate defaults to 1 and the file is flagged as ``defaulted``. Ecuador uses USD, so its rate is always 1.
    Every rate is keyed by file path; rates from ``FALLBACK_RATE_SOURCES`` are also keyed by delivery, country and
    year. Each file uses one of the two as its join key.
    """

    def build_fallback_key(country: Column | str, year: Column) -> Column:
        return F.concat(delivery(), F.lit("//"), country, null_if_empty(year))

    source_name, source_year = (
        F.regexp_extract(file_name(), r"^(.*) ([0-9]+)\.xlsx\z", group)
        for group in (1, 2)
    )
    fallback_key = F.when(
        F.expr(f"feed = '{INCOME_FEED}' AND rate != 1"),
        build_fallback_key(lookup(source_name, FALLBACK_RATE_SOURCES), source_year),
    )
    precedence = lookup(
        source_name,
        {name: index for index, name in enumerate(FALLBACK_RATE_SOURCES)},
        default=0,
    )
    rates_by_key = (
        _extract_sheet_rates(cells)
        .select(
            "rate",
            precedence.alias("precedence"),
            F.explode(F.array("file_path", fallback_key)).alias("rate_key"),
        )
        .groupBy("rate_key")
        .agg(F.min_by("rate", "precedence").alias("rate"))
    )
    uses_fallback = (F.col("feed") == BALANCE_FEED) & F.col("pais").isin(
        *FALLBACK_RATE_SOURCES.values()
    )
    file_year = F.regexp_extract(file_name(), r"([0-9]+)\.[^.]*\z", 1)
    join_key = F.when(uses_fallback, build_fallback_key("pais", file_year)).otherwise(
        F.col("file_path")
    )
    joined = file_status.withColumn("rate_key", join_key).join(
        rates_by_key, "rate_key", "left"
    )
    file_rates = with_columns(
        joined,
        fx_rate="CASE WHEN pais = 'EC' THEN 1D WHEN pais != 'EC' THEN coalesce(rate, 1D) END",
    )
    return with_columns(file_rates, defaulted="pais != 'EC' AND fx_rate = 1").drop(
        "rate_key", "rate"
    )


def find_rate_warnings(rates: DataFrame) -> DataFrame:
    """Return warnings for loaded files whose local amounts depend on a defaulted or zero rate."""
    return rates.filter("defaulted OR fx_rate = 0").selectExpr(
        "file_path",
        "IF(defaulted, 'defaulted_rate', 'zero_rate') AS reason",
        "pais AS detail",
    )


def with_mapped_accounts(df: DataFrame, account_map: DataFrame) -> DataFrame:
    """Map ``cuenta_source`` using its feed's account mapping. Only income labels are matched case-insensitively."""
    label = F.expr(f"IF(feed = '{INCOME_FEED}', upper(cuenta_source), cuenta_source)")
    return with_accounts(df, account_map, F.col("feed"), label)


def build_feed_ledger(
    rows: DataFrame, rates: DataFrame, account_map: DataFrame, feed: str
) -> DataFrame:
    """Build one feed's year-end ledger, with ``valor`` in USD and ``valor_local`` in local currency.

    Amounts are filed in thousands of USD, except in balance files denominated in local millions. If the rate is
    zero, those cannot be converted and remain in local currency. Rows with unmapped accounts are retained.
    """
    feed_filter = F.col("feed") == feed
    typed = rows.filter(feed_filter & is_usable()).select(
        "file_path",
        "row_no",
        *alias_columns(
            empresa=trimmed("empresa"),
            id_empresa=trimmed("codigo"),
            periodo=year_end(first_year("periodo")),
            anio=first_year("anio"),
            lob_source=trimmed("ramo"),
            cuenta_source=trimmed("cuenta"),
            amount=to_amount("valor"),
        ),
    )
    in_millions = "in_local_millions" if feed == BALANCE_FEED else "false"
    converted = join_per_key(
        typed, filter_accepted_files(rates).filter(feed_filter), grid.FILE_KEYS
    ).selectExpr(
        "*",
        f"IF({in_millions}, amount * 1e6 / IF(fx_rate = 0, 1, fx_rate), amount * 1e3) AS valor",
        f"IF({in_millions}, amount * 1e6, amount * 1e3 * fx_rate) AS valor_local",
    )
    classified = with_line_classes(converted, F.col("lob_source"), PROVIDER_LINES)
    return with_mapped_accounts(classified, account_map).select(*LEDGER_COLUMNS)
