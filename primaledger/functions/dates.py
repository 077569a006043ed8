"""Parse and derive reporting dates from the formats used by regulators and the data provider."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from primaledger.functions.text import regexp_extract_or_null

MONTH_NAMES = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
MONTH_LABELS = [name[:3] for name in MONTH_NAMES]

ISO_DATE_PATTERN = (
    r"(?U)^\s*(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\s*\z|[ T][0-9]{1,2}:[0-9]{2})"
)
DAY_FIRST_DATE_PATTERN = r"(?U)^\s*([0-9]{2})/([0-9]{2})/([0-9]{4})\s*\z"
MONTH_YEAR_PATTERN = r"(?U)^\s*([0-9]{1,2})\s*/\s*([0-9]{4})"
SPANISH_DATE_PATTERN = r"(?iU)([0-9]{1,2})\s+de\s+(\w+)\s+del?\s+([0-9]{4})"


def _extract_int(text: Column | str, pattern: str, group: int) -> Column:
    return regexp_extract_or_null(text, pattern, group).try_cast("int")


def _find_position(value: Column, candidates: list[str]) -> Column:
    return F.nullifzero(F.find_in_set(value, F.lit(",".join(candidates))))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if the date is invalid."""
    return F.try_make_timestamp_ntz(
        F.nullifzero(year), month, day, F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def year_end(year: Column) -> Column:
    """Return 31 December of ``year``, or null if the year is invalid."""
    return F.make_date(F.when(year.between(1, 9999), year), F.lit(12), F.lit(31))


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the quarter that contains ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def latest_quarter_end(day: Column | str, strict: bool = False) -> Column:
    """Return the latest quarter end on or before ``day``. With ``strict``, ``day`` itself is excluded."""
    return F.date_sub(F.trunc(day if strict else F.date_add(day, 1), "quarter"), 1)


def iso_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, ignoring any time component."""
    return regexp_extract_or_null(text, ISO_DATE_PATTERN).try_cast("date")


def iso_or_day_first_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` string as a date."""
    return iso_date(F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1"))


def spanish_date(text: Column | str) -> Column:
    """The first date in a sentence such as ``Al 30 de Junio del 2026``."""
    month_name = F.lower(F.regexp_extract(text, SPANISH_DATE_PATTERN, 2))
    month = _find_position(
        F.replace(month_name, F.lit("setiembre"), F.lit("septiembre")), MONTH_NAMES
    )
    return calendar_date(
        _extract_int(text, SPANISH_DATE_PATTERN, 3),
        month,
        _extract_int(text, SPANISH_DATE_PATTERN, 1),
    )


def closing_date(text: Column | str) -> Column:
    """Parse a quarter such as ``12 / 2025`` to its closing date: the 31st in March and December, else the 30th."""
    month = _extract_int(text, MONTH_YEAR_PATTERN, 1)
    day = F.when(month.isin(3, 12), 31).otherwise(30)
    return calendar_date(_extract_int(text, MONTH_YEAR_PATTERN, 2), month, day)


def label_month(period: Column | str) -> Column:
    """Extract the month number (1 to 12) from a period label such as ``dic 2024``."""
    return _find_position(
        F.lower(F.regexp_extract(period, r"(?U)\S+", 0)), MONTH_LABELS
    )


def first_year(text: Column | str) -> Column:
    """Extract the first four consecutive digits of ``text`` as an integer year."""
    return _extract_int(text, "[0-9]{4}", 0)
