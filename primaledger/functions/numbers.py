"""Parse numbers from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from primaledger.functions.text import regexp_extract_or_null

# Validate before casting, because Spark's cast also accepts "NaN", "inf", "12d" and "0x1p3".
NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
INTEGER = r"(?U)^\s*+([+-]?[0-9]++)(?:\.0*+)?\s*+\z"
PLAIN_AMOUNT_PATTERN = r"(?U)^\s*+(-?[0-9]++(?:\.[0-9]++)?)\s*+\z"


def to_number(text: Column | str) -> Column:
    """Parse a numeric string with an optional sign, decimal point and exponent as a double."""
    return regexp_extract_or_null(text, NUMBER_PATTERN).try_cast("double")


def is_amount(text: Column | str) -> Column:
    """Check whether ``to_amount`` can parse ``text``."""
    return F.replace(text, F.lit(",")).rlike(PLAIN_AMOUNT_PATTERN)


def to_amount(text: Column | str) -> Column:
    """Parse a plain decimal amount such as ``-1,234.50``. ``1e3``, ``(5)``, ``.5`` and ``+7`` return null."""
    return regexp_extract_or_null(
        F.replace(text, F.lit(",")), PLAIN_AMOUNT_PATTERN
    ).try_cast("double")


def to_exact_integer(number: Column, data_type: str = "bigint") -> Column:
    """Cast a double to an integer, returning null if it has a fractional part or overflows ``data_type``."""
    return F.when(number % 1 == 0, number.try_cast(data_type))


def to_whole(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a string such as ``2024`` or ``2024.0`` as an integer, without losing precision on long identifiers."""
    return F.coalesce(
        regexp_extract_or_null(text, INTEGER).try_cast(data_type),
        to_exact_integer(to_number(text), data_type),
    )
