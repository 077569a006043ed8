"""Clean and split string columns."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace. Spark's ``trim`` does not remove the tabs and non-breaking spaces common in spreadsheets.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)


def stripped(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, returning null if the result is empty."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking that costs a tenth as much as trimming.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_already_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_already_trimmed, text).otherwise(null_if_empty(stripped(text)))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Return null instead of an empty string, which is slow to cast."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim ``text`` and replace each run of whitespace with a single space."""
    return F.regexp_replace(null_if_empty(stripped(text)), r"(?U)\s+", " ")


@cache
def _build_accent_translation() -> tuple[str, str]:
    accented_to_base = {}
    for letter in map(chr, range(0xC0, 0x3100)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks:
            accented_to_base[letter] = base
    return "".join(accented_to_base), "".join(accented_to_base.values())


def strip_accents(text: Column | str) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    return F.regexp_replace(
        F.translate(text, *_build_accent_translation()), r"\p{M}", ""
    )


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and remove accents."""
    return F.lower(strip_accents(text))


def clean_name(name: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Normalise a name for matching: replace ``aliases``, collapse whitespace, remove accents and lowercase."""
    for alias, replacement in (aliases or {}).items():
        name = F.replace(name, F.lit(alias), F.lit(replacement))
    return fold_case_and_accents(collapse_whitespace(name))


def slug(header: Column | str) -> Column:
    """Convert a header to a column name. Each space, dot or hyphen becomes an underscore: ``emp__industriales``."""
    return F.btrim(F.translate(fold_case_and_accents(header), " .-", "___"), F.lit("_"))


def file_name(path: Column | str = "file_path") -> Column:
    """Return the last segment of a ``delivery/feed/file name`` path."""
    return F.substring_index(path, "/", -1)


def delivery(path: Column | str = "file_path") -> Column:
    """Return the first segment of a ``delivery/feed/file name`` path."""
    return F.substring_index(path, "/", 1)
