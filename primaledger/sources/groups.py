"""Parent group mappings, maintained by analysts as JSON documents of the form ``{country: {company: group}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.operators.ranking import keep_first
from primaledger.operators.rows import with_columns_evaluated_once

FEED = "group_config"

# ``from_json`` coerces values of any type to strings. Prefixing every JSON string identifies the original strings.
KEY_PREFIX = "s"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_countries() -> Column:
    """Parse a payload into a map of prefixed keys to JSON text, keeping duplicate keys; null if not a valid object."""
    prefixed = F.regexp_replace(
        F.regexp_replace(F.col("payload").cast("string"), r"\A\uFEFF", ""),
        JSON_STRING_PATTERN,
        f'"{KEY_PREFIX}$1"',
    )
    # The parser stops after one value, so append a sentinel object, which it reaches only if there is no trailing
    # content. The sentinel's key has no prefix, so nothing in the document can be mistaken for it.
    parsed = F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',{"end": ""}]')),
        "array<map<string, string>>",
        STRICT_JSON_OPTIONS,
    )
    is_fully_parsed = (F.size(parsed) == 2) & F.map_contains_key(
        F.get(parsed, 1), "end"
    )
    return F.when(
        F.is_valid_utf8(F.col("payload").cast("string")) & is_fully_parsed,
        F.get(parsed, 0),
    )


def _parse_documents(files_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        files_df.filter(F.col("feed") == FEED), countries=_parse_countries()
    )


def read_group_maps(files_df: DataFrame) -> DataFrame:
    """Return one row per document, country and company.

    Top-level keys that start with ``_`` are comments. Values of the wrong type and invalid JSON documents are
    skipped. For duplicate keys, the last occurrence is used.
    """
    countries_df = _parse_documents(files_df).select(
        "file_path", F.posexplode("countries").alias("place", "pais", "members")
    )
    countries_df = keep_first(countries_df, ["file_path", "pais"], [F.desc("place")])
    companies_df = countries_df.filter(
        f"NOT startswith(pais, '{KEY_PREFIX}_') AND startswith(members, '{{')"
    ).select(
        "file_path",
        "pais",
        F.posexplode(F.from_json("members", "map<string, string>")).alias(
            "at", "empresa", "grupo"
        ),
    )
    mappings_df = keep_first(
        companies_df, ["file_path", "pais", "empresa"], [F.desc("at")]
    )
    unprefixed_columns = (
        f"substr({name}, 2) AS {name}" for name in ("pais", "empresa", "grupo")
    )
    return mappings_df.filter(F.col("grupo").startswith(KEY_PREFIX)).selectExpr(
        "file_path", *unprefixed_columns
    )


def rejected(files_df: DataFrame) -> DataFrame:
    """Return reject records for documents that are not valid UTF-8 JSON objects."""
    invalid_df = _parse_documents(files_df).filter("countries IS NULL")
    return invalid_df.selectExpr(
        "file_path", "'unreadable' AS reason", "'not a JSON object' AS detail"
    )


def get_latest_groups(mappings_df: DataFrame) -> DataFrame:
    """Build ``insurer_groups``, taking each company's group from the last document, by path, that lists it."""
    return keep_first(mappings_df, ["empresa", "pais"], [F.desc("file_path")]).select(
        "empresa", "pais", "grupo"
    )
