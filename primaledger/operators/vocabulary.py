"""Map source-specific accounts and lines of business to their canonical equivalents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import ACCOUNT_COLUMNS
from primaledger.domain.lines import GENERAL, PORTFOLIO, SPANISH_NAMES
from primaledger.functions.lookups import lookup


def with_accounts(
    frame: DataFrame,
    account_map: DataFrame,
    vocabulary: Column | str,
    join_key: Column | str,
    how: str = "left",
) -> DataFrame:
    """Add the canonical account code, group and English name by looking up ``join_key`` in ``vocabulary``.

    ``vocabulary`` is a literal name or a column of names. ``how="inner"`` drops unmapped rows. There is no broadcast
    hint because the caller supplies ``account_map``; Spark decides whether to broadcast it based on its size.
    """
    keyed_df = frame.withColumns(
        {"vocabulary": F.lit(vocabulary), "source_key": F.coalesce(join_key)}
    )
    mapped_df = keyed_df.join(account_map, ["source_key", "vocabulary"], how)
    return mapped_df.select(*frame.columns, *ACCOUNT_COLUMNS)


def filter_mapped_rows(
    frame: DataFrame, account_map: DataFrame, vocabulary: str, join_key: Column
) -> DataFrame:
    """Keep rows whose ``join_key`` is in ``vocabulary``, to drop unmapped rows before an unpivot or shuffle."""
    source_keys_df = account_map.filter(F.col("vocabulary") == vocabulary).select(
        "source_key"
    )
    return frame.join(source_keys_df, join_key == F.col("source_key"), "left_semi")


def with_line_classes(
    frame: DataFrame, label: Column, class_by_label: Mapping[str, str]
) -> DataFrame:
    """Add ``lob_l1_en``, ``lob_l1_es`` and ``is_total_lob`` from a case-insensitive lookup of ``label``."""
    classified_df = frame.withColumn(
        "lob_l1_en", lookup(F.upper(label), class_by_label, default=GENERAL)
    )
    return classified_df.withColumns(
        {
            "lob_l1_es": lookup("lob_l1_en", SPANISH_NAMES),
            "is_total_lob": F.col("lob_l1_en") == PORTFOLIO,
        }
    )
