"""Feed monitoring queries: freshness, missing periods, unmapped labels, restatements and entity resolution."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from primaledger.jobs.monitoring import list_restatements, summarise_provider_labels
from primaledger.monitoring import identity, labels, periods
from primaledger.plans import AS_OF
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder

ALIASES = {"Quelvarán de Seguros": "Seguros Quelvarán S.A."}


def filing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's reporting lag in quarters at the time it arrived."""
    return periods.compute_freshness(TableFolder(spark, folder).table("landed_files"))


def missing_periods(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the missing filings to backfill for each delivery."""
    return periods.find_missing_filings(
        TableFolder(spark, folder).table("sheet_cells"), as_of
    )


def latest_complete_period(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest period in the lookback window with enough company filings, per delivery and feed."""
    return periods.get_latest_complete_periods(
        TableFolder(spark, folder).table("sheet_cells"), as_of
    )


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded provider rows mapped to a canonical account, per feed, country and year."""
    return labels.mapping_coverage(
        summarise_provider_labels(TableFolder(spark, folder))
    )


def top_unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent unmapped account labels for each provider vocabulary."""
    return labels.get_most_frequent_labels(
        labels.get_unmapped_labels(
            summarise_provider_labels(TableFolder(spark, folder))
        )
    )


def unmapped_label_suggestions(
    spark: SparkSession, folder: str, max_edits: int = 3
) -> DataFrame:
    """Suggest a canonical account for each unmapped label within `max_edits` edits of a known label."""
    source = TableFolder(spark, folder)
    return labels.suggest_mappings(
        labels.get_unmapped_labels(summarise_provider_labels(source)),
        source.table("account_map"),
        max_edits,
    )


def coverage_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cheap, approximate profile of the raw provider feeds for inspection before a load."""
    return labels.profile_raw_rows(TableFolder(spark, folder).table("provider_rows"))


def company_name_variants(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] = ALIASES
) -> DataFrame:
    """Count the spelling variants of each company name in the provider files."""
    return identity.name_variants(
        TableFolder(spark, folder).table("provider_rows"), aliases
    )


def insurer_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link Argentine company IDs and names across name changes, ID changes and mergers."""
    return identity.insurer_links(TableFolder(spark, folder).table("ar_balances"))


def restated_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return figures refiled with a different amount, alongside the amount retained after deduplication."""
    return list_restatements(TableFolder(spark, folder), Warehouse.scratch(spark)).table
