"""Monitor feed health without modifying any loaded table."""

from datetime import date

from pyspark.sql import DataFrame

from primaledger.feeds import argentina, chile, full_income, peru, provider
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import intake
from primaledger.jobs.loading import JobResult
from primaledger.monitoring import identity, labels, periods, restatements
from primaledger.operators.rows import profile
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder


def summarise_provider_labels(source: TableFolder) -> DataFrame:
    """Count the account labels in loadable provider income and balance rows, and look them up in the account map."""
    return labels.count_labels(
        source.provider_rows(provider.INCOME_FEED, provider.BALANCE_FEED),
        source.table("account_map"),
    )


CHECKS = {
    "rejects": lambda source, _: intake.rejects(
        LandingFolder(source.spark, source.path)
    ),
    "routes": lambda source, _: provider.route_files(source.files(*provider.FEEDS)),
    "freshness": lambda source, _: periods.compute_freshness(
        source.table("landed_files")
    ),
    "missing": lambda source, as_of: periods.find_missing_filings(
        source.cells(chile.STATEMENTS, peru.PREMIUMS_FEED), as_of
    ),
    "latest": lambda source, as_of: periods.get_latest_complete_periods(
        source.cells(argentina.STATEMENTS_FEED, chile.STATEMENTS, peru.STATEMENTS),
        as_of,
    ),
    "profile": lambda source, _: labels.profile_raw_rows(source.table("provider_rows")),
    "mapping": lambda source, _: labels.mapping_coverage(
        summarise_provider_labels(source)
    ),
    "unmapped": lambda source, _: labels.get_most_frequent_labels(
        labels.get_unmapped_labels(summarise_provider_labels(source))
    ),
    "suggestions": lambda source, _: labels.suggest_mappings(
        labels.get_unmapped_labels(summarise_provider_labels(source)),
        source.table("account_map"),
    ),
    "spellings": lambda source, _: identity.name_variants(
        source.table("provider_rows")
    ),
    "identities": lambda source, _: identity.insurer_links(
        source.table(argentina.BALANCES_FEED)
    ),
}


def monitor(source: TableFolder, check: str, as_of: date | None = None) -> JobResult:
    """Run a data quality check, such as for unreadable, late, missing or unmapped data, or insurer name variants."""
    findings = CHECKS[check](source, as_of or date.today())
    return JobResult(findings, findings)


def list_restatements(source: TableFolder, target: Warehouse) -> JobResult:
    """Write the figures that were restated with a different amount, along with the amount that each load retains."""
    chile_cells = source.cells(chile.STATEMENTS)
    figures = restatements.union_filed_figures(
        argentina.typed_balances(source.table(argentina.BALANCES_FEED)),
        chile.extract_amounts(chile_cells, chile.statement_layouts(chile_cells)),
        full_income.parse_all_rows(
            source.provider_rows(provider.FULL_INCOME_FEED),
            source.cells(provider.FULL_INCOME_FEED),
        ),
    )
    write_result = target.write(
        restatements.find_restatements(figures), "restated_figures"
    )
    summary = profile(
        write_result.table,
        ["feed", "pais"],
        {"n_companies": "entidad"},
        largest="max(abs(difference))",
    )
    return JobResult(write_result.table, summary, write_result.rows_written)
