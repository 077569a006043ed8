"""Jobs that publish and audit the market report. Both write to named subfolders of an output folder."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from primaledger import storage
from primaledger.concurrency import run_concurrently
from primaledger.errors import InputError
from primaledger.indicators.extracts import Extracts, history, build_combined_extracts
from primaledger.jobs.annual_views import build_annual_ledger, read_annual_ledger
from primaledger.jobs.loading import JobResult
from primaledger.jobs.provider import FULL_INCOME_COUNTRIES
from primaledger.operators.rows import alias_columns, empty_dataframe
from primaledger.report import audit, document, news, reading, sections
from primaledger.sinks.files import write_json, write_lines
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.versions import Layout, VersionedTable

log = logging.getLogger(__name__)

REPORT_NAME = "market_report"
AUDIT_NAME = "report_audit"


def _resolve_annual_ledger(source: TableFolder, loaded: Warehouse | None) -> DataFrame:
    return read_annual_ledger(loaded) if loaded else source.table("annual_ledger")


def _get_snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/snapshots")


def save_snapshots(ledger: DataFrame, year: int, output: str) -> Extracts:
    """Write the report extracts for ``year`` as Parquet and return the saved snapshots.

    The ledger is scanned once. The three extracts are partitions of one versioned table, so they are replaced
    atomically.
    """
    snapshots = _get_snapshot_table(ledger.sparkSession, output)
    return Extracts.split(
        snapshots.read(
            snapshots.replace(
                build_combined_extracts(ledger, history(year)), Layout(["extract"])
            )
        )
    )


def load_snapshots(spark: SparkSession, output: str) -> Extracts:
    """Load the saved extracts. Raise ``InputError`` if they are missing or incomplete."""
    snapshots = _get_snapshot_table(spark, output)
    error_hint = f"under {output}: run the report once without replay"
    version = snapshots.current()
    df = (
        snapshots.read(version)
        if version and snapshots.has_files(version)
        else empty_dataframe(spark, "extract string")
    )
    row_counts = dict(df.groupBy("extract").count().collect())
    if not version or sum(row_counts.values()) != version.rows_written:
        missing = ", ".join(name for name in Extracts._fields if name not in row_counts)
        raise InputError(
            f"No snapshot {missing} {error_hint}"
            if missing
            else f"The snapshots are incomplete {error_hint}"
        )
    return Extracts.split(snapshots.read(version))


def _resolve_report_path(report: str) -> str:
    return (
        report
        if report.endswith(".json")
        else f"{report}/{REPORT_NAME}/{REPORT_NAME}.json"
    )


def read_report(spark: SparkSession, report: str) -> reading.WrittenReport:
    """Read a published report's figures from its output folder or from a JSON file."""
    path = _resolve_report_path(report)
    if not storage.exists(spark, path):
        raise InputError(f"There is no market report at {path}")
    return reading.WrittenReport.read(spark, path)


def _read_optional_input(
    name: str, read_fn: Callable[[], DataFrame]
) -> DataFrame | None:
    """Return the DataFrame materialised by ``read_fn``, or ``None`` if its input is missing or unreadable."""
    try:
        return read_fn()
    except (InputError, PySparkException, Py4JJavaError) as error:
        log.warning("The report goes without %s: %.300s", name, error)
        return None


def build_report(
    source: TableFolder,
    output: str,
    year: int,
    replay: bool = False,
    loaded: Warehouse | None = None,
    figures_only: bool = False,
    include_market_rows: bool = False,
    news_site: str = news.SITE,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build the report's JSON fragments from the extract snapshots under ``output``."""

    def get_extracts() -> Extracts:
        if replay:
            return load_snapshots(source.spark, output)
        return save_snapshots(_resolve_annual_ledger(source, loaded), year, output)

    def read_groups() -> DataFrame | None:
        return (
            None
            if figures_only
            else _read_optional_input(
                "groups", lambda: storage.staged(source.table("insurer_groups"))
            )
        )

    def build_sections() -> sections.Sections:
        snapshots, insurer_groups = run_concurrently(
            source.spark, get_extracts, read_groups
        )
        return sections.compute_sections(
            snapshots, year, insurer_groups, include_market_rows
        )

    def read_headlines() -> DataFrame | None:
        def checkpoint_headlines() -> DataFrame:
            return storage.checkpoint_to_storage(
                news.extract_headlines(source.table("bulletin_pages"), site=news_site)
            )

        return (
            None if figures_only else _read_optional_input("news", checkpoint_headlines)
        )

    return document.build_json_fragments(
        *run_concurrently(source.spark, build_sections, read_headlines), generated_at
    )


def publish_report(
    source: TableFolder,
    output: str,
    year: int,
    replay: bool = False,
    loaded: Warehouse | None = None,
    figures_only: bool = False,
    include_market_rows: bool = False,
    news_site: str = news.SITE,
) -> JobResult:
    """Write a year's market report as one JSON document, even if its quality section marks it as unpublishable.

    The report's extracts are saved as snapshots. With ``replay``, snapshots from an earlier run are reused and the
    ledger is not read. Insurer groups and news are omitted if they are unreadable or ``figures_only`` is set.
    """
    options = (
        replay,
        loaded,
        figures_only,
        include_market_rows,
        news_site,
        datetime.now(UTC),
    )
    write_lines(
        build_report(source, output, year, *options),
        ["part", "place"],
        _resolve_report_path(output),
    )
    written_report = read_report(source.spark, output)
    return JobResult(
        written_report.outline, reading.extract_headline_figures(written_report)
    )


def audit_report(
    source: TableFolder,
    report: str,
    output: str,
    loaded: Warehouse | None = None,
    include_market_rows: bool = False,
    loss_ratio_basis: str = "retained",
) -> JobResult:
    """Audit a published report against the ledger and write the check results as JSON.

    Failed checks are returned as the result's rejects.
    """
    published = audit.Published.from_report(read_report(source.spark, report).outline)
    audit_source = audit.Source.of(
        _resolve_annual_ledger(source, loaded), published.year, include_market_rows
    )
    check_details = storage.checkpoint_to_storage(
        audit.run_all_checks(audit_source, published, loss_ratio_basis)
    )
    write_json(
        audit.document(check_details, published.year, report),
        f"{output}/{AUDIT_NAME}/{AUDIT_NAME}.json",
    )
    checks = check_details.select(*audit.CHECK_COLUMNS)
    return JobResult(
        checks,
        audit.summary(checks, published.year),
        rejects=checks.filter("status = 'FAIL'"),
    )


def report_from_files(
    source: TableFolder,
    target: Warehouse,
    output: str,
    year: int,
    countries: Collection[str] | None = FULL_INCOME_COUNTRIES,
) -> JobResult:
    """Run the provider pipeline end to end: load its three feeds, publish the views and report, and run the audit.

    If any of ``countries`` has no readable full income file, the job fails before writing a report. With
    ``countries=None``, such countries are listed in the rejects instead.

    The summary contains each country's headline figures and check counts. FX rate checks are excluded from the
    warning and failure counts, because a suspect rate is not a defect in the report.
    """
    ledger_result = build_annual_ledger(source, target, countries=countries)
    figures = publish_report(source, output, year, loaded=target).summary.drop(
        "n_listed", "top_group", "n_articles"
    )
    checks = audit_report(source, output, output, loaded=target).table
    count_exprs = {
        "n_checks": "count(*)",
        "n_warned": "count_if(status = 'WARN' AND category != 'fx_rate')",
        "n_failed": "count_if(status = 'FAIL' AND category != 'fx_rate')",
    }
    summary = figures.join(
        checks.groupBy("pais").agg(*alias_columns(**count_exprs)), "pais", "left"
    ).fillna(0, list(count_exprs))
    return JobResult(checks, summary, ledger_result.rows_written, ledger_result.rejects)


def compare_rules(
    source: TableFolder, output: str, year: int, loaded: Warehouse | None = None
) -> JobResult:
    """Publish and audit a report under both the current and the original rules, and compare the results.

    The original rules include market rows and compute the loss ratio as claims over gross premiums.
    """

    def publish_and_audit(
        folder: str, include_market_rows: bool, loss_ratio_basis: str
    ) -> DataFrame:
        publish_report(
            source,
            folder,
            year,
            loaded=loaded,
            figures_only=True,
            include_market_rows=include_market_rows,
        )
        return audit_report(
            source, folder, folder, loaded, include_market_rows, loss_ratio_basis
        ).table

    run_current = partial(publish_and_audit, f"{output}/current", False, "retained")
    run_original = partial(publish_and_audit, f"{output}/original", True, "gross")
    checks = audit.compare_audits(
        *run_concurrently(source.spark, run_current, run_original)
    )
    return JobResult(checks, checks.filter("status_changed"))
