"""Query plans for the focus year's market report, news headlines and audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger import storage
from primaledger.jobs import report as jobs
from primaledger.operators.rows import profile, union_by_name
from primaledger.plans import FOCUS_YEAR
from primaledger.report import audit, news
from primaledger.sources.folders import TableFolder


def _load_audit_inputs(
    spark: SparkSession, folder: str
) -> tuple[audit.Source, audit.Published]:
    return audit.build_audit_inputs(
        TableFolder(spark, folder).table("annual_ledger"), FOCUS_YEAR
    )


def bulletin_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract headlines from the latest seven issues of the news bulletin."""
    return news.extract_headlines(TableFolder(spark, folder).table("bulletin_pages"))


def market_report_document(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full report as the lines of one JSON document, with ``part`` and ``place`` as sort keys."""
    return jobs.build_report(
        TableFolder(spark, folder), storage.create_scratch_folder(spark), FOCUS_YEAR
    )


def market_report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report and read back each country's headline figures."""
    published = jobs.publish_report(
        TableFolder(spark, folder), storage.create_scratch_folder(spark), FOCUS_YEAR
    )
    return published.summary.drop("total_assets_usd_mm")


def report_snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Save the report's extracts as snapshots, then reload and profile them by country and year."""
    output_dir = storage.create_scratch_folder(spark)
    jobs.save_snapshots(
        TableFolder(spark, folder).table("annual_ledger"), FOCUS_YEAR, output_dir
    )
    snapshots = jobs.load_snapshots(spark, output_dir)._asdict()
    combined = union_by_name(
        *(df.withColumn("snapshot", F.lit(name)) for name, df in snapshots.items())
    )
    total = F.sum(F.coalesce("valor_usd", "gwp_usd"))
    return profile(
        combined,
        ["snapshot", "pais", "anio"],
        {"n_companies": "empresa"},
        total_usd=total,
    )


def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the published report against recomputed ledger totals and return every check with its status."""
    source = TableFolder(spark, folder)
    output_dir = storage.create_scratch_folder(spark)
    jobs.publish_report(source, output_dir, FOCUS_YEAR, figures_only=True)
    return jobs.audit_report(source, output_dir, output_dir).table


def report_rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each check with its result when market total rows are included and the audited loss ratio uses gross premiums."""
    return jobs.compare_rules(
        TableFolder(spark, folder), storage.create_scratch_folder(spark), FOCUS_YEAR
    ).table


def audit_market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each country's premiums, assets and line-of-business total with the ledger."""
    return audit.check_markets(*_load_audit_inputs(spark, folder), audit.TOTALS)


def audit_market_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each country's loss ratio, retention and technical margin with the provider's income by line."""
    return audit.check_markets(*_load_audit_inputs(spark, folder), audit.RATIOS)


def audit_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the premiums of each country's three largest companies with the provider's income by line."""
    return audit.check_companies(*_load_audit_inputs(spark, folder))


def audit_fx_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each country's premiums were converted at a consistent exchange rate."""
    ledger = TableFolder(spark, folder).table("annual_ledger")
    return audit.check_fx_rates(
        audit.Source.of(ledger, FOCUS_YEAR),
        audit.get_reported_countries(ledger, FOCUS_YEAR),
    )


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the check counts by status and the overall audit status."""
    return audit.summary(
        audit.run_all_checks(*_load_audit_inputs(spark, folder)), FOCUS_YEAR
    )
