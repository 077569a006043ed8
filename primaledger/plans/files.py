"""Queries that parse and validate landed files, and run end-to-end loads from their raw bytes."""

from pyspark.sql import DataFrame, SparkSession

from primaledger.feeds import colombia, provider
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import intake
from primaledger.jobs.ledger import build_ledger
from primaledger.jobs.provider import (
    load_balances,
    load_full_income,
    load_full_income_deliveries,
    load_income,
)
from primaledger.jobs.regulators import (
    load_ar_balances,
    load_ar_statements,
    load_co_filings,
    load_co_lines,
    load_workbooks,
)
from primaledger.jobs.report import report_from_files
from primaledger.plans import FOCUS_YEAR
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources import groups
from primaledger.sources.folders import TableFolder
from primaledger.storage import create_scratch_folder


def workbook_cells_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty cells of all readable XLSX workbooks."""
    return intake.unpack_workbooks(
        TableFolder(spark, folder), Warehouse.preview(spark)
    ).table.drop("feed")


def provider_sheet_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the provider's body sheets into a fixed schema, regardless of header spelling and order."""
    return intake.unpack_provider_amounts(
        TableFolder(spark, folder), Warehouse.preview(spark)
    ).table.drop("feed")


def ar_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read Argentine balance files into one table of strings, regardless of encoding and column order."""
    return intake.unpack_ar_balances(
        TableFolder(spark, folder), Warehouse.preview(spark)
    ).table


def co_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read Colombian exports as strings, one row per record and amount column, with standardised column names."""
    return intake.unpack_co_fields(
        TableFolder(spark, folder), Warehouse.preview(spark)
    ).table


def group_map_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON parent group mappings into (country, company, group) rows."""
    return groups.read_group_maps(TableFolder(spark, folder).table("landed_files"))


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each regulator payload is a workbook rather than an error page or stub."""
    return intake.validate_payloads(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def filing_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reader that each provider workbook is routed to."""
    return provider.route_files(TableFolder(spark, folder).table("landed_files"))


def landed_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files that their feed's reader would reject, with the reason."""
    return intake.rejects(LandingFolder(spark, folder))


def landed_ar_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load Argentine quarterly statements by company, sheet and account from the landed workbooks."""
    return load_ar_statements(
        LandingFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def landed_ar_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Load Argentine quarterly balances by company, line of business and account from the landed CSV files."""
    return load_ar_balances(
        LandingFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def landed_co_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Colombian form's non-zero amounts by line of business from the landed CSV exports."""
    return load_co_lines(LandingFolder(spark, folder), Warehouse.scratch(spark)).table


def landed_provider_income(spark: SparkSession, folder: str) -> DataFrame:
    """Load the provider's year-end income by line of business from landed workbooks, using their exchange rates."""
    return load_income(LandingFolder(spark, folder), Warehouse.scratch(spark)).table


def landed_provider_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Load six countries' year-end balance sheets from landed workbooks, using their own or fallback exchange rates."""
    return load_balances(LandingFolder(spark, folder), Warehouse.scratch(spark)).table


def landed_full_income(spark: SparkSession, folder: str) -> DataFrame:
    """Load and deduplicate five countries' full income statements from landed long- and wide-format workbooks."""
    return load_full_income(
        LandingFolder(spark, folder), Warehouse.scratch(spark), countries=None
    ).table


def full_income_delivery_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the full income load per delivery and country: status, any failure reason and data written."""
    return load_full_income_deliveries(
        LandingFolder(spark, folder), Warehouse.scratch(spark)
    ).summary


def landed_co_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Load all records of the landed Colombian exports, with amounts from known and new line-of-business columns."""
    return colombia.with_nested_amounts(
        load_co_filings(LandingFolder(spark, folder), Warehouse.scratch(spark)).table
    )


def landed_regulator_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load four regulator tables in one run from complete workbook deliveries, and return their rows."""
    return load_workbooks(
        LandingFolder(spark, folder, ["delivered_files"]), Warehouse.scratch(spark)
    ).table


def landed_gold_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger for all five countries from the landed workbooks and CSV files."""
    return build_ledger(LandingFolder(spark, folder), Warehouse.scratch(spark)).table


def landed_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report from the landed workbooks, and return each country's headline metrics and audit results."""
    source = LandingFolder(spark, folder)
    target = Warehouse.scratch(spark)
    return report_from_files(
        source, target, create_scratch_folder(spark), FOCUS_YEAR, countries=None
    ).summary
