"""Data provider queries: file status, exchange rates, loads, annual views and indicators."""

from pyspark.sql import DataFrame, SparkSession

from primaledger.feeds import full_income, provider
from primaledger.indicators import companies
from primaledger.indicators.extracts import COMPANY_YEAR_KEY, history
from primaledger.jobs import annual_views
from primaledger.jobs import provider as jobs
from primaledger.ledger import annual
from primaledger.plans import FOCUS_YEAR
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder


def _build_ledger(source: TableFolder, feed: str) -> DataFrame:
    raw_df = source.provider_rows(feed)
    rates_df = provider.with_fx_rates(
        provider.get_file_status(raw_df), source.table("sheet_cells")
    )
    return provider.build_feed_ledger(
        raw_df, rates_df, source.table("account_map"), feed
    )


def provider_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and country of each income and balance file."""
    status_df = jobs.screen_files(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table
    return status_df.drop("country_name", "in_local_millions")


def provider_file_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each accepted file's year-end exchange rate and whether it was defaulted."""
    rates_df = jobs.check_rates(TableFolder(spark, folder)).table
    return rates_df.select("file_path", "feed", "pais", "fx_rate", "defaulted")


def provider_income_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load year-end income by line of business, mapped to canonical accounts, in USD and local currency."""
    return jobs.load_income(TableFolder(spark, folder), Warehouse.scratch(spark)).table


def provider_balance_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the provider's year-end balance sheets, converted using each file's unit and exchange rate."""
    return jobs.load_balances(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table.filter("pais != 'MX'")


def mx_balance_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Mexican year-end balance sheets that supplement the provider data in the balance table."""
    return jobs.check_mx_balances(TableFolder(spark, folder)).table


def full_income_wide_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide Argentine income sheets to one row per account, company and period."""
    cells_df = TableFolder(spark, folder).table("sheet_cells")
    return full_income.unpivot_wide_sheets(
        cells_df, full_income.detect_wide_layouts(cells_df)
    )


def full_income_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated full income statements for five countries into a common schema."""
    return jobs.load_full_income(
        TableFolder(spark, folder), Warehouse.scratch(spark), countries=None
    ).table


def mx_income_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Mexican year-end income statement in USD, using the annual view schema."""
    return annual.build_mexican_income(TableFolder(spark, folder).table("mx_income"))


def provider_income_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six-country annual view of income by company, line of business and account."""
    source = TableFolder(spark, folder)
    return annual_views.publish_annual(
        source,
        Warehouse.scratch(spark),
        "income",
        _build_ledger(source, provider.INCOME_FEED),
    ).table


def provider_balance_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six-country annual view of balance sheets."""
    source = TableFolder(spark, folder)
    ledger_df = _build_ledger(source, provider.BALANCE_FEED).unionByName(
        mx_balance_load(spark, folder)
    )
    return annual_views.publish_annual(
        source, Warehouse.scratch(spark), "balance", ledger_df
    ).table


def full_income_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Build the six-country annual view of full income statements used by the market report."""
    source = TableFolder(spark, folder)
    statements_df = full_income.deduplicate_statements(
        full_income.parse_all_rows(
            source.table("provider_rows"), source.table("sheet_cells")
        )
    )
    return annual_views.publish_annual(
        source, Warehouse.scratch(spark), "full_income", statements_df
    ).table


def country_views_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate all regional and country income and balance views, and return a summary of each."""
    return annual_views.refresh_views(
        Warehouse.scratch(spark), TableFolder(spark, folder)
    ).summary


def provider_to_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's key amounts and ratios end to end from the provider's raw rows and sheets."""
    source = TableFolder(spark, folder)
    target = Warehouse.scratch(spark)
    ledger_result = annual_views.build_annual_ledger(
        source, target, ["full_income", "balance"], countries=None
    )
    accounts_df = companies.accounts(
        companies.pivot_statements(ledger_result.table, history(FOCUS_YEAR))
    )
    return companies.with_indicators(accounts_df).selectExpr(
        *COMPANY_YEAR_KEY,
        "gross_premiums AS gwp_usd",
        "net_retained_premiums AS net_premiums_usd",
        "total_assets AS total_assets_usd",
        "shareholders_equity AS equity_usd",
        "retention_rate",
        "loss_ratio_gross",
        "combined_ratio_gross",
        "technical_margin",
        "asset_leverage",
        "roe",
    )
