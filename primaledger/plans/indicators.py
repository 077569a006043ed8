"""Company, group, market and regional indicator queries for the focus year and the four preceding years."""

from pyspark.sql import DataFrame, SparkSession

from primaledger.domain.metrics import PUBLISHED_METRICS
from primaledger.indicators import companies, extracts, lines, markets, rankings
from primaledger.plans import FOCUS_YEAR
from primaledger.sources.folders import TableFolder
from primaledger.storage import checkpoint_to_storage

HISTORY_YEARS = extracts.history(FOCUS_YEAR)
FOCUS_YEAR_ONLY = extracts.single_year_range(FOCUS_YEAR)
REPORTED_METRICS = (
    "gwp_usd_mm",
    "market_share",
    "loss_ratio_gross",
    "combined_ratio_gross",
)


def _read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).table("annual_ledger")


def _compute_company_metrics(
    spark: SparkSession, folder: str, years: range
) -> DataFrame:
    return companies.compute_metrics(
        companies.pivot_statements(_read_ledger(spark, folder), years)
    )


def _compute_group_metrics(spark: SparkSession, folder: str, years: range) -> DataFrame:
    statements_df = companies.pivot_statements(_read_ledger(spark, folder), years)
    return companies.compute_metrics(
        companies.aggregate_by_group(
            statements_df, TableFolder(spark, folder).table("insurer_groups")
        )
    )


def _compute_market_metrics(
    spark: SparkSession, folder: str, years: range
) -> DataFrame:
    return markets.metrics(_compute_company_metrics(spark, folder, years))


def company_income_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract annual income accounts per company, without double-counting totals and line-of-business rows."""
    return extracts.income(_read_ledger(spark, folder), HISTORY_YEARS)


def company_lob_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract annual premiums and claims per company and line of business."""
    return extracts.by_line(_read_ledger(spark, folder), HISTORY_YEARS)


def company_balance_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract annual balance sheet accounts per company."""
    return extracts.balance(_read_ledger(spark, folder), HISTORY_YEARS)


def fx_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exchange rate used per view, country and year."""
    return extracts.summarise_exchange_rates(_read_ledger(spark, folder))


def company_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each company's income statement and balance sheet to one column per account."""
    return companies.accounts(
        companies.pivot_statements(_read_ledger(spark, folder), HISTORY_YEARS)
    )


def company_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's annual amounts and its reinsurance, loss, cost, leverage and return ratios."""
    return _compute_company_metrics(spark, folder, HISTORY_YEARS)


def company_lob_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's business mix, with retention and loss ratio per line of business."""
    return lines.compute_company_mix(
        extracts.by_line(_read_ledger(spark, folder), FOCUS_YEAR_ONLY), FOCUS_YEAR
    )


def company_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies within each country on six indicators."""
    return rankings.rank_by_indicator(
        _compute_company_metrics(spark, folder, FOCUS_YEAR_ONLY), FOCUS_YEAR
    )


def top_insurers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's 60 largest insurers, with market share, loss ratio, combined ratio and return on equity."""
    metric_cols = ("gwp_usd_mm", "loss_ratio_gross", "combined_ratio_gross", "roe")
    metrics_df = checkpoint_to_storage(
        _compute_company_metrics(spark, folder, FOCUS_YEAR_ONLY).select(
            *extracts.COMPANY_YEAR_KEY, *metric_cols
        )
    )
    top_insurers_df = rankings.largest(metrics_df, FOCUS_YEAR)
    return top_insurers_df.select(
        "pais", "empresa", "rank_no", "n_insurers", *REPORTED_METRICS, "roe"
    )


def leader_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return five years of metrics for each country's seven largest insurers."""
    history_df = rankings.leader_history(
        _compute_company_metrics(spark, folder, HISTORY_YEARS), FOCUS_YEAR
    )
    return history_df.select(*extracts.COMPANY_YEAR_KEY, "rank_no", *PUBLISHED_METRICS)


def peer_ratio_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the ranked ratios per country and year, for peer benchmarking."""
    return rankings.compute_peer_quartiles(
        _compute_company_metrics(spark, folder, HISTORY_YEARS)
    )


def group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parent group's indicators from the summed accounts of its member companies."""
    return _compute_group_metrics(spark, folder, HISTORY_YEARS)


def group_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all parent groups within each country by premiums, with their market share."""
    metric_cols = ("gwp_usd_mm", "loss_ratio_gross", "combined_ratio_gross")
    metrics_df = _compute_group_metrics(spark, folder, FOCUS_YEAR_ONLY).select(
        "pais", "grupo", "anio", *metric_cols
    )
    return rankings.rank_by_premiums(metrics_df, FOCUS_YEAR, "grupo").select(
        "pais", "grupo", "rank_no", *REPORTED_METRICS
    )


def group_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank parent groups within each country on six indicators."""
    return rankings.rank_by_indicator(
        _compute_group_metrics(spark, folder, FOCUS_YEAR_ONLY), FOCUS_YEAR, "grupo"
    )


def market_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual market totals and ratios per country."""
    return _compute_market_metrics(spark, folder, HISTORY_YEARS).drop("n_insurers")


def market_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's annual premiums, company count and year-over-year growth."""
    growth_df = markets.with_growth(
        _compute_market_metrics(spark, folder, HISTORY_YEARS)
    )
    return growth_df.select("pais", "anio", "n_insurers", "gwp_usd_mm", "gwp_yoy")


def market_lob_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's premiums, mix, retention and loss ratio by line of business."""
    return lines.market_mix(
        extracts.by_line(_read_ledger(spark, folder), FOCUS_YEAR_ONLY), FOCUS_YEAR
    )


def lob_growth_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth per line of business and its contribution to market growth."""
    growth_df = lines.compute_market_mix_with_growth(
        extracts.by_line(_read_ledger(spark, folder), HISTORY_YEARS), FOCUS_YEAR
    )
    return growth_df.select(
        "pais", *extracts.LINE_COLUMNS, "gwp_usd_mm", "gwp_yoy", "vpp"
    )


def regional_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by premiums, with each country's share of the regional total."""
    shares_df = markets.with_regional_share(
        _compute_market_metrics(spark, folder, FOCUS_YEAR_ONLY)
    )
    return shares_df.select(
        "pais",
        "rank_no",
        "gwp_usd_mm",
        "regional_share",
        "total_gwp_usd_mm",
        "n_countries",
    )


def regional_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return total regional premiums per year, with each country's metrics and growth."""
    metric_cols = (
        "total_gwp_usd_mm",
        "gwp_usd_mm",
        "gwp_yoy",
        "loss_ratio_gross",
        "combined_ratio_gross",
        "roe",
    )
    return markets.build_regional_history(
        _compute_market_metrics(spark, folder, HISTORY_YEARS), HISTORY_YEARS
    ).select("anio", "pais", *metric_cols)


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing or implausible market metrics, and whether each year's report may be published."""
    return markets.compute_quality_flags(
        _compute_market_metrics(spark, folder, HISTORY_YEARS), HISTORY_YEARS
    )
