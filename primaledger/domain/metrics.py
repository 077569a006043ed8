"""Metric definitions: source accounts, plausible ranges and display metadata."""

from typing import NamedTuple

# Amount metrics in USD millions, mapped to their source accounts.
AMOUNTS = {
    "gwp_usd_mm": "gross_premiums",
    "net_premiums_usd_mm": "net_retained_premiums",
    "ceded_premiums_usd_mm": "ceded_premiums",
    "net_earned_usd_mm": "net_earned_premiums",
    "technical_result_usd_mm": "technical_profit_loss",
    "operating_result_usd_mm": "operating_profit_loss",
    "financial_result_usd_mm": "financial_and_investment_result",
    "net_income_usd_mm": "net_income_loss",
    "total_assets_usd_mm": "total_assets",
    "total_investments_usd_mm": "total_investments",
    "technical_reserves_usd_mm": "technical_reserves",
    "equity_usd_mm": "shareholders_equity",
}

# Plausible range of each ratio. Out-of-range values are clamped for companies and set to null for markets.
RATIO_RANGES = {
    "retention_rate": (0.0, 1.5),
    "cession_rate": (0.0, 1.5),
    "loss_ratio_gross": (0.0, 3.0),
    "loss_ratio_net": (0.0, 2.0),
    "commission_ratio": (0.0, 1.0),
    "net_acq_cost_ratio": (0.0, 1.0),
    "admin_expense_ratio": (0.0, 1.0),
    "combined_ratio_gross": (0.0, 4.0),
    "technical_margin": (-2.0, 1.0),
    "asset_leverage": (0.0, 50.0),
    "reserves_to_premiums": (0.0, 10.0),
    "roe": (-2.0, 2.0),
}
COMBINED_RATIO_PARTS = ("loss_ratio_gross", "net_acq_cost_ratio", "admin_expense_ratio")


class Metric(NamedTuple):
    label_en: str
    unit: str
    group: str
    direction: str


# Published metrics and their dashboard labels. ``direction`` indicates whether higher or lower is better.
METRIC_CATALOGUE = {
    "gwp_usd_mm": Metric("Gross Written Premiums", "usd_million", "premiums", "up"),
    "net_premiums_usd_mm": Metric(
        "Net Retained Premiums", "usd_million", "premiums", "up"
    ),
    "ceded_premiums_usd_mm": Metric(
        "Ceded Reinsurance Premiums", "usd_million", "premiums", "neutral"
    ),
    "net_earned_usd_mm": Metric("Net Earned Premiums", "usd_million", "premiums", "up"),
    "retention_rate": Metric("Retention Rate", "ratio", "premiums", "up"),
    "cession_rate": Metric("Cession Rate", "ratio", "premiums", "down"),
    "loss_ratio_gross": Metric("Loss Ratio (Gross)", "ratio", "underwriting", "down"),
    "loss_ratio_net": Metric("Loss Ratio (Net)", "ratio", "underwriting", "down"),
    "commission_ratio": Metric("Commission Ratio", "ratio", "underwriting", "down"),
    "net_acq_cost_ratio": Metric(
        "Net Acquisition Cost Ratio", "ratio", "underwriting", "down"
    ),
    "admin_expense_ratio": Metric(
        "Admin Expense Ratio", "ratio", "underwriting", "down"
    ),
    "combined_ratio_gross": Metric(
        "Combined Ratio (Gross)", "ratio", "underwriting", "down"
    ),
    "technical_result_usd_mm": Metric(
        "Technical Result", "usd_million", "profitability", "up"
    ),
    "technical_margin": Metric("Technical Margin", "ratio", "profitability", "up"),
    "financial_result_usd_mm": Metric(
        "Financial & Investment Result", "usd_million", "profitability", "up"
    ),
    "net_income_usd_mm": Metric("Net Income", "usd_million", "profitability", "up"),
    "total_assets_usd_mm": Metric("Total Assets", "usd_million", "balance_sheet", "up"),
    "total_investments_usd_mm": Metric(
        "Total Investments", "usd_million", "balance_sheet", "up"
    ),
    "technical_reserves_usd_mm": Metric(
        "Technical Reserves", "usd_million", "balance_sheet", "neutral"
    ),
    "equity_usd_mm": Metric(
        "Shareholders' Equity", "usd_million", "balance_sheet", "up"
    ),
    "asset_leverage": Metric(
        "Asset Leverage (Assets/Equity)", "multiple", "balance_sheet", "neutral"
    ),
    "reserves_to_premiums": Metric(
        "Reserves to Premiums", "multiple", "balance_sheet", "neutral"
    ),
    "roe": Metric("Return on Equity (ROE)", "ratio", "profitability", "up"),
}
PUBLISHED_AMOUNTS = tuple(name for name in AMOUNTS if name in METRIC_CATALOGUE)
PUBLISHED_METRICS = (*PUBLISHED_AMOUNTS, *RATIO_RANGES)

RANKED_RATIOS = (
    "loss_ratio_gross",
    "combined_ratio_gross",
    "technical_margin",
    "retention_rate",
)
RANKED_METRICS = ("gwp_usd_mm", *RANKED_RATIOS, "total_assets_usd_mm")
