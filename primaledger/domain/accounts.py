"""Canonical account codes. The ``account_map`` table maps source-specific labels to these codes."""

# Columns that the account mapping provides for a source label or code.
ACCOUNT_COLUMNS = ("cuenta_code", "cuenta_group", "cuenta_en")

# Income-statement accounts used by the market report, in statement order.
INCOME_ACCOUNTS = (
    "gross_premiums",
    "assumed_business",
    "ceded_premiums",
    "net_retained_premiums",
    "net_earned_premiums",
    "claims_incurred",
    "net_claims_and_policy_obligations",
    "agent_commissions",
    "reinsurance_commissions_received",
    "net_acquisition_costs",
    "admin_expenses",
    "financial_and_investment_result",
    "technical_profit_loss",
    "operating_profit_loss",
    "net_income_loss",
)

# Balance-sheet positions used to compute metrics.
POSITION_ACCOUNTS = (
    "total_assets",
    "total_investments",
    "technical_reserves",
    "shareholders_equity",
)

# Profit-and-loss accounts that some markets report only with the balance sheet.
RESULT_ACCOUNTS = ("net_income_loss", "financial_and_investment_result")

# All accounts extracted from balance sheets: the above, plus the components of reserves and equity.
BALANCE_ACCOUNTS = (
    *POSITION_ACCOUNTS,
    *RESULT_ACCOUNTS,
    "unearned_premium_reserve",
    "claims_reserve",
    "paid_in_capital",
    "retained_earnings",
)
