"""Compute accounts and indicators for companies and their parent groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import (
    INCOME_ACCOUNTS,
    POSITION_ACCOUNTS,
    RESULT_ACCOUNTS,
)
from primaledger.domain.metrics import AMOUNTS, COMBINED_RATIO_PARTS, RATIO_RANGES
from primaledger.functions.formulas import clamp, millions, ratio
from primaledger.indicators.extracts import (
    BALANCE_ROW_FILTER,
    COMPANY_YEAR_KEY,
    INCOME_ROW_FILTER,
    in_years,
    without_market_rows,
)
from primaledger.operators.rows import with_columns, alias_columns

ACCOUNTS = (*INCOME_ACCOUNTS, *POSITION_ACCOUNTS)
# Equity threshold in USD below which return on equity is not meaningful.
MIN_EQUITY = 1e6

RATIOS = {
    "retention_rate": ratio("net_retained_premiums", "gross_premiums"),
    "cession_rate": ratio("ceded_premiums", "gross_premiums"),
    "loss_ratio_gross": ratio(
        "IF(pais = 'MX', net_claims_and_policy_obligations, claims_incurred)",
        "net_retained_premiums",
    ),
    "loss_ratio_net": ratio("net_claims_and_policy_obligations", "net_earned_premiums"),
    "commission_ratio": ratio("agent_commissions", "net_retained_premiums"),
    "net_acq_cost_ratio": ratio("net_acquisition_costs", "net_retained_premiums"),
    "admin_expense_ratio": ratio("admin_expenses", "net_retained_premiums"),
    "technical_margin": ratio("technical_profit_loss", "gross_premiums"),
    "asset_leverage": ratio("total_assets", "shareholders_equity"),
    "reserves_to_premiums": ratio("technical_reserves", "gross_premiums"),
    "roe": f"IF(abs(shareholders_equity) > {MIN_EQUITY}, try_divide(net_income_loss, shareholders_equity), NULL)",
}
# If a cost component is missing, fall back to the total cost implied by the technical result.
COMBINED_RATIO = f"coalesce({' + '.join(COMBINED_RATIO_PARTS)}, 1 - {ratio('technical_profit_loss', 'net_retained_premiums')})"


def _account_amount_sql(row_filter: str, code: str) -> str:
    return f"IF(cuenta_code = '{code}' AND {row_filter}, valor_usd, NULL)"


def build_pivot_aggregates(income_filter: str, balance_filter: str) -> dict[str, str]:
    """Build conditional aggregates that pivot a company's income and balance rows, selected by the two filters."""
    return {
        "n_income_rows": f"count_if({income_filter})",
        **{
            f"pl_{code}": f"sum({_account_amount_sql(income_filter, code)})"
            for code in INCOME_ACCOUNTS
        },
        **{
            f"bs_{code}": f"avg({_account_amount_sql(balance_filter, code)})"
            for code in (*POSITION_ACCOUNTS, *RESULT_ACCOUNTS)
        },
    }


def pivot_statements(
    ledger: DataFrame, years: range, include_market_rows: bool = False
) -> DataFrame:
    """Pivot the ledger to one row per non-null company and year, with ``pl_<account>`` and ``bs_<account>`` columns.

    The income statement and balance sheet are pivoted together in one scan and one shuffle, without a join.
    Market totals are excluded by default, because adding them to company rows double-counts the market.
    """
    rows = ledger.filter(in_years(years)).filter(
        f"({INCOME_ROW_FILTER} OR {BALANCE_ROW_FILTER}) AND empresa IS NOT NULL"
    )
    pivoted = rows.groupBy(*COMPANY_YEAR_KEY).agg(
        *alias_columns(
            **build_pivot_aggregates("vista = 'full_income'", "vista = 'balance'")
        )
    )
    return pivoted if include_market_rows else without_market_rows(pivoted)


def aggregate_by_group(company_statements: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum statements by country, ``grupo`` and year. A company without a group is treated as its own group."""
    members = company_statements.join(
        groups.select("pais", "empresa", "grupo"), ["pais", "empresa"], "left"
    )
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}")
        for name in company_statements.columns
        if name not in COMPANY_YEAR_KEY
    )
    return members.groupBy(
        "pais", F.coalesce("grupo", "empresa").alias("grupo"), "anio"
    ).agg(*sum_exprs)


def resolve_account_exprs() -> list[str]:
    """Build a SQL expression for each account from the ``pl_`` and ``bs_`` columns of wide statements.

    Result accounts fall back to the balance sheet when the income statement value is null or zero.
    """
    source_exprs = {code: f"pl_{code}" for code in INCOME_ACCOUNTS}
    source_exprs |= {code: f"bs_{code}" for code in POSITION_ACCOUNTS}
    source_exprs |= {
        code: f"IF(pl_{code} != 0, pl_{code}, bs_{code})" for code in RESULT_ACCOUNTS
    }
    return [f"{source_exprs[code]} AS {code}" for code in ACCOUNTS]


def accounts(wide_statements: DataFrame) -> DataFrame:
    """Select one column per account for each company or group that filed an income statement."""
    key_columns = [
        name
        for name in wide_statements.columns
        if not name.startswith(("pl_", "bs_", "n_income_rows"))
    ]
    return wide_statements.filter("n_income_rows > 0").selectExpr(
        *key_columns, *resolve_account_exprs()
    )


def with_indicators(accounts_df: DataFrame) -> DataFrame:
    """Add amounts in millions and ratios clamped to their plausible ranges.

    A net loss ratio that reaches its upper bound is treated as a filing error and set to null.
    """
    base_indicators = accounts_df.selectExpr(
        "*",
        *(f"{millions(code)} AS {name}" for name, code in AMOUNTS.items()),
        *(
            f"{clamp(formula, *RATIO_RANGES[name])} AS {name}"
            for name, formula in RATIOS.items()
        ),
    )
    return with_columns(
        base_indicators,
        combined_ratio_gross=clamp(
            COMBINED_RATIO, *RATIO_RANGES["combined_ratio_gross"]
        ),
        loss_ratio_net=f"nullif(loss_ratio_net, {RATIO_RANGES['loss_ratio_net'][1]})",
    )


def compute_metrics(wide_statements: DataFrame) -> DataFrame:
    """Compute company or group indicators. Group ratios are derived from group totals, not from member ratios."""
    accounts_df = accounts(wide_statements)
    key_columns = [name for name in accounts_df.columns if name not in ACCOUNTS]
    return with_indicators(accounts_df).select(*key_columns, *AMOUNTS, *RATIO_RANGES)
