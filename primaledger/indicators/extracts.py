"""Extract indicator inputs from the annual ledger without double counting.

The ledger stores company totals alongside line-of-business rows, and market totals alongside company rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import BALANCE_ACCOUNTS, INCOME_ACCOUNTS
from primaledger.domain.countries import MARKET_TOTAL_NAMES
from primaledger.domain.lines import PORTFOLIO
from primaledger.ledger.annual import union_views
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    with_columns,
    alias_columns,
)

HISTORY_YEARS = 5
COMPANY_YEAR_KEY = ["pais", "empresa", "anio"]
LINE_COLUMNS = ["lob_l1_en", "lob_l1_es"]
LINE_AMOUNTS = {
    "gwp_usd": "gross_premiums",
    "net_premiums_usd": "net_retained_premiums",
    "claims_usd": "claims_incurred",
}
LINE_SUMS = {
    name: f"sum(IF(cuenta_code = '{code}', valor_usd, NULL))"
    for name, code in LINE_AMOUNTS.items()
}

COLUMNS = {
    "pl": (
        *COMPANY_YEAR_KEY,
        "cuenta_code",
        "valor_usd",
        "valor_local",
        "fx_rate",
        "moneda_local",
    ),
    "lob": (*COMPANY_YEAR_KEY, *LINE_COLUMNS, *LINE_AMOUNTS),
    "bs": (*COMPANY_YEAR_KEY, "cuenta_code", "valor_usd"),
}

# Company totals come from total rows, except in Mexico, where they are summed from line-of-business rows.
COMPANY_TOTAL_FILTER = (
    f"IF(pais = 'MX', lob_l1_en IS DISTINCT FROM '{PORTFOLIO}', is_total_lob)"
)
SINGLE_LINE_FILTER = f"(NOT is_total_lob AND lob_l1_en != '{PORTFOLIO}')"
INCOME_ROW_FILTER = f"(vista = 'full_income' AND cuenta_code IN {INCOME_ACCOUNTS} AND {COMPANY_TOTAL_FILTER})"
LINE_ROW_FILTER = f"(vista = 'income' AND cuenta_code IN {tuple(LINE_AMOUNTS.values())} AND {SINGLE_LINE_FILTER})"
BALANCE_ROW_FILTER = f"(vista = 'balance' AND cuenta_code IN {BALANCE_ACCOUNTS})"


def history(year: int) -> range:
    """Return the years in a report's lookback window, up to and including ``year``."""
    return range(year - HISTORY_YEARS + 1, year + 1)


def single_year_range(year: int) -> range:
    """Return a range containing only ``year``."""
    return range(year, year + 1)


def in_years(years: range) -> Column:
    return F.expr(f"anio BETWEEN {years[0]} AND {years[-1]}")


def is_market_row() -> Column:
    """Check whether ``empresa`` names a market total rather than a company."""
    return F.col("empresa").rlike(rf"(?iU)^\s*(?:{'|'.join(MARKET_TOTAL_NAMES)})\s*\z")


def without_market_rows(frame: DataFrame) -> DataFrame:
    """Filter out market total rows, keeping rows with a null company name.

    The predicate is not pushed down, so after an aggregation it runs once per company rather than per ledger row.
    """
    return (
        with_columns_evaluated_once(frame, _is_market=is_market_row())
        .filter("_is_market IS NOT TRUE")
        .drop("_is_market")
    )


def income(ledger: DataFrame, years: range) -> DataFrame:
    """Aggregate income accounts by company and year, in USD and local currency."""
    grouped = (
        ledger.filter(in_years(years))
        .filter(INCOME_ROW_FILTER)
        .groupBy(*COMPANY_YEAR_KEY, "cuenta_code")
    )
    return grouped.agg(
        *alias_columns(
            valor_usd=F.sum("valor_usd"),
            valor_local=F.sum("valor_local"),
            fx_rate=F.avg("fx_rate"),
            moneda_local=F.max("moneda_local"),
        )
    )


def by_line(ledger: DataFrame, years: range) -> DataFrame:
    """Sum premiums and claims by company, year and line of business. Unreported accounts are null."""
    return (
        ledger.filter(in_years(years))
        .filter(LINE_ROW_FILTER)
        .groupBy(*COMPANY_YEAR_KEY, *LINE_COLUMNS)
        .agg(*alias_columns(**LINE_SUMS))
    )


def balance(ledger: DataFrame, years: range) -> DataFrame:
    """Average the reported values of each balance sheet account by company and year."""
    grouped = (
        ledger.filter(in_years(years))
        .filter(BALANCE_ROW_FILTER)
        .groupBy(*COMPANY_YEAR_KEY, "cuenta_code")
    )
    return grouped.agg(F.avg("valor_usd").alias("valor_usd"))


def build_combined_extracts(ledger: DataFrame, years: range) -> DataFrame:
    """Compute ``income``, ``by_line`` and ``balance`` in one scan and one shuffle, tagging rows with ``extract``."""
    filters = dict(
        zip(COLUMNS, (INCOME_ROW_FILTER, LINE_ROW_FILTER, BALANCE_ROW_FILTER))
    )
    extract_expr = f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in filters.items())} END"
    rows = with_columns(
        ledger.filter(in_years(years)).filter(" OR ".join(filters.values())),
        extract=extract_expr,
    )
    grouping_exprs = {
        name: f"IF(extract = 'lob', {name}, NULL)" for name in LINE_COLUMNS
    }
    grouping_exprs["cuenta_code"] = "IF(extract = 'lob', NULL, cuenta_code)"
    return rows.groupBy(
        "extract", *COMPANY_YEAR_KEY, *alias_columns(**grouping_exprs)
    ).agg(
        *alias_columns(
            valor_usd="IF(extract = 'bs', avg(valor_usd), sum(valor_usd))",
            valor_local="sum(valor_local)",
            fx_rate="avg(fx_rate)",
            moneda_local="max(moneda_local)",
            **LINE_SUMS,
        )
    )


class Extracts(NamedTuple):
    """The ledger extracts used by a report: profit and loss, lines of business and balance sheets."""

    pl: DataFrame
    lob: DataFrame
    bs: DataFrame

    @classmethod
    def split(cls, combined: DataFrame) -> "Extracts":
        """Split the output of ``build_combined_extracts`` into individual extracts."""
        return cls(
            *(
                combined.filter(f"extract = '{name}'").selectExpr(*COLUMNS[name])
                for name in cls._fields
            )
        )

    def as_ledger(self) -> DataFrame:
        """Union the income and balance extracts into an annual ledger containing only company totals."""
        totals = self.pl.selectExpr(
            "*", "true AS is_total_lob", "CAST(NULL AS string) AS lob_l1_en"
        )
        return union_views(full_income=totals, balance=self.bs)


def summarise_exchange_rates(
    rows: DataFrame, by: Sequence[str] = ("vista", "pais", "anio")
) -> DataFrame:
    """Compute the mean ``rate`` for converting to local currency, plus the distinct count and range of stored rates.

    Ecuador uses USD, so its rate is 1 regardless of the stored values.
    """
    rate_counts = (
        rows.filter("anio IS NOT NULL").groupBy(*by, "moneda_local", "fx_rate").count()
    )
    # Scaling by 1e4 makes quoted rates whole numbers that sum exactly, so floating-point error cannot hide a rounding tie.
    mean_rate = "rint(sum(bround(fx_rate * 1e4, 6) * count) / sum(count)) / 1e4"
    return rate_counts.groupBy(*by).agg(
        *alias_columns(
            moneda_local="max(moneda_local)",
            rate=f"IF(pais = 'EC', 1D, {mean_rate})",
            n_rates="count(DISTINCT fx_rate)",
            min_rate="min(fx_rate)",
            max_rate="max(fx_rate)",
        )
    )
