"""Annual USD views for six countries: income by line of business, full income statements and balance sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.domain.accounts import ACCOUNT_COLUMNS
from primaledger.domain.countries import CURRENCIES, MXN_PER_USD, REGULATORS
from primaledger.domain.lines import FULL_INCOME_LINES
from primaledger.feeds import mexico
from primaledger.functions.dates import year_end
from primaledger.functions.formulas import literal, millions
from primaledger.functions.lookups import lookup
from primaledger.functions.text import trimmed
from primaledger.ledger.regulators import REPORTABLE_FILTER
from primaledger.operators.rows import with_columns, alias_columns, union_by_name
from primaledger.operators.vocabulary import with_accounts, with_line_classes

GROUP_KEY = (
    "pais",
    "regulador",
    "empresa",
    "id_empresa",
    "anio",
    "lob_l1_en",
    "lob_l1_es",
    "lob_source",
    "is_total_lob",
    *ACCOUNT_COLUMNS,
    "cuenta_source",
    "moneda",
    "moneda_local",
)


def _aggregate_by_year(ledger: DataFrame, agg_func: str) -> DataFrame:
    agg_exprs = alias_columns(
        valor_usd=f"{agg_func}(valor)",
        valor_mm_usd=millions(f"{agg_func}(valor)"),
        valor_local=f"{agg_func}(valor_local)",
        valor_mm_local=millions(f"{agg_func}(valor_local)"),
        fx_rate="avg(fx_rate)",
        n_empresas="IF(empresa IS NULL, 0L, 1L)",
        periodo_inicio="min(periodo)",
        periodo_fin="max(periodo)",
    )
    # Add the country-level columns after aggregating to keep them out of the shuffle.
    country_cols = {
        "regulador": lookup("pais", REGULATORS),
        "moneda": F.lit("USD"),
        "moneda_local": lookup("pais", CURRENCIES),
    }
    annual_df = (
        ledger.filter(REPORTABLE_FILTER)
        .groupBy(*(name for name in GROUP_KEY if name not in country_cols))
        .agg(*agg_exprs)
    )
    return annual_df.withColumns(country_cols).selectExpr(
        *GROUP_KEY, *(name for name in annual_df.columns if name not in GROUP_KEY)
    )


def build_mexican_income(
    income: DataFrame, premium_label: str = "Gross Written Premiums (Direct)"
) -> DataFrame:
    """Build the Mexican income statement in USD at each year's closing FX rate, dropping years with no rate.

    The statement has no gross premiums, so direct business is used as a proxy and labelled ``premium_label``.
    """
    year_end_df = mexico.select_year_end_lines(
        income.filter(F.col("anio_corte").isin(*MXN_PER_USD))
    )
    usd_df = with_columns(
        year_end_df.withColumn("fx_rate", lookup("anio", MXN_PER_USD)),
        pais="'MX'",
        id_empresa="CAST(NULL AS string)",
        cuenta_code="IF(cuenta_code = 'direct_business', 'gross_premiums', cuenta_code)",
        cuenta_en=f"IF(cuenta_code = 'direct_business', {literal(premium_label)}, cuenta_en)",
        valor_local="valor",
        valor="valor / fx_rate",
    )
    return _aggregate_by_year(usd_df, "sum")


def build_income(provider_ledger: DataFrame, mx_income: DataFrame) -> DataFrame:
    """Aggregate annual income by company, line of business and account for the provider's five countries and Mexico."""
    return union_by_name(
        _aggregate_by_year(provider_ledger, "sum"), build_mexican_income(mx_income)
    )


def build_balance(provider_ledger: DataFrame) -> DataFrame:
    """Build annual balance sheets. Amounts are averaged, not summed, to avoid double-counting a balance filed twice."""
    return _aggregate_by_year(provider_ledger, "avg")


def full_income(
    statements: DataFrame, account_map: DataFrame, mx_income: DataFrame
) -> DataFrame:
    """Build year-end full income statements for the provider's countries and Mexico.

    The provider reports these in USD with no FX rate, so outside Mexico the local amount equals the USD amount.
    """
    december_df = statements.filter("mes = 12")
    mapped_df = with_accounts(
        december_df,
        account_map,
        "full_income",
        F.upper(trimmed("descripcion")),
        how="inner",
    )
    usd_df = with_columns(
        with_line_classes(mapped_df, trimmed("ramo"), FULL_INCOME_LINES),
        id_empresa="CAST(NULL AS string)",
        anio="ano",
        periodo=year_end(F.col("ano")),
        lob_source="ramo",
        cuenta_source="descripcion",
        valor="valor * 1e3",
        valor_local="valor * 1e3",
        fx_rate="1D",
    )
    return union_by_name(
        _aggregate_by_year(usd_df, "sum"),
        build_mexican_income(mx_income, "Gross Written Premiums"),
    )


def union_views(**views: DataFrame) -> DataFrame:
    """Union the annual views for the indicators, report and audit, storing each view's name in ``vista``."""
    return union_by_name(
        *(view.withColumn("vista", F.lit(name)) for name, view in views.items())
    )
