"""Compute market and regional indicators.

The first aggregation leaves one row per country and year, so window partitions are small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primaledger.domain.metrics import (
    COMBINED_RATIO_PARTS,
    PUBLISHED_AMOUNTS,
    RATIO_RANGES,
)
from primaledger.functions.formulas import ratio, rounded, share, null_if_out_of_range
from primaledger.indicators.companies import MIN_EQUITY
from primaledger.operators.rows import with_columns, alias_columns

_EQUITY = f"IF(equity_usd_mm > {MIN_EQUITY / 1e6}, equity_usd_mm, NULL)"
RATIOS = {
    "retention_rate": "try_divide(net_premiums_usd_mm, gwp_usd_mm)",
    "cession_rate": "try_divide(ceded_premiums_usd_mm, gwp_usd_mm)",
    "loss_ratio_gross": "try_divide(nullif(weighted_loss_ratio_gross, 0), net_premiums_usd_mm)",
    "net_acq_cost_ratio": "try_divide(weighted_net_acq_cost_ratio, net_premiums_usd_mm)",
    "admin_expense_ratio": "try_divide(weighted_admin_expense_ratio, net_premiums_usd_mm)",
    "technical_margin": "try_divide(technical_result_usd_mm, gwp_usd_mm)",
    "asset_leverage": f"try_divide(total_assets_usd_mm, {_EQUITY})",
    "reserves_to_premiums": ratio("technical_reserves_usd_mm", "gwp_usd_mm"),
    "roe": f"try_divide(net_income_usd_mm, {_EQUITY})",
}
COMBINED_RATIO = (
    f"nullif({' + '.join(f'coalesce({name}, 0D)' for name in COMBINED_RATIO_PARTS)}, 0)"
)
METRICS = (
    *PUBLISHED_AMOUNTS,
    *(name for name in RATIO_RANGES if name in (*RATIOS, "combined_ratio_gross")),
)

# Data quality flags and their SQL conditions. Errors block publication; warnings don't.
ERROR_RULES = {"no_gwp_data": "gwp_usd_mm IS NULL OR gwp_usd_mm <= 0"}
WARNING_RULES = {
    "loss_ratio_implausible": "loss_ratio_gross > 2",
    "combined_ratio_implausible": "combined_ratio_gross > 3",
}


def metrics(company_metrics: DataFrame) -> DataFrame:
    """Compute totals, ratios and the company count (``n_insurers``) by country and year.

    Loss and cost ratios are the clamped company ratios weighted by net premiums; the others are derived from
    market totals. Ratios outside their plausible range are set to null.
    """
    # Company amounts have four decimal places, so rounding their sum to four makes it independent of summation order.
    sum_exprs = {
        name: rounded(f"coalesce(sum({name}), 0D)") for name in PUBLISHED_AMOUNTS
    }
    sum_exprs |= {
        f"weighted_{name}": f"coalesce(sum({name} * net_premiums_usd_mm), 0D)"
        for name in COMBINED_RATIO_PARTS
    }
    return (
        company_metrics.groupBy("pais", "anio")
        .agg(*alias_columns(n_insurers="count(*)", **sum_exprs))
        .selectExpr(
            "*",
            *(
                f"{null_if_out_of_range(formula, *RATIO_RANGES[name])} AS {name}"
                for name, formula in RATIOS.items()
            ),
        )
        .selectExpr("*", f"{COMBINED_RATIO} AS combined_ratio_gross")
        .selectExpr("pais", "anio", "n_insurers", *METRICS)
    )


def with_growth(markets: DataFrame) -> DataFrame:
    """Add year-over-year premium growth as ``gwp_yoy``, or null if either year's premiums are missing or zero."""
    prior_year_window = Window.partitionBy("pais").orderBy("anio").rangeBetween(-1, -1)
    markets_with_prior = markets.withColumn(
        "prior", F.max("gwp_usd_mm").over(prior_year_window)
    )
    return with_columns(
        markets_with_prior, gwp_yoy=share("nullif(gwp_usd_mm, 0) - prior", "prior")
    ).drop("prior")


def with_regional_share(markets: DataFrame) -> DataFrame:
    """Add each year's regional premium total and country count, and each country's share and rank."""
    total = rounded("sum(gwp_usd_mm) OVER (PARTITION BY anio)")
    return with_columns(
        markets,
        rank_no="row_number() OVER (PARTITION BY anio ORDER BY gwp_usd_mm DESC, pais)",
        regional_share=share("gwp_usd_mm", total),
        total_gwp_usd_mm=total,
        n_countries="count(*) OVER (PARTITION BY anio)",
    )


def build_regional_history(markets: DataFrame, years: range) -> DataFrame:
    """Return markets with growth and regional metrics. A year without data gets one row with a total of 0."""
    calendar = markets.sparkSession.range(years.start, years.stop, numPartitions=1)
    regional_metrics = with_regional_share(with_growth(markets))
    return (
        calendar.selectExpr("CAST(id AS int) AS anio")
        .join(regional_metrics, "anio", "left")
        .fillna({"total_gwp_usd_mm": 0.0})
    )


def compute_quality_flags(markets: DataFrame, years: range) -> DataFrame:
    """Compute data quality flags for every country and year, with or without data, and each year's publication status."""
    metric_columns = ("gwp_usd_mm", "loss_ratio_gross", "combined_ratio_gross")
    exploded = markets.selectExpr(
        "*", f"explode(sequence({years[0]}, {years[-1]})) AS focus_year"
    )
    country_years = exploded.groupBy("pais", "focus_year").agg(
        *(
            F.expr(f"max(IF(anio = focus_year, {name}, NULL)) AS {name}")
            for name in metric_columns
        )
    )
    flags = (
        f"({condition}) IS TRUE AS {flag}"
        for flag, condition in (ERROR_RULES | WARNING_RULES).items()
    )
    is_publishable = ~F.bool_or(F.expr(" OR ".join(ERROR_RULES))).over(
        Window.partitionBy("anio")
    )
    status_columns = alias_columns(
        publication_allowed=is_publishable,
        status=F.when(is_publishable, "PASS").otherwise("WARN"),
    )
    return country_years.selectExpr("pais", "focus_year AS anio", *flags).select(
        "*", *status_columns
    )
