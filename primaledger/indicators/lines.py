"""Compute business mix and growth from the extract of premiums and claims by line of business."""

from pyspark.sql import Column, DataFrame

from primaledger.functions.formulas import millions, rounded, share
from primaledger.indicators.extracts import (
    LINE_COLUMNS,
    LINE_AMOUNTS,
    without_market_rows,
)
from primaledger.operators.rows import with_columns, alias_columns


def _build_line_metrics(partition_by: str, mix_column: str) -> list[Column]:
    """Build each line's rank and ratio columns over small ``partition_by`` windows.

    Unlike elsewhere, the loss ratio uses gross premiums as its denominator.
    """
    total = f"sum(gwp_usd) OVER (PARTITION BY {partition_by})"
    return alias_columns(
        rank_no=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY gwp_usd DESC NULLS LAST, lob_l1_en, lob_l1_es)",
        gwp_usd_mm=millions("nullif(gwp_usd, 0)"),
        total_gwp_usd_mm=millions(total),
        **{mix_column: share("gwp_usd", total)},
        retention_rate=share("net_premiums_usd", "gwp_usd"),
        loss_ratio_gross=share("claims_usd", "gwp_usd"),
    )


def compute_company_mix(by_line: DataFrame, year: int) -> DataFrame:
    """Compute line metrics per non-null company for ``year``, with each line's premium share in ``gwp_mix``."""
    lines = without_market_rows(
        by_line.filter(f"anio = {year} AND empresa IS NOT NULL")
    )
    return lines.select(
        "pais",
        "empresa",
        *LINE_COLUMNS,
        *_build_line_metrics("pais, empresa", "gwp_mix"),
    ).drop("total_gwp_usd_mm")


def _aggregate_market_lines(
    by_line: DataFrame,
    first_year: int,
    last_year: int,
    include_market_rows: bool = False,
) -> DataFrame:
    lines = by_line.filter(f"anio BETWEEN {first_year} AND {last_year}")
    lines = lines if include_market_rows else without_market_rows(lines)
    sum_exprs = {name: f"coalesce(sum({name}), 0D)" for name in LINE_AMOUNTS}
    return lines.groupBy("pais", "anio", *LINE_COLUMNS).agg(*alias_columns(**sum_exprs))


def market_mix(by_line: DataFrame, year: int) -> DataFrame:
    """Compute line metrics per market for ``year``, with each line's premium share in ``market_mix``."""
    return _aggregate_market_lines(by_line, year, year).select(
        "pais", *LINE_COLUMNS, *_build_line_metrics("pais", "market_mix")
    )


def compute_market_mix_with_growth(
    by_line: DataFrame, year: int, include_market_rows: bool = False
) -> DataFrame:
    """Extend ``market_mix`` with each line's growth (``gwp_yoy``) and contribution to market growth (``vpp``).

    Growth is calculated from the published, rounded premiums. Both columns are null for a new line.
    """
    prior_year_gwp = f"sum(IF(anio = {year - 1}, gwp_usd, NULL))"
    both_years = with_columns(
        _aggregate_market_lines(
            by_line, year - 1, year, include_market_rows
        ).repartition("pais"),
        prior=f"{prior_year_gwp} OVER (PARTITION BY pais, lob_l1_en)",
        prior_total=f"{prior_year_gwp} OVER (PARTITION BY pais)",
    )
    current = both_years.filter(f"anio = {year}")
    mix = current.select(
        "pais",
        *LINE_COLUMNS,
        *_build_line_metrics("pais", "market_mix"),
        "prior",
        "prior_total",
    )
    growth = "try_divide(coalesce(gwp_usd_mm, 0D) * 1e6 - prior, prior)"
    mix_with_growth = with_columns(
        mix,
        gwp_yoy=rounded(growth),
        vpp=rounded(f"{growth} * try_divide(prior, prior_total)"),
    )
    return mix_with_growth.drop("prior", "prior_total")
