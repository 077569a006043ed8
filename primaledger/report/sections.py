"""Compute the market report sections as flat DataFrames, each covering all countries."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.concurrency import run_concurrently
from primaledger.indicators import companies, lines, markets, rankings
from primaledger.indicators.extracts import (
    Extracts,
    summarise_exchange_rates,
    history,
    is_market_row,
    single_year_range,
    without_market_rows,
)
from primaledger.operators.rows import union_by_name
from primaledger.storage import checkpoint_to_storage, staged

COMPANY = "company"
GROUP = "group"
MARKET_ROW = "market_row"


class Sections(NamedTuple):
    """Report sections before nesting. ``empresa`` holds both group and company names; ``level`` distinguishes them."""

    year: int
    markets: DataFrame
    flags: DataFrame
    rates: DataFrame
    largest: DataFrame
    company_lines: DataFrame
    market_lines: DataFrame
    leader_history: DataFrame
    rankings: DataFrame
    groups: DataFrame


def _metrics_by_level(
    extracts: Extracts, year: int, group_mapping: DataFrame | None
) -> DataFrame:
    statements = companies.pivot_statements(
        extracts.as_ledger(), history(year), include_market_rows=True
    )
    level_dfs = [
        statements.withColumn(
            "level", F.when(is_market_row(), MARKET_ROW).otherwise(COMPANY)
        )
    ]
    if group_mapping is not None:
        group_statements = companies.aggregate_by_group(
            without_market_rows(statements.filter(f"anio = {year}")), group_mapping
        )
        level_dfs.append(
            group_statements.withColumnRenamed("grupo", "empresa").withColumn(
                "level", F.lit(GROUP)
            )
        )
    # Checkpoint so the formulas aren't compiled for each level and replanned after every shuffle.
    return companies.compute_metrics(checkpoint_to_storage(union_by_name(*level_dfs)))


def compute_sections(
    extracts: Extracts,
    year: int,
    group_mapping: DataFrame | None = None,
    include_market_rows: bool = False,
) -> Sections:
    """Compute the report sections for ``year``, covering countries where a company filed an income statement.

    Without ``group_mapping``, the report has no groups. With ``include_market_rows``, market total rows count as
    companies in market totals, lines of business and company counts, but are never listed, ranked or grouped.
    Independent sections are computed concurrently.
    """
    spark = extracts.pl.sparkSession
    metrics, market_lines, company_lines, rates = run_concurrently(
        spark,
        lambda: staged(_metrics_by_level(extracts, year, group_mapping)),
        lambda: checkpoint_to_storage(
            lines.compute_market_mix_with_growth(
                extracts.lob, year, include_market_rows
            )
        ),
        lambda: checkpoint_to_storage(lines.compute_company_mix(extracts.lob, year)),
        lambda: checkpoint_to_storage(
            summarise_exchange_rates(extracts.pl, by=("pais", "anio"))
        ),
    )
    company_metrics, group_metrics = (
        metrics.filter(f"level = '{level}'") for level in (COMPANY, GROUP)
    )
    market_inputs = (
        metrics.filter(f"level != '{GROUP}'")
        if include_market_rows
        else company_metrics
    )

    def compute_market_metrics_and_flags() -> tuple[DataFrame, DataFrame]:
        yearly_metrics = checkpoint_to_storage(
            markets.with_regional_share(
                markets.with_growth(markets.metrics(market_inputs))
            )
        )
        return yearly_metrics, checkpoint_to_storage(
            markets.compute_quality_flags(yearly_metrics, single_year_range(year))
        )

    (market_metrics, flags), largest, *other_sections = run_concurrently(
        spark,
        compute_market_metrics_and_flags,
        lambda: checkpoint_to_storage(rankings.largest(company_metrics, year)),
        lambda: checkpoint_to_storage(
            market_lines.join(
                market_inputs.select("pais").distinct(), "pais", "left_semi"
            )
        ),
        lambda: checkpoint_to_storage(rankings.leader_history(company_metrics, year)),
        lambda: rankings.rank_by_indicator(
            metrics.filter(f"level != '{MARKET_ROW}'"), year, within=("level", "pais")
        ),
        lambda: rankings.rank_by_premiums(group_metrics, year),
    )
    return Sections(
        year, market_metrics, flags, rates, largest, company_lines, *other_sections
    )
