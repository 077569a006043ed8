"""Per-country rankings of company metrics, or of group metrics with ``name="grupo"``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.domain.metrics import METRIC_CATALOGUE, RANKED_METRICS, RANKED_RATIOS
from primaledger.functions.formulas import ratio, rounded
from primaledger.operators.joins import join_per_key
from primaledger.operators.ranking import rank_all, top_k
from primaledger.operators.rows import with_columns, melt, alias_columns

MAX_LISTED_INSURERS = 60
NUM_LEADERS = 7
QUARTILE_ACCURACY = 10_000


def _premium_sort_order(name: str) -> list[Column | str]:
    return [F.desc_nulls_last("gwp_usd_mm"), name]


def _with_market_share(ranked: DataFrame, all_insurers: DataFrame) -> DataFrame:
    market_totals = all_insurers.groupBy("pais").agg(
        *alias_columns(n_insurers="count(*)", market=rounded("sum(gwp_usd_mm)"))
    )
    joined = join_per_key(ranked, market_totals, ["pais"])
    return with_columns(
        joined, market_share=rounded(ratio("gwp_usd_mm", "market"))
    ).drop("market")


def rank_by_indicator(
    metrics: DataFrame,
    year: int,
    name: str = "empresa",
    within: Sequence[str] = ("pais",),
) -> DataFrame:
    """Rank insurers on each ranked metric they have a value for, best first, breaking ties by name."""
    values = melt(
        metrics.filter(F.col("anio") == year),
        [*within, name],
        RANKED_METRICS,
        "metric",
        "value",
    )
    values = values.selectExpr(
        *within, "metric", name, f"{rounded('value', 6)} AS metric_value"
    )
    lower_is_better = F.col("metric").isin(
        [
            metric
            for metric in RANKED_METRICS
            if METRIC_CATALOGUE[metric].direction == "down"
        ]
    )
    sort_key = F.col("metric_value") * F.when(lower_is_better, 1).otherwise(-1)
    return rank_all(values, [*within, "metric"], [sort_key, name])


def rank_by_premiums(metrics: DataFrame, year: int, name: str = "empresa") -> DataFrame:
    """Return each insurer's metrics for ``year`` with its premium rank and market share."""
    ranked = rank_all(
        metrics.filter(F.col("anio") == year), ["pais"], _premium_sort_order(name)
    ).drop("universe")
    return _with_market_share(ranked, ranked)


def largest(metrics: DataFrame, year: int, k: int = MAX_LISTED_INSURERS) -> DataFrame:
    """Return each country's top ``k`` companies by premiums. Market share and ``n_insurers`` use the whole market."""
    year_metrics = metrics.filter(F.col("anio") == year)
    return _with_market_share(
        top_k(year_metrics, ["pais"], _premium_sort_order("empresa"), k), year_metrics
    )


def get_market_leaders(
    metrics: DataFrame, year: int, k: int = NUM_LEADERS
) -> DataFrame:
    """Return the rank and premiums of each country's ``k`` largest companies."""
    premiums = metrics.filter(F.col("anio") == year).select(
        "pais", "empresa", "gwp_usd_mm"
    )
    return top_k(premiums, ["pais"], _premium_sort_order("empresa"), k)


def leader_history(metrics: DataFrame, year: int, k: int = NUM_LEADERS) -> DataFrame:
    """Return the full metric history of each country's top ``k`` companies in ``year``, with that year's rank."""
    return metrics.join(
        get_market_leaders(metrics, year, k).drop("gwp_usd_mm"), ["pais", "empresa"]
    )


def compute_peer_quartiles(metrics: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the ranked ratios per country and year, using mergeable quantile sketches."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        melt(metrics, ["pais", "anio"], RANKED_RATIOS, "metric", "value")
        .groupBy("pais", "anio", "metric")
        .agg(
            *alias_columns(
                n_companies=F.count("*"),
                p25=quartiles[0],
                p50=quartiles[1],
                p75=quartiles[2],
            )
        )
    )
