"""Reconcile a report's figures with totals recomputed from the ledger.

The report is built from the full income statements. The audit sums the provider's income by line of business
instead, so it also exposes discrepancies between the two sources.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.domain.metrics import COMBINED_RATIO_PARTS, PUBLISHED_AMOUNTS
from primaledger.errors import InputError
from primaledger.functions.formulas import millions, rounded
from primaledger.indicators import companies, extracts, markets, rankings
from primaledger.indicators.extracts import (
    COMPANY_TOTAL_FILTER,
    COMPANY_YEAR_KEY,
    INCOME_ROW_FILTER,
    SINGLE_LINE_FILTER,
    without_market_rows,
)
from primaledger.operators.ranking import top_k
from primaledger.operators.rows import with_columns, alias_columns, union_by_name
from primaledger.storage import checkpoint_to_storage, staged

# Maximum relative differences for PASS and WARN. The absolute tolerance applies when the source value is zero.
PASS_TOLERANCE = 0.005
WARN_TOLERANCE = 0.02
ABSOLUTE_TOLERANCE = 0.1
EPSILON = 1e-9
MAX_WARNINGS = 2
MAX_DISTINCT_FX_RATES = 2
# The source's three largest companies must rank in the report's top five.
N_COMPANIES_TO_CHECK = 3
MAX_PUBLISHED_RANK = 5


def _income_filter(account_expr: str, row_filter: str = COMPANY_TOTAL_FILTER) -> str:
    return f"vista = 'income' AND cuenta_code = {account_expr} AND {row_filter}"


# Predicates that select the ledger rows for each recomputed total.
SOURCE_FILTERS = {
    "gross": _income_filter("'gross_premiums'"),
    "gross_of_lines": _income_filter("'gross_premiums'", SINGLE_LINE_FILTER),
    "retained": _income_filter("'net_retained_premiums'"),
    "claims": _income_filter(
        "IF(pais = 'MX', 'net_claims_and_policy_obligations', 'claims_incurred')"
    ),
    "incurred": _income_filter("'claims_incurred'"),
    "technical": _income_filter("'technical_profit_loss'"),
    "assets": "vista = 'balance' AND cuenta_code = 'total_assets'",
}


class Check(NamedTuple):
    """A reconciliation rule: a market's published ``figure`` should equal ``total`` in millions, or ``total / over``."""

    figure: str
    total: str
    over: str | None = None


TOTALS = {
    "gwp_market": Check("gwp_usd_mm", "gross"),
    "balance_sheet": Check("total_assets_usd_mm", "assets"),
    "lob_gwp_sum": Check("total_gwp_usd_mm", "gross_of_lines"),
}
RATIOS = {
    "loss_ratio": Check("loss_ratio_gross", "claims", over="retained"),
    "retention_rate": Check("retention_rate", "retained", over="gross"),
    "technical_margin": Check("technical_margin", "technical", over="gross"),
}
# The report's loss ratio is based on retained premiums. Other sources use gross premiums.
LOSS_RATIOS = {
    "retained": RATIOS["loss_ratio"],
    "gross": Check("loss_ratio_gross", "incurred", over="gross"),
}
MARKET_FIGURES = [
    check.figure
    for check in (TOTALS | RATIOS).values()
    if check.figure in markets.METRICS
]
CHECK_COLUMNS = (
    "pais",
    "category",
    "empresa",
    "unit",
    "published_value",
    "source_value",
    "delta_pct",
    "status",
)


class Published(NamedTuple):
    """The published figures to audit.

    ``markets`` has one row per country in the report, with the figures named in ``TOTALS`` and ``RATIOS``.
    ``insurers`` has ``pais``, ``empresa``, ``rank_no`` and ``gwp_usd_mm``.
    """

    year: int
    markets: DataFrame
    insurers: DataFrame

    @classmethod
    def from_report(cls, report: DataFrame) -> "Published":
        """Extract the year, countries and figures from a published report."""
        metadata = report.select("metadata.period").first()
        if metadata.period is None:
            raise InputError("The document is not a market report: it names no period")
        sections = report.selectExpr(
            "explode(map_concat(country_data, other_markets)) AS (pais, section)"
        )
        metric_columns = (f"section.market.metrics.{name}" for name in MARKET_FIGURES)
        insurers = sections.select("pais", F.inline("section.insurers"))
        return cls(
            metadata.period,
            sections.select(
                "pais", *metric_columns, "section.lob_analysis.total_gwp_usd_mm"
            ),
            insurers.selectExpr(
                "pais", "name AS empresa", "rank AS rank_no", "metrics.gwp_usd_mm"
            ),
        )


def _source_sum_exprs() -> dict[str, str]:
    return {
        name: f"sum(IF({row_filter}, valor_usd, NULL))"
        for name, row_filter in SOURCE_FILTERS.items()
    }


class Source(NamedTuple):
    """Ledger aggregates to audit against: ``totals`` per company, and row counts per company and FX rate in ``rates``."""

    totals: DataFrame
    rates: DataFrame

    @classmethod
    def of(
        cls, ledger: DataFrame, year: int, include_market_rows: bool = False
    ) -> "Source":
        year_rows = ledger.filter(F.col("anio") == year)
        source_rows = year_rows.filter(" OR ".join(SOURCE_FILTERS.values()))
        totals = source_rows.groupBy("pais", "empresa").agg(
            *alias_columns(**_source_sum_exprs())
        )
        rates = (
            year_rows.filter(_income_filter("'gross_premiums'", "is_total_lob"))
            .groupBy("pais", "empresa", "fx_rate")
            .count()
        )
        return (
            cls(totals, rates)
            if include_market_rows
            else cls(*map(without_market_rows, (totals, rates)))
        )


def get_reported_countries(ledger: DataFrame, year: int) -> DataFrame:
    """Return the countries that have a section in the report for ``year``."""
    filers = (
        ledger.filter(extracts.in_years(extracts.history(year)))
        .filter(INCOME_ROW_FILTER)
        .select("pais", "empresa")
    )
    return without_market_rows(filers.dropna().distinct()).select("pais").distinct()


def build_audit_inputs(ledger: DataFrame, year: int) -> tuple[Source, Published]:
    """Build both audit inputs from one company-level aggregation of the ledger, without writing the report."""
    current_year_filter = " OR ".join(
        [
            extracts.BALANCE_ROW_FILTER,
            extracts.LINE_ROW_FILTER,
            *SOURCE_FILTERS.values(),
        ]
    )
    history_rows = ledger.filter(extracts.in_years(extracts.history(year)))
    audit_rows = history_rows.filter(
        f"{INCOME_ROW_FILTER} OR anio = {year} AND ({current_year_filter})"
    )
    pivot_exprs = companies.build_pivot_aggregates(
        "vista = 'full_income'", "vista = 'balance'"
    )
    aggregates = alias_columns(
        **pivot_exprs,
        **_source_sum_exprs(),
        n_line_rows=f"count_if({extracts.LINE_ROW_FILTER})",
    )
    pivoted = without_market_rows(
        audit_rows.groupBy(*COMPANY_YEAR_KEY).agg(*aggregates)
    )
    # Materialize only the columns the checks need, so unused account sums are pruned and the formulas are planned once.
    base_columns = [*COMPANY_YEAR_KEY, *SOURCE_FILTERS, "n_income_rows", "n_line_rows"]
    indicators = companies.with_indicators(
        pivoted.selectExpr(*base_columns, *companies.resolve_account_exprs())
    )
    company_years = staged(
        indicators.selectExpr(*base_columns, *PUBLISHED_AMOUNTS, *COMBINED_RATIO_PARTS)
    )

    totals = company_years.filter(F.col("anio") == year)
    metrics = company_years.filter("empresa IS NOT NULL AND n_income_rows > 0")
    metric_exprs = {
        name: f"max(IF(anio = {year}, {rounded(name, 6)}, NULL))"
        for name in MARKET_FIGURES
    }
    lob_aggregates = alias_columns(
        total_gwp_usd_mm=millions("coalesce(sum(gross_of_lines), 0D)")
    )
    lob_totals = totals.filter("n_line_rows > 0").groupBy("pais").agg(*lob_aggregates)
    country_metrics = (
        markets.metrics(metrics)
        .groupBy("pais")
        .agg(*alias_columns(**metric_exprs))
        .join(lob_totals, "pais", "left")
    )
    published = Published(
        year,
        checkpoint_to_storage(country_metrics),
        rankings.get_market_leaders(metrics, year, MAX_PUBLISHED_RANK),
    )
    return Source.of(ledger, year)._replace(totals=totals), published


def with_check_status(checks: DataFrame) -> DataFrame:
    """Add the relative difference between ``published_value`` and ``source_value``, and a ``status``. Treat NaN as null."""
    published = "nanvl(published_value, NULL)"
    source = "nanvl(source_value, NULL)"
    diff = f"({published} - {source})"
    relative_diff = f"IF(abs({source}) >= {EPSILON}, {rounded(f'try_divide({diff}, abs({source}))', 6)}, NULL)"
    status = f"""CASE
        WHEN coalesce({published}, {source}) IS NULL THEN 'SKIP'
        WHEN {diff} IS NULL THEN 'WARN'
        WHEN delta_pct IS NULL THEN IF(abs({diff}) < {ABSOLUTE_TOLERANCE}, 'PASS', 'FAIL')
        WHEN abs(delta_pct) <= {PASS_TOLERANCE} THEN 'PASS'
        WHEN abs(delta_pct) <= {WARN_TOLERANCE} THEN 'WARN'
        ELSE 'FAIL'
    END"""
    return with_columns(with_columns(checks, delta_pct=relative_diff), status=status)


def check_markets(
    source: Source, published: Published, checks: Mapping[str, Check]
) -> DataFrame:
    """Run the market-level ``checks`` and return one row per country and category that has source rows."""
    aggregates = alias_columns(**{name: f"sum({name})" for name in SOURCE_FILTERS})
    joined = (
        source.totals.groupBy("pais").agg(*aggregates).join(published.markets, "pais")
    )
    check_structs = (
        f"""struct('{category}' AS category,
                   {check.figure} AS published_value,
                   try_divide({check.total}, {check.over or "1e6"}) AS source_value,
                   coalesce({check.total}, {check.over or "NULL"}) IS NOT NULL AS has_rows)"""
        for category, check in checks.items()
    )
    check_rows = joined.selectExpr("pais", f"inline(array({', '.join(check_structs)}))")
    return with_check_status(check_rows.filter("has_rows").drop("has_rows"))


def check_companies(source: Source, published: Published) -> DataFrame:
    """Check the premiums of the source's largest companies. Those missing from the report's top five get WARN."""
    premiums = source.totals.selectExpr(
        "pais", "empresa", "gross / 1e6 AS source_value"
    ).dropna()
    source_top = top_k(
        premiums, ["pais"], [F.desc("source_value"), "empresa"], N_COMPANIES_TO_CHECK
    )
    published_top = published.insurers.filter(F.col("rank_no") <= MAX_PUBLISHED_RANK)
    return with_check_status(
        source_top.join(published.markets.select("pais"), "pais")
        .join(
            published_top.selectExpr(
                "pais", "empresa", "gwp_usd_mm AS published_value"
            ),
            ["pais", "empresa"],
            "left",
        )
        .select("pais", "empresa", "published_value", "source_value")
    )


def check_fx_rates(source: Source, countries: DataFrame) -> DataFrame:
    """Check that premiums in each of ``countries`` were converted using at most two distinct FX rates."""
    fx_stats = source.rates.groupBy("pais").agg(
        *alias_columns(
            avg_fx="sum(fx_rate * count) / sum(IF(fx_rate IS NULL, NULL, count))",
            min_fx="min(fx_rate)",
            max_fx="max(fx_rate)",
            n_distinct="count(DISTINCT fx_rate)",
        )
    )
    status = F.when(F.col("n_distinct") <= MAX_DISTINCT_FX_RATES, "PASS").otherwise(
        "WARN"
    )
    return fx_stats.join(countries.select("pais"), "pais").withColumn("status", status)


def run_all_checks(
    source: Source, published: Published, loss_ratio_basis: str = "retained"
) -> DataFrame:
    """Run all checks, at most ten per country. FX rate checks include their statistics in ``rate_detail``."""
    ratios = RATIOS | {"loss_ratio": LOSS_RATIOS[loss_ratio_basis]}
    unit = F.when(F.col("category").isin(*RATIOS), "ratio").otherwise("usd_mm")
    fx_checks = check_fx_rates(source, published.markets).selectExpr(
        "pais",
        "'fx_rate' AS category",
        "'fx_rate' AS unit",
        "avg_fx AS source_value",
        "status",
        "struct(pais AS country, avg_fx, min_fx, max_fx, n_distinct, status = 'PASS' AS consistent) AS rate_detail",
    )
    return union_by_name(
        check_markets(source, published, TOTALS | ratios).withColumn("unit", unit),
        check_companies(source, published).selectExpr(
            "*", "'gwp_company' AS category", "'usd_mm' AS unit"
        ),
        fx_checks,
    ).select(*CHECK_COLUMNS, "rate_detail")


def compare_audits(current: DataFrame, original: DataFrame) -> DataFrame:
    """Compare the checks of two audits using null-safe key matching, and flag status changes."""
    key_columns = ["pais", "category", "empresa"]
    value_columns = ["published_value", "source_value", "status"]
    original_columns = [f"original_{name}" for name in value_columns]
    combined = union_by_name(
        current.select(*key_columns, *value_columns),
        original.select(*key_columns, *value_columns).toDF(
            *key_columns, *original_columns
        ),
    )
    paired = combined.groupBy(*key_columns).agg(
        *(F.max(name).alias(name) for name in value_columns + original_columns)
    )
    return with_columns(
        paired, status_changed="status IS DISTINCT FROM original_status"
    )


def _summary_exprs() -> dict[str, str]:
    statuses = {"passed": "PASS", "warned": "WARN", "failed": "FAIL", "skipped": "SKIP"}
    counts = {
        name: f"count_if(status = '{status}')" for name, status in statuses.items()
    }
    overall = f"IF({counts['failed']} > 0, 'FAIL', IF({counts['warned']} > {MAX_WARNINGS}, 'WARN', 'PASS'))"
    return {"total": "count(*)", **counts, "overall": overall}


def summary(checks: DataFrame, year: int) -> DataFrame:
    """Count checks by status and add the overall status: FAIL on any failure, WARN on three or more warnings, else PASS."""
    return checks.agg(*alias_columns(anio=F.lit(year), **_summary_exprs()))


def document(checks: DataFrame, year: int, report_path: str) -> DataFrame:
    """Build the audit document as one nested row with the tolerances, summary, checks and FX rate details."""
    tolerances = alias_columns(
        relative_pct=F.lit(PASS_TOLERANCE),
        warning_pct=F.lit(WARN_TOLERANCE),
        absolute_usd_mm=F.lit(ABSOLUTE_TOLERANCE),
    )
    return checks.agg(
        *alias_columns(
            generated_at=F.current_timestamp(),
            report=F.lit(report_path),
            period=F.lit(year),
            countries=F.sort_array(F.collect_set("pais")),
            tolerances=F.struct(*tolerances),
            summary=F.struct(*alias_columns(**_summary_exprs())),
            checks=F.sort_array(F.collect_list(F.struct(*CHECK_COLUMNS))),
            fx_detail=F.sort_array(F.collect_list("rate_detail")),
        )
    )
