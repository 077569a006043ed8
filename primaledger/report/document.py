"""Serialize the market report as a single JSON document of any size, in fragments written in parallel.

Rankings, groups and news are unbounded. Everything else is bounded and is nested into a *skeleton* that has a
placeholder for each large list. The skeleton JSON is split at the placeholders, and each list entry becomes a separate
fragment on an indented line. Sorting the fragments by ``part`` and ``place`` gives the lines of the document.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger import __version__
from primaledger.concurrency import run_concurrently
from primaledger.domain.countries import COUNTRIES, CURRENCIES, NAMES, REGULATORS
from primaledger.domain.metrics import (
    METRIC_CATALOGUE,
    PUBLISHED_METRICS,
    RANKED_METRICS,
)
from primaledger.functions.formulas import literal, rounded
from primaledger.indicators.extracts import history
from primaledger.indicators.markets import ERROR_RULES, WARNING_RULES
from primaledger.operators.rows import alias_columns, union_by_name
from primaledger.report.sections import COMPANY, GROUP, Sections
from primaledger.storage import checkpoint_to_storage, staged

REGION = "LATAM"
# String values in the data cannot match this pattern, because their quotes would be escaped.
PLACEHOLDER_PATTERN = r'\{"@list":"([0-9a-f]{64})"}'

METHODOLOGY_NOTES = [
    "Amounts are in US dollars. fx_rates gives local units per dollar for each country and year.",
    "A balance-sheet position that was filed several times in a year is the mean of the filings.",
    "A market is the sum of its companies; totals that a source lists as a company are left out.",
    "Loss, acquisition and administration ratios divide by net retained premiums and add up to the combined ratio.",
    "By line of business, claims are divided by gross premiums instead.",
    "A company's ratio is capped to its plausible range. A market's ratio outside that range is withheld.",
    "vpp is a line's growth weighted by its share of the market in the year before.",
]

_COUNTRY_NAME = f"coalesce({literal(NAMES)}[pais], pais)"
_REGULATOR = f"{literal(REGULATORS)}[pais]"


def _struct(*columns: str, **fields: str) -> str:
    """Return SQL for a struct of the aliased ``fields``, followed by ``columns``."""
    return f"struct({', '.join((*(f'{value} AS `{name}`' for name, value in fields.items()), *columns))})"


def _collect_sorted(entry: str, condition: str = "true") -> str:
    """Return a SQL aggregate that collects entries into an array sorted by their leading fields."""
    return f"sort_array(collect_list(IF({condition}, {entry}, NULL)))"


def _collect_by_country(entry: str, condition: str = "true") -> str:
    """Return a SQL aggregate that collects entries into a map keyed by country."""
    return f"map_from_entries({_collect_sorted(_struct('pais', entry), f'{entry} IS NOT NULL AND {condition}')})"


def _to_json(value: str) -> str:
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def _list_id(*key_parts: str) -> str:
    return f"sha2(to_json(struct({', '.join(f'{part} AS p{i}' for i, part in enumerate(key_parts))})), 256)"


def _list_placeholder(*key_parts: str) -> str:
    return f"array(named_struct('@list', {_list_id(*key_parts)}))"


def _metrics_struct(df: DataFrame) -> str:
    """Return SQL for the published metrics rounded to six decimals. Missing metrics, as in market data, are null."""
    return _struct(
        **{
            name: rounded(name, 6) if name in df.columns else "double(NULL)"
            for name in PUBLISHED_METRICS
        }
    )


def _lob_struct(mix_column: str, *extra_columns: str) -> str:
    metric_columns = (
        "gwp_usd_mm",
        mix_column,
        "retention_rate",
        "loss_ratio_gross",
        *extra_columns,
    )
    return _struct(
        *metric_columns,
        rank="rank_no",
        lob_key="lob_l1_en",
        lob_label_en="lob_l1_en",
        lob_label_es="lob_l1_es",
    )


def _profile_struct(df: DataFrame, *extra_columns: str) -> str:
    id_fields = {
        "rank": "rank_no",
        "name": "empresa",
        "country": "pais",
        "is_market": "false",
        "period": "anio",
    }
    return _struct(
        "market_share", *extra_columns, **id_fields, metrics=_metrics_struct(df)
    )


def _build_large_list_entries(
    report: Sections, headlines: DataFrame | None
) -> DataFrame:
    """Return one row per large-list item, with its ``list`` ID, position (``place``) and JSON ``entry``."""

    def serialize_entries(
        df: DataFrame, key_parts: tuple[str, ...], position: str, entry: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{_list_id(*key_parts)} AS list",
            f"bigint({position}) AS place",
            f"{_to_json(entry)} AS entry",
        )

    ranking = _struct("universe", rank="rank_no", name="empresa", value="metric_value")
    article = _struct("article_no", "country", "flag", "headline", "url")
    return union_by_name(
        serialize_entries(
            report.rankings, ("pais", "level", "metric"), "rank_no", ranking
        ),
        serialize_entries(
            report.groups, ("pais",), "rank_no", _profile_struct(report.groups)
        ),
        *(
            []
            if headlines is None
            else [serialize_entries(headlines, ("issue",), "article_no", article)]
        ),
    )


def _build_insurer_entries(report: Sections) -> DataFrame:
    insurer_lobs = report.company_lines.join(
        report.largest.select("pais", "empresa"), ["pais", "empresa"]
    )
    breakdowns = insurer_lobs.groupBy("pais", "empresa").agg(
        *alias_columns(lines=_collect_sorted(_lob_struct("gwp_mix")))
    )
    insurers = checkpoint_to_storage(
        report.largest.join(breakdowns, ["pais", "empresa"], "left")
    )
    return insurers.selectExpr(
        "pais",
        f"{_profile_struct(insurers, 'coalesce(lines, array()) AS lob_breakdown')} AS insurer",
    )


def _build_country_entries(report: Sections) -> DataFrame:
    """Return the entries of each country's bounded lists, with one struct column per entry type."""
    market = _struct(
        year="anio",
        market=_struct(
            "gwp_yoy", "n_insurers", metrics=_metrics_struct(report.markets)
        ),
    )
    leader = _struct(
        year="anio",
        rank="rank_no",
        company="empresa",
        metrics=_metrics_struct(report.leader_history),
    )
    lob = _lob_struct("market_mix", "gwp_yoy", "vpp")
    return union_by_name(
        report.markets.selectExpr("pais", f"{market} AS market_year"),
        _build_insurer_entries(report),
        report.leader_history.selectExpr("pais", f"{leader} AS leader"),
        report.market_lines.selectExpr("pais", "total_gwp_usd_mm", f"{lob} AS line"),
    )


def _build_country_sections(report: Sections) -> DataFrame:
    def rankings_struct(level: str) -> str:
        return _struct(
            **{
                name: _list_placeholder("pais", literal(level), literal(name))
                for name in RANKED_METRICS
            }
        )

    year = str(report.year)
    current_market = (
        f"first(IF(market_year.year = {year}, market_year.market, NULL), true)"
    )
    market = _struct(
        name=f"{_COUNTRY_NAME} || ' Market'",
        is_market="true",
        period=year,
        metrics=f"{current_market}.metrics",
    )
    section = _struct(
        key="pais",
        name=_COUNTRY_NAME,
        regulator=_REGULATOR,
        currency_local=f"{literal(CURRENCIES)}[pais]",
        period=year,
        n_insurers=f"coalesce({current_market}.n_insurers, 0)",
        market=f"IF({current_market} IS NULL, NULL, {market})",
        insurers=_collect_sorted("insurer"),
        annual_history=_collect_sorted("market_year"),
        company_history=_collect_sorted("leader"),
        rankings=rankings_struct(COMPANY),
        grouped_insurers=_list_placeholder("pais"),
        grouped_rankings=rankings_struct(GROUP),
        lob_analysis=_struct(
            available="count(line) > 0",
            year=year,
            total_gwp_usd_mm="max(total_gwp_usd_mm)",
            lobs=_collect_sorted("line"),
        ),
    )
    return (
        _build_country_entries(report)
        .coalesce(1)
        .groupBy("pais")
        .agg(*alias_columns(section=section))
    )


def _build_regional_entries(report: Sections) -> DataFrame:
    def raised_flags_array(rules: dict[str, str]) -> str:
        return f"array_compact(array({', '.join(f'IF({flag}, {literal(flag)}, NULL)' for flag in rules)}))"

    country_fields = {
        "key": "pais",
        "name": _COUNTRY_NAME,
        "regulator": _REGULATOR,
        "metrics": _metrics_struct(report.markets),
    }
    member = _struct(
        "n_insurers", "gwp_yoy", "regional_share", rank="rank_no", **country_fields
    )
    return union_by_name(
        report.markets.selectExpr(
            f"{_struct('anio', 'total_gwp_usd_mm', country=member)} AS member"
        ),
        report.rates.selectExpr("struct(pais, anio, rate) AS rate"),
        report.flags.selectExpr(
            f"{_struct(pais='pais', errors=raised_flags_array(ERROR_RULES), warnings=raised_flags_array(WARNING_RULES))} AS finding"
        ),
    )


def _build_news_entries(headlines: DataFrame) -> DataFrame:
    issue = _struct(
        issue="issue", date="issue_date", articles=_list_placeholder("issue")
    )
    return headlines.filter("article_no = 1").selectExpr(f"{issue} AS news_issue")


def _build_header_columns(year: int, generated_at: datetime | None) -> list[Column]:
    """Build the sections that precede the country data from the ``members``, ``rates`` and ``findings`` arrays."""

    def region_fields(year_expr: str) -> dict[str, str]:
        members = f"filter(members, m -> m.anio = {year_expr})"
        total = f"coalesce(get({members}, 0).total_gwp_usd_mm, 0D)"
        return {
            "total_gwp_usd_mm": total,
            "n_countries": f"size({members})",
            "countries": f"{members}.country",
        }

    def messages_array(severity: str) -> str:
        return f"flatten(transform(findings, f -> transform(f.{severity}, flag -> f.pais || ': ' || flag)))"

    def country_map(value: str) -> str:
        return f"map_from_arrays(findings.pais, transform(findings, f -> {value}))"

    years = literal(list(history(year)))
    country_metadata = literal(
        {code: country._asdict() for code, country in COUNTRIES.items()}
    )
    catalogue = literal(
        {name: metric._asdict() for name, metric in METRIC_CATALOGUE.items()}
    )
    yearly_rates = "map_from_entries(transform(filter(rates, r -> r.pais = f.pais), r -> struct(r.anio, r.rate)))"
    publication_allowed = f"size({messages_array('errors')}) = 0"
    status = f"IF({publication_allowed}, 'PASS', 'WARN')"
    sections = {
        "contract": _struct(
            name="'market_report'",
            version=literal(__version__),
            generated_at=(
                literal(generated_at.isoformat()) if generated_at else "string(NULL)"
            ),
        ),
        "metadata": _struct(
            period=str(year),
            currency="'USD'",
            unit="'USD million'",
            available_years=years,
            available_countries="findings.pais",
            country_meta=f"map_filter({country_metadata}, (code, _) -> array_contains(findings.pais, code))",
            fx_rates=country_map(yearly_rates),
        ),
        "views": _struct(
            available=f"array_prepend(findings.pais, '{REGION}')",
            default=literal(REGION),
        ),
        "metric_contract": _struct(metric_catalog=catalogue),
        "region": _struct(
            period=str(year),
            **region_fields(str(year)),
            annual_history=f"transform({years}, y -> {_struct(year='y', **region_fields('y'))})",
        ),
        "quality": _struct(
            publication_allowed=publication_allowed,
            status=status,
            country_flags=country_map(
                _struct(flags="concat(f.errors, f.warnings)", ok="size(f.errors) = 0")
            ),
        ),
        "contract_validation": _struct(
            status=status,
            errors=messages_array("errors"),
            warnings=messages_array("warnings"),
        ),
        "sources": _struct(
            views="array('full_income', 'income', 'balance')",
            regulators=literal(REGULATORS),
            methodology_notes=literal(METHODOLOGY_NOTES),
        ),
    }
    return alias_columns(**sections)


def _build_skeleton(
    report: Sections, headlines: DataFrame | None, generated_at: datetime | None
) -> DataFrame:
    """Build the skeleton as one nested row. Countries other than the six known ones go under ``other_markets``.

    The input is only about a hundred precomputed rows per country, so the query needs no shuffle and is planned once.
    """
    news = [] if headlines is None else [_build_news_entries(headlines)]
    is_known = f"pais IN {tuple(COUNTRIES)}"
    body_exprs = {
        "country_data": _collect_by_country("section", is_known),
        "other_markets": _collect_by_country("section", f"NOT {is_known}"),
        "news": (
            f"reverse({_collect_sorted('news_issue')})"
            if news
            else "CAST(array() AS array<string>)"
        ),
    }
    aggregations = alias_columns(
        members=_collect_sorted("member"),
        rates=_collect_sorted("rate"),
        findings=_collect_sorted("finding"),
        **body_exprs,
    )
    aggregated = (
        union_by_name(
            _build_country_sections(report), _build_regional_entries(report), *news
        )
        .coalesce(1)
        .agg(*aggregations)
    )
    return aggregated.select(
        *_build_header_columns(report.year, generated_at), *body_exprs
    )


def _split_skeleton(
    report: Sections, headlines: DataFrame | None, generated_at: datetime | None
) -> DataFrame:
    """Split the skeleton JSON at its placeholders into rows of ``part``, ``text`` and the following ``list`` ID."""
    skeleton = _build_skeleton(report, headlines, generated_at).selectExpr(
        f"{_to_json('struct(*)')} AS json"
    )
    texts = F.split("json", PLACEHOLDER_PATTERN)
    list_ids = F.regexp_extract_all("json", F.lit(PLACEHOLDER_PATTERN))
    segments = F.posexplode(
        F.arrays_zip(texts.alias("text"), list_ids.alias("list"))
    ).alias("part", "cut")
    return skeleton.select(segments).select("part", "cut.*")


def build_json_fragments(
    report: Sections,
    headlines: DataFrame | None = None,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Return the document as rows of ``part``, ``place`` and ``text``, without collecting a large list in one task.

    All JSON is staged here so that a downstream sort, which first samples its input, doesn't compute it twice.
    """
    parts, entries = run_concurrently(
        report.markets.sparkSession,
        lambda: staged(_split_skeleton(report, headlines, generated_at)),
        lambda: staged(_build_large_list_entries(report, headlines)),
    )
    entries_with_part = entries.join(parts.select("part", "list"), "list")
    return union_by_name(
        parts.selectExpr("part", "0L AS place", "text"),
        entries_with_part.selectExpr(
            "part", "place", r"concat(IF(place = 1, '\t', '\t,'), entry) AS text"
        ),
    )
