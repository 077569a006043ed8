"""Read metrics back from a written market report."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.operators.rows import alias_columns
from primaledger.storage import checkpoint_to_storage

_SECTION_SCHEMA = """struct<
    n_insurers: bigint,
    market: struct<metrics: map<string, double>>,
    insurers: array<struct<rank: bigint, name: string, metrics: struct<gwp_usd_mm: double>>>,
    annual_history: array<struct<year: int>>,
    grouped_insurers: array<struct<rank: bigint, name: string>>,
    lob_analysis: struct<total_gwp_usd_mm: double, lobs: array<struct<rank: int>>>
>"""
# The subset of the document schema needed by the summary and the audit.
SCHEMA = f"""
    metadata struct<period: int>,
    region struct<countries: array<struct<key: string, regional_share: double>>>,
    country_data map<string, {_SECTION_SCHEMA}>,
    other_markets map<string, {_SECTION_SCHEMA}>,
    quality struct<publication_allowed: boolean>,
    news array<struct<articles: array<struct<article_no: int>>>>
"""
# Each large-list entry is on its own line. Only group entries have an is_market field.
_ENTRY_LINE_PATTERN = r'(?s)^\t,?(\{".*})\z'
_ENTRY_SCHEMA = (
    "rank bigint, name string, country string, is_market boolean, article_no int"
)


class WrittenReport(NamedTuple):
    """A parsed report: its single-row skeleton (``outline``) and one row per large-list item (``entries``)."""

    outline: DataFrame
    entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "WrittenReport":
        """Read a report by line, in parallel. A report reformatted by another tool is parsed whole, as the skeleton."""
        lines = spark.read.text(path).withColumns(
            {
                "split": F.col("_metadata.file_block_start"),
                "place": F.monotonically_increasing_id(),
            }
        )
        is_entry = F.col("value").rlike(_ENTRY_LINE_PATTERN)
        skeleton_json = F.array_join(
            F.sort_array(F.collect_list(F.struct("split", "place", "value")))["value"],
            "\n",
        )
        skeleton = checkpoint_to_storage(
            lines.filter(~is_entry).agg(
                F.from_json(skeleton_json, SCHEMA).alias("outline")
            )
        )
        entry = F.from_json(
            F.regexp_extract("value", _ENTRY_LINE_PATTERN, 1), _ENTRY_SCHEMA
        )
        return cls(
            skeleton.select("outline.*"),
            lines.filter(is_entry).select(F.inline(F.array(entry))),
        )


def extract_headline_figures(report: WrittenReport) -> DataFrame:
    """Return one row per country section with its list sizes, top insurer, top group and key metrics."""
    groups = report.entries.filter("is_market IS NOT NULL").groupBy(
        F.col("country").alias("pais")
    )
    groups = groups.agg(
        *alias_columns(
            n_group_lines="count(*)", first_group="max(IF(rank = 1, name, NULL))"
        )
    )
    n_article_lines = report.entries.select(F.count("article_no")).scalar()
    summary_columns = alias_columns(
        n_insurers="section.n_insurers",
        n_listed="bigint(size(section.insurers))",
        n_groups="size(section.grouped_insurers) + coalesce(n_group_lines, 0)",
        n_lobs="bigint(size(section.lob_analysis.lobs))",
        n_history_years="bigint(size(section.annual_history))",
        gwp_usd_mm="section.market.metrics.gwp_usd_mm",
        total_assets_usd_mm="section.market.metrics.total_assets_usd_mm",
        combined_ratio_gross="section.market.metrics.combined_ratio_gross",
        regional_share="get(filter(region.countries, c -> c.key = pais), 0).regional_share",
        top_insurer="get(section.insurers, 0).name",
        top_group="coalesce(first_group, get(section.grouped_insurers, 0).name)",
        publication_allowed="quality.publication_allowed",
        n_articles=F.expr("size(flatten(news.articles))") + n_article_lines,
    )
    sections = report.outline.select(
        "region", "quality", "news", F.explode("country_data").alias("pais", "section")
    )
    return sections.join(groups, "pais", "left").select("pais", *summary_columns)
