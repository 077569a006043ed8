"""Extract headlines from the stored pages of a daily industry bulletin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.functions.lookups import lookup
from primaledger.functions.text import regexp_extract_or_null, trimmed
from primaledger.operators.ranking import keep_first, rank_all
from primaledger.operators.rows import with_columns_evaluated_once

SITE = "https://boletin.example"
# Reference issue used to derive the dates of the others. One issue is published per day.
KNOWN_ISSUE = 6292
KNOWN_ISSUE_DATE = date(2026, 8, 11)

# Flag emoji keyed by country name as spelled in the bulletin.
FLAGS = {
    "Argentina": "🇦🇷",
    "Bolivia": "🇧🇴",
    "Brasil": "🇧🇷",
    "Brazil": "🇧🇷",
    "Chile": "🇨🇱",
    "Colombia": "🇨🇴",
    "Costa Rica": "🇨🇷",
    "Cuba": "🇨🇺",
    "Ecuador": "🇪🇨",
    "El Salvador": "🇸🇻",
    "Guatemala": "🇬🇹",
    "Honduras": "🇭🇳",
    "Mexico": "🇲🇽",
    "México": "🇲🇽",
    "Nicaragua": "🇳🇮",
    "Panama": "🇵🇦",
    "Panamá": "🇵🇦",
    "Paraguay": "🇵🇾",
    "Peru": "🇵🇪",
    "Perú": "🇵🇪",
    "República Dominicana": "🇩🇴",
    "Uruguay": "🇺🇾",
    "Venezuela": "🇻🇪",
}
DEFAULT_FLAG = "🌎"


def _article_pattern(site: str) -> str:
    """Build a regex that matches a country link and the next headline link, capturing URL, country and headline.

    If no headline follows, the match consumes the rest of the page without capturing one. This avoids rescanning
    the page for every remaining country link.
    """

    def link_pattern(url_pattern: str, attribute: str) -> str:
        return rf'href="{url_pattern}\?new=[0-9]+"[^>]*{attribute}[^>]*>([^<]+)</a>'

    country = link_pattern(rf'(\Q{site}\E/[^"?]+)', 'class="text-dark"')
    headline = link_pattern('[^"]*', 'style="line-height')
    return rf"(?s){country}.*?(?:{headline}|\z)"


def extract_headlines(
    pages: DataFrame, n_issues: int = 7, site: str = SITE
) -> DataFrame:
    """Return the articles of the last ``n_issues`` issues, deduplicated and numbered by first appearance per issue.

    The latest issue is the highest issue number linked from a home page.
    """
    links = pages.filter("issue IS NULL").selectExpr(
        r"explode(regexp_extract_all(html, '[?]new=([0-9]+)')) AS n"
    )
    latest_issue = links.selectExpr(
        f"coalesce(max(try_cast(n AS bigint)), {KNOWN_ISSUE})"
    ).scalar()

    pattern = _article_pattern(site)
    url, country, headline = (
        regexp_extract_or_null("article", pattern, group) for group in (1, 2, 3)
    )
    exploded_matches = F.posexplode(
        F.regexp_extract_all("html", F.lit(pattern), 0)
    ).alias("at", "article")
    matches = pages.filter(
        (latest_issue - F.col("issue")).isin(*range(n_issues))
    ).select("issue", "page_id", exploded_matches)
    parsed = with_columns_evaluated_once(
        matches, url=url, country=country, headline=headline
    ).filter("headline IS NOT NULL")
    articles = parsed.drop("article").withColumns(
        {name: trimmed(name) for name in ("country", "headline")}
    )
    deduplicated = keep_first(
        articles, ["headline", "country", "issue"], ["page_id", "at"]
    )
    return rank_all(deduplicated, ["issue"], ["page_id", "at"]).select(
        "issue",
        F.date_add(F.lit(KNOWN_ISSUE_DATE), F.col("issue") - KNOWN_ISSUE).alias(
            "issue_date"
        ),
        F.col("rank_no").cast("int").alias("article_no"),
        "country",
        lookup("country", FLAGS, default=DEFAULT_FLAG).alias("flag"),
        "headline",
        "url",
    )
