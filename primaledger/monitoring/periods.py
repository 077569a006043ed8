"""Completeness and freshness checks for filing periods. The current date is always passed in as a parameter."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primaledger.feeds import argentina, chile, peru
from primaledger.feeds.titles import extract_workbook_dates
from primaledger.functions.dates import latest_quarter_end, quarter_end
from primaledger.functions.lookups import first_match
from primaledger.functions.text import delivery, file_name
from primaledger.operators.rows import alias_columns, union_by_name

BACKFILL_YEARS = 10
PREMIUM_BULLETIN_NAME = "S-345-di%d.XLS"
# Lookback windows within which a period counts as recent.
RECENT_ARGENTINE_QUARTERS = 5
RECENT_CHILEAN_QUARTERS = 6
RECENT_PERUVIAN_MONTHS = 4


def compute_freshness(files: DataFrame) -> DataFrame:
    """Compute the latest closed quarter at each file's landing date, and how many quarters its period lags behind."""
    landed_on = F.to_date("landed_at")
    date_columns = alias_columns(
        landed_on=landed_on,
        latest_quarter_end=latest_quarter_end(landed_on),
        strict_quarter_end=latest_quarter_end(landed_on, strict=True),
        period_quarter_end=quarter_end("period_end"),
    )
    lag = F.expr(
        "CAST(months_between(latest_quarter_end, period_quarter_end) / 3 AS int)"
    )
    return files.select("file_path", "feed", *date_columns).withColumn(
        "quarters_behind", lag
    )


def backfill_quarters(as_of: date, years: int = BACKFILL_YEARS) -> Column:
    """Return the end dates of closed quarters in the latest one's calendar year and the previous ``years - 1`` years."""
    end_date = latest_quarter_end(F.lit(as_of))
    start_date = F.add_months(F.trunc(end_date, "year"), -12 * (years - 1))
    # Step between quarter starts, because stepping from a month end would drift to the 30th.
    return F.transform(
        F.sequence(start_date, end_date, F.expr("INTERVAL 3 MONTHS")),
        lambda start: quarter_end(start),
    )


def find_missing_filings(
    cells: DataFrame, as_of: date, years: int = BACKFILL_YEARS
) -> DataFrame:
    """Find the Chilean quarters and Peruvian years missing from each delivery of those feeds, ranked newest first."""
    year_ends = F.lit(
        [date(year, 12, 31) for year in range(as_of.year - 1 - years, as_of.year)]
    )

    def build_series(name: str, name_format: str, periods: Column) -> Column:
        return F.struct(
            *alias_columns(
                series=F.lit(name), name_format=F.lit(name_format), periods=periods
            )
        )

    chile_series = [
        build_series(
            f"cl_{name}", f"cmf_fecu_{code}_%dQ%d.xls", backfill_quarters(as_of, years)
        )
        for name, code in chile.COMPANY_TYPES.items()
    ]
    peru_series = build_series(peru.PREMIUMS_FEED, PREMIUM_BULLETIN_NAME, year_ends)
    feed_series = F.when(
        F.col("feed") == chile.STATEMENTS, F.array(*chile_series)
    ).otherwise(F.array(peru_series))

    files = (
        cells.filter(F.col("feed").isin(chile.STATEMENTS, peru.PREMIUMS_FEED))
        .select("file_path", "feed")
        .distinct()
    )
    received = files.select(
        "feed", *alias_columns(delivery=delivery(), file_name=file_name())
    )
    expected = (
        received.select("delivery", "feed")
        .distinct()
        .select("*", F.inline(feed_series))
        .withColumn("period_end", F.explode("periods"))
        .withColumn(
            "file_name",
            F.expr("format_string(name_format, year(period_end), quarter(period_end))"),
        )
    )
    missing = expected.join(received, ["delivery", "feed", "file_name"], "left_anti")
    recency_window = Window.partitionBy("delivery", "series").orderBy(
        F.desc("period_end")
    )
    return missing.select(
        "delivery",
        "series",
        "period_end",
        "file_name",
        F.row_number().over(recency_window).alias("fetch_order"),
    )


def get_latest_complete_periods(
    cells: DataFrame, as_of: date, min_companies: int = 5
) -> DataFrame:
    """Return the latest period in the lookback window per delivery and statement feed, or null if there is none.

    The Chilean portal publishes a quarter as soon as any insurer files it, so a Chilean quarter only counts as
    complete once at least ``min_companies`` general insurers have reported.
    """
    as_of_date = F.lit(as_of)
    period = F.col("period_end")

    def is_in_last_quarters(n: int) -> Column:
        latest = latest_quarter_end(as_of_date)
        return (period == quarter_end(period)) & period.between(
            F.add_months(F.trunc(latest, "MM"), 3 - 3 * n), latest
        )

    is_recent = first_match(
        [
            (
                F.col("feed") == argentina.STATEMENTS_FEED,
                is_in_last_quarters(RECENT_ARGENTINE_QUARTERS),
            ),
            (
                F.col("feed") == chile.STATEMENTS,
                is_in_last_quarters(RECENT_CHILEAN_QUARTERS),
            ),
        ],
        default=period.between(
            F.add_months(F.trunc(as_of_date, "MM"), 1 - RECENT_PERUVIAN_MONTHS),
            F.last_day(as_of_date),
        ),
    )
    workbook_dates = extract_workbook_dates(
        cells.filter(F.col("feed").isin(argentina.STATEMENTS_FEED, peru.STATEMENTS))
    )
    is_complete = (F.col("company_type") == chile.COMPANY_TYPES["generales"]) & (
        F.col("n_companies") >= min_companies
    )
    files = union_by_name(
        workbook_dates.selectExpr("file_path", "feed", "fecha_corte AS period_end"),
        chile.count_reporting_companies(cells, min_companies).select(
            "file_path",
            *alias_columns(
                feed=F.lit(chile.STATEMENTS), period_end=F.when(is_complete, period)
            ),
        ),
    )
    return files.groupBy(delivery().alias("delivery"), "feed").agg(
        F.max(F.when(is_recent, period)).alias("period_end")
    )
