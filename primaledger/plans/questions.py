"""Analytical queries on Mexican insurers' operating profit."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from primaledger.feeds import mexico
from primaledger.indicators import questions
from primaledger.operators.rows import format_for_display
from primaledger.plans import FOCUS_YEAR
from primaledger.sources.folders import TableFolder

COMPARED_COMPANIES = ("Seguros Quelvarán S.A.", "Aseguradora Tizmorel")


def _read_mx_income(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).table("mx_income")


def top_entities_in_year(
    spark: SparkSession, folder: str, year: int = FOCUS_YEAR
) -> DataFrame:
    """Return the top ten insurers by operating profit in the given year."""
    return questions.get_top_in_year(_read_mx_income(spark, folder), year)


def top_entities_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten insurers by operating profit at the latest reporting date."""
    return questions.get_top_at_latest_date(_read_mx_income(spark, folder))


def loss_makers_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insurers with the largest operating losses at the latest reporting date."""
    return questions.get_losses_at_latest_date(_read_mx_income(spark, folder))


def entity_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each insurer's operating profit from its latest filing."""
    return questions.get_latest_per_insurer(_read_mx_income(spark, folder))


def compare_entities(
    spark: SparkSession,
    folder: str,
    entities: Collection[str] = COMPARED_COMPANIES,
    year: int = FOCUS_YEAR,
) -> DataFrame:
    """Compare the given insurers' operating profits at each reporting date in the year."""
    return questions.compare_insurers(_read_mx_income(spark, folder), entities, year)


def filed_results_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operating profit from each insurer's latest workbook, formatted for display."""
    cells_df = TableFolder(spark, folder).cells(mexico.RESULTS_FEED)
    return format_for_display(
        questions.get_latest_per_insurer(
            mexico.parse_results(cells_df, mexico.detect_result_layouts(cells_df))
        )
    )
