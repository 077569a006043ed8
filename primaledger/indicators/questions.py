"""Common analytical queries on Mexican insurers' income statements.

Each query accepts either the classified ``mx_income`` table or the output of ``feeds.mexico.parse_results``.
Totals include all operations and duplicate rows. Amounts are year to date.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primaledger.functions.formulas import rounded
from primaledger.operators.ranking import top_k

OPERATING_PROFIT = "Utilidad (Pérdida) de la Operación"
VALUE_COLUMN = "utilidad_operacion"
TOTAL = f"{rounded('sum(importe)', 2)} AS {VALUE_COLUMN}"


def _is_concept(income: DataFrame, concept: str) -> Column:
    return (
        F.col(
            "descripcion" if "descripcion" in income.columns else "descripcion_original"
        )
        == concept
    )


def _sum_concept(income: DataFrame, concept: str, *by: str) -> DataFrame:
    return income.filter(_is_concept(income, concept)).groupBy(*by).agg(F.expr(TOTAL))


def _sum_at_latest_date(income: DataFrame, concept: str) -> DataFrame:
    latest_date = income.select(F.max("fecha_corte")).scalar()
    return _sum_concept(
        income.filter(F.col("fecha_corte") == latest_date),
        concept,
        "entidad",
        "fecha_corte",
    )


def _rank_top_k(
    totals: DataFrame, period: str, sort_order: Column, k: int
) -> DataFrame:
    return top_k(totals, [period], [sort_order, F.asc_nulls_last("entidad")], k).select(
        "rank_no", *totals.columns
    )


def get_top_in_year(
    income: DataFrame, year: int, concept: str = OPERATING_PROFIT, k: int = 10
) -> DataFrame:
    """Return the top ``k`` insurers by the sum of ``concept`` over all reporting dates in ``year``."""
    totals = _sum_concept(
        income.filter(F.col("anio_corte") == year), concept, "entidad", "anio_corte"
    )
    return _rank_top_k(totals, "anio_corte", F.desc_nulls_last(VALUE_COLUMN), k).drop(
        "anio_corte"
    )


def get_top_at_latest_date(
    income: DataFrame, concept: str = OPERATING_PROFIT, k: int = 10
) -> DataFrame:
    """Return the top ``k`` insurers by ``concept`` at the table's latest reporting date."""
    return _rank_top_k(
        _sum_at_latest_date(income, concept),
        "fecha_corte",
        F.desc_nulls_last(VALUE_COLUMN),
        k,
    )


def get_losses_at_latest_date(
    income: DataFrame, concept: str = OPERATING_PROFIT, k: int = 50
) -> DataFrame:
    """Return the ``k`` insurers with the largest losses at the table's latest reporting date."""
    return _rank_top_k(
        _sum_at_latest_date(income, concept).filter(F.col(VALUE_COLUMN) < 0),
        "fecha_corte",
        F.asc(VALUE_COLUMN),
        k,
    )


def get_latest_per_insurer(
    income: DataFrame, concept: str = OPERATING_PROFIT
) -> DataFrame:
    """Return ``concept`` from each insurer's latest filing, omitting insurers whose latest filing lacks it."""
    matches_concept = _is_concept(income, concept)
    filings = (
        income.dropna(subset=["entidad", "fecha_corte"])
        .withColumn("importe", F.when(matches_concept, F.col("importe")))
        .groupBy("entidad", "fecha_corte")
        .agg(F.bool_or(matches_concept).alias("filed"), F.expr(TOTAL))
    )
    latest_filings = filings.groupBy("entidad").agg(
        *(
            F.max_by(name, "fecha_corte").alias(name)
            for name in ("fecha_corte", VALUE_COLUMN, "filed")
        )
    )
    return latest_filings.filter("filed").drop("filed")


def compare_insurers(
    income: DataFrame,
    entities: Collection[str],
    year: int,
    concept: str = OPERATING_PROFIT,
) -> DataFrame:
    """Return the given insurers' totals for ``concept`` at each date in ``year`` on which they reported it."""
    filtered_income = income.filter(
        F.col("entidad").isin(*entities) & (F.col("anio_corte") == year)
    )
    return _sum_concept(filtered_income, concept, "fecha_corte", "entidad")
