"""Detect figures refiled with a different amount. The loads keep the first filing and silently drop the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.feeds import argentina, chile, provider
from primaledger.functions.formulas import finite_or_null, literal
from primaledger.operators.ranking import keep_first, top_k
from primaledger.operators.rows import with_columns, alias_columns, union_by_name
from primaledger.storage import staged

KEY_COLUMNS = ("feed", "pais", "entidad", "anio", "mes", "ramo", "cuenta")
_PERIOD_FROM_CLOSING_DATE = {"anio": "year(fecha_corte)", "mes": "month(fecha_corte)"}


def union_filed_figures(
    ar_balances: DataFrame, cl_statements: DataFrame, full_income: DataFrame
) -> DataFrame:
    """Union the three loads, before deduplication, into a common schema: ``key``, ``valor`` and the sort columns.

    Chilean sort columns that a feed lacks are null, so the Chilean sort order reproduces each load's own order.
    """
    renamed = with_columns(
        ar_balances,
        ramo="subramo_id",
        cuenta="cuenta_id",
        valor="importe",
        row_no="line_no",
    )
    figures = union_by_name(
        with_columns(
            renamed,
            feed=literal(argentina.BALANCES_FEED),
            pais="'AR'",
            entidad="string(cia_id)",
            **_PERIOD_FROM_CLOSING_DATE,
        ),
        with_columns(
            cl_statements,
            feed=literal(chile.STATEMENTS),
            pais="'CL'",
            entidad="rut",
            **_PERIOD_FROM_CLOSING_DATE,
        ),
        with_columns(
            full_income,
            feed=literal(provider.FULL_INCOME_FEED),
            entidad="empresa",
            anio="ano",
        ),
    )
    sort_columns = (term.removesuffix(" DESC") for term in chile.FILING_ORDER)
    return figures.select(
        *alias_columns(key=F.struct(*KEY_COLUMNS), valor=finite_or_null("valor")),
        *sort_columns,
    )


def find_restatements(figures: DataFrame) -> DataFrame:
    """Return one row per key with conflicting amounts, showing the retained amount and the first that differs.

    Null counts as a distinct amount. Conflicts are rare, so a simple aggregation finds those keys first and only
    their filings are ranked and counted.
    """
    figures = staged(figures)
    has_conflict = F.expr(
        "min(valor) != max(valor) OR count(valor) BETWEEN 1 AND count(*) - 1 AS differ"
    )
    filings = staged(
        figures.join(
            figures.groupBy("key").agg(has_conflict).filter("differ"),
            "key",
            "left_semi",
        )
    )

    amounts = top_k(
        keep_first(filings, ["key", "valor"], chile.FILING_ORDER),
        ["key"],
        chile.FILING_ORDER,
        2,
    )
    pivot_exprs = {
        f"{prefix}_{name}": f"max(IF(rank_no = {rank}, {column}, NULL))"
        for rank, prefix in enumerate(("kept", "other"), 1)
        for name, column in (("valor", "valor"), ("file", "file_path"))
    }
    counts = filings.groupBy("key").agg(
        *alias_columns(n_filings="count(*)", n_files="count(DISTINCT file_path)")
    )
    restatements = counts.join(
        amounts.groupBy("key").agg(*alias_columns(**pivot_exprs)), "key"
    )
    return restatements.selectExpr(
        "key.*",
        "n_filings",
        "n_files",
        *pivot_exprs,
        "other_valor - kept_valor AS difference",
    )
