"""Reference SQL for the expected results of the operating profit queries."""

from primaledger.plans.regulators_sql import MX_RESULTS
from primaledger.plans.terms_sql import rounded

_PROFIT = f"{rounded('sum(importe)', 2)} AS utilidad_operacion"
_IS_PROFIT = "descripcion_original = 'Utilidad (Pérdida) de la Operación'"
_AT_LATEST_DATE = f"""
SELECT entidad, fecha_corte, {_PROFIT}
FROM (FROM mx_income QUALIFY fecha_corte = max(fecha_corte) OVER ()) WHERE {_IS_PROFIT} GROUP BY ALL
"""


def _top_k_by_profit(totals_sql: str, sort_order: str, k: int) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY utilidad_operacion {sort_order} NULLS LAST, entidad NULLS LAST))::INT
               AS rank_no, *
    FROM ({totals_sql}) QUALIFY rank_no <= {k}
    """


def _latest_profit_per_company(income_relation: str) -> str:
    is_profit = "COLUMNS('^descripcion') = 'Utilidad (Pérdida) de la Operación'"
    return f"""
    SELECT entidad, fecha_corte, {_PROFIT}
    FROM (FROM {income_relation} WHERE entidad IS NOT NULL QUALIFY fecha_corte = max(fecha_corte) OVER (PARTITION BY entidad))
    WHERE {is_profit} GROUP BY ALL
    """


TOP_IN_YEAR = _top_k_by_profit(
    f"SELECT entidad, {_PROFIT} FROM mx_income WHERE {_IS_PROFIT} AND anio_corte = 2025 GROUP BY ALL",
    "DESC",
    10,
)
TOP_AT_LATEST_DATE = _top_k_by_profit(_AT_LATEST_DATE, "DESC", 10)
LOSS_MAKERS_AT_LATEST_DATE = _top_k_by_profit(
    f"FROM ({_AT_LATEST_DATE}) WHERE utilidad_operacion < 0", "ASC", 50
)

LATEST_PROFIT_PER_COMPANY = _latest_profit_per_company("mx_income")
PROFIT_IN_LAST_WORKBOOK = f"""
SELECT * REPLACE (fecha_corte::VARCHAR AS fecha_corte) FROM ({_latest_profit_per_company(f"({MX_RESULTS})")})
"""

COMPARED_PROFITS = f"""
SELECT fecha_corte, entidad, {_PROFIT} FROM mx_income
WHERE {_IS_PROFIT} AND anio_corte = 2025 AND entidad IN ('Seguros Quelvarán S.A.', 'Aseguradora Tizmorel')
GROUP BY ALL
"""
