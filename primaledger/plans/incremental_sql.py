"""Reference SQL for the output of the incremental loads after all input has been processed."""

from primaledger.plans.ledger_sql import COLOMBIA_LEDGER
from primaledger.plans.monitoring_sql import CHILEAN_COMPANY_COUNTS

CO_YEARLY_TOTALS = f"""
SELECT empresa, id_empresa, anio, lob_l1_en, cuenta_code, sum(valor) AS valor, count(DISTINCT periodo) AS n_periodos,
       min(periodo) AS periodo_inicio, max(periodo) AS periodo_fin
FROM ({COLOMBIA_LEDGER}) GROUP BY ALL
"""

CHILEAN_BACKFILL = f"""
SELECT file_path, period_end, n_companies,
       CASE WHEN n_companies < 3 THEN NULL WHEN year(period_end) = 2026 THEN 1 ELSE 2 END AS stored_in_run,
       IF(n_companies < 3, 0, n_cells) AS n_cells_stored
FROM ({CHILEAN_COMPANY_COUNTS})
JOIN (SELECT file_path, count(*) AS n_cells FROM sheet_cells GROUP BY file_path) USING (file_path)
WHERE period_end BETWEEN DATE '2017-03-31' AND DATE '2026-06-30'
"""
