"""Resumable backfill of Chilean workbooks.

Each run writes its files' cells to its own partition, then records the files in a commit log. Only logged files
are visible to readers. A run that fails between the two steps commits nothing, and the next run reuses its partition.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.feeds import chile
from primaledger.jobs.loading import JobResult
from primaledger.monitoring.periods import BACKFILL_YEARS, backfill_quarters
from primaledger.operators.rows import profile, union_by_name
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder

CELLS_TABLE = "cl_backfill_cells"
# One row per committed file, plus a marker row with a null file path for each completed run.
LOG_TABLE = "cl_backfill_log"
# The first 40 rows of a sheet contain this many companies, enough to tell a complete quarter from an incomplete one.
COMPANY_COUNT_LIMIT = 34


def _build_run_log_entry(warehouse: Warehouse, run_id: int) -> DataFrame:
    return warehouse.spark.sql(
        f"SELECT CAST(NULL AS string) AS file_path, {run_id} AS stored_in_run"
    )


def backfill_chile(
    source: TableFolder,
    target: Warehouse,
    as_of: date,
    years_back: int = BACKFILL_YEARS,
    company_types: Collection[str] | None = None,
    min_companies: int = 3,
) -> JobResult:
    """Backfill Chilean workbooks in the lookback window that aren't stored yet and have enough reporting companies.

    The result lists every candidate file with the ID of the run that stored it, or null if it was rejected.
    """
    cells = source.cells(chile.STATEMENTS)
    type_codes = [
        chile.COMPANY_TYPES[name] for name in company_types or chile.COMPANY_TYPES
    ]
    in_range = F.array_contains(
        backfill_quarters(as_of, years_back), F.col("period_end")
    )

    commit_log = (
        target.read(LOG_TABLE)
        if target.holds(LOG_TABLE)
        else _build_run_log_entry(target, 0)
    )
    run_id = commit_log.agg(F.max("stored_in_run")).first()[0] + 1
    candidates = target.keep(
        chile.count_reporting_companies(cells, max(min_companies, COMPANY_COUNT_LIMIT))
        .filter(F.col("company_type").isin(type_codes) & in_range)
        .join(commit_log, "file_path", "left")
        .withColumn(
            "stored_in_run",
            F.coalesce(
                "stored_in_run", F.when(F.col("n_companies") >= min_companies, run_id)
            ),
        )
        .drop("company_type")
    )
    new_files = candidates.filter(F.col("stored_in_run") == run_id).select(
        *commit_log.columns
    )
    write_result = target.replace_partitions(
        cells.join(new_files, "file_path"), CELLS_TABLE, ["stored_in_run"]
    )
    target.write(
        union_by_name(new_files, _build_run_log_entry(target, run_id)),
        LOG_TABLE,
        mode="append",
    )
    return JobResult(
        candidates,
        profile(candidates, ["stored_in_run"], period="period_end"),
        write_result.rows_written,
    )


def read_stored_cells(warehouse: Warehouse) -> DataFrame:
    """Read the cells of all files recorded in the commit log."""
    return warehouse.read(CELLS_TABLE).join(
        warehouse.read(LOG_TABLE), ["file_path", "stored_in_run"]
    )
