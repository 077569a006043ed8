"""Resumable incremental loads: the streaming jobs and the Chilean backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import backfill
from primaledger.monitoring.periods import BACKFILL_YEARS
from primaledger.plans import AS_OF
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.streaming import feeds, ledger


def ar_balances_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all Argentine balance records and return the table, with each row's source file and line number."""
    return feeds.follow_ar_balances(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def co_annual_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all Colombian records and return annual totals per company, line-of-business class and account."""
    return feeds.follow_co_totals(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def mx_policies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all Mexican workbooks and return policies and claims per date, state and line of business."""
    return feeds.follow_mx_policies(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).summary


def landed_ledger_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all regulator workbooks and CSV files and return the ledger's stored annual totals."""
    return ledger.follow_ledger(
        LandingFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def cl_backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Chilean workbook's load status after a one-year backfill, a resumed run and a rerun."""
    source = TableFolder(spark, folder)
    target = Warehouse.scratch(spark)
    runs = [
        backfill.backfill_chile(source, target, AS_OF, years)
        for years in (1, BACKFILL_YEARS, BACKFILL_YEARS)
    ]
    cell_counts_df = (
        backfill.read_stored_cells(target)
        .groupBy("file_path")
        .agg(F.count("*").alias("n_cells_stored"))
    )
    return (
        runs[-1]
        .table.join(cell_counts_df, "file_path", "left")
        .fillna({"n_cells_stored": 0})
    )
