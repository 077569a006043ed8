"""Regulatory filing queries: sheet layout detection and table loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primaledger import storage
from primaledger.feeds import argentina, ecuador, peru, titles
from primaledger.jobs import regulators, tables
from primaledger.operators.rows import alias_columns, union_by_name
from primaledger.plans import FOCUS_YEAR
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder


def workbook_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the reporting date of each Argentine and Peruvian workbook from its subtitle."""
    return titles.extract_workbook_dates(
        TableFolder(spark, folder).table("sheet_cells")
    )


def ar_sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header row, first company row and cleaned column names of each Argentine statement sheet."""
    return argentina.extract_sheet_headers(
        TableFolder(spark, folder).table("sheet_cells")
    )


def pe_company_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each company's three-column block in the Peruvian statement sheets."""
    return peru.detect_company_blocks(TableFolder(spark, folder).table("sheet_cells"))


def ar_statements_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Argentine quarterly statements by company, sheet and account."""
    return regulators.load_ar_statements(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def ar_balances_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Argentine quarterly balances by company, line of business and account, keeping the first filing of each."""
    return regulators.load_ar_balances(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def cl_statements_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated Chilean quarterly statements by company and account."""
    return regulators.load_cl_statements(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def co_filing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Colombian monthly filings with a reporting date, trimmed names and numeric amounts."""
    return regulators.load_co_filings(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def co_lines_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load non-zero amounts from Colombian filings, unpivoted to one row per record and line of business."""
    return regulators.load_co_lines(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def ec_ranking_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Ecuadorian insurers' annual figures, enriched with names from the company directory."""
    return regulators.load_ec_ranking(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def ec_insurer_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the insurers in the Ecuadorian all-industry ranking to CSV and read them back."""
    return regulators.extract_ec_insurers(
        TableFolder(spark, folder), storage.create_scratch_folder(spark)
    ).table


def mx_policies_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Mexican policy and claim counts by state and line of business."""
    return regulators.load_mx_policies(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def mx_results_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Mexican income statements as filed, with standardised headers and parsed dates."""
    return regulators.load_mx_results(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def pe_statements_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Peruvian monthly statements by company and account, in both currencies and in total."""
    return regulators.load_pe_statements(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def pe_premiums_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load Peruvian annual premiums by company and account, with their line-of-business headings."""
    return regulators.load_pe_premiums(
        TableFolder(spark, folder), Warehouse.scratch(spark)
    ).table


def table_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Ecuadorian ranking after appending older years, overwriting it, then appending the focus year."""
    ranking_df = TableFolder(spark, folder).table("ec_ranking")
    target = Warehouse.scratch(spark)
    target.write(
        ranking_df.filter(ranking_df.anio < FOCUS_YEAR - 1), "ec_ranking", mode="append"
    )
    target.write(ranking_df, "ec_ranking", mode="replace")
    return target.write(
        ranking_df.filter(ranking_df.anio == FOCUS_YEAR), "ec_ranking", mode="append"
    ).table


def table_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write four table versions, then use time travel to count rows and companies per version and year.

    Load the earlier years of the Ecuadorian ranking and append the remaining rows. Then overwrite the focus year's
    partition with insurers only, and roll back that overwrite by restoring the previous version.
    """
    ranking_df = TableFolder(spark, folder).table("ec_ranking")
    target = Warehouse.scratch(spark)
    is_before_focus_year = F.expr(f"(anio < {FOCUS_YEAR}) IS TRUE")
    target.write(
        ranking_df.filter(is_before_focus_year), "ec_ranking", partition_by=["anio"]
    )
    target.write(ranking_df.filter(~is_before_focus_year), "ec_ranking", "append")
    insurers_df = ecuador.insurers(ranking_df.filter(ranking_df.anio == FOCUS_YEAR))
    target.replace_partitions(
        insurers_df, "ec_ranking", ["anio"], covering=[str(FOCUS_YEAR)]
    )
    tables.restore(target, "ec_ranking", 2)
    snapshots = (
        target.read("ec_ranking", v.number).withColumns(
            {"version": F.lit(v.number), "operation": F.lit(v.operation)}
        )
        for v in target.versions("ec_ranking").history()
    )
    count_exprs = alias_columns(
        n_rows="count(*)", n_companies="count(DISTINCT expediente)"
    )
    return (
        union_by_name(*snapshots)
        .groupBy("version", "operation", "anio")
        .agg(*count_exprs)
    )
