"""Parse landed files into the input tables and record unreadable files as rejects.

Downstream jobs can use the target warehouse as their source to avoid parsing the files again.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.feeds import argentina, colombia, mexico, provider
from primaledger.feeds.landing import CSV_FEEDS, LandingFolder
from primaledger.jobs import annual_views, regulators
from primaledger.jobs.loading import JobResult, union_rejects, load, run_loads
from primaledger.jobs.provider import MISSING_COUNTRY
from primaledger.operators.rows import (
    get_loadable_rows,
    profile,
    get_rejected_files,
    union_by_name,
)
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources import groups, payloads, workbooks
from primaledger.sources.folders import TableFolder

_count_files = partial(profile, distinct={"n_files": "file_path"})


def rejects(source: LandingFolder) -> DataFrame:
    """Dry-run every load and return the landed files and sheets that would be rejected."""
    loaders = {
        argentina.STATEMENTS_FEED: regulators.load_ar_statements,
        mexico.POLICIES_FEED: regulators.load_mx_policies,
        **{feed: job for feed, (job, _) in regulators.WORKBOOK_LOADERS.items()},
        **annual_views.LOADERS,
    }
    target = Warehouse.preview(source.spark)
    results = run_loads(
        source.spark,
        {name: partial(job, source, target) for name, job in loaders.items()},
    )
    all_rejects = union_by_name(
        union_rejects(results),
        *(df for feed in CSV_FEEDS for df in source.unread(feed)),
        groups.rejected(source.files(groups.FEED)),
    )
    return all_rejects.filter(
        ~F.col("reason").isin(*provider.RATE_WARNINGS, MISSING_COUNTRY)
    ).distinct()


def validate_payloads(source: TableFolder, target: Warehouse) -> JobResult:
    """Validate that regulator payloads are workbooks rather than error pages or stubs, and record the rejects."""
    validation_results = target.keep(
        payloads.validate(source.files(*payloads.SIGNATURES))
    )
    write_result = target.write(
        payloads.rejected(validation_results), "payload_rejects"
    )
    return JobResult(
        validation_results,
        profile(validation_results, ["feed", "reason"]),
        write_result.rows_written,
        write_result.table,
    )


def unpack_workbooks(
    source: TableFolder, target: Warehouse, sheets: list[str] | None = None
) -> JobResult:
    """Load the cells of all landed workbooks, optionally limited to the given sheets."""
    has_xlsx_extension = F.col("file_path").rlike(r"(?i)\.xlsx$")
    candidates = source.table("landed_files").filter(
        payloads.is_zip() | has_xlsx_extension
    )
    blocks = target.keep(workbooks.read_sheets(candidates, sheets))
    rejected_files = workbooks.find_unreadable_files(blocks).filter(has_xlsx_extension)
    cells = workbooks.extract_cells(blocks)
    return load(
        target,
        "sheet_cells",
        cells,
        rejects=[rejected_files],
        partition_by=["feed"],
        summarise=_count_files,
    )


def _unpack_bodies(
    source: TableFolder, target: Warehouse, table: str, numbers_as_text: bool
) -> JobResult:
    parsed_sheets = target.keep(
        provider.ingest_body_sheets(source.files(*provider.FEEDS), numbers_as_text)
    )
    rows = get_loadable_rows(parsed_sheets)
    rejected_files = get_rejected_files(parsed_sheets)
    return load(
        target,
        table,
        rows,
        rejects=[rejected_files],
        partition_by=["feed"],
        summarise=_count_files,
    )


def unpack_provider_sheets(source: TableFolder, target: Warehouse) -> JobResult:
    """Load the data rows of landed provider workbooks as strings, the format that the provider loads expect."""
    return _unpack_bodies(source, target, "provider_rows", numbers_as_text=True)


def unpack_provider_amounts(source: TableFolder, target: Warehouse) -> JobResult:
    """Load the data rows of landed provider workbooks with numeric amounts, for analysis of all periods as filed."""
    return _unpack_bodies(source, target, "provider_amounts", numbers_as_text=False)


def unpack_ar_balances(source: TableFolder, target: Warehouse) -> JobResult:
    """Load the records of landed Argentine balance files as strings."""
    files = source.csv(argentina.BALANCES_FEED)
    reject_dfs = [files.rejected(argentina.BALANCE_HEADERS)]
    return load(
        target,
        "ar_balances",
        argentina.balance_records(files),
        rejects=reject_dfs,
        summarise=_count_files,
    )


def unpack_co_filings(source: TableFolder, target: Warehouse) -> JobResult:
    """Load the records of landed Colombian exports as strings, with one column per amount on the form."""
    files = source.csv(colombia.FILINGS_FEED)
    reject_dfs = [files.rejected(colombia.HEADERS)]
    return load(
        target,
        "co_filings",
        colombia.filing_records(files),
        rejects=reject_dfs,
        summarise=_count_files,
    )


def unpack_co_fields(source: TableFolder, target: Warehouse) -> JobResult:
    """Load landed Colombian exports in long format (one row per field), which also captures newly added columns."""
    files = source.csv(colombia.FILINGS_FEED)
    reject_dfs = [files.rejected(colombia.HEADERS)]
    summarise_by_column = partial(_count_files, by=["column_name"])
    return load(
        target,
        "co_fields",
        colombia.read_filing_fields(files),
        rejects=reject_dfs,
        summarise=summarise_by_column,
    )


def unpack_group_maps(source: TableFolder, target: Warehouse) -> JobResult:
    """Load each company's latest parent group from the landed mapping files. The table is empty if there are none."""
    latest_groups = groups.get_latest_groups(
        groups.read_group_maps(source.files(groups.FEED))
    )
    write_result = target.write(latest_groups, "insurer_groups")
    return JobResult(
        write_result.table,
        profile(write_result.table, ["pais"], {"n_groups": "grupo"}),
        write_result.rows_written,
    )
