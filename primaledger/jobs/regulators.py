"""Jobs that load each regulator's filings into dedicated tables. ``mode`` is ``"replace"`` or ``"append"``."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger import storage
from primaledger.concurrency import run_concurrently
from primaledger.errors import InputError
from primaledger.feeds import argentina, chile, colombia, ecuador, mexico, peru
from primaledger.jobs.loading import JobResult, union_rejects, load, run_loads
from primaledger.ledger.regulators import SOURCE_TABLES
from primaledger.operators.rows import (
    get_loadable_rows,
    profile,
    get_rejected_files,
    union_by_name,
)
from primaledger.sinks.files import read_csv, write_csv, write_csv_file
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources import blocks
from primaledger.sources.delimited import CsvFiles
from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import CO_AMOUNTS

MX_RESULTS_TABLE = "estado_resultados"


def load_ar_statements(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load Argentine quarterly statements, one row per company, sheet and account."""
    cells = source.cells(argentina.STATEMENTS_FEED)
    layouts = target.keep(argentina.detect_statement_layouts(cells))
    rejects = [
        argentina.find_statement_rejects(cells, layouts),
        *source.unread(argentina.STATEMENTS_FEED),
    ]
    statements = argentina.parse_statements(cells, layouts)
    return load(
        target,
        "ssn_estados_patrimoniales",
        statements,
        mode,
        usable=layouts,
        rejects=rejects,
    )


def load_ar_balances(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load Argentine quarterly balances by line of business, excluding totals and deduplicating by key."""
    raw_balances = source.table(argentina.BALANCES_FEED)
    typed_balances = argentina.typed_balances(raw_balances)
    distinct_cols = {
        "n_companies": "cia_id",
        "n_quarters": "fecha_corte",
        "n_lines": "subramo_id",
        "n_accounts": "cuenta_id",
    }
    return load(
        target,
        SOURCE_TABLES["AR"],
        argentina.deduplicate_filings(typed_balances).drop(*argentina.DEDUP_ORDER),
        mode,
        usable=typed_balances,
        rejects=source.unread(argentina.BALANCES_FEED),
        summarise=partial(
            profile, by=["lob_l1_en"], distinct=distinct_cols, with_total=True
        ),
    )


def load_cl_statements(
    source: TableFolder,
    target: Warehouse,
    mode: str = "replace",
    company_types: Collection[str] | None = None,
) -> JobResult:
    """Load Chilean quarterly statements, optionally filtering the workbooks by company type."""
    cells = source.cells(chile.STATEMENTS)
    if company_types:
        cells = chile.filter_by_company_types(cells, company_types)
    layouts = target.keep(chile.statement_layouts(cells))
    distinct_cols = {
        "n_companies": "rut",
        "n_company_types": "tipo_compania",
        "n_quarters": "fecha_corte",
    }
    return load(
        target,
        SOURCE_TABLES["CL"],
        chile.statements(cells, layouts),
        mode,
        usable=layouts,
        rejects=[
            chile.statement_rejects(cells, layouts),
            *source.unread(chile.STATEMENTS),
        ],
        summarise=partial(profile, distinct=distinct_cols, period="fecha_corte"),
    )


def _summarise_form(form: DataFrame) -> DataFrame:
    new_lines = F.lit(
        [name for name in colombia.get_amount_columns(form) if name not in CO_AMOUNTS]
    ).cast("array<string>")
    schema_stats = {"n_columns": F.lit(len(form.columns)), "new_lines": new_lines}
    return profile(
        form,
        distinct={"n_companies": "nombre_entidad"},
        period="periodo",
        **schema_stats,
    )


def load_co_filings(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load the Colombian monthly form as filed, with one typed column per line of business, and report new lines."""
    raw_filings = source.as_filed(colombia.FILINGS_FEED)
    filings = colombia.parse_filings(raw_filings)
    rejects = source.unread(colombia.FILINGS_FEED)
    return load(
        target,
        "sfc_formato_290",
        filings,
        mode,
        usable=raw_filings,
        rejects=rejects,
        summarise=_summarise_form,
    )


def load_co_lines(source: TableFolder, target: Warehouse) -> JobResult:
    """Load the Colombian form's non-zero amounts, one row per record and line of business."""
    distinct_cols = {"n_companies": "nombre_entidad", "n_lines": "ramo"}
    return load(
        target,
        SOURCE_TABLES["CO"],
        colombia.lines(source.table(colombia.FILINGS_FEED)),
        rejects=source.unread(colombia.FILINGS_FEED),
        summarise=partial(
            profile, by=["lob_group"], distinct=distinct_cols, period="periodo"
        ),
    )


def _read_ec_insurers(source: TableFolder) -> DataFrame:
    return source.excerpt(
        "ec_ranking", ecuador.insurers, ecuador.INSURER_INDUSTRY_CODES
    )


def _load_ec_figures(
    insurers: DataFrame, directory: DataFrame, target: Warehouse, mode: str
) -> JobResult:
    distinct_cols = {
        "n_companies": "expediente",
        "n_years": "anio",
        "n_metrics": "cuenta",
    }
    metrics = ecuador.figures(insurers, directory)
    return load(
        target,
        "scvs_ranking",
        metrics,
        mode,
        usable=insurers,
        summarise=partial(profile, distinct=distinct_cols),
    )


def load_ec_ranking(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load annual metrics for Ecuadorian insurers, one row per company, year and metric."""
    return _load_ec_figures(
        _read_ec_insurers(source), source.table("ec_directory"), target, mode
    )


def load_ec_export(
    ranking_export: str, directory_export: str, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Run the Ecuador job end to end on the registry's two CSV exports, which may be of any size.

    The ranking is filtered to insurers at read time, and their metrics are loaded. The insurer records and the
    full company directory are also written as CSV to the target's ``extracts`` folder.
    """
    spark = target.spark
    for path in (ranking_export, directory_export):
        if not storage.exists(spark, path):
            raise InputError(f"There is no export at {path}")
    insurers, directory = run_concurrently(
        spark,
        lambda: ecuador.read_ranking(
            blocks.read_blocks(spark, [storage.escaped(ranking_export)])
        ),
        lambda: target.keep(
            ecuador.read_directory(
                CsvFiles.at(spark, [storage.escaped(directory_export)])
            )
        ),
    )
    result = _load_ec_figures(insurers, directory, target, mode)
    if not target.dry_run:
        run_concurrently(
            spark,
            lambda: write_csv_file(
                insurers, f"{target.location}/extracts/insurer_ranking.csv"
            ),
            lambda: write_csv_file(
                directory, f"{target.location}/extracts/company_directory.csv"
            ),
        )
    return result


def extract_ec_insurers(source: TableFolder, output: str) -> JobResult:
    """Export the insurer rows of the Ecuadorian ranking and the full company directory as CSV."""
    insurers = _read_ec_insurers(source)
    if insurers.isEmpty():
        raise InputError("The Ecuadorian ranking lists no insurer")
    run_concurrently(
        source.spark,
        lambda: write_csv(insurers, output, "insurer_ranking"),
        lambda: write_csv(source.table("ec_directory"), output, "company_directory"),
    )
    extract = read_csv(source.spark, output, "insurer_ranking", insurers.schema)
    return JobResult(extract, profile(extract, ["anio"], {"n_companies": "expediente"}))


def load_mx_policies(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load Mexican policy and claim counts by state and line of business."""
    ingested = target.keep(mexico.ingest_policies(source.files(mexico.POLICIES_FEED)))
    return load(
        target,
        "cnsf_asegurados",
        get_loadable_rows(ingested),
        mode,
        rejects=[get_rejected_files(ingested)],
    )


def load_mx_results(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load Mexican income statements as filed, for insurer-level queries."""
    cells = source.cells(mexico.RESULTS_FEED)
    layouts = target.keep(mexico.detect_result_layouts(cells))
    rejects = [
        mexico.find_result_rejects(cells, layouts),
        *source.unread(mexico.RESULTS_FEED),
    ]
    return load(
        target,
        MX_RESULTS_TABLE,
        mexico.parse_results(cells, layouts),
        mode,
        rejects=rejects,
    )


def load_pe_statements(
    source: TableFolder, target: Warehouse, mode: str = "replace"
) -> JobResult:
    """Load Peruvian monthly balance sheets and income statements."""
    cells = source.cells(peru.STATEMENTS)
    statements = peru.statements(cells, peru.statement_layouts(cells))
    return load(
        target,
        "sbs_s203",
        statements,
        mode,
        rejects=[peru.statement_rejects(cells), *source.unread(peru.STATEMENTS)],
    )


def load_pe_premiums(
    source: TableFolder,
    target: Warehouse,
    mode: str = "replace",
    years: Collection[int] | None = None,
) -> JobResult:
    """Load Peruvian annual premiums by company and line of business, optionally filtering by year."""
    cells = source.cells(peru.PREMIUMS_FEED)
    layouts = peru.detect_premium_layouts(cells)
    layouts = target.keep(
        layouts.filter(F.year("fecha_corte").isin(*years)) if years else layouts
    )
    return load(
        target,
        SOURCE_TABLES["PE"],
        peru.parse_premiums(cells, layouts),
        mode,
        usable=layouts,
        rejects=[peru.find_premium_rejects(cells), *source.unread(peru.PREMIUMS_FEED)],
        summarise=partial(profile, by=["anio"], distinct={"n_companies": "empresa"}),
    )


# Workbook feeds that can be loaded together: feed -> (loader, (company, section, account, amount) columns).
WORKBOOK_LOADERS = {
    chile.STATEMENTS: (
        load_cl_statements,
        ("razon_social", "tipo_compania", "cuenta", "valor"),
    ),
    peru.STATEMENTS: (load_pe_statements, ("empresa", "hoja", "cuenta", "total")),
    peru.PREMIUMS_FEED: (load_pe_premiums, ("empresa", "lob_l1", "cuenta", "valor")),
    mexico.RESULTS_FEED: (
        load_mx_results,
        ("entidad", "operacion", "descripcion", "importe"),
    ),
}


def load_workbooks(
    source: TableFolder,
    target: Warehouse,
    feeds: Collection[str] = tuple(WORKBOOK_LOADERS),
    mode: str = "replace",
) -> JobResult:
    """Load Chilean, Peruvian and Mexican workbooks into one table per feed and return their rows in a common schema.

    A feed without usable input leaves its table unchanged and reports zero rows loaded. The job fails if no feed
    has usable input.
    """
    results = run_loads(
        source.spark,
        {
            feed: partial(WORKBOOK_LOADERS[feed][0], source, target, mode)
            for feed in feeds
        },
    )
    if not (target.dry_run or any(result.rows_written for result in results.values())):
        raise InputError(f"No usable input for {', '.join(feeds)}")
    common_cols = ("feed", "fecha_corte", "empresa", "seccion", "cuenta", "valor")
    feed_dfs = {
        feed: result.table.select(
            F.lit(feed), "fecha_corte", *WORKBOOK_LOADERS[feed][1]
        ).toDF(*common_cols)
        for feed, result in results.items()
    }
    counts = (
        profile(
            feed_dfs[feed], feed=F.lit(feed), n_loaded=F.lit(results[feed].rows_written)
        )
        for feed in results
    )
    return JobResult(
        union_by_name(*feed_dfs.values()),
        union_by_name(*counts).select("feed", "n_loaded", "n_rows"),
        sum(result.rows_written for result in results.values()),
        union_rejects(results),
    )
