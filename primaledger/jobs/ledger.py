"""Build and publish the ledger of regulator filings."""

from functools import partial

from pyspark.sql import DataFrame

from primaledger.concurrency import run_concurrently
from primaledger.domain.countries import REPORTING_SCALE
from primaledger.feeds import argentina, chile, colombia, peru
from primaledger.functions.text import trimmed
from primaledger.jobs.loading import JobResult, union_rejects, run_loads
from primaledger.jobs.regulators import (
    load_ar_balances,
    load_cl_statements,
    load_co_lines,
    load_pe_premiums,
)
from primaledger.ledger import regulators
from primaledger.operators.rows import profile, union_by_name
from primaledger.operators.vocabulary import filter_mapped_rows
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder

LEDGER_TABLE = "regulator_ledger"
ANNUAL_TABLE = "regulator_ledger_annual"
# Rebalance on these columns before writing; otherwise every task would write a file for every year.
PARTITION_COLUMNS = ("pais", "anio")
UNITS_COMMENT = f"Local currency as filed, which is thousands in {' and '.join(c for c, n in REPORTING_SCALE.items() if n > 1)}."

ANNUAL_COLUMN_COMMENTS = {
    "pais": "Two-letter country code.",
    "regulador": "The regulator that the figures were filed with.",
    "empresa": "The insurer's name as filed.",
    "id_empresa": "The regulator's identifier for the insurer, where the filing has one.",
    "anio": "Calendar year.",
    "lob_l1_en": "Class of business, in English.",
    "lob_l1_es": "Class of business, in Spanish.",
    "lob_l2_en": "Subclass of business, where the filing has one.",
    "is_total_lob": "True on rows for the whole portfolio. Leave them out when adding up classes.",
    "cuenta_code": "Common account code, such as gross_premiums.",
    "cuenta_group": "The part of the statement that the account belongs to.",
    "cuenta_en": "The account's name.",
    "moneda": "Currency of the amounts.",
    "valor": "Sum over the year's periods.",
    "valor_mm": "The same in millions.",
    "n_periodos": "Number of reporting dates in the sum.",
    "periodo_inicio": "Earliest reporting date in the sum.",
    "periodo_fin": "Latest reporting date in the sum.",
}

CONFORMERS = {
    "AR": regulators.from_argentina,
    "CL": regulators.from_chile,
    "CO": regulators.from_colombia,
    "PE": regulators.from_peru,
}
LOADERS = {
    "AR": load_ar_balances,
    "CL": load_cl_statements,
    "CO": load_co_lines,
    "PE": load_pe_premiums,
}


def country_ledger(
    source: TableFolder, country: str, loaded: Warehouse | None = None
) -> DataFrame:
    """Build one country's ledger rows from its table in ``loaded`` if given, otherwise from the raw filings."""
    if country == "MX":
        return regulators.from_mexico(source.table("mx_income"))
    account_map = source.table("account_map")
    rows = (
        loaded.read(regulators.SOURCE_TABLES[country])
        if loaded
        else _read_country_rows(source, country, account_map)
    )
    return CONFORMERS[country](rows, account_map)


def _read_country_rows(
    source: TableFolder, country: str, account_map: DataFrame
) -> DataFrame:
    """Parse a country's filings as its load would, excluding unmapped accounts, which the ledger doesn't use.

    The account is part of every deduplication key, so it is safe to filter before any unpivot or shuffle.
    """
    if country == "AR":
        return argentina.parse_balances(
            filter_mapped_rows(
                source.table(argentina.BALANCES_FEED),
                account_map,
                "ar",
                trimmed("cuenta_id"),
            )
        )
    if country == "CO":
        return colombia.lines(
            filter_mapped_rows(
                source.table(colombia.FILINGS_FEED),
                account_map,
                "co",
                trimmed("nombre_subcuenta"),
            )
        )
    if country == "CL":
        cells = source.cells(chile.STATEMENTS)
        return chile.statements(cells, chile.statement_layouts(cells, account_map))
    cells = source.cells(peru.PREMIUMS_FEED)
    return peru.parse_premiums(cells, peru.detect_premium_layouts(cells))


def build_combined_ledger(
    source: TableFolder, loaded: Warehouse | None = None
) -> DataFrame:
    """Union all countries' ledger rows. Ecuador is excluded because its registry has no insurance accounts."""
    ledger_builders = (
        partial(country_ledger, source, country, loaded)
        for country in regulators.SOURCE_TABLES
    )
    return union_by_name(*run_concurrently(source.spark, *ledger_builders))


def _publish_view(
    target: Warehouse, df: DataFrame, table: str, view: str, comment: str
) -> None:
    target.publish_view(
        view,
        f"SELECT {', '.join(df.columns)} FROM {target.name(table)}",
        f"{comment} {UNITS_COMMENT}",
    )


def _publish_ledger(target: Warehouse, ledger: DataFrame) -> JobResult:
    write_result = target.write(
        ledger.hint("rebalance", *PARTITION_COLUMNS),
        LEDGER_TABLE,
        partition_by=PARTITION_COLUMNS,
    )
    _publish_view(
        target,
        ledger,
        LEDGER_TABLE,
        "vw_ledger",
        "One filed amount per company, period, line and account.",
    )
    return JobResult(
        write_result.table,
        regulators.summarise_coverage(write_result.table, by=("pais",)),
        write_result.rows_written,
    )


def publish_ledger(
    source: TableFolder, target: Warehouse, loaded: Warehouse | None = None
) -> JobResult:
    """Build the regulator ledger from the raw filings or their loaded tables, write it and publish its view."""
    return _publish_ledger(target, build_combined_ledger(source, loaded))


def build_ledger(source: TableFolder, target: Warehouse) -> JobResult:
    """Run the regulator pipeline end to end: overwrite four country tables and publish the ledger, including Mexico.

    If a country has no usable files, its existing table is left unchanged and used in the ledger.
    """
    results = run_loads(
        source.spark,
        {country: partial(job, source, target) for country, job in LOADERS.items()},
    )

    def conform_country(country: str) -> DataFrame:
        table = regulators.SOURCE_TABLES[country]
        rows = (
            target.read(table)
            if target.holds(table) and not target.dry_run
            else results[country].table
        )
        return CONFORMERS[country](rows, source.table("account_map"))

    publish_result = _publish_ledger(
        target,
        union_by_name(*map(conform_country, results), country_ledger(source, "MX")),
    )
    return publish_result._replace(rejects=union_rejects(results))


def publish_detail(target: Warehouse) -> JobResult:
    """Publish the ledger detail view for analysts: reportable rows, with amounts in millions and a period label."""
    detail_df = regulators.detail(target.read(LEDGER_TABLE))
    query = regulators.DETAIL_VIEW_SQL.format(ledger=target.name(LEDGER_TABLE))
    target.publish_view(
        "vw_ledger_detail",
        query,
        f"Ledger rows with an account and an amount. {UNITS_COMMENT}",
    )
    view_df = detail_df if target.dry_run else target.read("vw_ledger_detail")
    return JobResult(view_df, profile(view_df, ["pais"], period="periodo"))


def publish_annual(target: Warehouse, ledger: DataFrame | None = None) -> JobResult:
    """Publish annual totals of ``ledger`` (the stored ledger by default) and a documented view for Mexico."""
    totals = regulators.aggregate_by_year(
        target.read(LEDGER_TABLE) if ledger is None else ledger
    )
    write_result = target.write(
        totals.hint("rebalance", *PARTITION_COLUMNS),
        ANNUAL_TABLE,
        partition_by=PARTITION_COLUMNS,
    )
    return publish_annual_views(target, write_result.table)._replace(
        rows_written=write_result.rows_written
    )


def publish_annual_views(target: Warehouse, totals: DataFrame) -> JobResult:
    """Publish the views over the stored annual ``totals`` and summarise their coverage."""
    _publish_view(
        target,
        totals,
        ANNUAL_TABLE,
        "vw_ledger_annual",
        "Yearly sums by company, line and account.",
    )
    target.publish_view(
        "vw_ledger_annual_mx",
        f"SELECT * FROM {target.name('vw_ledger_annual')} WHERE pais = 'MX'",
        "Mexican insurers' year-end income by line and account, in pesos.",
        ANNUAL_COLUMN_COMMENTS,
    )
    distinct_columns = {
        "n_companies": "empresa",
        "n_lobs": "lob_l1_en",
        "n_accounts": "cuenta_code",
    }
    return JobResult(totals, profile(totals, ["pais", "anio"], distinct_columns))
