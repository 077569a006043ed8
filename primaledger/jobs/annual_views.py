"""Publish the six-country annual views used by the indicators, the report and the audit."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from primaledger.concurrency import run_concurrently
from primaledger.domain.countries import NAMES
from primaledger.jobs import provider
from primaledger.jobs.loading import JobResult, union_rejects
from primaledger.ledger import annual
from primaledger.operators.rows import alias_columns, profile
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder

LOADERS = {
    "income": provider.load_income,
    "balance": provider.load_balances,
    "full_income": provider.load_full_income,
}
LOADED_TABLES = {
    "income": provider.INCOME_TABLE,
    "balance": provider.BALANCE_TABLE,
    "full_income": provider.FULL_INCOME_TABLE,
}

ALL_COUNTRIES = "ALL"
SCOPES = {ALL_COUNTRIES: "the region", **NAMES}
VIEW_TITLES = {
    "income": "Annual income by company, line and account",
    "balance": "Year-end balance sheets by company and account",
    "full_income": "Full annual income statements by company and account",
}


def _view_name(vista: str, scope: str) -> str:
    return f"vw_{vista}_{scope.lower()}"


def _publish_views(
    target: Warehouse, vista: str, table: str, columns: list[str]
) -> None:
    """Create or replace a regional view of a table, and one view per country."""
    vista_filters = [f"vista = '{vista}'"] if "vista" in columns else []
    for scope, scope_label in SCOPES.items():
        conditions = (
            vista_filters
            if scope == ALL_COUNTRIES
            else [*vista_filters, f"pais = '{scope}'"]
        )
        query = f"SELECT {', '.join(columns)} FROM {target.name(table)} WHERE {' AND '.join(conditions) or 'true'}"
        comment = f"{VIEW_TITLES[vista]} for {scope_label}, in US dollars and in local currency."
        target.publish_view(_view_name(vista, scope), query, comment)


def publish_annual(
    source: TableFolder, target: Warehouse, vista: str, rows: DataFrame | None = None
) -> JobResult:
    """Publish one annual view, for the region and per country, from its loaded table or from ``rows``.

    If given, ``rows`` must match the loaded table's schema. The annual aggregates are materialised so that
    queries on the views don't recompute them.
    """
    rows = target.read(LOADED_TABLES[vista]) if rows is None else rows
    match vista:
        case "income":
            annual_df = annual.build_income(rows, source.table("mx_income"))
        case "balance":
            annual_df = annual.build_balance(rows)
        case _:
            annual_df = annual.full_income(
                rows, source.table("account_map"), source.table("mx_income")
            )
    write_result = target.write(
        annual_df.hint("rebalance", "pais", "anio"),
        f"{vista}_annual",
        partition_by=["pais", "anio"],
    )
    _publish_views(target, vista, f"{vista}_annual", annual_df.columns)
    summary_input = (
        write_result.table.filter("cuenta_code = 'total_assets'")
        if vista == "balance"
        else write_result.table
    )
    summary = profile(
        summary_input,
        ["pais", "anio"],
        {"n_companies": "empresa", "n_accounts": "cuenta_code"},
        n_total_rows="count_if(is_total_lob)",
        mean_rate="avg(fx_rate)",
        currency="max(moneda_local)",
    )
    return JobResult(write_result.table, summary, write_result.rows_written)


def _summarise_views(warehouse: Warehouse, vistas: Collection[str]) -> DataFrame:
    """Query each view for its counts and year range. Counts are zero for empty views, and for all in a dry run."""
    views = [(vista, scope) for vista in vistas for scope in SCOPES]
    queries = [
        f"SELECT *, 0 AS n, string(NULL), string(NULL), int(NULL) FROM VALUES {', '.join(map(str, views))}"
    ]
    if not warehouse.dry_run:
        queries += [
            f"SELECT '{vista}', '{scope}', 1, empresa, cuenta_code, anio "
            f"FROM {warehouse.name(_view_name(vista, scope))}"
            for vista, scope in views
        ]
    rows = warehouse.spark.sql(" UNION ALL ".join(queries)).toDF(
        "vista", "view_scope", "n", "empresa", "account", "anio"
    )
    aggregations = alias_columns(
        n_rows="sum(n)",
        n_companies="count(DISTINCT empresa)",
        n_accounts="count(DISTINCT account)",
        first_year="min(anio)",
        last_year="max(anio)",
    )
    return rows.groupBy("vista", "view_scope").agg(*aggregations)


def refresh_views(
    target: Warehouse,
    source: TableFolder | None = None,
    vistas: Collection[str] = ("income", "balance"),
) -> JobResult:
    """Recreate and summarise the regional and country views without loading any data.

    The views select from the source's ``annual_ledger`` if a source is given, otherwise from the warehouse's
    annual tables.
    """
    if source:
        ledger = source.table("annual_ledger")
        path, options = source.location("annual_ledger")
        target.attach("annual_ledger", path, ledger.schema, options)
        for vista in vistas:
            _publish_views(target, vista, "annual_ledger", ledger.columns)
    else:
        for vista in vistas:
            value_columns = [
                name
                for name in target.read(f"{vista}_annual").columns
                if name not in annual.GROUP_KEY
            ]
            _publish_views(
                target, vista, f"{vista}_annual", [*annual.GROUP_KEY, *value_columns]
            )
    summary = _summarise_views(target, vistas)
    return JobResult(summary, summary)


def build_annual_ledger(
    source: TableFolder,
    target: Warehouse,
    vistas: Collection[str] | None = None,
    countries: Collection[str] | None = provider.FULL_INCOME_COUNTRIES,
) -> JobResult:
    """Run the provider pipeline end to end: load each feed, publish its annual view, and union the views.

    Fails if any of ``countries`` has no readable full income file. With ``countries=None``, missing countries are
    reported as rejects instead.
    """
    loaders = LOADERS | {
        "full_income": partial(provider.load_full_income, countries=countries)
    }

    def load_and_publish(vista: str) -> JobResult:
        load_result = loaders[vista](source, target)
        return publish_annual(source, target, vista, load_result.table)._replace(
            rejects=load_result.rejects
        )

    vistas = list(vistas or LOADERS)
    results = dict(
        zip(
            vistas,
            run_concurrently(
                target.spark, *(partial(load_and_publish, vista) for vista in vistas)
            ),
        )
    )
    return JobResult(
        annual.union_views(
            **{vista: result.table for vista, result in results.items()}
        ),
        annual.union_views(
            **{vista: result.summary for vista, result in results.items()}
        ),
        sum(result.rows_written for result in results.values()),
        union_rejects(results),
    )


def read_annual_ledger(warehouse: Warehouse) -> DataFrame:
    """Read and union the annual tables written by ``build_annual_ledger``, for the report and the audit."""
    return annual.union_views(
        **{vista: warehouse.read(f"{vista}_annual") for vista in VIEW_TITLES}
    )
