"""Validate and load the data provider's files."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.concurrency import run_concurrently
from primaledger.errors import InputError
from primaledger.feeds import full_income, mexico, provider
from primaledger.feeds.landing import LandingFolder
from primaledger.functions.text import delivery
from primaledger.jobs.loading import JobResult, InputRejectedError, load, store_rejects
from primaledger.operators.rows import alias_columns, profile, union_by_name
from primaledger.sinks.warehouse import WriteResult, Warehouse
from primaledger.sources.folders import TableFolder

INCOME_TABLE = "provider_income"
BALANCE_TABLE = "provider_balances"
FULL_INCOME_TABLE = "full_income"
DELIVERED_INCOME_TABLE = "full_income_by_delivery"
MISSING_COUNTRY = "missing_country"
FULL_INCOME_COUNTRIES = tuple(sorted(provider.FULL_INCOME_COUNTRIES.values()))


def screen_files(source: TableFolder, target: Warehouse) -> JobResult:
    """Validate provider files, resolve their countries and record the rejects."""
    file_status = target.keep(
        provider.get_file_status(
            source.provider_rows(provider.INCOME_FEED, provider.BALANCE_FEED)
        )
    )
    rejects = target.write(
        provider.find_status_rejects(file_status), "provider_file_rejects"
    )
    if provider.filter_accepted_files(file_status).isEmpty():
        raise InputError("No provider file can be loaded; see provider_file_rejects")
    return JobResult(
        file_status,
        profile(file_status, ["feed", "status", "pais"]),
        rejects.rows_written,
        rejects.table,
    )


def check_rates(source: TableFolder) -> JobResult:
    """Resolve each provider file's exchange rate and flag fallback or zero rates."""
    feeds = (provider.INCOME_FEED, provider.BALANCE_FEED)
    files = provider.filter_accepted_files(
        provider.get_file_status(source.provider_rows(*feeds))
    )
    rates = provider.with_fx_rates(files, source.cells(*feeds))
    summary = profile(
        rates, ["feed", "pais"], min_rate=F.min("fx_rate"), max_rate=F.max("fx_rate")
    )
    return JobResult(rates, summary, rejects=provider.find_rate_warnings(rates))


def _summarise_mapping(ledger: DataFrame) -> DataFrame:
    mapping_counts = {
        "n_mapped": F.count("cuenta_code"),
        "n_unmapped": F.count_if(F.isnull("cuenta_code")),
    }
    return profile(
        ledger,
        ["pais"],
        {"n_years": "anio"},
        period="anio",
        with_total=True,
        **mapping_counts,
    )


def _read_feed(
    source: TableFolder, target: Warehouse, feed: str
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Return a feed's ledger rows, accepted files and rejects (including exchange rate warnings)."""
    rows = source.provider_rows(feed)
    rate_sheets = source.cells(*sorted({feed, provider.INCOME_FEED}))
    files = target.keep(
        provider.with_fx_rates(provider.get_file_status(rows), rate_sheets)
    )
    reject_dfs = [
        provider.find_status_rejects(files),
        provider.find_rate_warnings(files),
        *source.unread(feed),
    ]
    return (
        provider.build_feed_ledger(rows, files, source.table("account_map"), feed),
        provider.filter_accepted_files(files),
        reject_dfs,
    )


def load_income(source: TableFolder, target: Warehouse) -> JobResult:
    """Overwrite the table of year-end income by line of business."""
    rows, files, rejects = _read_feed(source, target, provider.INCOME_FEED)
    return load(
        target,
        INCOME_TABLE,
        rows,
        usable=files,
        rejects=rejects,
        partition_by=["pais"],
        summarise=_summarise_mapping,
    )


def check_mx_balances(source: TableFolder) -> JobResult:
    """Parse the Mexican balance workbooks into ledger rows, rejecting any that lack a required sheet or column."""
    cells = source.cells(provider.BALANCE_FEED)
    layouts = mexico.detect_balance_layouts(cells)
    rows = mexico.balances(cells, layouts, source.table("account_map"))
    return JobResult(
        rows,
        _summarise_mapping(rows),
        rejects=mexico.find_balance_rejects(cells, layouts),
    )


def load_balances(source: TableFolder, target: Warehouse) -> JobResult:
    """Overwrite the table of year-end balance sheets for the provider's five countries and Mexico."""
    rows, files, rejects = _read_feed(source, target, provider.BALANCE_FEED)
    mx_result = check_mx_balances(source)
    return load(
        target,
        BALANCE_TABLE,
        union_by_name(rows, mx_result.table),
        usable=mx_result.table if files.isEmpty() else files,
        rejects=[*rejects, mx_result.rejects],
        partition_by=["pais"],
        summarise=_summarise_mapping,
    )


def load_full_income(
    source: TableFolder,
    target: Warehouse,
    countries: Collection[str] | None = FULL_INCOME_COUNTRIES,
) -> JobResult:
    """Overwrite the full income statements of ``countries``, each of which must have a readable file.

    With ``countries=None``, load every country that has a readable file and report the rest as rejects. Only the
    selected countries' partitions are overwritten, all in one write. Each country can be queried separately through
    its ``full_income_<country>`` view.
    """
    rows = source.provider_rows(provider.FULL_INCOME_FEED)
    cells = source.cells(provider.FULL_INCOME_FEED)
    if countries:
        country_filter = provider.full_income_country().isin(*countries)
        rows = rows.filter(country_filter)
        cells = cells.filter(country_filter)
    file_status = target.keep(full_income.validate_files(rows, cells))
    rejected_files = file_status.filter("reason IS NOT NULL").selectExpr(
        "file_path", "reason", "pais AS detail"
    )
    available_countries = (
        file_status.filter("reason IS NULL").agg(F.collect_set("pais")).first()[0]
    )
    missing_countries = [
        country
        for country in countries or FULL_INCOME_COUNTRIES
        if country not in available_countries
    ]
    reject_dfs = [rejected_files, *source.unread(provider.FULL_INCOME_FEED)]
    if missing_countries:
        reject_dfs.append(
            source.spark.createDataFrame(
                [(MISSING_COUNTRY, c) for c in missing_countries], ["reason", "detail"]
            )
        )
    write_rejects = partial(store_rejects, target, FULL_INCOME_TABLE, reject_dfs)

    parsed_rows = full_income.parse_all_rows(rows, cells)
    statements = full_income.deduplicate_statements(parsed_rows)
    if missing_countries and countries or not available_countries:
        raise InputRejectedError(
            f"No readable full income file for {', '.join(missing_countries)}",
            statements,
            write_rejects(),
        )

    output_df = statements.withColumn("country", F.col("pais"))
    write_statements = partial(
        target.replace_partitions,
        output_df,
        FULL_INCOME_TABLE,
        ["country"],
        covering=available_countries,
    )
    write_result, rejects = run_concurrently(
        target.spark, write_statements, write_rejects
    )
    for country in available_countries:
        query = f"SELECT * EXCEPT (country) FROM {target.name(FULL_INCOME_TABLE)} WHERE country = '{country}'"
        target.publish_view(
            f"{FULL_INCOME_TABLE}_{country.lower()}",
            query,
            "Full income, in thousands of USD.",
        )

    loaded = write_result.table.filter(F.col("country").isin(available_countries)).drop(
        "country"
    )
    loaded_counts = profile(
        loaded,
        ["pais"],
        {"n_companies": "empresa", "n_accounts": "cuenta", "n_years": "ano"},
    )
    summary = loaded_counts.join(
        parsed_rows.groupBy("pais").count(), "pais"
    ).withColumn("n_repeats", F.expr("count - n_rows"))
    return JobResult(loaded, summary.drop("count"), write_result.rows_written, rejects)


def _replace_loaded_countries(
    target: Warehouse, statements: DataFrame, loaded: DataFrame
) -> WriteResult:
    """Overwrite the delivery partitions in ``loaded``, preserving existing rows of countries that weren't reloaded."""
    empty_partitions = []
    if target.holds(DELIVERED_INCOME_TABLE):
        existing_rows = target.read(DELIVERED_INCOME_TABLE).join(
            loaded, "delivery", "left_semi"
        )
        statements = union_by_name(
            statements,
            existing_rows.join(loaded, full_income.DELIVERY_COUNTRY_KEY, "left_anti"),
        )
        empty_deliveries = (
            existing_rows.select("delivery")
            .distinct()
            .join(statements, "delivery", "left_anti")
        )
        empty_partitions = [
            partition.delivery for partition in empty_deliveries.collect()
        ]
    rows = statements.hint("rebalance", "delivery")
    return target.replace_partitions(
        rows, DELIVERED_INCOME_TABLE, ["delivery"], empty_partitions
    )


def load_full_income_deliveries(
    source: TableFolder,
    target: Warehouse,
    countries: Collection[str] = FULL_INCOME_COUNTRIES,
) -> JobResult:
    """Load each delivery's full income independently, stopping at its first country without a readable file.

    Countries are processed in alphabetical order. A stopped delivery doesn't block the others, and is recorded in the
    rejects with the country and the cause. Existing rows are replaced only for the (delivery, country) pairs loaded
    in this run. The summary has one row per delivery and country.
    """
    landing = LandingFolder.of(source)
    feed = provider.FULL_INCOME_FEED
    join_keys = full_income.DELIVERY_COUNTRY_KEY
    rows, cells = run_concurrently(
        source.spark, partial(landing.provider_rows, feed), partial(landing.cells, feed)
    )
    wide_files = full_income.validate_files(rows, cells).filter(
        F.col("pais") == full_income.WIDE_COUNTRY
    )
    rejected_files = union_by_name(
        *landing.unread(feed), wide_files.filter("reason IS NOT NULL").drop("pais")
    )
    delivery_status = target.keep(
        full_income.get_delivery_status(landing.files(feed), rejected_files, countries)
    )

    loaded_keys = delivery_status.filter("status = 'loaded'").select(*join_keys)
    parsed_rows = full_income.parse_all_rows(rows, cells).withColumn(
        "delivery", delivery()
    )
    parsed_rows = target.keep(parsed_rows.join(loaded_keys, join_keys, "left_semi"))
    statements = target.keep(
        full_income.deduplicate_statements(parsed_rows, within=["delivery"])
    )
    delivery_rejects = delivery_status.filter(
        "status IN ('no_files', 'all_failed')"
    ).select(
        *alias_columns(
            file_path="delivery",
            reason=f"'{MISSING_COUNTRY}'",
            detail="pais || ': ' || status",
        )
    )
    write_result, rejects = run_concurrently(
        source.spark,
        partial(_replace_loaded_countries, target, statements, loaded_keys),
        partial(
            store_rejects,
            target,
            DELIVERED_INCOME_TABLE,
            [rejected_files, delivery_rejects],
        ),
    )
    summary = full_income.with_loaded_counts(delivery_status, parsed_rows, statements)
    return JobResult(write_result.table, summary, write_result.rows_written, rejects)
