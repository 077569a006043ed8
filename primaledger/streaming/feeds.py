"""Incremental loads for scheduled runs. Each processes the files that have landed since its last run, then stops."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from primaledger.feeds import argentina, colombia, mexico
from primaledger.jobs.loading import JobResult
from primaledger.ledger import regulators
from primaledger.operators.rows import (
    get_loadable_rows,
    empty_dataframe,
    profile,
    get_rejected_files,
)
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import TABLES
from primaledger.streaming.merge import (
    DeltaTable,
    Stream,
    aggregate_by_key,
    checkpoint_folder,
    keep_first_by_key,
)
from primaledger.versions import Layout

AR_BALANCES = "ssn_balances_current"
CO_TOTALS = "sfc_annual_current"
MX_POLICIES = "cnsf_asegurados_intake"

CO_KEY = ("empresa", "id_empresa", "anio", "lob_l1_en", "cuenta_code")
# Each total stores its months as a bitmask, which keeps the distinct month count exact across batches.
CO_LAYOUT = Layout(
    ["anio"],
    aggregate_by_key(
        CO_KEY,
        {
            "valor": "sum",
            "months": "bit_or",
            "periodo_inicio": "min",
            "periodo_fin": "max",
        },
    ),
    f"SELECT {', '.join(CO_KEY)}, valor, bigint(bit_count(months)) AS n_periodos, periodo_inicio, periodo_fin "
    "FROM {rows}",
)
AR_LAYOUT = Layout(
    ["fecha_corte"], keep_first_by_key(argentina.BALANCE_KEY, argentina.DEDUP_ORDER)
)


def _ingest_feed(
    source: TableFolder,
    feed: str,
    transform: Callable[[DataFrame], DataFrame],
    table: DeltaTable,
    max_files_per_batch: int | None,
) -> DataFrame:
    """Append a feed's new records and return the table. A dry run must not checkpoint, so it reads the full feed."""
    if table.target.dry_run:
        return table.preview(transform(source.table(feed)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(source.rows_of(feed, batch_df)), batch=batch_id)

    Stream(table.name, [table]).follow(
        source.stream(feed, max_files_per_batch), process_batch
    )
    if table.last_batch() < 0:
        return table.preview(transform(empty_dataframe(source.spark, TABLES[feed])))
    return table.target.read(table.name)


def follow_ar_balances(
    source: TableFolder, target: Warehouse, max_files_per_batch: int | None = None
) -> JobResult:
    """Merge new Argentine balance records by key, keeping the first filing regardless of arrival order."""
    table = DeltaTable(target, AR_BALANCES, AR_LAYOUT)
    balances = _ingest_feed(
        source,
        argentina.BALANCES_FEED,
        argentina.typed_balances,
        table,
        max_files_per_batch,
    )
    return JobResult(
        balances,
        profile(
            balances, ["fecha_corte"], {"n_companies": "cia_id", "n_files": "file_path"}
        ),
    )


def follow_co_totals(
    source: TableFolder, target: Warehouse, max_files_per_batch: int | None = None
) -> JobResult:
    """Aggregate new Colombian records into the annual totals by company, line of business and account."""

    def to_partial_aggregates(df: DataFrame) -> DataFrame:
        return regulators.from_colombia(
            colombia.lines(df), source.table("account_map")
        ).selectExpr(
            *CO_KEY,
            "valor",
            "coalesce(shiftleft(1, month(periodo)), 0) AS months",
            "periodo AS periodo_inicio",
            "periodo AS periodo_fin",
        )

    table = DeltaTable(target, CO_TOTALS, CO_LAYOUT)
    totals = _ingest_feed(
        source, colombia.FILINGS_FEED, to_partial_aggregates, table, max_files_per_batch
    )
    return JobResult(
        totals,
        profile(totals, ["anio"], {"n_companies": "empresa"}, period="periodo_fin"),
    )


def follow_mx_policies(
    source: TableFolder, target: Warehouse, max_files_per_batch: int | None = None
) -> JobResult:
    """Append the rows of new Mexican policy workbooks, plus a reject record for each invalid workbook.

    Spark's file sink commits a batch's files together with its batch ID, so each workbook is appended exactly once.
    """
    if target.dry_run:
        ingested_df = mexico.ingest_policies(source.files(mexico.POLICIES_FEED))
    else:
        ingested_df = mexico.ingest_policies(
            source.stream_files(mexico.POLICIES_FEED, max_files_per_batch)
        )
        writer = ingested_df.writeStream.option(
            "checkpointLocation", checkpoint_folder(target, MX_POLICIES)
        )
        writer.trigger(availableNow=True).start(
            target.path(MX_POLICIES), "parquet"
        ).awaitTermination()
        target.attach(MX_POLICIES, target.path(MX_POLICIES), ingested_df.schema)
        ingested_df = target.spark.table(target.name(MX_POLICIES))
    valid_df = get_loadable_rows(ingested_df)
    return JobResult(
        valid_df,
        mexico.aggregate_policies(valid_df),
        rejects=get_rejected_files(ingested_df),
    )
