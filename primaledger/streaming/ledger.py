"""Incremental updates to the regulator tables and the ledger's annual totals.

Each batch reads only its own files, with the same readers as a full load, and appends them to the country tables.
For Argentina and Chile, a new row may supersede one filed under another name, or leave a total with no value.
Subtracting the old amount would accumulate rounding errors, so totals for the affected company-years are
recomputed from the stored rows. Only totals that have changed are written.
"""

import json
from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from primaledger.concurrency import run_concurrently
from primaledger.feeds import argentina, chile, colombia, peru
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import ledger as jobs
from primaledger.jobs.loading import JobResult
from primaledger.ledger import regulators
from primaledger.ledger.regulators import ANNUAL_KEY, SOURCE_TABLES
from primaledger.operators.rows import union_by_name
from primaledger.sinks.warehouse import Warehouse, sanitize_for_storage
from primaledger.sources.folders import TableFolder
from primaledger.storage import staged
from primaledger.streaming.merge import DeltaTable, Stream, keep_first_by_key
from primaledger.versions import Layout

STREAM = "regulator_ledger"
REJECTS = "regulator_file_rejects"

ReadResult = tuple[DataFrame, list[DataFrame]]


def _read_argentina(files: LandingFolder) -> ReadResult:
    return argentina.typed_balances(files.table(argentina.BALANCES_FEED)), []


def _read_chile(files: LandingFolder) -> ReadResult:
    cells = files.cells(chile.STATEMENTS)
    layouts = staged(chile.statement_layouts(cells))
    return chile.extract_amounts(cells, layouts), [
        chile.statement_rejects(cells, layouts)
    ]


def _read_colombia(files: LandingFolder) -> ReadResult:
    return colombia.lines(files.table(colombia.FILINGS_FEED)), []


def _read_peru(files: LandingFolder) -> ReadResult:
    cells = files.cells(peru.PREMIUMS_FEED)
    return peru.parse_premiums(cells, peru.detect_premium_layouts(cells)), [
        peru.find_premium_rejects(cells)
    ]


class Feed(NamedTuple):
    """A country's feed definition. ``company`` is constant per key and maps to ``company_in_totals`` in the ledger."""

    name: str
    read: Callable[[LandingFolder], ReadResult]
    layout: Layout
    company: Callable[[], Column]
    company_in_totals: str


def _first_filing_layout(year: str, key_cols: list[str], order_by: list[str]) -> Layout:
    """Build a layout that deduplicates by filing order, then hides the ordering columns to match a full load."""
    hidden = ", ".join(sort_expr.removesuffix(" DESC") for sort_expr in order_by)
    return Layout(
        [year],
        keep_first_by_key([year, *key_cols], order_by),
        f"SELECT * EXCEPT ({hidden}) FROM {{rows}}",
    )


FEEDS = {
    "AR": Feed(
        argentina.BALANCES_FEED,
        _read_argentina,
        _first_filing_layout("anio", argentina.BALANCE_KEY, argentina.DEDUP_ORDER),
        lambda: F.col("cia_id").cast("string"),
        "id_empresa",
    ),
    "CL": Feed(
        chile.STATEMENTS,
        _read_chile,
        _first_filing_layout("ano", chile.DEDUP_KEY, chile.FILING_ORDER),
        lambda: F.col("rut"),
        "id_empresa",
    ),
    "CO": Feed(
        colombia.FILINGS_FEED,
        _read_colombia,
        Layout(["ano"]),
        regulators.colombian_company,
        "empresa",
    ),
    "PE": Feed(
        peru.PREMIUMS_FEED,
        _read_peru,
        Layout(["anio"]),
        lambda: F.col("empresa"),
        "empresa",
    ),
}
TOTALS_LAYOUT = Layout(
    ["pais", "anio"],
    keep_first_by_key(ANNUAL_KEY, ["revision DESC"]),
    "SELECT * EXCEPT (revision, withdrawn) FROM {rows} WHERE NOT withdrawn",
)


def get_changed_totals(new_totals: DataFrame, old_totals: DataFrame) -> DataFrame:
    """Return the inserted and updated totals, plus a tombstone (``withdrawn``) for each deleted key."""
    measures = F.struct(
        *(name for name in new_totals.columns if name not in ANNUAL_KEY)
    )
    new_df, old_df = (
        totals.select(F.struct(*ANNUAL_KEY).alias("key"), measures.alias(side))
        for side, totals in (
            ("new", sanitize_for_storage(new_totals)),
            ("old", old_totals),
        )
    )
    changed_df = new_df.join(old_df, "key", "full").filter("new IS DISTINCT FROM old")
    return changed_df.selectExpr("key.*", "new.*", "new IS NULL AS withdrawn")


class _AffectedCompanyYears:
    """The distinct company-years in a delta. The years are collected to the driver for partition pruning."""

    def __init__(self, delta_df: DataFrame, company: Column, year: str):
        observation = Observation()
        pairs = delta_df.select(
            company.alias("touched_company"), F.col(year).alias("touched_year")
        ).distinct()
        self._pairs = staged(
            pairs.observe(
                observation, F.to_json(F.collect_set("touched_year")).alias("years")
            )
        )
        self._years = json.loads(observation.get["years"])

    def among(self, df: DataFrame, company: Column, year: str) -> DataFrame:
        is_affected = company.eqNullSafe(F.col("touched_company")) & F.col(
            year
        ).eqNullSafe(F.col("touched_year"))
        return df.filter(F.col(year).isin(self._years) | F.isnull(year)).join(
            self._pairs, is_affected, "left_semi"
        )


class _Ledger:
    """The ledger stream's target tables and their incremental update logic."""

    def __init__(self, source: LandingFolder, target: Warehouse):
        self.source = source
        self.accounts = staged(source.table("account_map"))
        self.tables = {
            code: DeltaTable(target, SOURCE_TABLES[code], feed.layout)
            for code, feed in FEEDS.items()
        }
        self.rejects = DeltaTable(target, REJECTS, Layout())
        self.totals = DeltaTable(target, jobs.ANNUAL_TABLE, TOTALS_LAYOUT)
        self.stream = Stream(STREAM, [*self.tables.values(), self.rejects, self.totals])

    def follow_static_inputs(self) -> None:
        """Recompute Mexico's totals if ``mx_income`` has changed, and the other countries' if ``account_map`` has."""
        current = self.totals.versions.current()
        income = self.source.table("mx_income")
        inputs = {"mx_income": income, "account_map": self.accounts}
        digests = dict(
            zip(
                inputs,
                run_concurrently(
                    self.source.spark,
                    *(partial(_table_checksum, df) for df in inputs.values()),
                ),
            )
        )
        changed = {
            name: digest
            for name, digest in digests.items()
            if not current or current.marks[name] != digest
        }
        if not changed:
            return
        ledgers = {"MX": regulators.from_mexico(income)}
        for country, table in self.tables.items():
            if "account_map" in changed and table.versions.current():
                ledgers[country] = jobs.CONFORMERS[country](
                    table.part(lambda df: df), self.accounts
                )
        new_df = regulators.aggregate_by_year(union_by_name(*ledgers.values()))
        old_df = (
            self.totals.part(lambda df: df.filter(F.col("pais").isin(*ledgers)))
            if current
            else new_df.limit(0)
        )
        self._revise(new_df, old_df, {"batch": self.totals.last_batch(), **changed})

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. Totals are committed last, so a retry can recompute them from the stored deltas."""
        files = self.source.arrived(batch_df)
        read_feed = cache(lambda country: FEEDS[country].read(files))
        affected = {}

        def update_country(country: str) -> DataFrame:
            """Append the batch to a country's table and return the ledger rows for the affected company-years."""
            feed, table = FEEDS[country], self.tables[country]
            company_year = (feed.company(), *feed.layout.partition_by)
            affected[country] = _AffectedCompanyYears(
                table.add(batch_id, lambda: read_feed(country)[0]), *company_year
            )
            affected_df = table.part(
                lambda df: affected[country].among(df, *company_year)
            )
            return jobs.CONFORMERS[country](affected_df, self.accounts)

        def filter_affected_totals(totals: DataFrame, country: str) -> DataFrame:
            company = F.col(FEEDS[country].company_in_totals)
            return affected[country].among(
                totals.filter(F.col("pais") == country), company, "anio"
            )

        def get_rejects() -> DataFrame:
            return union_by_name(
                *(
                    df
                    for code, feed in FEEDS.items()
                    for df in files.unread(feed.name) + read_feed(code)[1]
                )
            )

        ledger = union_by_name(
            *run_concurrently(
                files.spark, *(partial(update_country, country) for country in FEEDS)
            )
        )
        tasks = [partial(self.rejects.add, batch_id, get_rejects)]
        if self.totals.last_batch() < batch_id:
            old_df = self.totals.part(
                lambda df: union_by_name(
                    *(filter_affected_totals(df, country) for country in FEEDS)
                )
            )
            tasks.append(
                partial(
                    self._revise,
                    regulators.aggregate_by_year(ledger),
                    old_df,
                    {"batch": batch_id},
                )
            )
        run_concurrently(files.spark, *tasks)

    def _revise(
        self,
        new_totals: DataFrame,
        old_totals: DataFrame,
        marks: Mapping[str, int | str],
    ) -> None:
        current = self.totals.versions.current()
        revision = F.lit(current.number + 1 if current else 1)
        self.totals.append(
            get_changed_totals(new_totals, old_totals).withColumn("revision", revision),
            **marks,
        )


def _table_checksum(table: DataFrame) -> str:
    """Return an order-independent checksum of a table's rows."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)"))
    return "{}:{}".format(*table.agg(F.count("*"), hash_sum).first())


def follow_ledger(
    source: TableFolder, target: Warehouse, max_files_per_batch: int | None = None
) -> JobResult:
    """Ingest newly landed regulator files, updating the four country tables and the ledger's annual totals.

    Each file is read once, and unreadable files are recorded as rejects. The result does not depend on arrival
    order, batch boundaries or where an earlier run was interrupted. A run with no new input writes nothing.
    """
    landing = LandingFolder.of(source)
    if target.dry_run:
        full_load = jobs.build_ledger(landing, target)
        return jobs.publish_annual(target, full_load.table)._replace(
            rejects=full_load.rejects
        )
    ledger = _Ledger(landing, target)
    ledger.follow_static_inputs()
    ledger.stream.follow(
        landing.arrivals([feed.name for feed in FEEDS.values()], max_files_per_batch),
        ledger.apply,
    )
    totals = target.read(jobs.ANNUAL_TABLE)
    return jobs.publish_annual_views(target, totals)._replace(
        rejects=target.read(REJECTS) if target.holds(REJECTS) else None
    )
