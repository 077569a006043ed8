"""Tests that the ledger stream updates annual totals as new files land."""

import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import ledger as jobs
from primaledger.ledger.regulators import SOURCE_TABLES, aggregate_by_year
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.schemas import AR_BALANCE_COLUMNS, CO_IDENTIFIERS, FILE_TABLES
from primaledger.streaming.ledger import FEEDS, REJECTS, follow_ledger
from primaledger.streaming.merge import DeltaTable
from tests.builders import add_part, write_payloads, xlsx
from tests.compare import assert_rows
from tests.test_warehouse import reopen_without_catalog

MARCH, JUNE = date(2025, 3, 31), date(2025, 6, 30)
TABLES = [*(SOURCE_TABLES[country] for country in FEEDS), REJECTS, jobs.ANNUAL_TABLE]
RESULT_COLUMNS = (
    "pais",
    "empresa",
    "valor",
    "n_periodos",
    "periodo_inicio",
    "periodo_fin",
)


def build_argentine_csv(*records: tuple) -> bytes:
    lines = (
        f"{company_id},{name},2025-{month:02}-01,1,Vida,{amount},1.1.1.1,Primas"
        for company_id, name, month, amount in records
    )
    return "\n".join([",".join(AR_BALANCE_COLUMNS), *lines]).encode()


def build_chilean_workbook(name: str, amount: float | None) -> bytes:
    return xlsx(
        {
            "H": {
                5: [*"abcd", "1.1.1.1 Prima"],
                6: ["3 / 2025", "1-9", name, "T", amount],
            }
        }
    )


def build_colombian_csv(account: str) -> bytes:
    return f"{','.join(CO_IDENTIFIERS)},soat\n,3,,,13-01 Caribe,,,,{account},6".encode()


def versions(warehouse: Warehouse) -> list:
    return [warehouse.versions(table).current() for table in TABLES]


def test_stream_retracts_superseded_values_and_writes_only_changes(
    spark, tmp_path, warehouse, monkeypatch
):
    accounts = [("ar", "1.1.1.1"), ("cl", "1.1.1.1"), ("co", "PRIMAS")]
    add_part(
        tmp_path,
        "account_map",
        [(*account, "gross_premiums", "g", "e") for account in accounts],
    )
    add_part(tmp_path, "mx_income", [])
    unchanged_records = [(n, f"Otra {n}", 1, 1) for n in range(100, 150)]
    initial_records = [
        (1, "Sur", 1, "1e30"),
        (1, "Sur", 4, 0.25),
        (2, "Vieja", 1, 7),
        (3, "Nula", 1, 9),
        *unchanged_records,
    ]
    first_batch = {
        "ar_balances/b.csv": build_argentine_csv(*initial_records),
        "cl_statements/x_sv_1": build_chilean_workbook("Andes", 5),
    }
    first_batch |= {
        "co_filings/a.csv": build_colombian_csv("PRIMAS"),
        "co_filings/b.csv": build_colombian_csv("SINIESTROS"),
    }
    write_payloads(tmp_path / "d", first_batch)
    assert follow_ledger(LandingFolder(spark, tmp_path), warehouse).table.count() == 55

    # These files sort first in their loads, so they take precedence. Resubmitting the unchanged records is a no-op.
    restated_records = [
        (1, "Sur", 1, 0),
        (2, "Nueva", 1, 8),
        (3, "Nula", 1, ""),
        *unchanged_records,
    ]
    second_batch = {
        "ar_balances/a.csv": build_argentine_csv(*restated_records),
        "cl_statements/x_sg_1": build_chilean_workbook("Andes", None),
    }
    write_payloads(
        tmp_path / "d",
        second_batch
        | {
            "co_filings/c.csv": build_colombian_csv("PRIMAS"),
            "pe_premiums/a": b"A made-up error page",
        },
    )
    original_append = DeltaTable.append

    def append_with_failures(table: DeltaTable, *args, **kwargs):
        if table.name in (SOURCE_TABLES["CL"], jobs.ANNUAL_TABLE):
            raise OSError("A failure made up for the test")
        return original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DeltaTable, "append", append_with_failures)
        follow_ledger(LandingFolder(spark, tmp_path), warehouse)
    reopened = reopen_without_catalog(warehouse)
    assert [reopened.read(table).count() for table in TABLES] == [54, 1, 3, 0, 0, 55]

    result = follow_ledger(LandingFolder(spark, tmp_path), reopened)
    expected = [
        ("AR", "Sur", 0.25, 1, JUNE, JUNE),
        ("AR", "Nueva", 8.0, 1, MARCH, MARCH),
    ]
    expected += [
        ("CO", "Caribe", 12.0, 0, None, None),
        *(("AR", record[1], 1.0, 1, MARCH, MARCH) for record in unchanged_records),
    ]
    assert_rows(result.table.select(*RESULT_COLUMNS), expected)
    assert_rows(reopened.read("vw_ledger_annual").select(*RESULT_COLUMNS), expected)
    assert_rows(result.rejects.drop("detail"), [("d/pe_premiums/a", "unreadable")])
    # Three annual totals are upserted and three are retracted.
    assert [version.rows_written for version in versions(reopened)] == [
        53,
        1,
        1,
        0,
        1,
        6,
    ]

    versions_before = versions(reopened)
    follow_ledger(LandingFolder(spark, tmp_path), reopened)
    assert versions(reopened) == versions_before

    add_part(
        tmp_path, "account_map", [("co", "SINIESTROS", "claims_incurred", "g", "e")]
    )
    remapped_df = follow_ledger(LandingFolder(spark, tmp_path), reopened).table
    assert_rows(
        remapped_df.select(*RESULT_COLUMNS),
        [*expected, ("CO", "Caribe", 6.0, 0, None, None)],
    )
    assert (
        versions(reopened)[:-1] == versions_before[:-1]
        and versions(reopened)[-1].rows_written == 1
    )


def test_stream_matches_full_load_regardless_of_file_order(
    spark, tables, tmp_path, warehouse
):
    files = [
        file
        for name in FILE_TABLES
        for file in pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    ]
    random.Random(2).shuffle(files)
    for name in ("account_map", "mx_income"):
        shutil.copy(f"{tables}/{name}.parquet", tmp_path)
    for part in range(3):
        add_part(tmp_path, FILE_TABLES[part % 2], files[part::3])
    stream_result = follow_ledger(
        LandingFolder(spark, tmp_path), warehouse, max_files_per_batch=1
    )

    batch_warehouse = Warehouse.scratch(spark)
    batch_result = jobs.build_ledger(LandingFolder(spark, tables), batch_warehouse)
    assert_rows(stream_result.table, aggregate_by_year(batch_result.table).collect())
    assert_rows(stream_result.rejects, batch_result.rejects.collect())
    for table in TABLES[:4]:
        assert_rows(warehouse.read(table), batch_warehouse.read(table).collect())
