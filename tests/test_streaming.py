import os
import random
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from primaledger.errors import InputError
from primaledger.feeds.landing import LandingFolder
from primaledger.plans import incremental, incremental_sql, regulators, regulators_sql
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import AR_BALANCE_COLUMNS, CO_IDENTIFIERS
from primaledger.streaming import feeds
from primaledger.versions import VersionedTable
from tests.builders import add_part, frame, write_payloads, make_landed_rows, xlsx
from tests.compare import assert_matches_sql, assert_rows
from tests.test_warehouse import reopen_without_catalog

POLICY_HEADER = [
    "FECHA_CORTE",
    "DESC_ENTIDADFEDERATIVA",
    "DESC_RAMO",
    "NUM_ASEG_VIG",
    "NUM_SIN",
]
ACCOUNTS = [("co", "PRIMAS", "gross_premiums", "Premium Flow", "Premiums")]


def make_colombian_record(year: str | None, month: str, amount: str) -> dict:
    name_fields = {"nombre_entidad": "13-01 Andes", "nombre_subcuenta": "PRIMAS"}
    return {
        "file_path": "f",
        "line_no": 1,
        "a_o": year,
        "mes": month,
        "soat": amount,
        **name_fields,
    }


@pytest.mark.parametrize(
    "follow, table, sql",
    [
        (
            feeds.follow_ar_balances,
            "ar_balances",
            regulators_sql.AR_DEDUPLICATED_FILINGS,
        ),
        (feeds.follow_co_totals, "co_filings", incremental_sql.CO_YEARLY_TOTALS),
    ],
    ids=["ar_balances", "co_totals"],
)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tables, tmp_path, warehouse, follow, table, sql
):
    records = pq.read_table(f"{tables}/{table}.parquet").to_pylist()
    random.Random(5).shuffle(records)
    add_part(
        tmp_path,
        "account_map",
        pq.read_table(f"{tables}/account_map.parquet").to_pylist(),
    )
    for batches in ([records[0::3], []], [records[1::3], records[2::3]], []):
        for batch in batches:
            add_part(tmp_path, table, batch)
        result = follow(
            TableFolder(spark, str(tmp_path)), warehouse, max_files_per_batch=1
        )
    assert_matches_sql(result.table, sql, tables)


@pytest.mark.parametrize(
    "step, step_was_done", [("_commit", False), ("_commit", True), ("compact", False)]
)
def test_partially_failed_batch_is_applied_exactly_once(
    spark, tmp_path, warehouse, monkeypatch, step, step_was_done
):
    source = TableFolder(spark, str(tmp_path))
    add_part(tmp_path, "account_map", ACCOUNTS)
    add_part(
        tmp_path,
        "co_filings",
        [
            make_colombian_record("2024", "1", "7"),
            make_colombian_record("2025", "1", "10"),
        ],
    )
    initial_files = set(feeds.follow_co_totals(source, warehouse).table.inputFiles())
    original_method = getattr(VersionedTable, step)

    def inject_failure(*args):
        if step_was_done:
            original_method(*args)
        raise OSError("A failure made up for the test")

    add_part(
        tmp_path,
        "co_filings",
        [
            make_colombian_record(*record)
            for record in [("2025", "1", "1"), ("2025", "3", "2"), (None, "1", "4")]
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, step, inject_failure)
        feeds.follow_co_totals(source, warehouse)
    totals_df = feeds.follow_co_totals(source, warehouse).table
    assert_rows(
        totals_df.select("anio", "valor", "n_periodos"),
        [(2024, 7.0, 1), (2025, 13.0, 2), (None, 4.0, 0)],
    )
    assert set(totals_df.inputFiles()) > initial_files


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path, warehouse):
    def ingest_file(file_path: str, *company_ids: str | None) -> tuple[set, set]:
        base_record = {
            "file_path": file_path,
            "line_no": 1,
            "indice_tiempo": "2025-01-01",
            "subramo_id": "1",
        }
        add_part(
            tmp_path,
            "ar_balances",
            [{**base_record, "cia_id": company_id} for company_id in company_ids],
        )
        files = feeds.follow_ar_balances(
            TableFolder(spark, str(tmp_path)), warehouse
        ).table.inputFiles()
        return set(
            spark.table(warehouse.name(feeds.AR_BALANCES))
            .select("cia_id", "file_path")
            .collect()
        ), set(files)

    ingest_file("b", None)
    rows, previous_files = ingest_file("c", None, "2")
    assert rows == {(None, "b"), (2, "c")}
    rows, files = ingest_file("a", None)
    assert rows == {(None, "a"), (2, "c")} and files > previous_files


def test_batch_spanning_all_companies_writes_only_its_rows_and_deltas_are_compacted(
    spark, tmp_path, warehouse
):
    def make_records(month: int, n_accounts: int) -> list[dict]:
        keys = (
            {"nombre_entidad": f"C{n}", "nombre_subcuenta": f"A{k}"}
            for n in range(40)
            for k in range(n_accounts)
        )
        return [make_colombian_record("2025", str(month), "1") | key for key in keys]

    add_part(
        tmp_path,
        "account_map",
        [("co", f"A{n}", f"code {n}", "g", "e") for n in range(50)],
    )
    for months, n_accounts in (([1], 50), (range(2, 7), 1)):
        for month in months:
            add_part(tmp_path, "co_filings", make_records(month, n_accounts))
        feeds.follow_co_totals(
            TableFolder(spark, str(tmp_path)), warehouse, max_files_per_batch=1
        )

    commits = [
        (v.operation, v.rows_written, len(v.folders))
        for v in warehouse.versions(feeds.CO_TOTALS).history()
    ]
    deltas = [("append", 40, n_folders) for n_folders in (2, 3, 4, 5)]
    assert commits[::-1] == [
        ("append", 2_000, 1),
        *deltas,
        ("compact", 40, 2),
        ("append", 40, 3),
    ]
    totals_df = reopen_without_catalog(warehouse).read(feeds.CO_TOTALS)
    assert_rows(
        totals_df.groupBy("valor", "n_periodos").count(),
        [(6.0, 6, 40), (1.0, 1, 1_960)],
    )


def test_stream_from_warehouse_reads_only_committed_rows(spark, warehouse, monkeypatch):
    source_warehouse = Warehouse.scratch(spark)
    source_warehouse.write(frame(spark, "account_map", ACCOUNTS), "account_map")
    filings_df = frame(spark, "co_filings", [make_colombian_record("2025", "1", "3")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_commit", lambda *_: 1 / 0)
        source_warehouse.write(filings_df, "co_filings", "append")
    for expected in (3.0, 6.0):
        source_warehouse.write(filings_df, "co_filings", "append")
        totals_df = feeds.follow_co_totals(
            TableFolder(spark, source_warehouse.location), warehouse
        ).table
        assert_rows(totals_df.select("valor"), [(expected,)])


def build_single_record_file(feed: str, company: str) -> tuple[bytes, dict | None]:
    """Return a single-record file payload and its feed table row (None if the feed has no table)."""
    if feed == "mx_policies":
        return (
            xlsx({"Base": [POLICY_HEADER, [date(2025, 3, 31), company, "Vida", 10]]}),
            None,
        )
    if feed == "ar_balances":
        record = dict.fromkeys(AR_BALANCE_COLUMNS, company) | {
            "indice_tiempo": "2025-01-01"
        }
    else:
        record = dict.fromkeys(CO_IDENTIFIERS[1:], company) | {
            "a_o": "2025",
            "nombre_subcuenta": "PRIMAS",
            "soat": "5",
        }
    return f"{','.join(record)}\n{','.join(record.values())}".encode(), record


@pytest.mark.parametrize("folder", [TableFolder, LandingFolder])
@pytest.mark.parametrize(
    "follow, feed",
    [
        (feeds.follow_ar_balances, "ar_balances"),
        (feeds.follow_co_totals, "co_filings"),
        (feeds.follow_mx_policies, "mx_policies"),
    ],
)
def test_ingests_file_with_year_old_modification_time(
    spark, tmp_path, warehouse, follow, feed, folder
):
    add_part(tmp_path, "account_map", ACCOUNTS)
    for company, age_in_days in (("1", 0), ("2", 365)):
        relative_path, (payload, record) = (
            f"d/{feed}/{company}",
            build_single_record_file(feed, company),
        )
        if folder is LandingFolder:
            write_payloads(tmp_path, {relative_path: payload})
            file = tmp_path / relative_path
        else:
            file = add_part(
                tmp_path,
                *(
                    (feed, [record])
                    if record
                    else ("landed_files", make_landed_rows({relative_path: payload}))
                ),
            )
        os.utime(file, (time.time() - age_in_days * 86_400,) * 2)
        result = follow(folder(spark, str(tmp_path)), warehouse)
    assert result.table.count() == 2


def test_stream_resumes_after_first_batch_without_valid_records(
    spark, tmp_path, warehouse
):
    source = TableFolder(spark, str(tmp_path))
    add_part(tmp_path, "account_map", ACCOUNTS)
    add_part(tmp_path, "co_filings", [make_colombian_record("2025", "1", "0")])
    assert_rows(feeds.follow_co_totals(source, warehouse).table, [])
    spark.sql(f"DROP VIEW {warehouse.name(feeds.CO_TOTALS)}")
    add_part(tmp_path, "co_filings", [make_colombian_record("2025", "1", "3")])
    assert_rows(
        feeds.follow_co_totals(source, warehouse).table.select("valor"), [(3.0,)]
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, tables, warehouse):
    warehouse.write(frame(spark, "n int", [(1,)]), feeds.CO_TOTALS)
    with pytest.raises(InputError, match="progress"):
        feeds.follow_co_totals(TableFolder(spark, tables), warehouse)


def test_policy_workbooks_are_appended_once_and_unreadable_ones_are_rejected(
    spark, tmp_path, warehouse
):
    workbook = xlsx(
        {"Base": [POLICY_HEADER, [date(2025, 3, 31), "Sonora", "Vida", 10]]}
    )
    source = TableFolder(spark, str(tmp_path))
    for new_files in (
        {"a/mx_policies/1.xlsx": workbook, "a/mx_policies/2.xlsx": b""},
        {"b/mx_policies/1.xlsx": workbook},
        {},
    ):
        add_part(tmp_path, "landed_files", make_landed_rows(new_files))
        result = feeds.follow_mx_policies(source, warehouse)
    assert_rows(result.summary, [(date(2025, 3, 31), "Sonora", "Vida", 20, None, 2, 2)])
    assert_rows(result.rejects.drop("detail"), [("a/mx_policies/2.xlsx", "unreadable")])


def test_streaming_policy_totals_match_batch_load(spark, tables):
    def sum_or_none(counts: list) -> int | None:
        return sum(filter(None, counts)) if set(counts) != {None} else None

    rows_by_key = {}
    for row in regulators.mx_policies_load(spark, tables).collect():
        rows_by_key.setdefault((row.fecha_corte, row.estado, row.ramo), []).append(
            (row.num_asegurados, row.num_siniestros, row.file_path)
        )
    expected = []
    for key, rows in rows_by_key.items():
        policies, claims, paths = zip(*rows)
        expected.append(
            (
                *key,
                sum_or_none(policies),
                sum_or_none(claims),
                len(rows),
                len(set(paths)),
            )
        )
    assert_rows(incremental.mx_policies_stream(spark, tables), expected)
