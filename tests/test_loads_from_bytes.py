"""Tests that loads from raw landed files match the reference SQL run on the unpacked tables."""

import io
import re
import shutil
import uuid
import zipfile
from collections import defaultdict
from datetime import date
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from primaledger.concurrency import run_concurrently
from primaledger.feeds import colombia
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import intake, regulators
from primaledger.plans import (
    files,
    files_sql,
    incremental,
    ledger_sql,
    provider_sql,
    regulators_sql,
    unpacked_sql,
)
from primaledger.plans.regulators import mx_policies_load
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import CO_IDENTIFIERS
from tests.builders import write_payloads
from tests.compare import assert_matches_sql, assert_rows, connect


@pytest.fixture(scope="module")
def unpacked(spark, tables, tmp_path_factory) -> str:
    """Unpack landed files into a folder of input tables, skipping provider files whose names match no reader."""
    landing_dir = tmp_path_factory.mktemp("landing")
    unpacked_dir = str(tmp_path_factory.mktemp("unpacked"))
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW landed_files AS FROM read_parquet('{tables}/*_files.parquet')"
        )
        ignored_sql = (
            f"SELECT file_path FROM ({files_sql.FILING_ROUTES}) WHERE route = 'ignored'"
        )
        conn.sql(
            f"FROM landed_files WHERE file_path NOT IN ({ignored_sql})"
        ).to_parquet(f"{landing_dir}/landed_files")
        conn.sql("SELECT file_path, feed FROM landed_files").to_parquet(
            f"{unpacked_dir}/landed_files.parquet"
        )
    source = TableFolder(spark, landing_dir)
    target = Warehouse(spark, unpacked_dir, f"unpacked_{uuid.uuid4().hex}")
    jobs = (
        intake.unpack_workbooks,
        intake.unpack_provider_sheets,
        intake.unpack_ar_balances,
        intake.unpack_co_filings,
    )
    run_concurrently(spark, *(partial(job, source, target) for job in jobs))
    for name in ("account_map", "mx_income"):
        shutil.copy(f"{tables}/{name}.parquet", unpacked_dir)
    return unpacked_dir


@pytest.mark.parametrize(
    "query, sql",
    [
        (files.landed_ar_statements, regulators_sql.AR_STATEMENTS),
        (files.landed_ar_balances, regulators_sql.AR_BALANCES),
        (files.landed_co_lines, regulators_sql.CO_LINES),
        (files.landed_provider_income, provider_sql.INCOME_LEDGER),
        (files.landed_provider_balance, unpacked_sql.COMBINED_BALANCE_LEDGER),
        (files.landed_full_income, unpacked_sql.FULL_INCOME_WITH_NUMERIC_CODES),
        (files.landed_regulator_load, unpacked_sql.NORMALIZED_WORKBOOK_FEEDS),
        (files.landed_gold_ledger, ledger_sql.LEDGER),
        (files.full_income_delivery_gate, unpacked_sql.FULL_INCOME_DELIVERY_VALIDATION),
        (incremental.landed_ledger_stream, ledger_sql.LEDGER_ANNUAL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_load_from_bytes(spark, tables, unpacked, query, sql):
    assert_matches_sql(query(spark, tables), sql, unpacked)


def test_report_from_bytes_matches_report_on_reference_ledger(
    spark, tables, unpacked, tmp_path
):
    with connect(unpacked) as conn:
        conn.execute(
            f"COPY ({unpacked_sql.ANNUAL_LEDGER}) TO '{tmp_path}/annual_ledger.parquet'"
        )
    for name in ("insurer_groups", "bulletin_pages"):
        shutil.copy(f"{tables}/{name}.parquet", tmp_path)
    assert_matches_sql(
        files.landed_market_report(spark, tables),
        unpacked_sql.AUDITED_HEADLINE_FIGURES,
        str(tmp_path),
    )


def test_landed_file_is_rejected_if_and_only_if_it_yields_no_rows(
    spark, tables, unpacked
):
    lineage_queries = (
        regulators_sql.AR_STATEMENTS,
        regulators_sql.PE_STATEMENTS,
        regulators_sql.PE_PREMIUMS,
        regulators_sql.MX_RESULTS,
        provider_sql.INCOME_LEDGER,
        provider_sql.FULL_INCOME_WIDE_ROWS,
        unpacked_sql.COMBINED_BALANCE_LEDGER,
        "FROM provider_rows WHERE feed = 'full_income' AND file_path NOT LIKE '%/Argentina%'",
        "FROM sheet_cells WHERE feed = 'cl_statements' AND sheet_idx = 0 AND row_no = 5",
        "FROM ar_balances",
        "FROM co_filings",
    )
    with connect(unpacked) as conn:
        loaded_paths = {
            path
            for sql in lineage_queries
            for (path,) in conn.execute(f"SELECT file_path FROM ({sql})").fetchall()
        }
        landed_paths = {
            path
            for (path,) in conn.execute(
                f"SELECT file_path FROM '{tables}/*_files.parquet'"
            ).fetchall()
        }
    for query in (mx_policies_load, files.group_map_read):
        loaded_paths |= {
            row.file_path
            for row in query(spark, tables).select("file_path").distinct().collect()
        }
    rejects = (
        files.landed_file_rejects(spark, tables)
        .filter("reason != 'sheet_without_companies'")
        .collect()
    )
    assert {row.file_path for row in rejects} == landed_paths - loaded_paths
    assert {"ignored", "undated", "unreadable", "missing_columns"} <= {
        row.reason for row in rejects
    }


def test_new_colombian_columns_are_stored_reported_and_appended(
    spark, tmp_path, warehouse
):
    def build_csv(extra_columns: str, extra_values: str) -> bytes:
        return f"{','.join(CO_IDENTIFIERS)},{extra_columns}\n2025,3,,, Andes ,,,,,{extra_values}".encode()

    write_payloads(
        tmp_path / "1",
        {"d/co_filings/a.csv": build_csv("Soat,Total,Periodo,,Line_No", "0,x,7,8,9")},
    )
    write_payloads(
        tmp_path / "2",
        {
            "d/co_filings/b.csv": build_csv(
                "Cíber (`%`),Drones,drones,Total", "1.5,2,3,4"
            )
        },
    )
    write_payloads(tmp_path / "2", {"d/co_filings/c.csv": b"otra_columna\n1"})
    for run, mode in (("1", "replace"), ("2", "append")):
        result = regulators.load_co_filings(
            LandingFolder(spark, tmp_path / run), warehouse, mode
        )
    rows = colombia.with_nested_amounts(result.table).orderBy("file_path").collect()
    assert {(row.line_no, row.periodo, row.nombre_entidad) for row in rows} == {
        (1, date(2025, 3, 1), "Andes")
    }
    assert [row.amounts for row in rows] == [
        [("soat", 0)],
        [("ciber_(`%`)", 1.5), ("drones", 2), ("total", 4)],
    ]
    assert_rows(
        result.summary.select("n_rows", "n_columns", "new_lines"),
        [(2, 65, ["ciber_(`%`)", "drones"])],
    )
    assert_rows(result.rejects.select("file_path"), [("d/co_filings/c.csv",)])


def test_unpacked_warehouse_can_be_used_as_source(spark, unpacked, warehouse):
    source = TableFolder(spark, unpacked)
    assert_matches_sql(
        regulators.load_ar_statements(source, warehouse).table,
        regulators_sql.AR_STATEMENTS,
        unpacked,
    )
    assert_matches_sql(
        regulators.load_co_lines(source, warehouse).table,
        regulators_sql.CO_LINES,
        unpacked,
    )


def test_workbook_reader_returns_every_cell(spark, tables):
    expected = []
    for file in pq.read_table(f"{tables}/landed_files.parquet").to_pylist():
        if zipfile.is_zipfile(payload := io.BytesIO(file["payload"])):
            archive = zipfile.ZipFile(payload)
            expected.append(
                (
                    file["file_path"],
                    sum(
                        archive.read(part).count(b"</c>") for part in archive.namelist()
                    ),
                )
            )
    assert_rows(
        files.workbook_cells_read(spark, tables).groupBy("file_path").count(), expected
    )


def test_policy_rows_match_python_reference_parser(spark, tables):
    def parse_text(value) -> str | None:
        return value.strip() or None if isinstance(value, str) else None

    def parse_count(value) -> int | None:
        return (
            int(float(value))
            if re.fullmatch(r"[+-]?\d+(\.0*)?", str(value).strip())
            else None
        )

    def parse_date(value) -> date | None:
        try:
            return date.fromisoformat(parse_text(value)[:10])
        except (TypeError, ValueError):
            return None

    parsers = {
        "FECHA_CORTE": parse_date,
        "DESC_ENTIDADFEDERATIVA": parse_text,
        "DESC_RAMO": parse_text,
    }
    parsers |= {"NUM_ASEG_VIG": parse_count, "NUM_SIN": parse_count}
    sheets = defaultdict(lambda: defaultdict(dict))
    first_sheet_cells_df = files.workbook_cells_read(spark, tables).filter(
        "file_path LIKE '%/mx_policies/%' AND sheet_idx = 0"
    )
    for cell in first_sheet_cells_df.collect():
        sheets[cell.file_path][cell.row_no][cell.col_no] = (
            cell.cell_text or cell.cell_num
        )
    expected = []
    for path, rows in sheets.items():
        column_indexes = {
            header: col_no
            for col_no, header in sorted(rows.pop(0, {}).items(), reverse=True)
        }
        if set(parsers) <= set(column_indexes):
            for row_no, row in rows.items():
                expected.append(
                    (
                        path,
                        row_no,
                        *(
                            parse(row.get(column_indexes[name]))
                            for name, parse in parsers.items()
                        ),
                    )
                )
    assert_rows(mx_policies_load(spark, tables).drop("anio", "trimestre"), expected)
