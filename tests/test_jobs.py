import uuid
from datetime import date
from functools import partial

import pytest

from primaledger.errors import InputError
from primaledger.feeds.landing import LandingFolder
from primaledger.jobs import (
    annual_views,
    backfill,
    intake,
    ledger,
    provider,
    regulators,
)
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from primaledger.streaming import feeds
from tests.builders import (
    cells,
    make_chilean_workbook,
    make_ledger_rows,
    make_table_folder,
)
from tests.compare import assert_rows

TODAY = date(2026, 8, 11)


def make_full_income_row(file_stem: str, amount: str) -> dict:
    columns = {
        "empresa": "Andes",
        "codigo": "1",
        "periodo": "dic 2024",
        "anio": "2024",
        "valor": amount,
    }
    return {
        "file_path": f"d/full_income/{file_stem}.xlsx",
        "feed": "full_income",
        "row_no": 1,
        **columns,
    }


@pytest.mark.parametrize(
    "job",
    [
        regulators.load_ar_statements,
        regulators.load_ar_balances,
        regulators.load_cl_statements,
        regulators.load_ec_ranking,
        regulators.load_pe_premiums,
        provider.screen_files,
        provider.load_income,
        provider.load_balances,
        provider.load_full_income,
    ],
)
def test_load_raises_without_usable_input(spark, tmp_path, warehouse, job):
    with pytest.raises(InputError):
        job(make_table_folder(spark, tmp_path), warehouse)


def test_failed_load_preserves_existing_table_and_writes_rejects(
    spark, tmp_path, warehouse
):
    regulators.load_cl_statements(
        make_table_folder(
            spark, tmp_path / "good", sheet_cells=make_chilean_workbook("a", 2)
        ),
        warehouse,
    )
    with pytest.raises(InputError, match="cmf_fecu_rejects"):
        invalid_source = make_table_folder(
            spark,
            tmp_path / "bad",
            sheet_cells=cells("d/cl_statements/b", {"s": [["x"]]}),
        )
        regulators.load_cl_statements(invalid_source, warehouse)
    assert warehouse.read("cmf_fecu").count() == 2
    assert_rows(
        warehouse.read("cmf_fecu_rejects").select("reason"), [("no_header_row",)]
    )


def test_empty_source_does_not_overwrite_existing_table(spark, tmp_path, warehouse):
    empty_source = make_table_folder(spark, tmp_path / "nothing")
    assert regulators.load_co_lines(empty_source, warehouse).rows_written == 0
    regulators.load_co_lines(
        make_table_folder(spark, tmp_path / "one", co_filings=[{"soat": "5"}]),
        warehouse,
    )
    with pytest.raises(InputError):
        regulators.load_co_lines(empty_source, warehouse)
    assert_rows(warehouse.read("silver_sfc_formato_290").select("valor"), [(5.0,)])


def test_missing_group_config_yields_empty_mapping(spark, tmp_path, warehouse):
    assert_rows(
        intake.unpack_group_maps(LandingFolder(spark, str(tmp_path)), warehouse).table,
        [],
    )


def test_filters_workbooks_by_company_type(spark, tmp_path, warehouse):
    workbook_cells = make_chilean_workbook(
        "cmf_fecu_sg_2025Q4.xls", 4
    ) + make_chilean_workbook("cmf_fecu_sv_2025Q4.xls", 1)
    result = regulators.load_cl_statements(
        make_table_folder(spark, tmp_path, sheet_cells=workbook_cells),
        warehouse,
        company_types=["vida"],
    )
    assert result.rows_written == 1
    assert_rows(result.summary, [(1, 1, 1, 1, date(2025, 12, 31), date(2025, 12, 31))])


@pytest.mark.parametrize(
    "job",
    [
        regulators.load_co_lines,
        provider.load_income,
        provider.load_full_income,
        annual_views.refresh_views,
        partial(annual_views.build_annual_ledger, vistas=["full_income"]),
        ledger.publish_ledger,
        feeds.follow_ar_balances,
        feeds.follow_mx_policies,
    ],
)
def test_dry_run_returns_summary_without_writing(spark, tables, tmp_path, job):
    target = Warehouse(
        spark, str(tmp_path / "warehouse"), f"dry_{uuid.uuid4().hex}", dry_run=True
    )
    assert job(source=TableFolder(spark, tables), target=target).summary.count() > 0
    assert not (tmp_path / "warehouse").exists() and not spark.catalog.databaseExists(
        target.schema
    )


def test_full_income_overwrites_only_selected_countries(spark, tmp_path, warehouse):
    initial_rows = [
        make_full_income_row("Chile ER 24", "1"),
        make_full_income_row("Chile ER 25", "2"),
        make_full_income_row("Peru ER 24", "3"),
    ]
    source = make_table_folder(spark, tmp_path / "1", provider_rows=initial_rows)
    result = provider.load_full_income(source, warehouse, ["CL", "PE"])
    assert_rows(
        result.summary.select("pais", "n_rows", "n_repeats"),
        [("CL", 1, 1), ("PE", 1, 0)],
    )

    second_source = make_table_folder(
        spark,
        tmp_path / "2",
        provider_rows=[
            make_full_income_row(name, "9") for name in ("Chile ER 24", "Peru ER 24")
        ],
    )
    with pytest.raises(InputError, match="EC"):
        provider.load_full_income(second_source, warehouse, ["PE", "EC"])
    provider.load_full_income(second_source, warehouse, ["PE"])
    assert_rows(warehouse.read("full_income_cl").select("pais", "valor"), [("CL", 1.0)])
    assert_rows(warehouse.read("full_income_pe").select("pais", "valor"), [("PE", 9.0)])


def test_full_income_does_not_return_stale_rows_from_previous_run(
    spark, tmp_path, warehouse
):
    headers = {0: [None, None, "Sur"], 1: [None, None, "dic 2024"]}

    def make_source(
        run_id: str, argentine_sheet: dict, *file_stems: str
    ) -> TableFolder:
        argentine_cells = cells(
            "d/full_income/Argentina ER 24.xlsx", {"Cuadros": argentine_sheet}
        )
        rows = [make_full_income_row(file_stem, run_id) for file_stem in file_stems]
        return make_table_folder(
            spark, tmp_path / run_id, provider_rows=rows, sheet_cells=argentine_cells
        )

    provider.load_full_income(
        make_source("1", headers | {4: ["1", "Primas", 5]}, "Chile ER 24"),
        warehouse,
        countries=None,
    )
    second_source = make_source("2", headers, "Peru ER 24")
    with pytest.raises(InputError, match="CL, CO, EC"):
        provider.load_full_income(second_source, warehouse)
    assert warehouse.read("full_income_ar").count() == 1
    result = provider.load_full_income(second_source, warehouse, countries=None)
    assert_rows(result.table.select("pais"), [("PE",)])
    assert_rows(
        result.rejects.select("reason", "detail"),
        [("missing_country", country) for country in ("CL", "CO", "EC")],
    )
    assert warehouse.read("full_income_ar").count() == 0


def test_header_only_workbooks_do_not_overwrite_existing_table(
    spark, tmp_path, warehouse
):
    regulators.load_cl_statements(
        make_table_folder(
            spark, tmp_path / "1", sheet_cells=make_chilean_workbook("a", 2)
        ),
        warehouse,
    )
    header_only_source = make_table_folder(
        spark, tmp_path / "2", sheet_cells=make_chilean_workbook("a", 0)
    )
    with pytest.raises(InputError, match="No usable input"):
        regulators.load_cl_statements(header_only_source, warehouse)
    assert warehouse.read("cmf_fecu").count() == 2


def test_refresh_views_is_idempotent_and_does_not_modify_data(
    spark, tmp_path, warehouse
):
    source = make_table_folder(
        spark,
        tmp_path,
        annual_ledger=make_ledger_rows(
            "A", "income", gross_premiums=1, claims_incurred=1
        ),
    )
    original_bytes = (tmp_path / "annual_ledger.parquet").read_bytes()
    for _ in range(2):
        summary_df = annual_views.refresh_views(warehouse, source).summary
        assert summary_df.count() == 14
        assert_rows(
            summary_df.filter("n_rows > 0"),
            [("income", scope, 2, 1, 2, 2025, 2025) for scope in ("ALL", "CL")],
        )
    assert (
        "Chile" in spark.catalog.getTable(warehouse.name("vw_balance_cl")).description
    )
    assert (tmp_path / "annual_ledger.parquet").read_bytes() == original_bytes


def test_ledger_from_loaded_tables_matches_ledger_from_filings_and_views_reconcile(
    spark, tables, warehouse
):
    source = TableFolder(spark, tables)
    for load_job in (
        regulators.load_ar_balances,
        regulators.load_cl_statements,
        regulators.load_co_lines,
        regulators.load_pe_premiums,
    ):
        load_job(source, warehouse)
    ledger.publish_ledger(source, warehouse, loaded=warehouse)
    assert_rows(
        warehouse.read("vw_ledger"), ledger.build_combined_ledger(source).collect()
    )

    detail_df = ledger.publish_detail(warehouse).table
    annual_df = ledger.publish_annual(warehouse).table
    assert_rows(
        annual_df.groupBy("pais").sum("valor"),
        detail_df.groupBy("pais").sum("valor").collect(),
    )
    assert_rows(
        warehouse.read("vw_ledger_annual_mx"), annual_df.filter("pais = 'MX'").collect()
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.name("vw_ledger_annual_mx"))
    )


@pytest.fixture
def chilean_archive(spark, tmp_path):
    company_counts = {
        "sg_2026Q2": 3,
        "sv_2026Q1": 2,
        "sg_2019Q4": 4,
        "sg_2016Q4": 5,
        "sg_2026Q3": 5,
    }
    workbook_cells = [
        cell
        for name, n in company_counts.items()
        for cell in make_chilean_workbook(f"cmf_fecu_{name}.xls", n)
    ]
    return make_table_folder(spark, tmp_path / "archive", sheet_cells=workbook_cells)


def test_backfill_resumes_without_rewriting_existing_data(
    spark, tmp_path, warehouse, chilean_archive
):
    backfill.backfill_chile(chilean_archive, warehouse, TODAY, years_back=1)
    resumed_result = backfill.backfill_chile(chilean_archive, warehouse, TODAY)
    assert_rows(
        resumed_result.table.select("n_companies", "stored_in_run"),
        [(3, 1), (2, None), (4, 2)],
    )

    stored_df = backfill.read_stored_cells(warehouse)
    original_rows = stored_df.collect()
    original_files = set(
        warehouse.read(backfill.CELLS_TABLE).select("_metadata.file_path").collect()
    )
    restated_source = make_table_folder(
        spark,
        tmp_path / "restated",
        sheet_cells=make_chilean_workbook("cmf_fecu_sg_2026Q2.xls", 9),
    )
    assert backfill.backfill_chile(restated_source, warehouse, TODAY).rows_written == 0
    assert_rows(backfill.read_stored_cells(warehouse), original_rows)
    assert (
        set(
            warehouse.read(backfill.CELLS_TABLE).select("_metadata.file_path").collect()
        )
        == original_files
    )


def test_backfill_failure_before_log_write_does_not_duplicate_rows_on_retry(
    warehouse, chilean_archive, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "write", lambda *_, **__: 1 / 0)
        backfill.backfill_chile(chilean_archive, warehouse, TODAY)
    backfill.backfill_chile(chilean_archive, warehouse, TODAY, company_types=["vida"])
    assert backfill.read_stored_cells(warehouse).count() == 0
    backfill.backfill_chile(chilean_archive, warehouse, TODAY)
    assert backfill.read_stored_cells(warehouse).count() == len(
        make_chilean_workbook("a", 3) + make_chilean_workbook("b", 4)
    )
