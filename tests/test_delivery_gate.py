"""Tests for per-delivery full income loads and for restated values dropped by deduplication."""

from primaledger.feeds.landing import LandingFolder
from primaledger.jobs.monitoring import list_restatements
from primaledger.jobs.provider import load_full_income_deliveries
from tests.builders import cells, write_payloads, make_table_folder, xlsx
from tests.compare import assert_rows

HEADER = [
    "País",
    "Empresas",
    "Código",
    "Nombre del Indice",
    "Período",
    "Año",
    "Ramos",
    "Valor",
]
NOT_LOADED = (None,) * 6


def build_long_workbook(*amounts: float, year: int = 2024) -> bytes:
    rows = (
        ["x", "Andes", 4100, "Primas", f"dic {year}", year, "TOTALES", amount]
        for amount in amounts
    )
    return xlsx({"Columnas": [HEADER, *rows]})


def build_wide_workbook(*amounts: float) -> bytes:
    account_rows = {4 + i: [i, "Primas", amount] for i, amount in enumerate(amounts)}
    return xlsx(
        {
            "Cuadros": {
                0: [None, None, "Sur"],
                1: [None, None, "dic 2024"],
                **account_rows,
            }
        }
    )


def create_landing_folder(spark, folder, files: dict[str, bytes]) -> LandingFolder:
    write_payloads(
        folder,
        {
            "{}/full_income/{}.xlsx".format(*name.split("/")): payload
            for name, payload in files.items()
        },
    )
    return LandingFolder(spark, folder)


def test_delivery_stops_at_first_failed_country_without_affecting_other_deliveries(
    spark, tmp_path, warehouse
):
    complete_files = {
        f"01/{name} ER 24": build_long_workbook(1)
        for name in ("Chile", "Colombia", "Ecuador", "Peru")
    }
    complete_files |= {
        "01/Argentina ER 24": build_wide_workbook(1, 1),
        "01/Chile ER 25": build_long_workbook(1, 7, year=2025),
    }
    # The error page is synthetic test data.
    incomplete_files = {
        "b/Argentina ER 24": build_wide_workbook(2),
        "b/Chile ER 24": build_long_workbook(2),
        "b/Colombia ER 24": b"<html>Error</html>",
    }
    incomplete_files |= {
        "b/Argentina ER 25": build_long_workbook(2),
        "b/Peru ER 24": build_long_workbook(2),
        "c/Notas": build_long_workbook(3),
    }
    result = load_full_income_deliveries(
        create_landing_folder(spark, tmp_path / "1", complete_files | incomplete_files),
        warehouse,
    )
    single_row_stats = (1, 0, 1, 1, 2024, 2024)
    assert_rows(
        result.summary,
        [
            ("01", "AR", "loaded", True, 1, 1, 2, 0, 1, 2, 2024, 2024),
            ("01", "CL", "loaded", True, 2, 2, 2, 1, 1, 1, 2024, 2025),
            *(
                ("01", country, "loaded", True, 1, 1, *single_row_stats)
                for country in ("CO", "EC", "PE")
            ),
            ("b", "AR", "loaded", False, 2, 1, *single_row_stats),
            ("b", "CL", "loaded", False, 1, 1, *single_row_stats),
            ("b", "CO", "all_failed", False, 1, 0, *NOT_LOADED),
            ("b", "EC", "no_files", False, 0, 0, *NOT_LOADED),
            ("b", "PE", "not_reached", False, 1, 1, *NOT_LOADED),
            *(
                ("c", country, "no_files", False, 0, 0, *NOT_LOADED)
                for country in ("AR", "CL", "CO", "EC", "PE")
            ),
        ],
    )
    delivery_rejects_df = result.rejects.filter("file_path = 'b'").select(
        "reason", "detail"
    )
    assert_rows(
        delivery_rejects_df,
        [("missing_country", "CO: all_failed"), ("missing_country", "EC: no_files")],
    )

    # Header-only sheets count as readable, so they overwrite their country's rows with an empty result.
    redelivered_files = {
        "b/Argentina ER 24": build_wide_workbook(),
        "b/Chile ER 24": build_long_workbook(),
    }
    redelivered_files |= {
        "01/Argentina ER 24": build_wide_workbook(9),
        "01/Peru ER 24": build_long_workbook(9),
    }
    stored_df = load_full_income_deliveries(
        create_landing_folder(spark, tmp_path / "2", redelivered_files), warehouse
    ).table
    unchanged_rows = [
        ("01", country, 1.0) for country in ("CL", "CL", "CO", "EC", "PE")
    ]
    assert_rows(
        stored_df.select("delivery", "pais", "valor"),
        [("01", "AR", 9.0), *unchanged_rows],
    )


def test_restatements_follow_deduplication_order_of_each_load(
    spark, tmp_path, warehouse
):
    filings = [
        ("b", 1, "1", "5"),
        ("a", 2, "1", "5.0"),
        ("a", 10, "1", None),
        ("c", 1, "1", "6"),
        ("a", 3, "2", "0"),
    ]
    filings += [
        ("b", 2, "2", "-0"),
        ("a", 4, None, "1"),
        ("a", 5, None, "3"),
        ("a", 6, "3", "x"),
        ("a", 7, "3", None),
    ]
    common_fields = {"indice_tiempo": "2025-01-01", "subramo_id": "9"}
    balances = [
        dict(zip(("file_path", "line_no", "cia_id", "importe"), record)) | common_fields
        for record in filings
    ]
    workbook_cells = []
    for name, amount in (("x_sv_9", 1), ("x_sg_1", 2), ("x_sg_2", 4)):
        sheet = {5: [*"abcd", "Caja"], 6: ["6/2025", "1-9", "A", "T", amount]}
        workbook_cells += cells(f"d/cl_statements/{name}", {"H": sheet})
    result = list_restatements(
        make_table_folder(
            spark, tmp_path, ar_balances=balances, sheet_cells=workbook_cells
        ),
        warehouse,
    )
    chilean_key = ("cl_statements", "CL", "1-9", 2025, 6, None, "Caja")
    assert_rows(
        result.table,
        [
            (
                "ar_balances",
                "AR",
                "1",
                2025,
                3,
                "9",
                None,
                4,
                3,
                5.0,
                "a",
                None,
                "a",
                None,
            ),
            (
                "ar_balances",
                "AR",
                None,
                2025,
                3,
                "9",
                None,
                2,
                1,
                1.0,
                "a",
                3.0,
                "a",
                2.0,
            ),
            (
                *chilean_key,
                3,
                3,
                4.0,
                "d/cl_statements/x_sg_2",
                2.0,
                "d/cl_statements/x_sg_1",
                -2.0,
            ),
        ],
    )
