from datetime import date

import pytest

from primaledger.errors import InputError
from primaledger.feeds import argentina, chile, colombia, ecuador, mexico, peru, titles
from primaledger.ledger import regulators
from primaledger.monitoring.periods import get_latest_complete_periods
from tests.builders import cells, make_chilean_workbook, frame
from tests.compare import assert_rows

YEAR_END = date(2025, 12, 31)
TITLE_ROW = {1: ["Al 31 de diciembre de 2025"]}
ACCOUNTS = [
    ("co", "PRIMAS", "gross_premiums", "Premium Flow", "Premiums"),
    ("mx_balance", "100", "total_assets", "Assets", "Assets"),
]


def sheet_cells(spark, *workbooks):
    return frame(
        spark, "sheet_cells", [cell for workbook in workbooks for cell in workbook]
    )


def test_workbook_date_does_not_fall_back_when_preferred_sheet_is_undated(spark):
    cells_df = sheet_cells(
        spark,
        cells("d/pe_statements/both", {"P002": TITLE_ROW, "P001": [["Balance"]]}),
        cells("d/pe_statements/second", {"P002": TITLE_ROW}),
        cells(
            "d/ar_statements/two indexes",
            {
                "Datos": [["x"]],
                "Índice": TITLE_ROW,
                "Indice 2": {1: ["1 de mayo de 2020"]},
            },
        ),
    )
    assert_rows(
        titles.extract_workbook_dates(cells_df).select("file_path", "fecha_corte"),
        [
            ("d/pe_statements/both", None),
            ("d/pe_statements/second", YEAR_END),
            ("d/ar_statements/two indexes", YEAR_END),
        ],
    )


def test_argentine_statements_normalise_headers_and_skip_invalid_company_rows(spark):
    sheet = {
        2: [None, None, None, None, "Pasivo"],
        3: ["N°", "NJ", "Nombre", "Total \n Activo", " ", "Total Activo"],
        4: [None, None, "Subtotal", 99],
        5: [1, "A", " Andes ", 10, None, "3.5", 777],
        6: [2, "A", None, 5],
        7: [3, "B", "Sin cifras", None, None, None, 1],
    }
    cells_df = sheet_cells(
        spark,
        cells(
            "d/ar_statements/a",
            {"Indice": TITLE_ROW, "1 Act y Pas": sheet, "Notas": [["Nada"]]},
        ),
        cells("d/ar_statements/undated", {"EDR": sheet}),
    )
    headers = [
        "N°",
        "NJ",
        "Nombre",
        "Total Activo",
        "Pasivo",
        "Total Activo_2",
        "col_6",
    ]
    assert_rows(
        argentina.extract_sheet_headers(cells_df)
        .filter("sheet = 'EDR'")
        .select("col_no", "column_name"),
        enumerate(headers),
    )

    layouts_df = argentina.detect_statement_layouts(cells_df)
    statements_df = argentina.parse_statements(cells_df, layouts_df).select(
        "trimestre", "empresa", "hoja", "cuenta", "valor"
    )
    expected_amounts = {"Total Activo": 10.0, "Pasivo": None, "Total Activo_2": 3.5}
    assert_rows(
        statements_df,
        [
            (4, "Andes", "activo_pasivo_pn", *entry)
            for entry in expected_amounts.items()
        ],
    )
    assert_rows(
        argentina.find_statement_rejects(cells_df, layouts_df),
        [
            ("d/ar_statements/a", "sheet_without_companies", "Notas"),
            ("d/ar_statements/undated", "undated", None),
        ],
    )


def test_argentine_deduplication_keeps_first_filing_even_with_null_amount(spark):
    key = {
        "cia_id": "7",
        "indice_tiempo": "2025-10-01",
        "subramo_id": "1.1",
        "cuenta_id": "5",
    }
    records = [
        {**key, "file_path": "b", "line_no": 1, "importe": "9"},
        {
            **key,
            "file_path": "a",
            "line_no": 2,
            "cia_id": " 7.0",
            "indice_tiempo": "2025-11-15",
            "subramo_descripcion": "Retiro",
        },
        {**key, "file_path": "a", "line_no": 1, "subramo_id": " ", "importe": "100"},
        {
            **key,
            "file_path": "a",
            "line_no": 3,
            "indice_tiempo": "2025-02-30",
            "importe": "4",
        },
    ]
    balances_df = argentina.parse_balances(frame(spark, "ar_balances", records))
    assert_rows(
        balances_df.select("fecha_corte", "cia_id", "lob_l1_en", "importe"),
        [(YEAR_END, 7, "Life", None)],
    )


def test_chilean_statements_stop_at_last_total_and_prefer_general_insurer_files(spark):
    header = [
        "Fecha",
        "RUT",
        "Nombre",
        "Tipo",
        "  5.31.11.10  Prima directa",
        "5.31.11 Otra",
    ]

    def make_workbook(file_name: str, premium: float):
        rows = [
            ["Total parcial Seguros"],
            ["12 / 2025", "1-9", "Andes", "T", premium],
            ["12 / 2025", None, "Sin RUT", "T", 1],
        ]
        rows += [["Total Seguros"], ["12 / 2025", "2-7", "En las notas", "T", 1]]
        return cells(
            f"d/cl_statements/{file_name}",
            {"Hoja": {5: header, **dict(enumerate(rows, 6))}},
        )

    premium_by_file = {
        "cmf_fecu_sv_2026Q2.xls": 1,
        "cmf_fecu_sg_2025Q4.xls": 2,
        "cmf_fecu_sg_2026Q1.xls": 3,
    }
    cells_df = sheet_cells(
        spark,
        *(make_workbook(*entry) for entry in premium_by_file.items()),
        cells("d/cl_statements/x", {"H": [["y"]]}),
    )
    layouts_df = chile.statement_layouts(cells_df)
    statements_df = chile.statements(cells_df, layouts_df).select(
        "rut", "cuenta", "descripcion", "valor"
    )
    assert_rows(
        statements_df,
        [
            ("1-9", "5.31.11.10", "Prima directa", 3.0),
            ("1-9", "5.31.11 Otra", "5.31.11 Otra", None),
        ],
    )
    assert_rows(
        chile.statement_rejects(cells_df, layouts_df).drop("detail"),
        [("d/cl_statements/x", "no_header_row")],
    )


def test_chilean_company_count_stops_at_first_gap(spark):
    cells_with_gap = [
        cell for cell in make_chilean_workbook("gap", 9) if cell[4:6] != (10, 1)
    ]
    cells_df = sheet_cells(
        spark,
        cells_with_gap,
        make_chilean_workbook("none", 0),
        make_chilean_workbook("cmf_fecu_sv_2025Q4.xls", 50),
    )
    counts_df = chile.count_reporting_companies(cells_df, enough=34).drop("file_path")
    assert_rows(counts_df, [(None, None, 4), (None, None, 0), ("sv", YEAR_END, 34)])


def test_minimum_company_count_is_configurable(spark):
    cells_df = sheet_cells(
        spark,
        *(
            make_chilean_workbook("cmf_fecu_sg_2025Q4.xls", n, f"d{n}")
            for n in (39, 50, 62, 130)
        ),
    )
    assert_rows(
        chile.count_reporting_companies(cells_df, enough=500).select("n_companies"),
        zip([39, 50, 62, 130]),
    )
    complete_periods_df = get_latest_complete_periods(
        cells_df, date(2026, 8, 11), min_companies=40
    ).filter("period_end IS NOT NULL")
    assert_rows(complete_periods_df.select("delivery"), zip(["d50", "d62", "d130"]))


def test_colombian_filings_are_cast_unpivoted_and_conformed(spark):
    base_record = {
        "file_path": "f",
        "a_o": "2023",
        "mes": "8",
        "nombre_subcuenta": " PRIMAS ",
        "total": "631637",
    }
    raw_df = frame(
        spark,
        "co_filings",
        [
            {
                **base_record,
                "line_no": 1,
                "nombre_entidad": " 14-26 Acme Seguros",
                "soat": "-5",
                "beps_mes": "0.0",
                "salud_mes": "x",
            },
            {
                **base_record,
                "line_no": 2,
                "nombre_entidad": "Acme",
                "mes": "13",
                "vida_grupo_mes": "1e2",
            },
        ],
    )
    parsed_df = colombia.parse_filings(raw_df)
    assert parsed_df.columns[2:7] == [
        "periodo",
        "ano",
        "mes",
        "tipo_entidad",
        "codigo_entidad",
    ]
    assert_rows(
        parsed_df.select("periodo", "total"),
        [(date(2023, 8, 1), 631637.0), (None, 631637.0)],
    )

    ledger_df = regulators.from_colombia(
        colombia.lines(raw_df), frame(spark, "account_map", ACCOUNTS)
    )
    assert_rows(
        regulators.detail(ledger_df).select(
            "id_empresa", "empresa", "lob_l1_es", "periodo_label", "valor"
        ),
        [
            ("14-26", "Acme Seguros", "Ramos Generales", "2023-08", -5.0),
            ("", "Acme", "Vida", "2023-13", 100.0),
        ],
    )
    with pytest.raises(InputError, match="tipo_entidad"):
        colombia.parse_filings(raw_df.select("file_path", "line_no", "a_o", "mes"))


def test_ecuadorian_insurers_missing_from_directory_are_retained(spark):
    ranking_rows = [
        {
            "expediente": 1,
            "anio": 2025,
            "ciiu_n6": " K6512.02",
            "activos": 0.0,
            "roe": float("nan"),
            "cod_segmento": 3,
        },
        {"expediente": 2, "anio": 2025, "ciiu_n6": "K6520.00", "n_empleados": 4},
        {"expediente": 3, "anio": 2025, "ciiu_n6": "K6512.01", "activos": 1.0},
        {"expediente": 4, "ciiu_n6": "K6511.00", "activos": 1.0},
    ]
    figures_df = ecuador.figures(
        frame(spark, "ec_ranking", ranking_rows),
        frame(spark, "ec_directory", [(1, "0990 ")]),
    )
    assert_rows(
        figures_df.select("expediente", "ruc", "cuenta", "valor"),
        [(1, "0990", "activos", 0.0), (2, None, "n_empleados", 4.0)],
    )


def test_mexican_results_accept_header_aliases(spark):
    aliased_sheet = [
        ["Importe", "Institución", "Fecha de Corte", "Descripción", "Operación"],
        [999, "Andes", "01/04/2025", "Primas", "Daños"],
    ]
    cells_df = sheet_cells(
        spark,
        cells("d/mx_results/a", {"s": aliased_sheet}),
        cells("d/mx_results/b", {"s": [["fecha_corte", "entidad"], ["x"]]}),
    )
    layouts_df = mexico.detect_result_layouts(cells_df)
    assert_rows(
        mexico.parse_results(cells_df, layouts_df).drop("file_path", "row_no"),
        [
            (
                "01/04/2025",
                date(2025, 4, 1),
                2025,
                2,
                "Andes",
                None,
                "Primas",
                "Daños",
                999.0,
                None,
            )
        ],
    )
    assert_rows(
        mexico.find_result_rejects(cells_df, layouts_df),
        [("d/mx_results/b", "missing_columns", "descripcion, operacion, importe")],
    )


def test_mexican_balances_fall_back_to_latest_fx_rate(spark):
    sheet = [
        ["FECHA_CORTE", "NOMBRE_CORTO", " ID_NIVEL", "DESCRIPCION", "IMPORTE"],
        ["2023-12-31", "Andes", 100, "Activo", "17.15"],
        ["2012-12-31", "Andes", "999", "Otro", 40.9],
        ["2023-09-30", "Andes", 100, "Activo", 1],
    ]
    cells_df = sheet_cells(
        spark,
        cells("d/provider_balance/SIO 2023.xlsx", {"Balance General": sheet}),
        cells("d/provider_balance/Revision.xlsx", {"Balance General": sheet}),
        cells("d/provider_balance/Balance_General.xlsx", {"Hoja1": sheet}),
    )
    layouts_df = mexico.detect_balance_layouts(cells_df)
    balances_df = mexico.balances(
        cells_df, layouts_df, frame(spark, "account_map", ACCOUNTS)
    )
    assert_rows(
        balances_df.select("anio", "cuenta_code", "fx_rate", "valor"),
        [(2023, "total_assets", 17.15, 1e6), (2012, None, 20.45, 2e6)],
    )
    assert_rows(
        mexico.find_balance_rejects(cells_df, layouts_df).select("file_path"),
        [("d/provider_balance/Balance_General.xlsx",)],
    )


def test_peruvian_statements_resolve_company_names_and_stop_at_first_footnote(spark):
    sheet = {
        **TITLE_ROW,
        4: [None, "Activo", "Andes 1/", None, None, None, None, "Sur"],
        5: [None, "MN", "ME", "TOTAL", "MN", "ME", "TOTAL", "MN", "ME", "Total"],
        6: [" Caja ", 1, "2", 3, 9, 9, 9],
        7: ["Sin cifras"],
        8: ["1/ Nota"],
        9: ["Debajo", 5, 5, 5],
    }
    cells_df = sheet_cells(spark, cells("d/pe_statements/a", {"P001": sheet}))
    statements_df = peru.statements(cells_df, peru.statement_layouts(cells_df)).select(
        "empresa", "cuenta", "mn", "me", "total"
    )
    assert_rows(
        statements_df,
        [("Andes", "Caja", 1.0, 2.0, 3.0), ("Andes", "Sin cifras", None, None, None)],
    )


def test_peruvian_first_level_heading_resets_second_level_heading(spark):
    body = [
        ["Suelta", 1],
        ["RAMOS DE VIDA", None, 50],
        ["Seguros de Vida"],
        ["Primas", 2, 9, 9],
        ["TOTAL"],
        ["Primas", "3"],
    ]
    sheet = {
        **TITLE_ROW,
        4: [None, "Andes", "Total", "Sur (2)"],
        **dict(enumerate([*body, ["* Nota"], ["Primas", 4]], 5)),
    }
    cells_df = sheet_cells(
        spark,
        cells("d/pe_premiums/a", {"P008": sheet}),
        cells("d/pe_premiums/b", {"P007": TITLE_ROW}),
    )
    premiums_df = peru.parse_premiums(cells_df, peru.detect_premium_layouts(cells_df))
    expected = [
        (None, None, 1.0),
        ("RAMOS DE VIDA", "Seguros de Vida", 2.0),
        ("TOTAL", None, 3.0),
    ]
    assert_rows(premiums_df.select("lob_l1", "lob_l2", "valor"), expected)
    assert_rows(
        peru.find_premium_rejects(cells_df),
        [("d/pe_premiums/b", "missing_sheet", "P008")],
    )

    ledger_df = regulators.from_peru(premiums_df, frame(spark, "account_map", ACCOUNTS))
    assert_rows(
        ledger_df.select("lob_l1_en", "lob_l2_en", "is_total_lob", "cuenta_code"),
        [
            ("Total Portfolio", None, None, "Suelta"),
            ("Life", "Life Insurance", False, "Primas"),
            ("Total Portfolio", None, True, "Primas"),
        ],
    )
