from datetime import date

from primaledger.feeds import full_income, provider
from primaledger.ledger import annual
from tests.builders import cells, frame, make_landed_rows
from tests.compare import assert_rows

ACCOUNTS = [
    ("provider_income", "PRIMAS", "gross_premiums", "Premium Flow", "Premiums"),
    ("provider_balance", "Activo", "total_assets", "Assets", "Assets"),
    ("full_income", "PRIMAS", "gross_premiums", "Premium Flow", "Premiums"),
]


def row(path: str, row_no: int = 1, **overrides) -> dict:
    defaults = {
        "pais": "Chile",
        "empresa": "Andes",
        "periodo": "dic 2024",
        "anio": "2024",
        "valor": "8",
    }
    return {
        "file_path": path,
        "feed": path.split("/")[1],
        "row_no": row_no,
        **defaults,
        **overrides,
    }


def make_rate_sheet_cells(path: str, rate) -> list[tuple]:
    return cells(
        path, {"Cotización": [["nov 2024", 99], ["Dic 2024", rate], ["dic 2023", 77]]}
    )


def compute_file_rates(spark, rows, *sheets):
    status_df = provider.get_file_status(frame(spark, "provider_rows", rows))
    return provider.with_fx_rates(
        status_df,
        frame(spark, "sheet_cells", [cell for sheet in sheets for cell in sheet]),
    )


def test_file_country_comes_from_first_usable_row(spark):
    rows = [
        row("d/provider_income/a", 1, pais="Chile", valor="1e3"),
        row("d/provider_income/a", 2, pais=" Republica de Colombia"),
        row("d/provider_income/a", 3, pais="Peru"),
        row("d/provider_income/b", 1, pais="Perú"),
        row("d/provider_income/c", 1, pais=None),
        row("d/provider_income/c", 2),
        row("d/provider_income/d", 1, periodo="nov 2024"),
    ]
    status_df = provider.get_file_status(frame(spark, "provider_rows", rows)).select(
        "n_usable", "status", "pais", "moneda_local"
    )
    unknown_country = ("unknown_country", None, None)
    assert_rows(
        status_df,
        [
            (2, "accepted", "CO", "COP"),
            (1, *unknown_country),
            (2, *unknown_country),
            (0, "no_december", None, None),
        ],
    )


def test_fx_rates_come_from_own_sheet_or_sibling_file_in_same_delivery(spark):
    expected = {
        "d/provider_income/Peru 24.xlsx": ("Peru", 3.75, False),
        "d/provider_income/Peru 23.xlsx": ("Peru", 1.0, True),
        "d/provider_income/Ecuador 24.xlsx": ("Ecuador", 1.0, False),
        "d/provider_balance/Argentina BG 24.xlsx": ("Argentina", 0.0, False),
        "d/provider_balance/Colombia BG 24.xlsx": ("Colombia", 4400.0, False),
        "d/provider_balance/Colombia BG 23.xlsx": ("Colombia", 3900.0, False),
        "e/provider_balance/Colombia BG 24.xlsx": ("Colombia", 1.0, True),
    }
    sheet_rates = {
        "d/provider_income/Peru 24.xlsx": "3,75",
        "d/provider_income/Peru 23.xlsx": "s/d",
        "d/provider_income/Ecuador 24.xlsx": 25000,
        "d/provider_balance/Argentina BG 24.xlsx": 0,
        "d/provider_income/Colombia 24.xlsx": 1,
        "d/provider_income/Colombia SUPER 24.xlsx": 4400,
        "d/provider_income/Colombia 23.xlsx": 3900,
        "d/provider_income/Colombia SUPER 23.xlsx": 3800,
        "e/provider_balance/Colombia BG 24.xlsx": 5,
    }
    rows = [row(path, pais=country) for path, (country, *_) in expected.items()]
    rates_df = compute_file_rates(
        spark, rows, *(make_rate_sheet_cells(*entry) for entry in sheet_rates.items())
    )
    assert_rows(
        rates_df.select("file_path", "fx_rate", "defaulted"),
        [(path, *rest) for path, (_, *rest) in expected.items()],
    )
    assert_rows(
        provider.find_rate_warnings(rates_df).drop("file_path"),
        [("defaulted_rate", "PE"), ("defaulted_rate", "CO"), ("zero_rate", "AR")],
    )


def test_first_unit_in_balance_file_applies_to_all_rows(spark):
    dollars_path = "d/provider_balance/Peru BG 23.xlsx"
    millions_path = "d/provider_balance/Peru BG 24.xlsx"
    rows = [
        row(dollars_path, pais="Peru", valor="2", cuenta="ACTIVO"),
        row(millions_path, 1, pais="Peru", cuenta=" Activo"),
        row(millions_path, 2, cuenta="Activo", valor="16", moneda="MILLONES de soles"),
        row(millions_path, 3, cuenta="Activo", valor="0", moneda="Miles de Dólares"),
    ]
    rates_df = compute_file_rates(
        spark,
        rows,
        make_rate_sheet_cells(dollars_path, 4),
        make_rate_sheet_cells(millions_path, 4),
    )
    ledger_df = provider.build_feed_ledger(
        frame(spark, "provider_rows", rows),
        rates_df,
        frame(spark, "account_map", ACCOUNTS),
        provider.BALANCE_FEED,
    )
    expected_assets = [
        ("total_assets", amount * 1e6 / 4, amount * 1e6) for amount in (8, 16, 0)
    ]
    assert_rows(
        ledger_df.select("cuenta_code", "valor", "valor_local"),
        [(None, 2e3, 8e3), *expected_assets],
    )
    assert_rows(
        annual.build_balance(ledger_df).select(
            "valor_mm_usd", "valor_mm_local", "n_empresas"
        ),
        [(3.0, 12.0, 1)],
    )


def test_annual_view_combines_wide_and_long_statements(spark):
    wide_sheet = {
        0: [None, None, "Pampa", " ", "Sur", "Pampa"],
        1: [None, None, "DIC 2024", "dic 2024", "dic-2024", "dic 2024"],
        4: ["1", " Primas ", 5, 6, 7, 8],
        5: ["2", "Vacía"],
    }
    sheet_cells = [
        *cells("d/full_income/Argentina ER 24.xlsx", {"Cuadros": wide_sheet}),
        *cells("d/full_income/copia.xlsx", {"Cuadros": wide_sheet}),
    ]
    long_fields = {
        "codigo": "1",
        "cuenta": "primas",
        "ramo": "TOTALES",
        "pais": "Ecuador",
    }
    rows = [
        row("d/full_income/Chile ER 25.xlsx", **long_fields, valor="9"),
        row("d/full_income/Chile ER 24.xlsx", **long_fields, valor="3"),
    ]
    statements_df = full_income.deduplicate_statements(
        full_income.parse_all_rows(
            frame(spark, "provider_rows", rows),
            frame(spark, "sheet_cells", sheet_cells),
        )
    )
    assert_rows(
        statements_df.select("pais", "cuenta", "valor"),
        [("AR", "1", 5.0), ("AR", "2", None), ("CL", "1", 3.0)],
    )

    mx_defaults = {
        "entidad": "Maya",
        "operacion_original": "Vida",
        "business_concept_code": "direct_business",
        "importe": 2037.0,
    }
    mx_income = [
        {**mx_defaults, "fecha_corte": date(2024, 12, 31), "anio_corte": 2024},
        {
            **mx_defaults,
            "fecha_corte": date(2024, 12, 31),
            "anio_corte": 2024,
            "operacion_original": "Vida Total",
        },
        {**mx_defaults, "fecha_corte": date(2024, 9, 30), "anio_corte": 2024},
        {**mx_defaults, "fecha_corte": date(2014, 12, 31), "anio_corte": 2014},
    ]
    annual_df = annual.full_income(
        statements_df,
        frame(spark, "account_map", ACCOUNTS),
        frame(spark, "mx_income", mx_income),
    )
    assert_rows(
        annual_df.select("regulador", "cuenta_code", "valor_usd", "fx_rate"),
        [
            ("SSN", "gross_premiums", 5e3, 1.0),
            ("CMF", "gross_premiums", 3e3, 1.0),
            ("CNSF", "gross_premiums", 100.0, 20.37),
        ],
    )


def test_files_are_routed_by_feed_and_file_name(spark):
    expected = {
        "d/full_income/Argentina ER 24.xlsx": ("wide", "AR"),
        "d/full_income/Peru ER 24.xlsx": ("long", "PE"),
        "d/full_income/Peru ER 2024.xlsx": ("ignored", None),
        "d/provider_income/Peru ER 24.xlsx": ("income", None),
        "d/provider_balance/BALANCE_GENERAL.xlsx": ("mx_balance", "MX"),
        "d/provider_balance/Revision.xlsx": ("balance", None),
        "d/provider_balance/SIO.XLSX": ("ignored", None),
    }
    routes_df = provider.route_files(
        frame(spark, "landed_files", make_landed_rows(dict.fromkeys(expected, b"")))
    )
    assert_rows(
        routes_df.select("file_path", "route", "pais"),
        [(path, *route) for path, route in expected.items()],
    )
