"""Test queries and load summaries against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from primaledger.jobs import ledger as ledger_jobs
from primaledger.jobs import provider as provider_jobs
from primaledger.jobs import regulators as regulator_jobs
from primaledger.plans import ledger, monitoring, provider, questions
from primaledger.sinks.warehouse import Warehouse
from primaledger.sources.folders import TableFolder
from tests.builders import (
    cells,
    make_chilean_workbook,
    make_landed_rows,
    make_table_folder,
    xlsx,
)
from tests.compare import assert_rows

END_2014 = date(2014, 12, 31)
MID_2024 = date(2024, 6, 30)
END_2024 = date(2024, 12, 31)
END_2025 = date(2025, 12, 31)
OPERATING_PROFIT_LABEL = "Utilidad (Pérdida) de la Operación"
TITLE_ROW = {1: ["Al 31 de diciembre de 2025"]}


def make_mexican_row(importe: float, cutoff_date: date = END_2024, **overrides) -> dict:
    line_of_business = {
        "operacion_original": "Vida",
        "lob_level_1_en": "Life",
        "lob_level_1_es": "Vida",
        "is_total": False,
    }
    concept = {
        "descripcion_original": "Primas",
        "business_concept_code": "direct_business",
        "business_concept_en": "D",
    }
    filing = {
        "entidad": "Maya",
        "fecha_corte": cutoff_date,
        "anio_corte": cutoff_date.year,
        "importe": importe,
    }
    return filing | line_of_business | concept | overrides


def make_provider_row(
    row_no: int, cuenta: str | None, valor: str = "1", **overrides
) -> dict:
    file_metadata = {
        "file_path": "d/provider_income/Chile 24.xlsx",
        "feed": "provider_income",
        "row_no": row_no,
    }
    defaults = {
        "pais": "Chile",
        "empresa": "Peñón",
        "periodo": "dic 2024",
        "anio": "2024",
        "ramo": "SUMA TODOS",
    }
    return file_metadata | defaults | {"cuenta": cuenta, "valor": valor} | overrides


BALANCE_OVERRIDES = {
    "file_path": "d/provider_balance/Chile BG 24.xlsx",
    "feed": "provider_balance",
}
PROFIT_OVERRIDES = {
    "descripcion_original": OPERATING_PROFIT_LABEL,
    "business_concept_code": None,
}
TABLES = {
    "mx_income": [
        make_mexican_row(20.37e6),
        make_mexican_row(20.37e6),
        make_mexican_row(0.0),
        make_mexican_row(7.0, END_2014),
        make_mexican_row(
            2037.0,
            operacion_original="CARTERA TOTAL",
            lob_level_1_en=None,
            lob_level_1_es=None,
            is_total=True,
        ),
        make_mexican_row(1.0, operacion_original="Vida Total"),
        make_mexican_row(2.0, operacion_original=None),
        make_mexican_row(3.0, lob_level_2_en="Group"),
        make_mexican_row(4.0, MID_2024),
        make_mexican_row(1.5, MID_2024, **PROFIT_OVERRIDES),
        make_mexican_row(
            2.504, MID_2024, **PROFIT_OVERRIDES, operacion_original="Vida Total"
        ),
        make_mexican_row(
            -6.0, **PROFIT_OVERRIDES, entidad="Sol", lob_group_global="P&C"
        ),
        make_mexican_row(9.0, MID_2024, **PROFIT_OVERRIDES, entidad="Otra"),
    ],
    "provider_rows": [
        make_provider_row(1, " Primas ", "1,000.5"),
        make_provider_row(2, "Primas", "2"),
        make_provider_row(3, "Primas", "50", periodo="jun 2024"),
        make_provider_row(4, "Primas", "(50)"),
        make_provider_row(5, "Varios"),
        make_provider_row(6, "Varios ", empresa=" PENON"),
        make_provider_row(7, "Ajustes", empresa=" PENON"),
        make_provider_row(8, None, empresa=" "),
        make_provider_row(
            1, "Activo", **BALANCE_OVERRIDES, empresa="Quelvarán de Seguros"
        ),
        make_provider_row(
            2, "ACTIVO", **BALANCE_OVERRIDES, empresa="Seguros  Quelvaran S.A."
        ),
    ],
    "sheet_cells": [
        *cells(
            "d/provider_income/Chile 24.xlsx", {"Cotización": [["dic 2024", "900,0"]]}
        ),
        *make_chilean_workbook("cmf_fecu_sg_2025Q4.xls", 2),
        *cells(
            "d/pe_premiums/a",
            {
                "P008": {
                    **TITLE_ROW,
                    4: [None, "Inca", "Sur"],
                    5: ["Autos", 8, 9],
                    6: ["Robo", 1],
                }
            },
        ),
        *cells(
            "d/pe_statements/a",
            {
                "P001": {
                    **TITLE_ROW,
                    4: [None, "Inca"],
                    5: [*"abc", "TOTAL"],
                    6: ["Caja"],
                }
            },
        ),
        *cells(
            "d/ar_statements/a",
            {"Indice": TITLE_ROW, "EDR": {3: ["N°", *"abcd"], 4: [1, "A", "Sur", 4]}},
        ),
        *cells(
            "d/mx_results/a",
            {
                "s": [
                    ["fecha_corte", "entidad", "descripcion", "operacion", "importe"],
                    ["x"],
                ]
            },
        ),
    ],
    "landed_files": make_landed_rows(
        {
            "d/mx_policies/a.xlsx": xlsx(
                {
                    "s": [
                        [
                            "FECHA_CORTE",
                            "DESC_ENTIDADFEDERATIVA",
                            "DESC_RAMO",
                            "NUM_ASEG_VIG",
                            "NUM_SIN",
                        ],
                        *[["x"]] * 3,
                    ]
                }
            )
        }
    ),
    "ar_balances": [
        ("f", line_no, "7", "Sur", quarter, "1", "Incendio", amount, account)
        for line_no, quarter, amount, account in [
            (1, "2025-01-01", "5", "1.1"),
            (2, "2025-01-01", "6", "1.1"),
            (3, "2025-04-01", "7", "1.1"),
            (4, "2025-04-01", "8", "9.9"),
        ]
    ],
    "co_filings": [
        {
            "a_o": "2025",
            "mes": "2",
            "nombre_entidad": "13-01 Caribe",
            "nombre_subcuenta": "PRIMAS",
            "soat": "5",
        },
        {
            "a_o": "?",
            "nombre_entidad": "Llanos",
            "nombre_subcuenta": "PRIMAS",
            "soat": "1",
            "salud_mes": "2",
        },
    ],
    "ec_ranking": [
        {
            "expediente": 1,
            "anio": 2024,
            "ciiu_n6": "K6511.01",
            "activos": 5.0,
            "roe": 0.1,
        },
        {"expediente": 1, "anio": 2025, "ciiu_n6": "K6511.01", "activos": 6.0},
        {"expediente": 2, "anio": 2025, "ciiu_n6": "A0111.11", "activos": 7.0},
    ],
    "account_map": [
        ("provider_income", "PRIMAS", "gross_premiums", "g", "e"),
        ("provider_balance", "Activo", "total_assets", "g", "e"),
        ("cl", "5.31.11.10", "gross_premiums", "g", "e"),
        ("ar", "1.1", "gross_premiums", "g", "e"),
        ("co", "PRIMAS", "gross_premiums", "g", "e"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return make_table_folder(spark, tmp_path_factory.mktemp("worked"), **TABLES).path


def test_ledger_includes_mexico_level_1_december_rows_unchanged(spark, folder):
    columns = ("empresa", "anio", "lob_l1_en", "lob_l1_es", "cuenta_code", "valor")
    assert_rows(
        ledger.gold_mx(spark, folder).select(*columns),
        [
            *(
                ("Maya", 2024, "Life", "Vida", "direct_business", amount)
                for amount in (20.37e6, 20.37e6, 0.0)
            ),
            ("Maya", 2014, "Life", "Vida", "direct_business", 7.0),
            ("Maya", 2024, "Total Portfolio", "Total", "direct_business", 2037.0),
            ("Sol", 2024, "P&C", "Vida", None, -6.0),
        ],
    )


def test_mexico_income_maps_direct_business_to_gross_premiums_and_drops_years_without_fx_rate(
    spark, folder
):
    premiums = (2024, "gross_premiums", "Gross Written Premiums (Direct)", 20.37)
    columns = (
        "anio",
        "cuenta_code",
        "cuenta_en",
        "fx_rate",
        "lob_l1_en",
        "valor_local",
        "valor_usd",
        "valor_mm_usd",
    )
    assert_rows(
        provider.mx_income_annual(spark, folder).select(*columns),
        [
            (*premiums, "Life", 40.74e6, 2e6, 2.0),
            (*premiums, "Total Portfolio", 2037.0, 100.0, 0.0001),
        ],
    )


def test_income_view_sums_december_rows_in_usd_and_converts_at_file_fx_rate(
    spark, folder
):
    columns = (
        "pais",
        "empresa",
        "is_total_lob",
        "valor_usd",
        "valor_local",
        "moneda_local",
        "periodo_fin",
    )
    assert_rows(
        provider.provider_income_annual(spark, folder).select(*columns),
        [
            ("CL", "Peñón", True, 1_002_500.0, 902_250_000.0, "CLP", END_2024),
            ("MX", "Maya", False, 2e6, 40.74e6, "MXN", END_2024),
            ("MX", "Maya", True, 100.0, 2037.0, "MXN", END_2024),
        ],
    )


def test_coverage_aggregates_by_country_and_year(spark, folder):
    assert_rows(
        ledger.gold_coverage(spark, folder),
        [
            ("AR", 2025, 2, 1, 1, 1, 2, date(2025, 3, 31), date(2025, 6, 30), "ARS"),
            ("CL", 2025, 2, 2, 1, 1, 1, END_2025, END_2025, "CLP"),
            ("CO", 2025, 1, 1, 1, 1, 1, date(2025, 2, 1), date(2025, 2, 1), "COP"),
            ("CO", None, 2, 1, 1, 2, 0, None, None, "COP"),
            ("MX", 2014, 1, 1, 1, 1, 1, END_2014, END_2014, "MXN"),
            ("MX", 2024, 5, 2, 1, 3, 1, END_2024, END_2024, "MXN"),
            ("PE", 2025, 3, 2, 2, 1, 1, END_2025, END_2025, "PEN"),
        ],
    )


def test_label_mapping_is_case_insensitive_for_income_and_case_sensitive_for_balances(
    spark, folder
):
    assert_rows(
        monitoring.mapping_coverage(spark, folder),
        [
            ("provider_income", "CL", 2024, 2, 4, 2),
            ("provider_balance", "CL", 2024, 1, 1, 1),
        ],
    )
    assert_rows(
        monitoring.top_unmapped_labels(spark, folder),
        [
            ("provider_income", 1, "Varios", 2),
            ("provider_income", 2, "Ajustes", 1),
            ("provider_balance", 1, "ACTIVO", 1),
        ],
    )


def test_company_name_variants_are_grouped_and_ties_use_first_spelling(spark, folder):
    assert_rows(
        monitoring.company_name_variants(spark, folder),
        [
            ("penon", "Peñón", 2, 7),
            ("seguros quelvaran s.a.", "Quelvarán de Seguros", 2, 2),
        ],
    )


def test_compare_entities_sums_profit_across_operations_per_date(spark, folder):
    comparison_df = questions.compare_entities(spark, folder, ["Maya", "Sol"], 2024)
    assert_rows(comparison_df, [(MID_2024, "Maya", 4.0), (END_2024, "Sol", -6.0)])


@pytest.mark.parametrize(
    "job, expected",
    [
        (regulator_jobs.load_ar_statements, [(2,)]),
        (
            regulator_jobs.load_ar_balances,
            [("P&C", 3, 1, 2, 1, 2), (None, 3, 1, 2, 1, 2)],
        ),
        (regulator_jobs.load_cl_statements, [(2, 2, 1, 1, END_2025, END_2025)]),
        (
            regulator_jobs.load_co_filings,
            [(2, 2, date(2025, 2, 1), date(2025, 2, 1), 63, [])],
        ),
        (
            regulator_jobs.load_co_lines,
            [("P&C", 2, 2, 1, *[date(2025, 2, 1)] * 2), ("A&H", 1, 1, 1, None, None)],
        ),
        (regulator_jobs.load_ec_ranking, [(3, 1, 2, 2)]),
        (regulator_jobs.load_mx_policies, [(3,)]),
        (regulator_jobs.load_mx_results, [(1,)]),
        (regulator_jobs.load_pe_statements, [(1,)]),
        (regulator_jobs.load_pe_premiums, [(2025, 3, 2)]),
        (
            provider_jobs.load_income,
            [(pais, 6, 1, 2024, 2024, 2, 4) for pais in ("CL", None)],
        ),
        (
            provider_jobs.load_balances,
            [(pais, 2, 1, 2024, 2024, 1, 1) for pais in ("CL", None)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_load_summaries(spark, folder, job, expected):
    assert_rows(
        job(TableFolder(spark, folder), Warehouse.preview(spark)).summary, expected
    )


def test_empty_feed_does_not_block_other_loads_or_ledger_build(
    spark, tmp_path, warehouse
):
    source = make_table_folder(
        spark,
        tmp_path,
        sheet_cells=make_chilean_workbook("a", 2),
        account_map=TABLES["account_map"],
    )
    ledger_result = ledger_jobs.build_ledger(source, warehouse)
    assert_rows(
        ledger_result.summary, [("CL", 2, 2, 1, 1, 1, END_2025, END_2025, "CLP")]
    )
    append_result = regulator_jobs.load_workbooks(
        source, warehouse, ["cl_statements", "pe_premiums"], "append"
    )
    assert_rows(append_result.summary, [("cl_statements", 2, 4), ("pe_premiums", 0, 0)])
