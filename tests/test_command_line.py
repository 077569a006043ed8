"""End-to-end CLI tests that run jobs against a folder of real XLSX, CSV and JSON files."""

import inspect
import json
import uuid
from datetime import date

import pytest

from primaledger import cli
from primaledger.sources.schemas import AR_BALANCE_COLUMNS, CO_IDENTIFIERS
from tests.builders import add_part, write_payloads, xlsx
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
    "Moneda",
]
EXCHANGE_RATE_SHEET = {"Cotización": [["dic 2025", "900,5"]]}
TITLE_ROW = {1: ["Al 31 de diciembre de 2025"]}
COLOMBIAN_CSV = f"Año,{','.join(CO_IDENTIFIERS[1:])},Soat,Ramo Nuevo\n2025,12,,,13-01 Caribe,,,,PRIMAS,6,1"
ACCOUNTS = [
    *(
        (vocabulary, "PRIMAS", "gross_premiums", "g", "e")
        for vocabulary in ("provider_income", "full_income", "co", "pe")
    ),
    *(
        (vocabulary, "1.1.1.1", "gross_premiums", "g", "e")
        for vocabulary in ("ar", "cl")
    ),
    ("provider_balance", "Activo", "total_assets", "g", "e"),
]


def build_provider_workbook(account: str, amounts: dict, **extra_sheets) -> bytes:
    rows = [
        ["Chile", "Andes", 17, account, "dic 2025", 2025, line, amount, "Miles"]
        for line, amount in amounts.items()
    ]
    return xlsx({"Columnas": [HEADER, *rows], **extra_sheets})


FILES = {
    "d 1/provider_income/Chile 25.xlsx": build_provider_workbook(
        "Primas",
        {"SUMA TODOS": 12_000_000.5, "SALUD": "12,000,000.5"},
        **EXCHANGE_RATE_SHEET,
    ),
    "d 1/provider_income/Peru 25.xlsx": b"<html>A made-up error page</html>",
    "d 1/provider_balance/Chile BG 25.xlsx": build_provider_workbook(
        "Activo", {"SUMA TODOS": 9000}
    ),
    "d 1/full_income/Chile ER 25.xlsx": build_provider_workbook(
        "Primas", {"TOTALES": 12_000_000.5}
    ),
    "d 1/group_config/grupos.json": json.dumps({"CL": {"Andes": "Antiguo"}}).encode(),
    "d [2]/group_config/grupos.json": json.dumps(
        {"CL": {"Andes": "Cordillera"}}
    ).encode(),
    "d 1/ar_balances/q4.csv": f"{','.join(AR_BALANCE_COLUMNS)}\n7,Ñandú,2025-10-01,1,Vida,5,1.1.1.1,Primas".encode(
        "latin-1"
    ),
    "d 1/ar_balances/page.csv": b"<html>A made-up error page</html>",
    "d 1/co_filings/12.csv": COLOMBIAN_CSV.encode("utf-8-sig"),
    "d 1/cl_statements/cmf_fecu_sg_2025Q4.xls": xlsx(
        {"H": {5: [*"abcd", "1.1.1.1 Prima"], 6: ["12 / 2025", "1-9", "Andes", "T", 7]}}
    ),
    "d 1/pe_premiums/S-345-di2025.XLS": xlsx(
        {"P008": {**TITLE_ROW, 4: [None, "Inca"], 5: ["PRIMAS", 8]}}
    ),
    "d 1/pe_statements/dic.xlsx": xlsx(
        {
            "P001": {
                **TITLE_ROW,
                4: [None, "Inca"],
                5: [None, "MN", "ME", "TOTAL"],
                6: ["Caja", 1, 2, 3],
            }
        }
    ),
    "d 1/ar_statements/dic.xlsx": xlsx(
        {
            "Indice": TITLE_ROW,
            "EDR": {3: ["N°", "NJ", "Nombre", "Primas"], 4: [1, "A", "Ñandú", 4]},
        }
    ),
    "d 1/mx_results/q4.xlsx": xlsx(
        {
            "s": [
                ["fecha_corte", "entidad", "descripcion", "operacion", "importe"],
                [date(2025, 12, 31), "Maya", "Primas", "Vida", 1.239],
            ]
        }
    ),
    "d 1/ec_ranking/a.csv": b"expediente,anio,ciiu_n6,nueva_cifra,texto\n1,2025,K6511.00,2.5,x\n2,2025,A0111.11,3,y",
    "d 1/ec_directory/directorio.csv": b'expediente,ruc,nombre,provincia\n1,0990,"Quito, S.A.",Pichincha',
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a job on the landed files with the default path options it accepts, and return its stdout."""
    write_payloads(tmp_path / "landing", FILES)
    account_map_lines = [
        "vocabulary,source_key,cuenta_code,cuenta_group,cuenta_en",
        *map(",".join, ACCOUNTS),
    ]
    (tmp_path / "landing" / "account_map.csv").write_text(
        "\r\n".join(account_map_lines)
    )
    add_part(tmp_path / "landing", "mx_income", [])

    def run_job(job: str, *options: str, status: int = 0) -> str:
        default_args = {
            "source": ["--source", tmp_path / "landing", "--landed"],
            "target": ["--target", tmp_path / "warehouse", "--schema", run_job.schema],
            "loaded": ["--loaded", tmp_path / "warehouse", "--schema", run_job.schema],
            "output": ["--output", tmp_path / "output"],
            "report": ["--report", tmp_path / "output"],
        }
        path_args = [
            str(arg)
            for name in inspect.signature(cli.JOBS[job]).parameters
            for arg in default_args.get(name, [])
        ]
        assert cli.main([job, *path_args, *options]) == status
        return capsys.readouterr().out

    run_job.schema = f"cli_{uuid.uuid4().hex}"
    return run_job


def test_builds_ledger_from_regulator_files(spark, run):
    run("publish-ledger", status=1)
    assert "page.csv" in run("load-ar-balances")
    for job in (
        "load-cl-statements",
        "load-co-lines",
        "load-pe-premiums",
        "publish-ledger",
        "publish-ledger-detail",
    ):
        run(job)
    assert_rows(
        spark.table(f"{run.schema}.vw_ledger_detail").select(
            "empresa", "periodo_label", "valor"
        ),
        [
            ("Ñandú", "2025-Q4", 5.0),
            ("Caribe", "2025-12", 6.0),
            ("Andes", "2025-Q4", 7.0),
            ("Inca", "2025", 8.0),
        ],
    )


def test_builds_and_audits_report_from_provider_files(spark, run, tmp_path):
    assert "d 1/provider_income/Peru 25.xlsx" in run(
        "build-annual-ledger", "--countries", "CL"
    )
    columns = spark.table(f"{run.schema}.vw_balance_cl").columns
    run.schema += "_later"
    assert (
        cli.main(
            [
                "refresh-views",
                "--target",
                str(tmp_path / "warehouse"),
                "--schema",
                run.schema,
            ]
        )
        == 0
    )
    assert spark.table(f"{run.schema}.vw_balance_cl").columns == columns
    assert_rows(
        spark.table(f"{run.schema}.vw_balance_cl").select(
            "id_empresa", "valor_mm_usd", "fx_rate"
        ),
        [("17", 9.0, 900.5)],
    )
    assert "Cordillera" in run("publish-report", "--year", "2025")
    run("audit-report")
    (audit_path,) = (tmp_path / "output" / "report_audit").glob("*.json")
    checks = {
        check["category"]: check
        for check in json.loads(audit_path.read_text())["checks"]
    }
    assert (
        checks["gwp_market"]["published_value"],
        checks["gwp_market"]["status"],
    ) == (12000.0005, "PASS")


def test_no_report_is_written_if_a_country_has_no_full_income_file(
    spark, run, tmp_path, caplog
):
    run("build-report", "--year", "2025", status=1)
    assert (
        "No readable full income file for AR, CO, EC, PE" in caplog.text
        and not (tmp_path / "output").exists()
    )
    rejects_df = spark.table(f"{run.schema}.full_income_rejects").select(
        "reason", "detail"
    )
    assert_rows(
        rejects_df,
        [("missing_country", country) for country in ("AR", "CO", "EC", "PE")],
    )


@pytest.mark.parametrize(
    "job, table, columns, expected",
    [
        (
            "load-ec-ranking",
            "scvs_ranking",
            "ruc, nombre, cuenta, valor",
            [("0990", "Quito, S.A.", "nueva_cifra", 2.5)],
        ),
        ("load-pe-statements", "sbs_s203", "empresa, total", [("Inca", 3.0)]),
        (
            "load-ar-statements",
            "ssn_estados_patrimoniales",
            "hoja, valor",
            [("estado_resultados", 4.0)],
        ),
        (
            "load-co-filings",
            "sfc_formato_290",
            "periodo, soat, total",
            [(date(2025, 12, 1), 6.0, None)],
        ),
        (
            "follow-ar-balances",
            "ssn_balances_current",
            "file_path, importe",
            [("d 1/ar_balances/q4.csv", 5.0)],
        ),
        ("follow-co-totals", "sfc_annual_current", "empresa, valor", [("Caribe", 6.0)]),
        ("unpack-ar-balances", "ar_balances", "encoding", [("latin-1",)]),
        ("unpack-co-fields", "co_fields", "column_name", [("soat",), ("ramo_nuevo",)]),
        ("unpack-group-maps", "insurer_groups", "grupo", [("Cordillera",)]),
        ("unpack-provider-sheets", "provider_rows", "count(*)", [(4,)]),
        (
            "unpack-workbooks --sheets Cotización",
            "sheet_cells",
            "cell_text",
            [("dic 2025",), ("900,5",)],
        ),
        (
            "unpack-workbooks",
            "sheet_cells_rejects",
            "file_path",
            [("d 1/provider_income/Peru 25.xlsx",)],
        ),
        (
            "load-provider-income",
            "provider_income_rejects",
            "reason",
            [("unreadable",)],
        ),
        (
            "validate-payloads",
            "payload_rejects",
            "reason",
            [("too_small",), ("too_small",)],
        ),
        (
            "backfill-cl --as-of 2026-01-15 --min-companies 1",
            "cl_backfill_cells",
            "count(*)",
            [(10,)],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) and "-" in value else "",
)
def test_job_writes_expected_rows(spark, run, job, table, columns, expected):
    run(*job.split())
    assert_rows(spark.sql(f"SELECT {columns} FROM {run.schema}.{table}"), expected)


def test_prints_query_and_check_results(run):
    run("load-mx-results")
    assert "|Maya   |2025-12-31 |1.24" in run(
        "ask", "--question", "latest", "--concept", "Primas", "--entities", "Maya"
    )
    run("ask", "--question", "compare", status=1)
    assert "restore 1" in run(
        "table-restore", "--table", "estado_resultados", "--version", "1"
    )
    assert "cmf_fecu_sv_2025Q4.xls" in run(
        "monitor", "--check", "missing", "--as-of", "2026-01-15"
    )
    assert "900.5" in run("check-provider-rates")


def test_missing_input_logs_error_instead_of_raising(spark, tmp_path, caplog):
    for flags, message in (
        ([], "There is no table ec_ranking"),
        (["--landed"], "Nothing has landed"),
    ):
        assert (
            cli.main(
                [
                    "extract-ec-insurers",
                    "--source",
                    str(tmp_path),
                    *flags,
                    "--output",
                    str(tmp_path),
                ]
            )
            == 1
        )
        assert message in caplog.text


def test_every_job_parameter_is_cli_option_or_dataframe():
    for job in cli.JOBS.values():
        for name, parameter in inspect.signature(job).parameters.items():
            assert name in cli.OPTIONS or "DataFrame" in str(parameter.annotation), (
                job.__name__,
                name,
            )
