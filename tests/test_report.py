import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.indicators import extracts
from primaledger.jobs import report as jobs
from primaledger.plans.report import market_report_document
from primaledger.report import audit, news, reading
from primaledger.sources.folders import TableFolder
from tests.builders import frame, make_ledger_rows, make_table_folder
from tests.compare import assert_rows

FETCHED_AT = datetime(2026, 8, 11)


def company(
    name: str, premiums: float, pais: str = "CL", anio: int = 2025
) -> list[dict]:
    """Build a company's ledger rows with matching values in both income sources."""
    income = {
        "gross_premiums": premiums,
        "net_retained_premiums": premiums / 2,
        "claims_incurred": premiums / 3,
    }
    country_year = {"pais": pais, "anio": anio}
    return [
        *make_ledger_rows(
            name, "full_income", **country_year, **income, technical_profit_loss=1
        ),
        *make_ledger_rows(
            name, "income", **country_year, **income, technical_profit_loss=1
        ),
        *make_ledger_rows(name, "income", **country_year, **income, line="Life"),
        *make_ledger_rows(name, "balance", **country_year, total_assets=premiums * 2),
    ]


def link(text: str, attributes: str, url: str = f"{news.SITE}/nota/1") -> str:
    return f'<a href="{url}?new=1" target="_blank" {attributes}>\n {text} </a>'


def make_article(country: str, headline: str | None = None) -> str:
    """A news item made up for the test."""
    return link(country, 'class="text-dark"') + (
        link(headline, 'style="line-height: 1"') if headline else ""
    )


LEDGER_ROWS = [
    *(row for n in range(1, 6) for row in company(f"C{n}", 10.0 * n)),
    *company("C5", 100.0, anio=2024),
    *company("P", 50.0, pais="PE", anio=2022),
    *company("U", 50.0, pais="UY"),
    *make_ledger_rows(
        "Only by line", "income", pais="EC", line="Life", gross_premiums=5
    ),
]
NEWS_PAGES = [
    (
        1,
        news.KNOWN_ISSUE,
        FETCHED_AT,
        "".join(make_article("Chile", f"Titular {n}") for n in range(3)),
    )
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> TableFolder:
    groups = [("C1", "CL", "G"), ("C2", "CL", "G")]
    return make_table_folder(
        spark,
        tmp_path_factory.mktemp("tables"),
        annual_ledger=LEDGER_ROWS,
        insurer_groups=groups,
        bulletin_pages=NEWS_PAGES,
    )


@pytest.fixture(scope="module")
def output(source, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("report")
    jobs.publish_report(source, str(folder), 2025)
    return folder


def read_single_document(folder: Path) -> dict:
    (file,) = folder.rglob("*.json")
    return json.loads(file.read_text())


def test_report_is_written_as_single_document_even_when_publication_is_blocked(output):
    report = read_single_document(output / jobs.REPORT_NAME)
    assert report["contract_validation"]["errors"] == ["PE: no_gwp_data"]
    assert not report["quality"]["publication_allowed"]
    assert (list(report["country_data"]), list(report["other_markets"])) == (
        ["CL", "PE"],
        ["UY"],
    )
    assert report["metadata"]["fx_rates"]["CL"] == {"2024": 2.0, "2025": 2.0}
    assert len(report["metric_contract"]["metric_catalog"]) == 23
    assert [(c["key"], c["regional_share"]) for c in report["region"]["countries"]] == [
        ("CL", 0.75),
        ("UY", 0.25),
    ]
    assert [
        year["total_gwp_usd_mm"] for year in report["region"]["annual_history"]
    ] == [0, 50, 0, 100, 200]
    assert [a["headline"] for a in report["news"][0]["articles"]] == [
        "Titular 0",
        "Titular 1",
        "Titular 2",
    ]

    chile, peru = report["country_data"].values()
    assert [insurer["name"] for insurer in chile["insurers"]] == [
        "C5",
        "C4",
        "C3",
        "C2",
        "C1",
    ]
    assert [group["name"] for group in chile["grouped_insurers"]] == [
        "C5",
        "C4",
        "C3",
        "G",
    ]
    assert chile["insurers"][0]["lob_breakdown"][0]["gwp_mix"] == 1
    assert (
        chile["market"]["metrics"]["loss_ratio_gross"],
        chile["market"]["metrics"]["roe"],
    ) == (0.666667, None)
    assert chile["annual_history"][1]["market"]["gwp_yoy"] == 0.5
    assert [
        (entry["year"], entry["company"]) for entry in chile["company_history"][:2]
    ] == [(2024, "C5"), (2025, "C5")]
    assert chile["rankings"]["technical_margin"][0] == {
        "rank": 1,
        "name": "C1",
        "value": 0.1,
        "universe": 5,
    }
    assert (
        peru["market"],
        peru["n_insurers"],
        peru["insurers"],
        peru["lob_analysis"]["available"],
    ) == (None, 0, [], False)


def test_document_query_matches_published_report(spark, source, output):
    lines = (
        market_report_document(spark, source.path).orderBy("part", "place").collect()
    )
    published_report = read_single_document(output / jobs.REPORT_NAME)
    published_report["contract"]["generated_at"] = None
    assert json.loads("".join(line.text for line in lines)) == published_report


def test_large_market_report_is_single_document_with_long_lists_split_across_rows(
    spark, tmp_path
):
    # The last name deliberately mimics the document's internal markup.
    names = [f"C{n}" for n in range(2_499)] + [
        '{"@list":"' + "0" * 64 + '"}\n\t{"\u2028'
    ]
    ledger_rows = [
        row
        for n, name in enumerate(names)
        for row in make_ledger_rows(name, gross_premiums=n + 1)
    ]
    summary_df = jobs.publish_report(
        make_table_folder(spark, tmp_path, annual_ledger=ledger_rows),
        str(tmp_path),
        2025,
    ).summary
    assert_rows(
        summary_df.select("n_insurers", "n_listed", "n_groups", "top_group"),
        [(2_500, 60, 2_500, names[-1])],
    )

    chile = read_single_document(tmp_path / jobs.REPORT_NAME)["country_data"]["CL"]
    rankings = [
        chile[section]["gwp_usd_mm"] for section in ("rankings", "grouped_rankings")
    ]
    for entries in (*rankings, chile["grouped_insurers"]):
        assert [entry["name"] for entry in entries] == names[::-1]
    assert jobs.read_report(spark, str(tmp_path)).entries.count() == 3 * 2_500


def test_reformatted_report_yields_same_headline_figures(spark, output, tmp_path):
    (tmp_path / "copy.json").write_text(
        json.dumps(read_single_document(output / jobs.REPORT_NAME), indent="\t")
    )
    reformatted_df, original_df = (
        reading.extract_headline_figures(jobs.read_report(spark, str(path)))
        for path in (tmp_path / "copy.json", output)
    )
    assert_rows(
        original_df.select("pais", "n_groups", "top_group", "n_articles"),
        [("CL", 4, "C5", 3), ("PE", 0, None, 3)],
    )
    assert_rows(reformatted_df, original_df.collect())


def test_report_tolerates_corrupt_group_and_news_tables(spark, tmp_path, caplog):
    source = make_table_folder(spark, tmp_path, annual_ledger=company("A", 10.0))
    for table_name in ("insurer_groups", "bulletin_pages"):
        (tmp_path / f"{table_name}.parquet").write_bytes(b"Damage made up for the test")
    summary_df = jobs.publish_report(source, str(tmp_path), 2025).summary
    assert_rows(
        summary_df.select("top_insurer", "n_groups", "n_articles"), [("A", 0, 0)]
    )
    assert "without groups" in caplog.text and "without news" in caplog.text


def test_replay_requires_only_snapshots(spark, source, tmp_path):
    missing_source = TableFolder(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="No snapshot pl, lob, bs"):
        jobs.publish_report(missing_source, str(tmp_path), 2025, replay=True)

    ledger_df = source.table("annual_ledger")
    live_extracts = [
        extract_fn(ledger_df, extracts.history(2025))
        for extract_fn in (extracts.income, extracts.by_line, extracts.balance)
    ]
    for _ in range(2):
        jobs.save_snapshots(ledger_df, 2025, str(tmp_path))
    for snapshot_df, extract_df in zip(
        jobs.load_snapshots(spark, str(tmp_path)), live_extracts
    ):
        assert snapshot_df.dtypes == extract_df.dtypes
        assert_rows(snapshot_df, extract_df.collect())
    summary_df = jobs.publish_report(
        missing_source, str(tmp_path), 2025, replay=True
    ).summary
    assert_rows(
        summary_df.select("pais", "top_insurer", "n_groups", "n_articles"),
        [("CL", "C5", 0, 0), ("PE", None, 0, 0)],
    )

    for partition_dir in list(tmp_path.glob("snapshots/_data/*/extract=lob")):
        shutil.rmtree(partition_dir)
    with pytest.raises(InputError, match="No snapshot lob under"):
        jobs.load_snapshots(spark, str(tmp_path))


def test_audit_passes_accurate_report_and_fails_altered_report(
    source, output, tmp_path
):
    jobs.audit_report(source, str(output), str(tmp_path))
    audit_document = read_single_document(tmp_path / jobs.AUDIT_NAME)
    assert audit_document["summary"] == {
        "total": 18,
        "passed": 18,
        "warned": 0,
        "failed": 0,
        "skipped": 0,
        "overall": "PASS",
    }
    assert [detail["consistent"] for detail in audit_document["fx_detail"]] == [
        True,
        True,
    ]

    altered_report = read_single_document(output / jobs.REPORT_NAME)
    altered_report["country_data"]["CL"]["market"]["metrics"]["gwp_usd_mm"] *= 1.1
    (tmp_path / "altered.json").write_text(json.dumps(altered_report, indent=2))
    result = jobs.audit_report(source, str(tmp_path / "altered.json"), str(tmp_path))
    assert_rows(
        result.rejects.select("pais", "category", "delta_pct"),
        [("CL", "gwp_market", 0.1)],
    )
    assert result.summary.first().overall == "FAIL"


def test_original_rules_double_count_market_and_fail_loss_ratio_check(spark, tmp_path):
    ledger_rows = [
        *company("A", 60),
        *company("B", 30),
        *company("C", 12),
        *company(" Totales", 102),
    ]
    checks_df = jobs.compare_rules(
        make_table_folder(spark, tmp_path, annual_ledger=ledger_rows),
        str(tmp_path),
        2025,
    ).table

    def expect_pass(value: float) -> tuple:
        return value, value, "PASS"

    assert_rows(
        checks_df.drop("pais"),
        [
            ("gwp_market", None, *expect_pass(102.0), *expect_pass(204.0), False),
            ("lob_gwp_sum", None, *expect_pass(102.0), *expect_pass(204.0), False),
            ("balance_sheet", None, *expect_pass(204.0), *expect_pass(408.0), False),
            ("retention_rate", None, *expect_pass(0.5), *expect_pass(0.5), False),
            (
                "loss_ratio",
                None,
                0.666667,
                2 / 3,
                "PASS",
                0.666667,
                1 / 3,
                "FAIL",
                True,
            ),
            (
                "technical_margin",
                None,
                0.029412,
                3 / 102,
                "PASS",
                0.019608,
                4 / 204,
                "PASS",
                False,
            ),
            ("fx_rate", None, None, 2.0, "PASS", None, 2.0, "PASS", False),
            ("gwp_company", "A", *expect_pass(60.0), *expect_pass(60.0), False),
            ("gwp_company", "B", *expect_pass(30.0), *expect_pass(30.0), False),
            ("gwp_company", "C", *expect_pass(12.0), None, None, None, True),
            ("gwp_company", " Totales", None, None, None, None, 102.0, "WARN", True),
        ],
    )
    chile = read_single_document(tmp_path / "original" / jobs.REPORT_NAME)[
        "country_data"
    ]["CL"]
    assert chile["annual_history"][0]["market"]["n_insurers"] == 4
    assert [
        entry["name"] for entry in chile["insurers"] + chile["rankings"]["gwp_usd_mm"]
    ] == [*"ABCABC"]


def test_check_status_handles_tolerances_and_missing_values(spark):
    cases = [
        (100.5, 100.0, "PASS"),
        (102.0, 100.0, "WARN"),
        (-102.1, -100.0, "FAIL"),
        (0.05, 0.0, "PASS"),
        (0.1, 0.0, "FAIL"),
        (None, 100.0, "WARN"),
        (1.0, float("nan"), "WARN"),
        (None, None, "SKIP"),
    ]
    checks_df = audit.with_check_status(
        frame(
            spark, "published_value double, source_value double, expected string", cases
        )
    )
    assert_rows(checks_df.filter(F.col("status") != F.col("expected")), [])


@pytest.mark.parametrize(
    "statuses, overall",
    [([], "PASS"), (["WARN"] * 2, "PASS"), (["WARN"] * 3, "WARN"), (["FAIL"], "FAIL")],
)
def test_audit_summary_derives_overall_status(spark, statuses, overall):
    assert (
        audit.summary(frame(spark, "status string", zip(statuses)), 2025)
        .first()
        .overall
        == overall
    )


def test_extract_headlines_pairs_each_country_link_with_next_headline(spark):
    advert = link("Publicidad", 'class="text-dark"', "https://anuncios.example/oferta")
    pages = [
        (
            1,
            None,
            FETCHED_AT,
            '<a href="day?new=6300">Hoy</a><a href="day?new=999">Archivo</a>',
        ),
        (
            3,
            6294,
            FETCHED_AT,
            make_article("Perú", "Uno")
            + make_article("Cono Sur", "Dos &amp; tres")
            + make_article("Chile") * 20_000,
        ),
        (
            2,
            6294,
            FETCHED_AT,
            advert + make_article("Perú") + make_article("Chile", "Uno"),
        ),
        (4, 6293, FETCHED_AT, make_article("Chile", "Antiguo")),
        (5, 6301, FETCHED_AT, make_article("Chile", "Futuro")),
        (6, 6300, FETCHED_AT, None),
    ]
    headlines_df = news.extract_headlines(frame(spark, "bulletin_pages", pages))
    issue = (6294, date(2026, 8, 13))
    url = f"{news.SITE}/nota/1"
    assert_rows(
        headlines_df,
        [
            (*issue, 1, "Perú", "🇵🇪", "Uno", url),
            (*issue, 2, "Cono Sur", "🌎", "Dos &amp; tres", url),
        ],
    )
