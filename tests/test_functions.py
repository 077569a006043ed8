from datetime import date

import pytest
from pyspark.sql import functions as F

from primaledger.functions import dates, formulas, numbers, text
from primaledger.functions.lookups import lookup
from tests.builders import frame

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value, and null to null."""

    def assert_cases(column_func, cases: dict, data_type: str = "string") -> None:
        cases = {None: None} | cases
        input_df = frame(spark, f"n int, v {data_type}", enumerate(cases)).repartition(
            1
        )
        results = dict(input_df.select("n", column_func(F.col("v"))).collect())
        assert [results[n] for n in range(len(cases))] == list(cases.values())

    return assert_cases


def test_trimmed_strips_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t Andes  Sur\N{EM SPACE}\n"
    check(
        text.trimmed,
        {
            padded: "Andes  Sur",
            "Perú": "Perú",
            "à": "à",
            "~a": "~a",
            "a ": "a",
            " ": None,
            "": None,
        },
    )


def test_clean_name_normalizes_case_whitespace_and_accents(check):
    spellings = [
        "COMPAÑÍA  Andes",
        " Compan\N{COMBINING TILDE}i\N{COMBINING ACUTE ACCENT}a\tandes",
        "Cía. Andes",
    ]
    check(
        lambda name: text.clean_name(name, {"Cía.": "Compañía"}),
        dict.fromkeys(spellings, "compania andes"),
    )


def test_slug_preserves_consecutive_underscores(check):
    check(
        text.slug,
        {
            "Año": "ano",
            "Emp. Industriales": "emp__industriales",
            " Vida-Mes ": "vida_mes",
        },
    )


def test_parses_numbers(check):
    valid_cases = {
        "+7": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
        "\N{NO-BREAK SPACE}2 ": 2.0,
    }
    check(
        numbers.to_number,
        valid_cases
        | dict.fromkeys(["1,204", "NaN", "inf", "12d", "0x1p3", ".", "", "1 2", "١٢"]),
    )


def test_parses_plain_decimal_amounts(check):
    check(
        numbers.to_amount,
        {"1,234.50": 1234.5, " -7 ": -7.0}
        | dict.fromkeys(["1e3", "(5)", ".5", "+7", "5."]),
    )


def test_to_whole_preserves_long_ids_and_returns_null_for_fractions_and_overflow(check):
    check(
        numbers.to_whole,
        {
            "2024.0": 2024,
            "1e3": 1000,
            "9007199254740993": 9007199254740993,
            "3.5": None,
            "1e30": None,
        },
    )
    check(lambda value: numbers.to_whole(value, "int"), {"08": 8, "3000000000": None})


def test_parses_iso_and_day_first_dates(check):
    valid_cases = dict.fromkeys(
        ["2025-04-01", " 2025-04-01 00:00:00", "2025-04-01T23:59"], date(2025, 4, 1)
    )
    check(
        dates.iso_date,
        valid_cases
        | dict.fromkeys(
            ["2025-02-30", "2025-4-1", "2025", "2025-04-011", "0000-01-01"]
        ),
    )
    check(
        dates.iso_or_day_first_date,
        valid_cases | {"01/04/2025": date(2025, 4, 1), "31/02/2025": None},
    )


def test_parses_spanish_dates(check):
    cases = {
        "Al 30 de Junio del 2026": date(2026, 6, 30),
        "BALANCES AL 1 DE SETIEMBRE DE 2025 (en miles)": date(2025, 9, 1),
        "al 31 de junio de 2026": None,
        "al 3 de brumario de 2026 o 3 de mayo de 2026": None,
        "Junio 2026": None,
    }
    check(dates.spanish_date, cases)


def test_parses_chilean_closing_dates(check):
    cases = {
        "12 / 2025": date(2025, 12, 31),
        "1/2025 (p)": date(2025, 1, 30),
        "2 / 2025": None,
        "13 / 2025": None,
    }
    check(dates.closing_date, cases)


def test_extracts_month_and_year_from_period_labels(check):
    check(
        dates.label_month,
        {"feb 2024": 2, " DIC": 12, "dic-2024": None, "ene,feb": None, "": None},
    )
    check(dates.first_year, {"Año 2024.0": 2024, "24": None})


def test_latest_quarter_end_strict_mode_differs_only_on_last_day_of_quarter(check):
    common_cases = {
        date(2025, 1, 10): date(2024, 12, 31),
        date(2025, 7, 1): date(2025, 6, 30),
    }
    check(
        dates.latest_quarter_end,
        common_cases | {date(2025, 12, 31): date(2025, 12, 31)},
        "date",
    )
    check(
        lambda day: dates.latest_quarter_end(day, strict=True),
        common_cases | {date(2025, 12, 31): date(2025, 9, 30)},
        "date",
    )


@pytest.mark.parametrize(
    "formula, cases",
    [
        (formulas.clamp("v", 0.0, 1.5), {-1.0: 0.0, 0.4: 0.4, 2.0: 1.5}),
        (
            formulas.null_if_out_of_range("v", 0.0, 1.5),
            {-1.0: None, 0.0: 0.0, 1.5: 1.5, 2.0: None},
        ),
        (formulas.ratio("6", "v"), {3.0: 2.0, 0.0: None, -3.0: None}),
        (formulas.share("1", "v"), {3.0: 0.3333, 0.0: None, -8.0: -0.125}),
        (formulas.rounded("v", 2), {0.125: 0.12, 0.375: 0.38}),
        (
            formulas.finite_or_null("v"),
            {1e308: 1e308, NAN: None, INFINITY: None, -INFINITY: None},
        ),
    ],
)
def test_formulas_return_expected_values_and_propagate_nulls(check, formula, cases):
    check(lambda _: F.expr(formula), cases, "double")


def test_lookup_handles_quotes_and_backslashes(check):
    mapping = {"O'Higgins": "a\\b", "Perú": "🇵🇪"}
    check(lambda key: lookup(key, mapping), mapping | {"other": None})
