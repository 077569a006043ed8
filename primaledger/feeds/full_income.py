"""The data provider's full income statements: wide format for Argentina, long format for four other countries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primaledger.feeds.provider import FULL_INCOME_FEED, full_income_country
from primaledger.functions.dates import MONTH_LABELS, label_month
from primaledger.functions.lookups import first_match
from primaledger.functions.numbers import to_number, to_whole
from primaledger.functions.text import (
    regexp_extract_or_null,
    delivery,
    stripped,
    trimmed,
)
from primaledger.operators import grid
from primaledger.operators.ranking import keep_first
from primaledger.operators.rows import (
    with_columns_evaluated_once,
    alias_columns,
    profile,
    union_by_name,
)

WIDE_SHEET = "Cuadros"
WIDE_COUNTRY = "AR"
FIRST_ACCOUNT_ROW = 4
FIRST_VALUE_COLUMN = 2
PERIOD_PATTERN = rf"(?iU)^(?:{'|'.join(MONTH_LABELS)})\s+([0-9]+)\z"

COLUMNS = (
    "pais",
    "empresa",
    "ano",
    "mes",
    "periodo_str",
    "cuenta",
    "descripcion",
    "ramo",
    "valor",
)
DEDUP_KEY = ("empresa", "pais", "ano", "mes", "cuenta", "ramo")
DELIVERY_COUNTRY_KEY = ["delivery", "pais"]


def _filter_wide_sheets(cells: DataFrame) -> DataFrame:
    return cells.filter(f"feed = '{FULL_INCOME_FEED}' AND sheet = '{WIDE_SHEET}'")


def with_labels_as_text(cells: DataFrame) -> DataFrame:
    """Convert numeric labels in the wide sheets to strings, so that the codes 4100.0 and '4100' compare equal."""
    is_label = F.expr(
        f"sheet = '{WIDE_SHEET}' AND (row_no < {FIRST_ACCOUNT_ROW} OR col_no < {FIRST_VALUE_COLUMN})"
    )
    text = F.when(is_label, grid.cell_to_string(grid.current_cell())).otherwise(
        F.col("cell_text")
    )
    return cells.withColumns(
        {"cell_text": text, "cell_num": F.when(~is_label, F.col("cell_num"))}
    )


def detect_wide_layouts(cells: DataFrame) -> DataFrame:
    """Return one row per wide sheet, listing the ``columns`` that have a company header above a period header."""
    headers = (
        _filter_wide_sheets(cells)
        .filter(f"row_no <= 1 AND col_no >= {FIRST_VALUE_COLUMN}")
        .repartition("file_path")
        .groupBy("file_path", "col_no")
        .agg(
            *(
                F.expr(f"max(IF(row_no = {row}, cell_text, NULL)) AS row_{row}")
                for row in (0, 1)
            )
        )
    )
    period = stripped("row_1")
    header_fields = alias_columns(
        empresa=trimmed("row_0"),
        ano=regexp_extract_or_null(period, PERIOD_PATTERN).try_cast("int"),
        mes=label_month(period),
        periodo_str=period,
    )
    valid_headers = (
        headers.filter(period.rlike(PERIOD_PATTERN))
        .select("file_path", "col_no", *header_fields)
        .filter("empresa IS NOT NULL")
    )
    return valid_headers.groupBy("file_path").agg(
        F.collect_list(F.struct(*valid_headers.columns[1:])).alias("columns")
    )


def unpivot_wide_sheets(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot the wide sheets to one row per account row and company-period column, including empty cells."""
    body = _filter_wide_sheets(cells).filter(f"row_no >= {FIRST_ACCOUNT_ROW}")
    accounts = grid.body_rows(
        body,
        layouts,
        grid.FILE_KEYS,
        cuenta=grid.text_at(0),
        descripcion=grid.text_at(1),
    )
    melted = grid.melt_rows(accounts, "file_path", "row_no", "cuenta", "descripcion")
    constants = {"pais": F.lit(WIDE_COUNTRY), "ramo": F.lit("TOTAL")}
    return melted.withColumns(constants).select(
        "file_path", "row_no", "col_no", *COLUMNS
    )


def parse_long_rows(rows: DataFrame) -> DataFrame:
    """Parse long-format rows into typed columns. The country comes from the file name, not the row data."""
    enriched_rows = with_columns_evaluated_once(
        rows.filter(F.col("feed") == FULL_INCOME_FEED),
        pais=full_income_country(),
        mes=label_month("periodo"),
    )
    return enriched_rows.filter(F.col("pais") != WIDE_COUNTRY).select(
        "file_path",
        "row_no",
        "pais",
        "empresa",
        "mes",
        "ramo",
        *alias_columns(
            ano=to_whole("anio", "int"),
            periodo_str=F.col("periodo"),
            cuenta=trimmed("codigo"),
            descripcion=F.col("cuenta"),
            valor=to_number("valor"),
        ),
    )


def parse_all_rows(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Parse every file that follows the naming convention with its country's parser, keeping duplicates."""
    layouts = with_columns_evaluated_once(
        detect_wide_layouts(cells), pais=full_income_country()
    ).filter(F.col("pais") == WIDE_COUNTRY)
    return union_by_name(unpivot_wide_sheets(cells, layouts), parse_long_rows(rows))


def deduplicate_statements(
    parsed_rows: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first reported amount, in thousands of dollars, per company, period, account and line of business.

    The columns in ``within`` are added to the deduplication key.
    """
    return keep_first(
        parsed_rows, [*DEDUP_KEY, *within], ["file_path", "col_no", "row_no"]
    ).select(*within, *COLUMNS)


def validate_files(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per file with its country, and a ``reason`` if its name is invalid or its sheet is missing."""
    is_full_income = F.col("feed") == FULL_INCOME_FEED
    sheets = union_by_name(
        rows.filter(is_full_income).selectExpr(
            "file_path", "true AS is_long", "false AS is_wide"
        ),
        cells.filter(is_full_income).selectExpr(
            "file_path", "false AS is_long", f"sheet = '{WIDE_SHEET}' AS is_wide"
        ),
    )
    files = sheets.groupBy("file_path").agg(
        *alias_columns(is_long=F.bool_or("is_long"), is_wide=F.bool_or("is_wide"))
    )
    return with_columns_evaluated_once(files, pais=full_income_country()).selectExpr(
        "file_path",
        "pais",
        f"""CASE WHEN pais IS NULL THEN 'irregular_name'
                 WHEN NOT IF(pais = '{WIDE_COUNTRY}', is_wide, is_long) THEN 'missing_sheet' END AS reason""",
    )


def get_delivery_status(
    files: DataFrame, skipped_files: DataFrame, countries: Collection[str]
) -> DataFrame:
    """Return the load ``status`` for each delivery and country.

    The status is ``no_files`` if a country has no files, or ``all_failed`` if they are all in ``skipped_files``.
    Either stops the load, so later countries in alphabetical order are ``not_reached``. The rest are ``loaded``.
    """
    failures = skipped_files.select("file_path", F.lit(True).alias("failed")).distinct()
    flagged_files = files.select("file_path").join(failures, "file_path", "left")
    route_counts = flagged_files.groupBy(
        *alias_columns(delivery=delivery(), routed_to=full_income_country())
    ).agg(*alias_columns(n="count(*)", n_failed="count(failed)"))
    country_counts = (
        route_counts.withColumn("pais", F.explode(F.lit(sorted(set(countries)))))
        .groupBy(*DELIVERY_COUNTRY_KEY)
        .agg(
            *alias_columns(
                n_files="sum(IF(pais = routed_to, n, 0))",
                n_readable="sum(IF(pais = routed_to, n - n_failed, 0))",
            )
        )
    )
    delivery_window = Window.partitionBy("delivery")
    rules = [
        (F.col("n_files") == 0, "no_files"),
        (F.col("n_readable") == 0, "all_failed"),
        (F.min("n_readable").over(delivery_window.orderBy("pais")) == 0, "not_reached"),
    ]
    status_columns = alias_columns(
        status=first_match(rules, "loaded"),
        delivery_complete=F.min("n_readable").over(delivery_window) > 0,
    )
    return country_counts.select(
        *DELIVERY_COUNTRY_KEY, *status_columns, "n_files", "n_readable"
    )


def with_loaded_counts(
    delivery_status: DataFrame, parsed_rows: DataFrame, deduplicated_rows: DataFrame
) -> DataFrame:
    """Add post-deduplication counts and year ranges to ``delivery_status``. Countries not loaded get null counts."""
    distinct_count_columns = {"n_companies": "empresa", "n_accounts": "cuenta"}
    coverage = profile(
        deduplicated_rows,
        DELIVERY_COUNTRY_KEY,
        distinct_count_columns,
        first_year="min(ano)",
        last_year="max(ano)",
    )
    stats = coverage.join(
        parsed_rows.groupBy(*DELIVERY_COUNTRY_KEY).count(), DELIVERY_COUNTRY_KEY
    )
    count_exprs = {"n_rows": "n_rows", "n_removed": "count - n_rows"} | {
        name: name for name in distinct_count_columns
    }
    return delivery_status.join(stats, DELIVERY_COUNTRY_KEY, "left").selectExpr(
        *delivery_status.columns,
        *(
            f"IF(status = 'loaded', coalesce({expr}, 0), NULL) AS {name}"
            for name, expr in count_exprs.items()
        ),
        "first_year",
        "last_year",
    )
