"""Test data builders. All companies and figures in the tests are fictional."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from primaledger.sources.folders import TableFolder
from primaledger.sources.schemas import TABLES

Grid = Sequence[Sequence] | Mapping[int, Sequence]

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        dict(row) if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or an input table name, and omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(TABLES.get(schema, schema))
    )


def make_table_folder(
    spark: SparkSession, folder: Path, **tables: Iterable[Mapping | Sequence]
) -> TableFolder:
    """Write every input table to ``folder`` as Parquet. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return TableFolder(spark, str(folder))


def add_part(folder: Path, table_name: str, rows: Iterable[Mapping | Sequence]) -> Path:
    """Add a part file to a multi-file Parquet table and return its path."""
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), part_path)
    return part_path


def _non_empty_cells(grid: Grid) -> Iterable[tuple[int, int, object]]:
    for row_no, row in grid.items() if isinstance(grid, Mapping) else enumerate(grid):
        yield from (
            (row_no, col_no, value)
            for col_no, value in enumerate(row)
            if value is not None
        )


def cells(path: str, sheets: Mapping[str, Grid]) -> list[tuple]:
    """Build the cell table rows for a workbook at ``delivery/feed/name``."""
    return [
        (
            path,
            path.split("/")[1],
            sheet,
            index,
            row_no,
            col_no,
            *((v, None) if isinstance(v, str) else (None, v)),
        )
        for index, (sheet, grid) in enumerate(sheets.items())
        for row_no, col_no, v in _non_empty_cells(grid)
    ]


def make_landed_rows(payloads: Mapping[str, bytes]) -> list[tuple]:
    """Build ``landed_files`` rows from payloads keyed by ``delivery/feed/name`` path."""
    return [
        (path, path.split("/")[1], None, datetime(2026, 1, 5), payload)
        for path, payload in payloads.items()
    ]


def write_payloads(folder: Path, payloads: Mapping[str, bytes]) -> None:
    """Write each payload to its relative path under ``folder``."""
    for path, payload in payloads.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(payload)


def make_xlsx_from_xml(
    sheets: Mapping[str, str], strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""
    parts = {
        f"worksheets/sheet{len(sheets) - index}.xml": rows
        for index, rows in enumerate(sheets.values())
    }
    rels = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/strings.xml"),
        ("styles", "styles.xml"),
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    rel_elements = (
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(rels)
    )
    workbook_xml = f"{properties}<sheets>{sheets_xml}</sheets>"
    contents = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{''.join(rel_elements)}</Relationships>",
        "strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        "styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        **{
            part: f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            for part, rows in parts.items()
        },
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in contents.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


def _column_letters(col_no: int) -> str:
    return (_column_letters(col_no // 26 - 1) if col_no >= 26 else "") + chr(
        65 + col_no % 26
    )


def xlsx(sheets: Mapping[str, Grid]) -> bytes:
    """Build an XLSX workbook of strings, numbers and dates. Cells alternate between shared and inline strings."""
    strings, xml_by_sheet = [], {}
    for sheet, grid in sheets.items():
        rows = {}
        for row_no, col_no, value in _non_empty_cells(grid):
            if isinstance(value, date):
                cell_xml = f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
            elif not isinstance(value, str):
                cell_xml = f"><v>{value!r}</v>"
            elif (row_no + col_no) % 2:
                cell_xml = f't="inlineStr"><is><t>{escape(value)}</t></is>'
            else:
                cell_xml = f't="s"><v>{len(strings)}</v>'
                strings.append(f"<si><t>{escape(value)}</t></si>")
            rows.setdefault(row_no, []).append(
                f'<c r="{_column_letters(col_no)}{row_no + 1}" {cell_xml}</c>'
            )
        xml_by_sheet[sheet] = "".join(
            f'<row r="{row_no + 1}">{"".join(row)}</row>'
            for row_no, row in rows.items()
        )
    return make_xlsx_from_xml(
        xml_by_sheet,
        "".join(strings),
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>',
    )


def make_ledger_rows(
    empresa: str | None,
    vista: str = "full_income",
    pais: str = "CL",
    anio: int = 2025,
    **accounts,
):
    """Build a company's annual ledger rows from amounts in USD millions. Rows are totals unless ``line`` is given."""
    lob = {"lob_l1_en": "Total Portfolio", "lob_l1_es": "Total", "is_total_lob": True}
    if "line" in accounts:
        lob_name = accounts.pop("line")
        lob = {"lob_l1_en": lob_name, "lob_l1_es": lob_name, "is_total_lob": False}
    company = {
        "vista": vista,
        "pais": pais,
        "empresa": empresa,
        "anio": anio,
        "fx_rate": 2.0,
        "moneda_local": "CLP",
    }
    return [
        {
            **company,
            **lob,
            "cuenta_code": code,
            "valor_usd": amount * 1e6,
            "valor_local": amount * 2e6,
        }
        for code, amount in accounts.items()
    ]


def make_chilean_workbook(
    file_name: str, n_companies: int, delivery: str = "d1"
) -> list[tuple]:
    """Build the cell table rows for a Chilean workbook with a single account."""
    company_rows = {
        6
        + i: ["12 / 2025", f"{i}-K", f"Andes {i}", "CIAS. DE SEGUROS GENERALES", 10 + i]
        for i in range(n_companies)
    }
    grid = {
        5: ["Fecha", "RUT", "Nombre", "Tipo", "5.31.11.10 Prima"],
        **company_rows,
        6 + n_companies: ["Total Seguros", "-"],
    }
    return cells(f"{delivery}/cl_statements/{file_name}", {"Hoja": grid})
