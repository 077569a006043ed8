import random
import tracemalloc
from collections import Counter
from datetime import date
from zipfile import ZipFile

from primaledger.feeds import mexico, provider
from primaledger.operators.rows import get_loadable_rows, get_rejected_files
from primaledger.sources import workbooks
from primaledger.sources.xlsx import ROWS_PER_BLOCK, cell_count, parse_sheet_blocks
from tests.builders import cells, frame, make_landed_rows, xlsx, make_xlsx_from_xml
from tests.compare import assert_rows

POLICY_HEADER = [
    "NUM_SIN",
    "DESC_RAMO",
    "FECHA_CORTE",
    "DESC_ENTIDADFEDERATIVA",
    "NUM_ASEG_VIG",
    "NUM_SIN",
]
PROVIDER_HEADER = [
    "Valor",
    " País ",
    "Empresas",
    "Código",
    "Nombre del Indice / Cuenta",
    "Período",
    "Año",
    "Ramos",
]


def files(spark, payloads):
    return frame(spark, "landed_files", make_landed_rows(payloads))


def read_cells(files_df, sheets=None):
    return workbooks.extract_cells(workbooks.read_sheets(files_df, sheets))


def values(spark, payload: bytes):
    return read_cells(files(spark, {"d/f/a.xlsx": payload})).select(
        "row_no", "col_no", "cell_text", "cell_num"
    )


def test_random_workbooks_round_trip(spark):
    rng = random.Random(3)
    cell_values = [
        None,
        None,
        None,
        " padded ",
        "12",
        'a<b & "c"',
        "ñandú\n🌎",
        0.0,
        -1.5e-7,
        123456789.125,
    ]

    def make_random_sheet():
        row_numbers = sorted(rng.sample(range(40), 8))
        return {
            row: rng.choices(cell_values, k=rng.choice([1, 5, 60]))
            for row in row_numbers
        }

    sheets_by_path = {
        f"d/feed/{n}.bin": {
            "Índice & más": make_random_sheet(),
            "Vacía": [],
            "Datos": make_random_sheet(),
        }
        for n in range(6)
    }
    cells_df = read_cells(
        files(spark, {path: xlsx(sheets) for path, sheets in sheets_by_path.items()})
    )
    assert_rows(
        cells_df,
        [
            cell
            for path, sheets in sheets_by_path.items()
            for cell in cells(path, sheets)
        ],
    )


def test_parses_all_cell_types(spark):
    row_xml = (
        '<row><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t>Pri</t></r><r><t>mas</t></r></is></c>'
        '<c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>a_x000D_b_x005F_x000D_</v></c><c s="1"/>'
        '<c t="s"><v>1</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>'
        '<c t="d"><v>2025-03-31T10:00:00</v></c></row>'
    )
    shared_strings = "<si><r><t>Vi</t></r><r><t>da</t></r><rPh><t>reading aid</t></rPh></si><si><t/></si>"
    text_by_column = {
        0: "Vida",
        1: "Primas",
        3: "a\rb_x000D_",
        7: "#N/A",
        8: "2025-03-31",
    }
    expected = [
        *((0, column, text, None) for column, text in text_by_column.items()),
        (0, 2, None, 2.0),
        (0, 6, None, 1.0),
    ]
    assert_rows(
        values(spark, make_xlsx_from_xml({"s": row_xml}, shared_strings)), expected
    )


def test_only_date_formatted_cells_parse_as_dates_in_1900_and_1904_systems(spark):
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    sheet = {"s": '<row><c><v>45747.75</v></c><c s="1"><v>45747</v></c></row>'}
    assert_rows(
        values(spark, make_xlsx_from_xml(sheet, styles=styles)),
        [(0, 0, "2025-03-31", None), (0, 1, None, 45747.0)],
    )
    payload_1904 = make_xlsx_from_xml(
        sheet, styles=styles, properties='<workbookPr date1904="1"/>'
    )
    assert_rows(
        values(spark, payload_1904), [(0, 0, "2029-04-01", None), (0, 1, None, 45747.0)]
    )


def test_max_date_serial_parses_and_out_of_range_serials_stay_numeric():
    sheet = {
        "s": "<row><c><v>2958465.5</v></c><c><v>2958466</v></c><c><v>-1</v></c></row>"
    }
    ((*_, rows, _),) = parse_sheet_blocks(
        make_xlsx_from_xml(sheet, styles='<cellXfs><xf numFmtId="14"/></cellXfs>'), None
    )
    assert rows == [(0, ["9999-12-31", None, None], [None, 2958466.0, -1.0])]


def test_large_workbook_streams_in_blocks_and_late_corruption_yields_no_rows(
    monkeypatch,
):
    monkeypatch.setattr("primaledger.sources.xlsx.CELLS_PER_BLOCK", 1_000)
    rows_xml = f"<row>{'<c><v>1.5</v></c>' * 100}</row>" * 1_000
    payload = make_xlsx_from_xml({"s": rows_xml})
    tracemalloc.start()
    n_cells = sum(map(cell_count, parse_sheet_blocks(payload, None)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_cells == 100_000 and peak_bytes < 15 * n_cells
    # The corruption is synthetic.
    ((*_, parsed_rows, error),) = parse_sheet_blocks(
        make_xlsx_from_xml({"s": rows_xml + "<row><c>"}), None
    )
    assert error and not parsed_rows


def test_large_workbook_is_parsed_once_and_streams_shared_strings(monkeypatch):
    monkeypatch.setattr("primaledger.sources.xlsx.CELLS_PER_BLOCK", 1_000)
    open_counts = Counter()
    original_open = ZipFile.open
    shared_strings = "".join(
        f"<si><r><rPr><b/></rPr><t>Andes </t></r><r><t>{n}</t></r></si>"
        for n in range(20_000)
    )
    payload = make_xlsx_from_xml(
        {"s": "".join(f'<row><c t="s"><v>{n}</v></c></row>' for n in range(20_000))},
        shared_strings,
    )
    monkeypatch.setattr(
        ZipFile,
        "open",
        lambda archive, name, *args: open_counts.update([name])
        or original_open(archive, name, *args),
    )
    tracemalloc.start()
    rows = (row for block in parse_sheet_blocks(payload, None) for row in block[4])
    assert (
        sum(row == (n, [f"Andes {n}"], [None]) for n, row in enumerate(rows)) == 20_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert set(open_counts.values()) == {1} and peak_bytes < 150 * 20_000


def test_selecting_sheets_by_name_preserves_sheet_index(spark):
    files_df = files(spark, {"d/f/a.xlsx": xlsx({"One": [["x"]], "Two": [["y"]]})})
    assert_rows(
        read_cells(files_df, ["Two"]).select("sheet", "sheet_idx", "cell_text"),
        [("Two", 1, "y")],
    )


def test_corrupt_files_yield_no_cells_and_are_reported_as_unreadable(spark):
    valid_payload = xlsx({"s": [["x"]]})
    # The corruption is synthetic.
    corrupt_payloads = {
        "d/f/empty.xlsx": b"",
        "d/f/notes.txt": b"notes",
        "d/f/page.xlsx": b"<html>Servicio no disponible</html>",
        "d/f/cut.xlsx": valid_payload[:-60],
        "d/f/second sheet.xlsx": make_xlsx_from_xml(
            {"fine": "<row><c><v>1</v></c></row>", "broken": "<row><c>"}
        ),
        "d/f/far.xlsx": make_xlsx_from_xml(
            {"s": '<row><c r="ZZZZZZ1"><v>1</v></c></row>'}
        ),
    }
    files_df = files(spark, {"d/f/good.xlsx": valid_payload, **corrupt_payloads})
    assert_rows(read_cells(files_df).select("file_path"), [("d/f/good.xlsx",)])
    rejected_df = workbooks.find_unreadable_files(workbooks.read_sheets(files_df))
    assert_rows(
        rejected_df.select("file_path", "reason"),
        [(path, "unreadable") for path in corrupt_payloads],
    )


def test_single_byte_corruption_does_not_raise():
    valid_payload = xlsx({"s": [["x", 1.5, date(2025, 1, 1)]]})
    # The corruption is synthetic. 12 and 14 are the ZIP compression method IDs for bzip2 and LZMA.
    for position in range(len(valid_payload)):
        for byte in (0, 12, 14, 255):
            assert list(
                parse_sheet_blocks(
                    valid_payload[:position]
                    + bytes([byte])
                    + valid_payload[position + 1 :],
                    None,
                )
            )


def test_policy_rows_are_typed_and_never_dropped(spark):
    sheet = {
        0: POLICY_HEADER,
        1: [3, " Vida ", date(2025, 3, 31), "Jalisco", "12.0", 99],
        4: [3.5, None, "2025-06-30 00:00:00", 7, "1,204"],
        5: [None, None, "sin fecha"],
    }
    policies_df = get_loadable_rows(
        mexico.ingest_policies(
            files(spark, {"d/mx_policies/a.xlsx": xlsx({"Base": sheet})})
        )
    )
    expected = [
        (1, date(2025, 3, 31), 2025, 1, "Jalisco", "Vida", 12, 3),
        (4, date(2025, 6, 30), 2025, 2, None, None, None, None),
        (5, *[None] * 7),
    ]
    assert_rows(policies_df.drop("file_path"), expected)


def test_multi_block_sheets_keep_their_header_and_are_rejected_only_once(
    spark, monkeypatch
):
    monkeypatch.setattr("primaledger.sources.xlsx.CELLS_PER_BLOCK", 10_000)
    data_rows = [
        [n, "Vida", date(2025, 3, 31), "Sonora", 1]
        for n in range(2 * ROWS_PER_BLOCK + 5)
    ]
    payloads = {
        "d/mx_policies/long.xlsx": xlsx({"Base": [POLICY_HEADER, *data_rows]}),
        "d/mx_policies/lacking.xlsx": xlsx(
            {"Base": [["num_sin", *POLICY_HEADER[2:5]], *data_rows]}
        ),
        "d/mx_policies/blank.xlsx": xlsx({"Base": []}),
    }
    ingest_result = mexico.ingest_policies(files(spark, payloads))
    expected_totals = [
        (
            date(2025, 3, 31),
            "Sonora",
            "Vida",
            len(data_rows),
            sum(range(len(data_rows))),
            len(data_rows),
            1,
        )
    ]
    assert_rows(
        mexico.aggregate_policies(get_loadable_rows(ingest_result)), expected_totals
    )
    assert_rows(
        get_rejected_files(ingest_result).drop("file_path"),
        [("missing_columns", "DESC_RAMO, NUM_SIN"), ("missing_sheet", "0")],
    )


def test_provider_columns_are_matched_by_header_substring(spark):
    data_rows = [
        ["1,234.5", "Chile", " Andes ", "17", "PRIMAS", "dic 2024", 2024, "SALUD"],
        [8.25],
        ["1e3"],
    ]
    payloads = {
        "d/provider_income/Chile 24.xlsx": xlsx(
            {"Notas": [["x"]], "Columnas": [PROVIDER_HEADER, *data_rows]}
        ),
        "d/provider_income/Peru 24.xlsx": xlsx(
            {"Columnas": [PROVIDER_HEADER[1:], *data_rows]}
        ),
        "d/full_income/Chile ER 24.xlsx": xlsx(
            {"Hoja1": [PROVIDER_HEADER, *data_rows]}
        ),
    }
    ingest_result = provider.ingest_body_sheets(files(spark, payloads))
    loadable_df = get_loadable_rows(ingest_result).drop("file_path", "feed")
    expected_first_row = (
        1,
        "Chile",
        " Andes ",
        "17",
        "PRIMAS",
        "dic 2024",
        None,
        "SALUD",
        1234.5,
        None,
    )
    assert_rows(
        loadable_df,
        [expected_first_row, (2, *[None] * 7, 8.25, None), (3, *[None] * 9)],
    )
    rejected_df = get_rejected_files(ingest_result).drop("file_path")
    assert_rows(
        rejected_df, [("missing_columns", "valor"), ("missing_sheet", "Columnas")]
    )
