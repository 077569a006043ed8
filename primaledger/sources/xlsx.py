"""Parse one XLSX payload inside a task, since Spark has no XLSX reader. All further processing uses DataFrames."""

import io
import lzma
import marshal
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import date, timedelta
from functools import reduce
from itertools import chain
from xml.etree import ElementTree

ROWS_PER_BLOCK = 2_000
CELLS_PER_BLOCK = 200_000
MAX_COLUMNS = 16_384
XML_BYTES_PER_STEP = 1 << 14
# IDs of the built-in number formats for dates (ECMA-376, part 1, 18.8.30).
DATE_FORMATS = frozenset(
    [*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58]
)
FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
CHARACTER_ESCAPE = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
# Errors raised by a corrupt archive or malformed part. The payload is in memory, so even OSError indicates corruption.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _unescape(text: str) -> str:
    return (
        CHARACTER_ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


class _Workbook:
    def __init__(self, payload: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(payload))
        root = self._part("xl/workbook.xml")
        self.ns = root.tag.removesuffix("workbook")
        paths = {}
        for rel in self._part("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = (
                path
            )

        self.sheets = []
        for sheet in root.iter(self.ns + "sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            self.sheets.append((_unescape(attributes["name"]), paths[attributes["id"]]))
        shared_strings = (
            self._elements(paths["sharedStrings"], "sst", "si")
            if "sharedStrings" in paths
            else ()
        )
        self.strings = [self._joined_text(item) for item in shared_strings]
        self.date_styles = (
            self._date_styles(self._part(paths["styles"]))
            if "styles" in paths
            else set()
        )
        self.from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in root.iter(self.ns + "workbookPr")
        )

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path))

    def _elements(
        self, path: str, parent_name: str, name: str
    ) -> Iterator[ElementTree.Element]:
        """Parse an XML part incrementally, yielding one element's matching children and then releasing them."""
        builder = ElementTree.TreeBuilder()
        document, parser, parent = (
            builder.start("document", {}),
            ElementTree.XMLParser(target=builder),
            None,
        )
        with self.archive.open(path) as part:
            while chunk := part.read(XML_BYTES_PER_STEP):
                parser.feed(chunk)
                parent = (
                    document.find(f".//{self.ns}{parent_name}")
                    if parent is None
                    else parent
                )
                if parent is not None:
                    # The last child may not be fully parsed yet.
                    yield from (
                        child for child in parent[:-1] if child.tag == self.ns + name
                    )
                    del parent[:-1]
        parser.close()
        yield from () if parent is None else parent.iterfind(self.ns + name)

    def _joined_text(self, item: ElementTree.Element) -> str:
        text_runs = (item, *item.findall(self.ns + "r"))
        return _unescape(
            "".join([run.findtext(self.ns + "t", "") for run in text_runs])
        )

    def _date_styles(self, styles: ElementTree.Element) -> set[str]:
        format_ids = set(DATE_FORMATS)
        for custom_format in styles.iter(self.ns + "numFmt"):
            if re.search(
                "[dy]",
                FORMAT_LITERAL.sub("", custom_format.get("formatCode", "")),
                re.IGNORECASE,
            ):
                format_ids.add(int(custom_format.attrib["numFmtId"]))
        cell_styles = styles.iterfind(f"{self.ns}cellXfs/{self.ns}xf")
        return {
            str(index)
            for index, style in enumerate(cell_styles)
            if int(style.get("numFmtId", 0)) in format_ids
        }

    def _date_text(self, serial: float) -> str | None:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            date(1904, 1, 1)
            if self.from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        return (
            (epoch + timedelta(days=int(serial))).isoformat()
            if 0 <= serial < (date.max - epoch).days + 1
            else None
        )

    def _value(self, cell: ElementTree.Element) -> str | float | None:
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            item = cell.find(self.ns + "is")
            return None if item is None else self._joined_text(item) or None
        raw_value = cell.findtext(self.ns + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)] or None
        if cell_type in ("str", "e"):
            return _unescape(raw_value)
        if cell_type == "d":
            return raw_value[:10]
        number = float(raw_value)
        return (
            self._date_text(number) or number
            if cell.get("s", "0") in self.date_styles
            else number
        )

    def rows(self, path: str) -> Iterator[tuple[int, list, list]]:
        """Yield ``(row_no, texts, numbers)`` for each non-empty row; both lists are indexed by column."""
        cell_tag = self.ns + "c"
        row_no = -1
        column_numbers = {}
        for row in self._elements(path, "sheetData", "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            col_no = -1
            texts = []
            numbers = []
            for cell in row.findall(cell_tag):
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_numbers:
                    column_numbers[letters] = (
                        reduce(
                            lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0
                        )
                        - 1
                    )
                col_no = column_numbers[letters] if letters else col_no + 1
                value = self._value(cell)
                if value is None:
                    continue
                if not (0 <= col_no < MAX_COLUMNS and 0 <= row_no < 2**31):
                    raise ValueError(f"Cell {cell.get('r')} lies outside the sheet")
                padding = [None] * (col_no + 1 - len(texts))
                texts += padding
                numbers += padding
                texts[col_no], numbers[col_no] = (
                    (value, None) if isinstance(value, str) else (None, value)
                )
            if texts:
                yield row_no, texts, numbers


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    block, n_cells = [], 0
    for row in rows:
        block.append(row)
        n_cells += len(row[1])
        if len(block) == ROWS_PER_BLOCK or n_cells >= CELLS_PER_BLOCK:
            yield block
            block, n_cells = [], 0
    if block:
        yield block


def _blocks(
    workbook: _Workbook, sheets: Collection[str | int] | None
) -> Iterator[tuple]:
    for index, (name, path) in enumerate(workbook.sheets):
        if sheets is None or name in sheets or index in sheets:
            for block_no, rows in enumerate(_batch_rows(workbook.rows(path))):
                if block_no == 0:
                    header = rows[0][1] if rows[0][0] == 0 else []
                yield name, index, block_no, header, rows, None


def cell_count(block: tuple) -> int:
    """Count the cells in a block, including empty padding cells."""
    return sum(len(texts) for _, texts, _ in block[4])


def parse_sheet_blocks(
    payload: bytes, sheets: Collection[str | int] | None
) -> Iterable[tuple]:
    """Parse the requested sheets into ``(sheet, sheet_idx, block_no, header, rows, error)`` blocks.

    The workbook is parsed once. Corruption anywhere yields only an error block, so nothing is emitted until parsing
    completes. Until then, all blocks but the last are buffered compressed, using about as much memory as the payload.
    A workbook with none of the requested sheets yields one empty block.
    """
    compressed_blocks, last_block = [], None
    try:
        for block in _blocks(_Workbook(payload), sheets):
            if last_block:
                compressed_blocks.append(zlib.compress(marshal.dumps(last_block), 1))
            last_block = block
    except CORRUPT_FILE_ERRORS as exc:
        return [(None, None, 0, [], [], f"{type(exc).__name__}: {exc}")]
    preceding_blocks = (
        marshal.loads(zlib.decompress(block)) for block in compressed_blocks
    )
    return chain(preceding_blocks, [last_block or (None, None, 0, [], [], None)])
