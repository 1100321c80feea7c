"""Minimal xlsx reader and writer for executors: parses sheets into raw cells and packages sheet XML.

Cell type conversion and rendering are done in Spark; see ``tallyboard.functions.cells``.
"""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from io import BytesIO
from itertools import chain, islice, repeat
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

from tallyboard.functions.cells import (
    DATE_CELL_TYPE,
    ESCAPE_PREFIX_PATTERN,
    ILLEGAL_XML_CHARS_PATTERN,
)

MAX_DATA_ROWS = 1_048_575
MAX_COLUMNS = 16_384

_CHUNK_BYTES = 1 << 14

# Namespaces and content types defined by the Office Open XML standard.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_SPREADSHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

_ESCAPES = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_NEEDS_ESCAPE = re.compile(f"{ILLEGAL_XML_CHARS_PATTERN}|{ESCAPE_PREFIX_PATTERN}")

# Built-in date/time number format IDs, and a pattern matching the literal text in a format code.
_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_DAYS_FROM_1900_TO_1904 = 1462

# Minimal stylesheet with three cell styles: default, date and datetime.
_STYLES = (
    f'<styleSheet xmlns="{_MAIN_NS}"><fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>"
    '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
)

# A row's non-empty cells as (cell type, value), keyed by zero-based column index.
Cells = dict[int, tuple[str, str]]

_MISSING_STRING_CELL = ("e", "#REF!")


class Workbook:
    """A workbook reader. Sheets are streamed, so only the shared strings are held in memory.

    If ``dates`` is set, numeric cells with a date format have the type ``DATE_CELL_TYPE``.
    """

    def __init__(self, content: bytes, *, dates: bool = False):
        self._archive = archive = zipfile.ZipFile(BytesIO(content))
        (workbook_path,) = (
            path
            for rel_type, path in _links(archive, "").values()
            if rel_type == "officeDocument"
        )
        rels = _links(archive, workbook_path)
        self._shared = [
            _extract_text(item, namespace)
            for rel_type, path in rels.values()
            if rel_type == "sharedStrings"
            for item, namespace in _iter_children(archive, path, "sst")
        ]
        sheet_attrs = [
            sheet.attrib
            for sheet, _ in _iter_children(archive, workbook_path, "sheets")
        ]
        sheets = [
            (attrs["name"], rels[rel_id])
            for attrs in sheet_attrs
            for key, rel_id in attrs.items()
            if key.endswith("}id")
        ]
        self.sheet_names = [
            _unescape(name) for name, (rel_type, _) in sheets if rel_type == "worksheet"
        ]
        self._sheet_paths = [
            path for _, (rel_type, path) in sheets if rel_type == "worksheet"
        ]
        if not self.sheet_names:
            raise ValueError("the workbook has no sheet")
        self._date_styles, self.days_after_1900 = set(), 0
        if dates:
            # Style parsing is best-effort: all values remain readable if the styles are missing or corrupt.
            with suppress(
                KeyError,
                ValueError,
                ElementTree.ParseError,
                zipfile.BadZipFile,
                zlib.error,
            ):
                self._date_styles = _date_styles(archive, dict(rels.values())["styles"])
            if re.search(rb"""date1904=["'](1|true)""", archive.read(workbook_path)):
                self.days_after_1900 = _DAYS_FROM_1900_TO_1904

    def checked_header(self) -> Cells:
        """Validate the first sheet and return row 1. Raises if ``rows`` would be unable to read the whole sheet.

        The remaining rows are only checked for well-formed XML, which is much cheaper than decoding them.
        """
        parser = expat.ParserCreate(namespace_separator="}")
        parser.StartDoctypeDeclHandler = _reject_doctype
        with self._archive.open(self._sheet_paths[0]) as member:
            parser.ParseFile(member)
        row_number, cells = next(self.rows(), (1, {}))
        if any(cell is _MISSING_STRING_CELL for cell in cells.values()):
            raise ValueError(
                "the workbook lacks the texts that its first row refers to"
            )
        return cells if row_number == 1 else {}

    def rows(self, sheet_index: int = 0) -> Iterator[tuple[int, Cells]]:
        """Yield (row number, cells) for each non-empty row. Missing shared strings become error cells."""
        shared_strings = self._shared
        date_styles = self._date_styles
        column_cache = {"": None}
        row_number = 0
        for row, namespace in _iter_children(
            self._archive, self._sheet_paths[sheet_index], "sheetData"
        ):
            cells, column, value_tag = {}, -1, namespace + "v"
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in column_cache:
                    column_cache[letters] = _column_index(letters)
                column = (
                    column + 1
                    if column_cache[letters] is None
                    else column_cache[letters]
                )

                cell_type = cell.get("t", "n")
                value = cell.findtext(value_tag)
                if cell_type == "s":
                    try:
                        value = value and shared_strings[int(value)]
                    except (ValueError, IndexError):
                        cells[column], value = _MISSING_STRING_CELL, None
                elif cell_type == "inlineStr":
                    cell_type = "s"
                    value = _extract_text(cell.find(namespace + "is"), namespace)
                elif cell_type == "str":
                    cell_type, value = "s", value and _unescape(value)
                elif date_styles and cell_type == "n" and cell.get("s") in date_styles:
                    cell_type = DATE_CELL_TYPE
                if value:
                    cells[column] = cell_type, value
            row_ref = row.get("r", "")
            row_number = (
                int(row_ref)
                if row_ref.isdecimal() and len(row_ref) < 10
                else row_number + 1
            )
            if cells:
                yield row_number, cells


def _reject_doctype(*_: object) -> None:
    raise ValueError("a sheet must not declare a document type")


def _date_styles(archive: zipfile.ZipFile, path: str) -> set[str]:
    """Return the indices of cell styles with a date or time format."""
    date_format_ids = _DATE_FORMATS | {
        int(custom_format.get("numFmtId", ""))
        for custom_format, _ in _iter_children(archive, path, "numFmts")
        if re.search(
            "(?i)[dmyhs]", _FORMAT_TEXT.sub("", custom_format.get("formatCode", ""))
        )
    }
    styles = enumerate(_iter_children(archive, path, "cellXfs"))
    return {
        str(index)
        for index, (style, _) in styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _iter_children(
    archive: zipfile.ZipFile, path: str, parent_name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield (child, namespace) pairs for an XML element in a ZIP member, parsing incrementally to bound memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(path) as member:
        for chunk in chain(iter(lambda: member.read(_CHUNK_BYTES), b""), [None]):
            if chunk:
                parser.feed(chunk)
            else:
                parser.close()
            parent = document.find(f".//{{*}}{parent_name}")
            if parent is not None:
                parsed_children = parent[:-1] if chunk else parent[:]
                del parent[: len(parsed_children)]
                yield from zip(
                    parsed_children, repeat(parent.tag.removesuffix(parent_name))
                )


def _links(archive: zipfile.ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return a package part's relationships as (type, target path), keyed by relationship ID."""
    part_dir, name = posixpath.split(part_path)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join("/", part_dir, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(
            archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
        )
    }


def _column_index(letters: str) -> int | None:
    """Convert column letters to a zero-based index, or return None if out of range."""
    column_number = 0
    for letter in letters[:4].upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1 if 1 <= column_number <= MAX_COLUMNS else None


def _extract_text(item: ElementTree.Element | None, namespace: str) -> str:
    """Extract plain or rich text from a string item, excluding East Asian phonetic guides."""
    if item is None:
        return ""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _unescape(text)


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPES.sub(decode, text) if "_x" in text else text


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[str, Iterable[str]]]
) -> tuple[int, int]:
    """Write a workbook from (sheet name, XML data rows) pairs and return the sheet and row counts.

    Rows are streamed, so memory use does not grow with the workbook. The output is byte-for-byte deterministic.
    """
    sheet_names = []
    row_count = 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, rows in sheets:
            sheet_names.append(
                _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", name)
            )
            with archive.open(
                f"xl/worksheets/sheet{len(sheet_names)}.xml", "w"
            ) as member:
                row_count += _write_sheet(member, iter(rows))
        for path, xml in _build_package_metadata(sheet_names).items():
            with archive.open(path, "w") as member:
                member.write((_XML_DECLARATION + xml).encode())
    return len(sheet_names), row_count


def build_notice_workbook(text: str) -> bytes:
    """Build a workbook containing a single text cell."""
    stream = BytesIO()
    write_workbook(
        stream,
        [
            (
                "Notice",
                [
                    f'<row r="1"><c r="A1" t="inlineStr"><is><t>{escape(text)}</t></is></c></row>'
                ],
            )
        ],
    )
    return stream.getvalue()


def _write_sheet(member: BinaryIO, rows: Iterator[str]) -> int:
    row_count = 0
    member.write(
        f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
    )
    while chunk := list(islice(rows, 1024)):
        row_count += len(chunk)
        if row_count > MAX_DATA_ROWS:
            raise ValueError(f"a sheet holds at most {MAX_DATA_ROWS} data rows")
        member.write("".join(chunk).encode())
    member.write(b"</sheetData></worksheet>")
    return row_count


def _build_package_metadata(names: list[str]) -> dict[str, str]:
    """Build the styles, workbook, relationship and content type parts for the given sheets, keyed by path."""
    sheet_ids = range(1, len(names) + 1)
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in zip(sheet_ids, names)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in sheet_ids
    )
    overrides = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SPREADSHEET_CONTENT_TYPE}.worksheet+xml"/>'
        for i in sheet_ids
    )
    rels += f'<Relationship Id="styles" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
    overrides += f'<Override PartName="/xl/styles.xml" ContentType="{_SPREADSHEET_CONTENT_TYPE}.styles+xml"/>'
    return {
        "xl/styles.xml": _STYLES,
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels}</Relationships>',
        "_rels/.rels": (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ),
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET_CONTENT_TYPE}.sheet.main+xml"/>{overrides}</Types>'
        ),
    }
