"""Helpers to build and read XLSX workbooks. They share no code with the library, so each cross-checks the other."""

import re
import zipfile
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["month", "ArtikelGruppe", "ArtikelCode", "Number of Usages"]


def yearly_path(year):
    return f"Archive_Excels_{year}/Anzahl_genutzte_Produkte_{year}.xlsx"


def _links(*relationships):
    items = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{items}</Relationships>'


def build_xlsx_package(
    sheet_xml, shared_strings_xml="", styles_xml="", settings_xml=""
):
    """Build an XLSX file with `sheet_xml` as the first tab, stored in the ZIP after a sheet readers must ignore."""
    members = {
        "_rels/.rels": _links(("a", "officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings_xml}<sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "sharedStrings", "sharedStrings.xml"),
            ("d", "styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": worksheet(
            '<row r="1"><c r="A1"><v>99</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_xml,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>',
    }
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def worksheet(rows_xml):
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def workbook(*rows):
    """Build an XLSX file from rows of strings, numbers and None."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rows_xml = [
        f'<row r="{row_number}">{"".join(render_cell(f"{chr(65 + i)}{row_number}", value) for i, value in enumerate(row))}</row>'
        for row_number, row in enumerate(rows, start=1)
    ]
    return build_xlsx_package(worksheet("".join(rows_xml)))


def _unescape(text):
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _extract_text(node, tag):
    return _unescape(
        "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )
    )


def read_workbook(source):
    """Return a mapping of sheet name to rows, in tab order. Cell values are str, Decimal, bool or None."""
    archive = zipfile.ZipFile(
        BytesIO(source if isinstance(source, bytes) else Path(source).read_bytes())
    )
    members = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    strings_dom = members.get("xl/sharedStrings.xml")
    shared_strings = (
        [_extract_text(item, "t") for item in strings_dom.getElementsByTagName("si")]
        if strings_dom
        else []
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in members["xl/_rels/workbook.xml.rels"].getElementsByTagName(
            "Relationship"
        )
    }

    def parse_cell(cell):
        cell_type = cell.getAttribute("t") or "n"
        raw_value = _extract_text(cell, "v")
        if cell_type == "inlineStr" or not raw_value:
            return _extract_text(cell, "t") or None
        if cell_type == "s":
            return shared_strings[int(raw_value)] or None
        return (
            Decimal(raw_value)
            if cell_type == "n"
            else {"str": raw_value, "b": raw_value == "1", "e": None}[cell_type]
        )

    sheets = {}
    for sheet in members["xl/workbook.xml"].getElementsByTagName("sheet"):
        cells = {}
        for cell in members[targets[sheet.getAttribute("r:id")]].getElementsByTagName(
            "c"
        ):
            letters, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cells[int(row_number), column] = parse_cell(cell)
        n_rows, n_columns = (
            max((position[axis] for position in cells), default=0) for axis in (0, 1)
        )
        grid = [
            [cells.get((row + 1, column + 1)) for column in range(n_columns)]
            for row in range(n_rows)
        ]
        sheets[_unescape(sheet.getAttribute("name"))] = grid
    return sheets
