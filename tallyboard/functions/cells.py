"""Column expressions for parsing workbook cells into typed values and serialising them as sheet XML.

A cell is ``struct<kind, value>``. ``value`` is the raw text stored in the file, and ``kind`` is the XLSX type
code: ``s`` text, ``n`` number, ``b`` boolean, ``e`` error, ``d`` date. Both are null for an empty cell.
A full row is a sparse array of non-empty cells, ordered by their zero-based ``column`` field.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from tallyboard.schemas import quoted

MAX_CELL_CHARACTERS = 32_767

# Cell type for date-formatted numbers in a full row. The value is a serial day in Excel's 1900 date system.
DATE_CELL_TYPE = "date"
_IS_NUMBER = f"IN ('n', '{DATE_CELL_TYPE}')"

# Characters that XML forbids or normalises. Workbooks escape them as _xHHHH_.
ILLEGAL_XML_CHARS_PATTERN = r"[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]"
ESCAPE_PREFIX_PATTERN = "_(?=x[0-9A-Fa-f]{4})"


def number_in(cell: str) -> Column:
    """Parse a finite numeric cell as a double; return null for any other cell."""
    number = f"try_cast({cell}.value AS double)"
    return F.expr(
        f"CASE WHEN {cell}.kind {_IS_NUMBER} AND abs({number}) < double('inf') THEN {number} END"
    )


def whole_number_in(cell: str) -> Column:
    """Parse an integer-valued numeric cell as an int; return null for any other cell."""
    number = f"try_cast({cell}.value AS double)"
    return F.expr(
        f"CASE WHEN {cell}.kind {_IS_NUMBER} AND {number} % 1 = 0 THEN try_cast({number} AS int) END"
    )


def label_in(cell: str) -> Column:
    """Convert a cell to a label. Integers are formatted as plain digits; text and other numbers are unchanged."""
    number = f"try_cast({cell}.value AS double)"
    return F.expr(f"""CASE WHEN {cell}.kind = 's' THEN {cell}.value
                 WHEN {cell}.kind {_IS_NUMBER} AND {number} % 1 = 0
                 THEN coalesce(string(try_cast({cell}.value AS decimal(38, 0))), format_string('%.0f', {number}))
                 WHEN {cell}.kind {_IS_NUMBER} THEN {cell}.value END""")


def parse_cell_timestamp(cell: str) -> Column:
    """Parse a date cell or date-formatted number as a timestamp rounded to the nearest second; otherwise null."""
    from_serial = f"timestampadd(SECOND, bigint(round(double({cell}.value) * 86400)), TIMESTAMP_NTZ '1899-12-30')"
    plus_half_second = (
        f"try_cast({cell}.value AS timestamp_ntz) + INTERVAL 500 MILLISECONDS"
    )
    from_text = f"try_cast(left(string({plus_half_second}), 19) AS timestamp_ntz)"
    return F.expr(
        f"CASE {cell}.kind WHEN '{DATE_CELL_TYPE}' THEN {from_serial} WHEN 'd' THEN {from_text} END"
    )


def make_cell(col_idx: Column, cell_type: str, value: Column) -> Column:
    """Build a cell struct of the given type for use in a full row."""
    return F.struct(
        col_idx.alias("column"),
        F.lit(cell_type).alias("kind"),
        value.cast("string").alias("value"),
    )


def columns_as_xml(fields: Sequence[StructField], row_number: str) -> Column:
    """Serialise typed columns as sheet row XML. Non-numeric, non-boolean values become text, never formulas."""
    cell_exprs = []
    for col_idx, field in enumerate(fields):
        value = quoted(field.name)
        address = _cell_address(str(col_idx), row_number)
        if isinstance(field.dataType, NumericType):
            finite_value = (
                f"if(abs(double({value})) < double('inf'), string({value}), NULL)"
            )
            cell_exprs.append(_value_xml(address, "'n'", finite_value))
        elif isinstance(field.dataType, BooleanType):
            cell_exprs.append(_value_xml(address, "'b'", f"string(int({value}))"))
        else:
            cell_exprs.append(_text_xml(address, f"string({value})"))
    return _row_xml(", ".join(cell_exprs), row_number)


def cells_as_xml(cells: str, row_number: str) -> Column:
    """Serialise an array of cells as sheet row XML."""
    address = _cell_address("cell.column", row_number)
    escaped_value = _escape_xml("cell.value")
    date_style = "if(try_cast(cell.value AS double) % 1 = 0, '1', '2')"
    date_attrs = f"""concat(if(cell.kind = 'd', 'd', 'n'), '" s="', {date_style})"""
    cell_xml = f"""CASE WHEN cell.kind IN ('n', 'b', 'e') THEN {_value_xml(address, "cell.kind", escaped_value)}
                        WHEN cell.kind IN ('d', '{DATE_CELL_TYPE}') THEN {_value_xml(address, date_attrs, escaped_value)}
                        ELSE {_text_xml(address, "cell.value")} END"""
    return _row_xml(f"transform({cells}, cell -> {cell_xml})", row_number)


def _row_xml(cells_xml: str, row_number: str) -> Column:
    # Empty cells serialise to null, which concat_ws skips.
    return F.expr(
        f"""concat_ws('', '<row r="', string({row_number}), '">', {cells_xml}, '</row>')"""
    )


def _value_xml(address: str, cell_type: str, value: str) -> str:
    return f"""concat('<c r="', {address}, '" t="', {cell_type}, '"><v>', {value}, '</v></c>')"""


def _text_xml(address: str, text: str) -> str:
    content = _escape_xml(f"nullif(left({text}, {MAX_CELL_CHARACTERS}), '')")
    opening_tags = '" t="inlineStr"><is><t xml:space="preserve">'
    return (
        f"""concat('<c r="', {address}, '{opening_tags}', {content}, '</t></is></c>')"""
    )


def _cell_address(col_idx: str, row_number: str) -> str:
    """Build the SQL for an A1-style cell address, such as AB12, from a zero-based column index."""
    letters = [
        f"if({col_idx} >= {offset}, char(65 + ({col_idx} - {offset}) div {columns_per_letter} % 26), '')"
        for offset, columns_per_letter in ((26 + 26 * 26, 26 * 26), (26, 26), (0, 1))
    ]
    return f"concat({', '.join(letters)}, string({row_number}))"


def _escape_xml(text: str) -> str:
    escaped = f"regexp_replace({text}, r'{ESCAPE_PREFIX_PATTERN}', '_x005F_')"
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = f"replace({escaped}, '{char}', '{entity}')"
    hex_escaped = f"""aggregate(array_distinct(regexp_extract_all({text}, r'{ILLEGAL_XML_CHARS_PATTERN}', 0)), {escaped},
                                (done, found) -> replace(done, found, format_string('_x%04X_', ascii(found))))"""
    return (
        f"if({text} RLIKE r'[&<>_{ILLEGAL_XML_CHARS_PATTERN}]', {hex_escaped}, {text})"
    )
