"""Test reading hand-built workbooks, and verify written workbooks with an independent reader."""

import zipfile
from datetime import datetime
from decimal import Decimal
from io import BytesIO
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyboard.operators import archives
from tallyboard.operators.leaderboards import group_leaderboard, monthly_leaderboard
from tallyboard.plans.archives import (
    round_trip_extra_columns,
    ingest_workbooks,
    run_archive_monthly_report,
)
from tallyboard.plans.exports import (
    export_group_workbooks,
    export_monthly_workbooks,
    export_usage_workbooks,
)
from tallyboard.schemas import FILE_SCHEMA, RECORD_SCHEMA
from tallyboard.sources import files, xlsx
from tallyboard.sources.workbooks import (
    read_archive_folder,
    read_written_workbooks,
    store_workbooks,
    write_workbooks,
)
from tests.sheets import (
    HEADER,
    SPREADSHEET_NS,
    build_xlsx_package,
    read_workbook,
    workbook,
    worksheet,
    yearly_path,
)
from tests.support import (
    BASIC_ROWS,
    assert_same_rows,
    fingerprint,
    frame,
    collect_tuples,
    make_usage_df,
)

SHARED_HEADER = "".join(f"<si><t>{name}</t></si>" for name in HEADER)
HEADER_ROW = (
    "<row>" + "".join(f'<c t="s"><v>{index}</v></c>' for index in range(4)) + "</row>"
)


def make_yearly_file_versions(spark, *contents):
    """Build a DataFrame of versions of one site's yearly file, oldest first."""
    rows = [
        (file_id, 1, yearly_path(2024), datetime(2024, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return archives.filter_yearly_files(frame(spark, rows, FILE_SCHEMA))


def open_yearly_files(spark, *contents):
    return archives.validate_files(make_yearly_file_versions(spark, *contents))


def sheet_rows(spark, content):
    return collect_tuples(
        archives.sheet_rows(
            make_yearly_file_versions(spark, content), open_yearly_files(spark, content)
        ),
        "src_row",
        *archives.FIELDS,
    )


def test_parses_all_cell_types(spark):
    shared_strings = SHARED_HEADER + (
        '<si><r><rPr><b/></rPr><t>Öl </t></r><r><t xml:space="preserve">&amp; Fett</t></r><rPh><t>aid</t></rPh></si>'
        "<si><t>007</t></si><si><t/></si>"
    )
    rows = """
        <row r="2"><c r="A2"><v>1.0</v></c><c r="B2" t="s"><v>4</v></c><c r="C2" t="s"><v>5</v></c>
                   <c r="D2" s="3"><f>2+2</f><v>4</v></c></row>
        <row r="4"><c r="A4"><v>1.5</v></c><c r="C4"><v>1.2E3</v></c><c r="D4" t="e"><v>#N/A</v></c></row>
        <row r="5"><c r="A5" t="b"><v>1</v></c><c r="B5" t="s"><v>6</v></c><c r="C5" t="b"><v>1</v></c><c r="D5"/>
                   <c r="E5"><v>9</v></c></row>
        <row r="6"><c r="A6" t="str"><v>3</v></c><c r="B6"><v>2.50</v></c><c r="C6" t="str"><f>X1</f><v>a_x000D_</v></c>
                   <c r="D6" t="inlineStr"><is><t>12</t></is></c></row>
        <row><c><v>1e12</v></c><c t="inlineStr"/><c><v>12345678901234567891</v></c><c><v>-0.25</v></c></row>"""
    assert sheet_rows(
        spark, build_xlsx_package(worksheet(HEADER_ROW + rows), shared_strings)
    ) == [
        (1, 1, "Öl & Fett", "007", 4.0),
        (3, None, None, "1200", None),
        (5, None, "2.50", "a\r", None),
        (6, None, None, "12345678901234567891", -0.25),
    ]


def test_parses_namespace_prefixes_and_utf16(spark):
    plain_xml = worksheet(HEADER_ROW + "<row><c><v>2</v></c></row>")
    prefixed_xml = (
        plain_xml.replace("<", "<x:")
        .replace("<x:/", "</x:")
        .replace(f'xmlns="{SPREADSHEET_NS}"', f'xmlns:x="{SPREADSHEET_NS}"')
    )
    assert sheet_rows(
        spark, build_xlsx_package(prefixed_xml.encode("utf-16"), SHARED_HEADER)
    ) == [(1, 2, None, None, None)]


def test_first_duplicate_header_is_used_and_group_column_is_optional(spark):
    content = workbook(
        ["Number of Usages", None, "ArtikelCode", "month", "ArtikelCode"],
        [5, "x", "A", 3, "B"],
    )
    assert sheet_rows(spark, content) == [(1, 3, None, "A", 5.0)]


def test_reads_all_rows_of_large_sheet(spark):
    rows = [[1 + i % 12, "G", f"A{i}", i] for i in range(25_000)]
    assert sheet_rows(spark, workbook(HEADER, *rows)) == [
        (src_row, *row) for src_row, row in enumerate(rows, start=1)
    ]


def test_invalid_files_are_reported_with_reason(spark):
    # These synthetic files are deliberately corrupt.
    valid_content = workbook(HEADER, [1, "G", "A", 1])
    truncated_sheet = build_xlsx_package(worksheet(HEADER_ROW)[:-20], SHARED_HEADER)
    missing_shared_strings = build_xlsx_package(worksheet(HEADER_ROW))
    bad_headers = [workbook(["Month", *HEADER[1:3]]), workbook([], HEADER)]
    contents = [
        valid_content,
        b"",
        valid_content[:-30],
        truncated_sheet,
        missing_shared_strings,
        *bad_headers,
    ]
    unreadable = (
        archives.unreadable_files(open_yearly_files(spark, *contents))
        .orderBy("file_id")
        .collect()
    )
    assert [row.fault for row in unreadable] == ["not_a_workbook"] * 4 + [
        "missing_column"
    ] * 2
    assert all(row.detail for row in unreadable)
    assert unreadable[4].detail == "no header month, Number of Usages"


def test_corruption_late_in_sheet_does_not_abort_ingestion(spark):
    # These synthetic files are deliberately corrupt.
    valid_rows = HEADER_ROW + "<row><c><v>1</v></c></row>" * 5000
    undefined_entity = '<!DOCTYPE worksheet SYSTEM "made-up.dtd">' + worksheet(
        f"{valid_rows}<row>&unknown;</row>"
    )
    rejected_df = open_yearly_files(
        spark,
        *(
            build_xlsx_package(sheet, SHARED_HEADER)
            for sheet in (undefined_entity, worksheet(f"{valid_rows}<row>"))
        ),
    )
    assert collect_tuples(rejected_df, "fault") == [("not_a_workbook",)] * 2
    malformed_row = '<row r="x"><c r="?"><v>2</v></c><c t="s"><v>99</v></c></row>'
    assert sheet_rows(
        spark, build_xlsx_package(worksheet(valid_rows + malformed_row), SHARED_HEADER)
    )[-1] == (5001, 2, None, None, None)


def test_group_workbook_has_one_sheet_per_group_in_order(spark, tmp_path):
    usage_df = make_usage_df(
        spark,
        {2024: [*BASIC_ROWS, (1, "tools", "007", 1)], 2023: [(1, "G", "A", None)]},
    )
    written_df = export_group_workbooks(group_leaderboard(usage_df, 2), tmp_path)
    assert collect_tuples(written_df) == [("Check_Top2_AllGroups_2024.xlsx", 3, 8)]
    assert list(fingerprint(tmp_path)) == ["Check_Top2_AllGroups_2024.xlsx"]
    header = ["month", "Rank", "ArtikelCode", "Number of Usages"]
    assert list(read_workbook(tmp_path / "Check_Top2_AllGroups_2024.xlsx").items()) == [
        ("Parts", [header, [1, 1, "X", 20], [4, 1, "Y", 9], [4, 2, "X", 3]]),
        (
            "Tools",
            [header, [1, 1, "C", 30], [1, 2, "B", 10], [2, 1, "A", 7], [2, 2, "B", 5]],
        ),
        ("tools~2", [header, [1, 1, "007", 1]]),
    ]


def test_monthly_workbook_round_trips_special_characters(spark, tmp_path):
    control_chars = "".join(map(chr, [*range(32), 0x7F, 0x85, 0x2028, 0xFFFE, 0xFFFF]))
    notes = [
        "=1+1",
        " a ",
        "<&amp;]]>",
        "_x0041_",
        "_x0041\x01",
        "_x005F_x0041_",
        "🔧",
        control_chars,
        "é" * 40_000,
    ]
    usage_df = frame(
        spark,
        [
            (2024, month, "007", 1.5, month == 1, note)
            for month, note in enumerate(notes, start=1)
        ],
        "year int, month int, article_code string, usages double, checked boolean, note string",
    )
    written_df = export_monthly_workbooks(
        monthly_leaderboard(usage_df.withColumnRenamed("note", "it's a.`b"), 1),
        tmp_path,
    )
    (sheet,) = read_workbook(
        tmp_path / "Top_1_articles_of_month_2024/Top_1_Artikel_pro_Monat_2024.xlsx"
    ).values()
    expected = [
        [month, "007", Decimal("1.5"), month == 1, note[:32_767], 1]
        for month, note in enumerate(notes, 1)
    ]
    assert sheet == [
        ["month", "ArtikelCode", "Number of Usages", "checked", "it's a.`b", "Rank"],
        *expected,
    ]

    columns = {
        "month": "int",
        "code": "string",
        "usages": "double",
        "checked": "boolean",
        "note": "string",
    }
    assert_same_rows(
        read_written_workbooks(written_df, tmp_path, columns).select(*columns),
        [row[:5] for row in expected],
    )


def test_writes_column_references_beyond_z(spark, tmp_path):
    cells_expr = "transform(sequence(1, 800), i -> named_struct('column', i - 1, 'kind', 'n', 'value', string(i)))"
    df = spark.range(1).selectExpr(
        "id", f"{cells_expr} AS header", f"{cells_expr} AS cells"
    )
    write_workbooks(
        df, tmp_path, workbook=F.lit("wide.xlsx"), order=["id"], columns=None
    )
    assert read_workbook(tmp_path / "wide.xlsx")["Sheet1"] == [list(range(1, 801))] * 2


def test_all_workbook_parts_are_declared_in_content_types():
    stream = BytesIO()
    xlsx.write_workbook(stream, [("a", ['<row r="1"/>']), ("b\n\x01<", [])])
    assert list(read_workbook(stream.getvalue())) == ["a", "b\n\x01<"]
    with zipfile.ZipFile(stream) as archive:
        assert archive.testzip() is None
        parts = [
            name
            for name in archive.namelist()
            if name.startswith("xl/") and name.endswith(".xml")
        ]
        assert all(
            f'PartName="/{name}"'.encode() in archive.read("[Content_Types].xml")
            for name in parts
        )


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    (tmp_path / "report.xlsx").write_bytes(b"earlier")
    with pytest.raises(ValueError, match="at most"), files.replacing(
        f"file:{tmp_path}/report.xlsx"
    ) as stream:
        xlsx.write_workbook(stream, [("a", ["<row/>"] * (xlsx.MAX_DATA_ROWS + 1))])
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("report.xlsx", b"earlier")
    ]


def test_truncated_task_input_commits_no_file(tmp_path):
    partial_batch = pa.record_batch(
        {"workbook": ["a.xlsx"], "rows": [2], "sheet": ["s"], "xml": ["<row/>"]}
    )
    with pytest.raises(EOFError):
        list(store_workbooks(f"file:{tmp_path}", iter([partial_batch])))
    assert not fingerprint(tmp_path)


def test_sheet_using_last_excel_column_is_current_and_fully_ingested(spark, tmp_path):
    cells = '<c><v>1</v></c><c/><c><v>{0}</v></c><c><v>{0}</v></c><c r="XFD{0}"><v>9</v></c>'
    rows = "".join(
        f"<row>{cells.format(row_number)}</row>" for row_number in range(2, 1602)
    )
    versions_df = make_yearly_file_versions(
        spark,
        workbook(HEADER, [1, "G", "old", 1]),
        build_xlsx_package(worksheet(HEADER_ROW + rows), SHARED_HEADER),
    )
    assert_same_rows(
        archives.audit_files(versions_df).select("status", "sheet_rows"),
        [("superseded", 1), ("current", 1600)],
    )
    assert ingest_workbooks(versions_df, tmp_path).usage.count() == 1600

    run_archive_monthly_report(versions_df, None, 1, tmp_path)
    header, top_row = read_workbook(next(tmp_path.rglob("*.xlsx")))["Sheet1"]
    assert (header[:5], top_row[:5], top_row[16_383:]) == (
        [*HEADER, "Rank"],
        [1, None, 1601, 1601, 1],
        [9],
    )


@pytest.mark.parametrize(
    ("calendar", "shift"), [("", 0), ('<workbookPr date1904="1"/>', 1462)]
)
def test_dates_in_extra_columns_round_trip(spark, tmp_path, calendar, shift):
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd.mm.yyyy hh:mm"/><numFmt numFmtId="165" '
        'formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    styled_cells = [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 4),
        (1, 45000),
        (2, 45000.5),
        (3, 45000),
    ]
    row = "".join(f'<c s="{style}"><v>{value}</v></c>' for style, value in styled_cells)
    content = build_xlsx_package(
        worksheet(f"{HEADER_ROW}<row>{row}</row>"), SHARED_HEADER, styles, calendar
    )
    report = run_archive_monthly_report(
        make_yearly_file_versions(spark, content), None, 1, tmp_path
    )
    assert collect_tuples(report.chart_data, "usages") == [(4.0,)]

    path = next(tmp_path.rglob("*.xlsx"))
    assert read_workbook(path)["Sheet1"][1][4:] == [
        45000 + shift,
        45000.5 + shift,
        45000,
        1,
    ]
    with zipfile.ZipFile(path) as archive:
        styles_tree, sheet_tree = (
            ElementTree.parse(archive.open(f"xl/{name}.xml"))
            for name in ("styles", "worksheets/sheet1")
        )
    formats = [style.get("numFmtId") for style in styles_tree.find("{*}cellXfs")]
    assert [
        formats[int(cell.get("s", 0))]
        for cell in sheet_tree.findall(".//{*}row")[1][4:]
    ] == ["14", "22", None, None]


def test_extra_cells_preserve_types_headers_and_positions(spark, tmp_path):
    extra_headers = '<c t="str"><v>Rank</v></c><c t="s"><v>0</v></c><c><v>7</v></c>'
    cells = [
        (
            '<c t="inlineStr"><is><t xml:space="preserve"> 2024-01-01\n</t></is></c>',
            "Rank",
            " 2024-01-01\n",
        ),
        ("<c><f>1+1</f><v>2</v></c>", "month", 2.0),
        ('<c s="1"><v>45000.999999</v></c>', None, datetime(2023, 3, 16)),
        ('<c s="1"><v>60</v></c>', None, 60.0),
        (
            '<c t="d"><v>2024-02-29T10:00:00.6Z</v></c>',
            None,
            datetime(2024, 2, 29, 10, 0, 1),
        ),
        ('<c s="1"><v>2958465</v></c>', None, datetime(9999, 12, 31)),
        ('<c t="b"><v>0</v></c>', None, False),
    ]
    row = (
        "<c><v>3</v></c>" * 4
        + "".join(xml for xml, _, _ in cells)
        + '<c t="e"><v>#N/A</v></c>'
    )
    sheet = worksheet(
        HEADER_ROW.replace("</row>", f"{extra_headers}</row>") + f"<row>{row}</row>"
    )
    content = build_xlsx_package(
        sheet, SHARED_HEADER, '<cellXfs><xf/><xf numFmtId="14"/></cellXfs>'
    )
    actual = collect_tuples(
        round_trip_extra_columns(
            make_yearly_file_versions(spark, content), None, 5, tmp_path
        )
    )
    expected = [
        (1, 2024, 3, 1, column, header, value)
        for column, (_, header, value) in enumerate(cells, start=5)
    ]
    assert_same_rows(
        [
            (*row[:6], *(value for value in row[6:] if value is not None))
            for row in actual
        ],
        expected,
    )


def make_archive_folder(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def test_folder_and_table_sources_yield_same_statuses(spark, tmp_path):
    valid_content = workbook(HEADER, [1, "G", "A", 1])
    contents = {
        (1, yearly_path(2023)): valid_content,
        (2, yearly_path(2023)): b"",
        (2, "_notes.txt"): b"x",
        (0, "a.txt"): b"",
    }
    contents_by_path = {
        f"site_{site}/{path}".removeprefix("site_0/"): content
        for (site, path), content in contents.items()
    }
    files_df = read_archive_folder(
        spark, make_archive_folder(tmp_path, contents_by_path)
    )
    rows = [
        (file_id, *key, datetime(2024, 1, 1), content)
        for file_id, (key, content) in enumerate(contents.items())
    ]
    assert_same_rows(
        *(
            archives.audit_files(df).drop("file_id")
            for df in (files_df, frame(spark, rows, FILE_SCHEMA))
        )
    )
    coverage_df = archives.check_coverage(files_df, [2023]).select("site_id", "status")
    assert_same_rows(coverage_df, enumerate(["missing", "present", "unreadable"]))


def test_single_year_report_opens_only_matching_files(spark, tmp_path):
    paths = [yearly_path(2023), yearly_path(2022), "site_1/other.xlsx"]
    root = make_archive_folder(
        tmp_path / "in", dict.fromkeys(paths, workbook(HEADER, [1, "G", "A", 1]))
    )
    files_df = read_archive_folder(spark, root)
    for path in paths[1:]:
        (root / path).unlink()
    report = run_archive_monthly_report(files_df, [2023], 1, tmp_path / "out")
    assert files_df.count() == 3 and collect_tuples(
        report.leaderboard.statuses, "year", "status"
    ) == [(2023, "ok")]


def test_exported_archives_round_trip_and_oversized_year_is_reported(spark, tmp_path):
    events = [
        (1, 7, "007"),
        (1, 7, "007"),
        (2, 7, "007"),
        (3, 7, " 7"),
        (4, 8, "A"),
        (5, 8, "B"),
        (6, 8, "C"),
    ]
    records_df = frame(
        spark,
        [
            (*event, datetime(2024, 5, 1), datetime(2024, 5, 1), None)
            for event in events
        ],
        RECORD_SCHEMA,
    )
    articles_df = frame(
        spark, [("007", "G")], "article_code string, article_group string"
    )
    export_dir = f"{tmp_path}/my archives"
    export = export_usage_workbooks(records_df, articles_df, export_dir, max_rows=2)
    assert collect_tuples(export.written, "workbook") == [
        (f"site_7/{yearly_path(2024)}",)
    ]
    assert collect_tuples(export.too_large) == [(8, 2024, 3)]
    assert (
        read_workbook(f"{export_dir}/site_7/{yearly_path(2024)}")["Sheet1"][0] == HEADER
    )

    usage_df = ingest_workbooks(
        read_archive_folder(spark, export_dir), f"{tmp_path}/loaded"
    ).usage
    assert_same_rows(
        usage_df.drop("file_id"),
        [(7, 2024, 1, 5, None, " 7", 1.0), (7, 2024, 2, 5, "G", "007", 2.0)],
    )

    export_usage_workbooks(records_df, articles_df, export_dir, max_rows=1)
    reingested = ingest_workbooks(
        read_archive_folder(spark, export_dir), f"{tmp_path}/loaded again"
    )
    assert reingested.usage.isEmpty() and collect_tuples(
        reingested.unreadable, "site_id"
    ) == [(7,)]
