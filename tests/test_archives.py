"""Compare the workbook archive queries with plain Python reference implementations."""

import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cache
from inspect import getmembers, isfunction
from types import SimpleNamespace

import pytest

from tallyboard.plans.archives import (
    ingest_workbooks,
    run_archive_group_report,
    run_archive_monthly_report,
)
from tallyboard.plans.refresh import CHECKED_FILES, REPORTS, refresh_reports
from tallyboard.queries import archives, streams
from tallyboard.schemas import FILE_SCHEMA, MissingYearError
from tallyboard.sources import tables
from tallyboard.sources.files import writing
from tallyboard.sources.tables import read_table
from tests.sheets import HEADER, read_workbook, workbook, yearly_path
from tests.support import (
    assert_same_rows,
    fingerprint,
    frame,
    read_parquet_rows,
    collect_tuples,
)


def to_typed_row(month, group, code, usages):
    def to_label(value):
        if isinstance(value, Decimal):
            return str(int(value)) if value % 1 == 0 else str(value)
        return value if isinstance(value, str) else None

    month = int(month) if isinstance(month, Decimal) and month % 1 == 0 else None
    return (
        month,
        to_label(group),
        to_label(code),
        float(usages) if isinstance(usages, Decimal) else None,
    )


def classify_file(file):
    match = re.fullmatch(
        r"Archive_Excels_([0-9]{4})/Anzahl_genutzte_Produkte_\1\.xlsx", file.file_path
    )
    file.year, file.rows = match and int(match[1]), None
    if not match or not 2000 <= file.year <= 2100:
        return "bad_year" if match else "other_name"
    try:
        header, *body = next(iter(read_workbook(file.content).values()))
    except zipfile.BadZipFile:
        return "not_a_workbook"
    if not {"month", "ArtikelCode", "Number of Usages"} <= set(header):
        return "missing_column"
    fields = [
        to_typed_row(
            *[row[header.index(name)] if name in header else None for name in HEADER]
        )
        for row in body
    ]
    file.rows = [
        (src_row, *row)
        for src_row, row in enumerate(fields, start=1)
        if row != (None,) * 4
    ]
    return "superseded"


@cache
def by_hand(data_dir):
    """Return all files and the readable versions for each site and year, oldest first."""
    files = [
        SimpleNamespace(**row) for row in read_parquet_rows(data_dir, "usage_workbooks")
    ]
    versions = defaultdict(list)
    for file in sorted(files, key=lambda file: (file.saved_at, file.file_id)):
        file.status = classify_file(file)
        if file.rows is not None:
            versions[file.site_id, file.year].append(file)
    for *_, latest in versions.values():
        latest.status = "current"
    return files, dict(versions)


def current(data_dir):
    return [versions[-1] for versions in by_hand(data_dir)[1].values()]


def leaders(rows, n, key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[4] is None, -(row[4] or 0), row[0])):
        if None not in key(row):
            groups[key(row)].append(row)
    return [
        (*group, rank, *row[3:])
        for group, ranked in groups.items()
        for rank, row in enumerate(ranked[:n], 1)
    ]


def monthly_sums(file):
    sums = defaultdict(float)
    for _, month, _, code, usages in file.rows:
        if None not in (month, code, usages):
            sums[month, code] += usages
    return sums


@pytest.mark.parametrize(
    "query", [archives.ingest_workbooks, streams.stream_workbook_ingest]
)
def test_ingest(spark, any_dir, query):
    expected = [
        (file.site_id, file.year, *row, file.file_id)
        for file in current(any_dir)
        for row in file.rows
    ]
    assert_same_rows(query(spark, any_dir), expected)


def test_audit(spark, any_dir):
    expected = [
        (file.file_id, file.site_id, file.year, file.status)
        + (
            (None, None)
            if file.rows is None
            else (len(file.rows), sum(None in row for row in file.rows))
        )
        for file in by_hand(any_dir)[0]
    ]
    assert_same_rows(archives.audit_workbooks(spark, any_dir), expected)


def test_coverage(spark, any_dir):
    files, versions = by_hand(any_dir)
    input_keys = {(file.site_id, file.year) for file in files}
    expected = []
    for key in {(file.site_id, year) for file in files for year in range(2018, 2024)}:
        if key in versions:
            latest = versions[key][-1]
            missing_months = sorted(set(range(1, 13)) - {row[1] for row in latest.rows})
            expected.append((*key, "present", latest.file_id, missing_months))
        else:
            expected.append(
                (
                    *key,
                    "unreadable" if key in input_keys else "missing",
                    None,
                    list(range(1, 13)),
                )
            )
    assert_same_rows(archives.archive_coverage(spark, any_dir), expected)


def test_revision_diff(spark, any_dir):
    expected = []
    for key, versions in by_hand(any_dir)[1].items():
        old, new = map(monthly_sums, versions[-2:]) if len(versions) > 1 else ({}, {})
        for cell in old.keys() | new.keys():
            change = (
                "added"
                if cell not in old
                else "removed" if cell not in new else "changed"
            )
            if change != "changed" or round(old[cell], 6) != round(new[cell], 6):
                expected.append((*key, *cell, old.get(cell), new.get(cell), change))
    assert_same_rows(archives.workbook_revision_diff(spark, any_dir), expected)


def test_consolidated_leaderboard(spark, any_dir):
    site_totals = defaultdict(lambda: defaultdict(list))
    for file in current(any_dir):
        for (month, code), usages in monthly_sums(file).items():
            site_totals[file.year, month][code].append(usages)
    expected = []
    for key, codes in site_totals.items():
        top_n = sorted(
            codes.items(), key=lambda item: (-round(sum(item[1]), 6), item[0])
        )[:10]
        expected += [
            (*key, rank, code, round(sum(sums), 6), len(sums))
            for rank, (code, sums) in enumerate(top_n, 1)
        ]
    actual = collect_tuples(archives.consolidated_leaderboard(spark, any_dir))
    assert_same_rows([(*row[:4], round(row[4], 6), row[5]) for row in actual], expected)


def test_group_report_rows_and_workbooks(spark, any_dir, tmp_path):
    report = run_archive_group_report(
        read_table(spark, any_dir, "usage_workbooks"), None, 3, tmp_path
    )
    expected = []
    for file in current(any_dir):
        rows = sorted(leaders(file.rows, 3, lambda row: (row[2], row[1])))
        path = tmp_path / f"site_{file.site_id}/Check_Top3_AllGroups_{file.year}.xlsx"
        if rows and all(row[-1] is not None for row in rows):
            expected += [(file.site_id, file.year, *row) for row in rows]
            written = [
                (*line[:3], float(line[3]))
                for sheet in read_workbook(path).values()
                for line in sheet[1:]
            ]
            assert written == [row[1:] for row in rows]
        else:
            assert not path.exists()
    assert_same_rows(report.leaderboard.rows, expected)
    chart_keys_df = report.chart_data.select(
        "site_id", "year", "article_group", "article_code"
    ).distinct()
    assert_same_rows(
        chart_keys_df, {(*row[:3], row[5]) for row in expected if row[5] is not None}
    )


def test_monthly_report(spark, any_dir):
    expected = []
    for file in current(any_dir):
        rows = leaders(file.rows, 5, lambda row: (row[1],))
        points = {(month, code): (usages, rank) for month, rank, code, usages in rows}
        if len(points) == len(rows) and all(row[-1] is not None for row in rows):
            grid = {(month, code) for month, _ in points for _, code in points}
            expected += [
                (file.site_id, file.year, *cell, *points.get(cell, (0, None)))
                for cell in grid
            ]
    assert_same_rows(archives.archive_monthly_report(spark, any_dir), expected)


def test_extra_columns(spark, data_dir):
    expected = []
    for file in current(data_dir):
        header, *body = next(iter(read_workbook(file.content).values()))
        rows = leaders([(*row, row[0]) for row in file.rows], 5, lambda row: (row[1],))
        if len({(row[0], row[2]) for row in rows}) == len(rows) and all(
            row[3] is not None for row in rows
        ):
            expected += [
                (
                    file.site_id,
                    file.year,
                    month,
                    rank,
                    col_index + 1,
                    header[col_index],
                    value,
                    None,
                    None,
                    None,
                )
                for month, rank, _, _, src_row in rows
                for col_index, value in enumerate(body[src_row - 1])
                if value is not None and header[col_index] not in HEADER
            ]
    assert expected
    assert_same_rows(archives.carry_extra_columns(spark, data_dir), expected)


def test_refreshed_reports(spark, awkward_dir):
    def build_summary(file, report, rows, image_count):
        has_duplicates = report == "monthly" and len(
            {(row[0], row[2]) for row in rows}
        ) < len(rows)
        checks = {
            "empty": not rows,
            "null_usages": any(row[-1] is None for row in rows),
            "duplicate_cell": has_duplicates,
        }
        status = next((check for check, failed in checks.items() if failed), "ok")
        file_ids = [
            f.file_id
            for f in by_hand(awkward_dir)[0]
            if (f.site_id, f.year) == (file.site_id, file.year)
        ]
        output_counts = (len(rows), image_count) if status == "ok" else (0, 0)
        return (
            file.site_id,
            file.year,
            report,
            file.file_id,
            status,
            1 + (file.file_id > min(file_ids)),
            *output_counts,
        )

    expected = []
    for file in current(awkward_dir):
        by_group = leaders(file.rows, 3, lambda row: (row[2], row[1]))
        expected.append(
            build_summary(
                file,
                "group",
                by_group,
                len({row[0] for row in by_group if row[3] is not None}),
            )
        )
        expected.append(
            build_summary(
                file, "monthly", leaders(file.rows, 5, lambda row: (row[1],)), 1
            )
        )
    assert_same_rows(archives.refresh_archive_reports(spark, awkward_dir), expected)


def test_refresh_rebuilds_only_changed_reports(spark, tmp_path):
    def refresh(*versions):
        rows = [
            (i, site, yearly_path(2024), datetime(2025, 1, 1), content)
            for i, (site, content) in enumerate(versions)
        ]
        return refresh_reports(
            frame(spark, rows, FILE_SCHEMA), 3, 5, tmp_path
        ), fingerprint(tmp_path)

    initial = [
        (site, workbook(HEADER, [1, "G", "A", 1], [1, "H", "B", 1]))
        for site in (1, 2, 3)
    ]
    updates = [
        (1, b""),
        (2, workbook(HEADER, [1, "G", "A", 2])),
        (3, workbook(HEADER, [1, "G", "A", None])),
    ]
    (_, before), (state, after) = refresh(*initial), refresh(*initial, *updates)
    assert not [
        name for name, _ in before.items() - after.items() if name.startswith("site_1")
    ]
    notices = [
        path for path in tmp_path.rglob("*.png") if b"Withdrawn" in path.read_bytes()
    ]
    assert {*notices} == {
        *tmp_path.glob("site_3/*/*.png"),
        *tmp_path.glob("site_2/*/*_H.png"),
    } and len(notices) == 4
    assert [
        list(read_workbook(path)) for path in (tmp_path / "site_3").rglob("*.xlsx")
    ] == [["Notice"]] * 2
    assert set(collect_tuples(state.read(REPORTS), "site_id", "run")) == {
        (1, 1),
        (2, 2),
        (3, 2),
    }
    assert collect_tuples(
        state.read(CHECKED_FILES).filter("fault IS NOT NULL"), "file_id"
    ) == [(3,)]
    assert refresh(*initial, *updates)[1] == after


def archive(spark, contents):
    rows = [
        (file_id, site, yearly_path(year), datetime(2025, 1, 1), content)
        for file_id, ((site, year), content) in enumerate(contents.items())
    ]
    return frame(spark, rows, FILE_SCHEMA)


def test_monthly_workbook_preserves_all_input_columns(spark, tmp_path):
    header = ["Remark", "Number of Usages", "ArtikelCode", "month"]
    rows = [
        ["late", 1, "A", 2],
        [None, 2, 7, 1],
        [3, 9, "007", 1, None, "stray"],
        ["cut", 0, "B", 1],
    ]
    run_archive_monthly_report(
        archive(spark, {(1, 2024): workbook(header, *rows)}), [2024], 2, tmp_path
    )
    sheets = read_workbook(
        tmp_path
        / "site_1/Top_2_articles_of_month_2024/Top_2_Artikel_pro_Monat_2024.xlsx"
    )
    assert sheets["Sheet1"] == [
        [*header, None, None, "Rank"],
        [3, 9, "007", 1, None, "stray", 1],
        [None, 2, 7, 1, None, None, 2],
        ["late", 1, "A", 2, None, None, 1],
    ]


def test_group_report_records_status_for_every_workbook(spark, tmp_path):
    contents = {
        "ok": workbook(HEADER, [1, "G", "A", 1]),
        "unreadable": b"",
        "empty": workbook(HEADER),
        "null_usages": workbook(HEADER, [1, "G", "A", None]),
        "no_group_column": workbook(
            ["month", "ArtikelCode", "Number of Usages"], [1, "A", 1]
        ),
    }
    files = archive(
        spark, {(site, 2024): content for site, content in enumerate(contents.values())}
    )
    run_archive_group_report(files, None, 3, tmp_path)
    status_df = spark.read.parquet(f"{tmp_path}/group_report_status")
    assert_same_rows(status_df.select("site_id", "status"), enumerate(contents))
    with pytest.raises(MissingYearError, match="2023"):
        run_archive_group_report(files, [2023, 2024], 3, tmp_path)


def test_rerun_overwrites_only_matching_site_and_year_partitions(spark, tmp_path):
    initial = {
        key: workbook(HEADER, [1, "G", "old", 1])
        for key in [(1, 2023), (1, 2024), (2, 2024), (3, 2024)]
    }
    run_archive_monthly_report(archive(spark, initial), None, 2, tmp_path)
    before = fingerprint(tmp_path)

    updates = {
        (1, 2024): workbook(HEADER, [1, "G", "new", 1]),
        (3, 2024): workbook(HEADER, [1, "G", "new", None]),
    }
    points = run_archive_monthly_report(
        archive(spark, updates), None, 2, tmp_path
    ).chart_data
    assert_same_rows(
        points.select("site_id", "year", "article_code"),
        [(1, 2023, "old"), (1, 2024, "new"), (2, 2024, "old")],
    )
    assert spark.read.parquet(f"{tmp_path}/monthly_report_status").count() == 4
    unaffected = {
        name: value
        for name, value in before.items()
        if "site_2" in name or re.search("[=_]2023/", name)
    }
    assert unaffected and unaffected.items() <= fingerprint(tmp_path).items()


def test_ingest_is_idempotent_and_preserves_other_sites(spark, tmp_path):
    contents = {
        (1, 2023): workbook(HEADER, [1, "G", "A", 1]),
        (2, 2024): workbook(HEADER, [1, "G", "B", 1]),
    }
    ingest_workbooks(archive(spark, contents | {(3, 2024): b""}), tmp_path)
    rerun_result = ingest_workbooks(archive(spark, contents), tmp_path)
    assert_same_rows(
        rerun_result.usage.select("site_id", "article_code"), [(1, "A"), (2, "B")]
    )
    assert collect_tuples(rerun_result.unreadable, "site_id", "fault") == [
        (3, "not_a_workbook")
    ]

    updates = {
        (1, 2023): workbook(HEADER),
        (3, 2024): workbook(HEADER, [1, "G", "C", 1]),
    }
    final_result = ingest_workbooks(archive(spark, updates), tmp_path)
    assert_same_rows(
        final_result.usage.select("site_id", "article_code"), [(2, "B"), (3, "C")]
    )
    assert final_result.unreadable.isEmpty()


def test_ingest_writes_one_file_per_sheet_across_arrow_batches(
    spark, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    sizes = {
        (site, year): site + year % 2 for site in range(1, 10) for year in (2023, 2024)
    }
    contents = {
        key: workbook(HEADER, *([1, "G", "A", row] for row in range(size)))
        for key, size in sizes.items()
    }
    usage = ingest_workbooks(archive(spark, contents), tmp_path).usage
    expected = [(*key, row) for key, size in sizes.items() for row in range(size)]
    assert_same_rows(usage.select("site_id", "year", "usages"), expected)
    assert len(usage.inputFiles()) == len(sizes)


def test_single_site_rerun_preserves_other_files_and_loses_no_rows_on_failure(
    spark, tmp_path, monkeypatch
):
    def ingest_and_report(code, *sites):
        contents = {(site, 2024): workbook(HEADER, [1, "G", code, 1]) for site in sites}
        ingest_workbooks(archive(spark, contents), tmp_path)
        run_archive_group_report(archive(spark, contents), None, 3, tmp_path)

    def fail_during_write(uri):
        with writing(uri) as stream:
            stream.write(b"half")
            raise OSError("stopped")

    def fail_before_commit(temp_uri, uri):
        raise OSError("stopped")

    ingest_and_report("old", 1, 2, 5000)
    before = fingerprint(tmp_path)
    for overrides in (
        {"writing": fail_during_write},
        {"put_in_place": fail_before_commit},
    ):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="OSError: stopped"
        ):
            # A stub object is serialized to the executors; patching the module would only affect the driver.
            patch.setattr(
                tables,
                "files",
                SimpleNamespace(
                    **dict(getmembers(tables.files, isfunction)) | overrides
                ),
            )
            ingest_and_report("new", 1)
        assert before.items() <= fingerprint(tmp_path).items()

    ingest_and_report("new", 1)
    assert all(
        "site_1" in name for name, _ in before.items() - fingerprint(tmp_path).items()
    )
    stored_df = spark.read.parquet(f"{tmp_path}/usage").select(
        "site_id", "article_code"
    )
    assert_same_rows(stored_df, [(1, "new"), (2, "old"), (5000, "old")])
