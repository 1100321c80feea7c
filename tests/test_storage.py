from datetime import datetime
from types import SimpleNamespace

import pytest

from tallyboard.operators.ranking import YEAR_MONTH
from tallyboard.plans import corrections
from tallyboard.plans.corrections import (
    LEADERBOARD,
    USAGE,
    diff_leaderboards,
    create_usage_store,
    merge_edits,
)
from tallyboard.plans.late_records import COUNTS, merge_received_records
from tallyboard.schemas import EDIT_SCHEMA, RECORD_SCHEMA, InputError, MissingYearError
from tallyboard.sources.scratch import new_scratch_path, get_scratch_root, stage
from tallyboard.sources.snapshots import Snapshot
from tallyboard.sources.tables import scan_years, write_by_year
from tests.support import (
    BASIC_ROWS,
    assert_same_rows,
    frame,
    collect_tuples,
    make_usage_df,
)


def make_edit(edit_id, day, src_row, row=None):
    """Build an edit that upserts (year, month, group, article, usages), or a delete if `row` is None."""
    return (
        edit_id,
        datetime(2025, 1, day),
        row is None,
        src_row,
        *(row or (2024, 1, "ignored", "ignored", 0)),
        None,
    )


def test_scan_years_reads_only_requested_partitions(spark, tmp_path):
    write_by_year(
        make_usage_df(spark, {2021: [(1, "", "007", 1)], 2022: BASIC_ROWS}), tmp_path
    )
    for path in (tmp_path / "year=2022").glob("*.parquet"):
        # Deliberately corrupt the test data so that reading this partition would fail.
        path.write_bytes(b"unreadable")
    assert collect_tuples(scan_years(spark, tmp_path, [2021, 2021])) == [
        (1, 2021, 1, "", "007", 1, None)
    ]


def test_missing_or_empty_partition_raises_with_year_in_message(spark, tmp_path):
    write_by_year(make_usage_df(spark, BASIC_ROWS), tmp_path)
    (tmp_path / "year=2020").mkdir()
    for year in (2019, 2020):
        with pytest.raises(MissingYearError, match=str(year)):
            scan_years(spark, tmp_path, [2024, year])


def test_intermediate_results_use_configured_scratch_dir(spark):
    scratch_root = get_scratch_root(spark)
    assert scratch_root == (
        spark.conf.get("spark.checkpoint.dir", None) or scratch_root
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        scratch_root.removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_merge_edits_upserts_and_deletes_only_in_affected_partitions(spark, tmp_path):
    rows_by_year = {
        2021: [(1, "G", "A", 1)],
        2022: [(1, "G", "B", 2), (1, "G", "C", 3)],
        2024: BASIC_ROWS[:1],
    }
    usage_df = make_usage_df(spark, rows_by_year)
    before = create_usage_store(usage_df, tmp_path)
    edits = [
        make_edit(1, 9, 1, (2022, 5, None, "A", None)),
        make_edit(2, 1, 1, (2021, 1, "G", "made earlier", 1)),
        make_edit(3, 1, 2, (2022, 1, "G", "lost the tie", 1)),
        *[make_edit(4, 1, 2)] * 2,
        make_edit(5, 1, 50, (2030, 1, "G", "N", 7)),
        make_edit(6, 1, 99),
    ]
    after = merge_edits(frame(spark, edits, EDIT_SCHEMA), tmp_path)
    assert_same_rows(
        after.read(USAGE).drop("note"),
        [
            (1, 2022, 5, None, "A", None, 1),
            (3, 2022, 1, "G", "C", 3, None),
            (4, 2024, 1, "Tools", "B", 10, None),
            (50, 2030, 1, "G", "N", 7, 5),
        ],
    )
    assert after.partitions(USAGE) == {(2022,), (2024,), (2030,)}
    assert after.folders(USAGE, [(2024,)]) == before.folders(USAGE, [(2024,)])
    assert (
        merge_edits(frame(spark, edits, EDIT_SCHEMA), tmp_path).version == after.version
    )
    assert create_usage_store(usage_df, tmp_path).version == after.version


def test_failed_merge_leaves_store_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    usage_df = make_usage_df(spark, {2024: BASIC_ROWS, 2023: [(1, "G", "Q", 1)]})
    before = create_usage_store(usage_df, tmp_path, n=2)
    edits_df = frame(
        spark, [make_edit(1, 1, 3), make_edit(2, 1, 4), make_edit(3, 1, 9)], EDIT_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "counted_leaders", lambda *args: 1 / 0)
        merge_edits(edits_df, tmp_path)
    assert_same_rows(Snapshot(spark, tmp_path).read(USAGE).drop("edit_id"), usage_df)

    after = merge_edits(edits_df, tmp_path)
    assert_same_rows(
        diff_leaderboards(before, after).select(
            "article_group", "month", "rank", "article_code", "changed"
        ),
        [
            ("G", 1, 1, "Q", False),
            ("Parts", 4, 1, "X", True),
            ("Tools", 1, 1, "B", True),
            ("Tools", 1, 2, "A", True),
            ("Tools", 2, 1, "A", False),
            ("Tools", 2, 2, "B", False),
        ],
    )
    assert after.folders(LEADERBOARD, [(2023,)]) == before.folders(
        LEADERBOARD, [(2023,)]
    )


def test_merge_edits_requires_existing_store(spark, tmp_path):
    with pytest.raises(InputError, match="no usage store"):
        merge_edits(frame(spark, [make_edit(1, 1, 1)], EDIT_SCHEMA), tmp_path)


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    snapshot = Snapshot(spark, tmp_path)
    stale_snapshot = Snapshot(spark, tmp_path)
    snapshot.save()
    with pytest.raises(RuntimeError, match="another job"):
        stale_snapshot.save()


def test_late_records_update_past_months_without_double_counting(spark, tmp_path):
    events = [(1, 1, 1), (2, 2, 2), (3, 1, 3), (3, 1, 3), (4, 4, 4), (5, 1, 5)]
    rows = [
        (
            key,
            1,
            "A",
            datetime(2025, used_month, 1),
            datetime(2025, received_month, 1),
            None,
        )
        for key, used_month, received_month in events
    ]
    records_df = frame(spark, rows, RECORD_SCHEMA)

    first = merge_received_records(records_df, tmp_path, end=datetime(2025, 3, 1))
    second = merge_received_records(
        records_df, tmp_path, start=datetime(2025, 4, 1), end=datetime(2025, 5, 1)
    )
    assert (
        merge_received_records(records_df, tmp_path, end=datetime(2025, 3, 1)).version
        == second.version
    )
    final = merge_received_records(records_df, tmp_path)
    assert_same_rows(
        final.read(COUNTS).select(*YEAR_MONTH, "usages"),
        [(2025, 1, 3), (2025, 2, 1), (2025, 4, 1)],
    )
    assert final.folders(COUNTS, [(2025, 2)]) == first.folders(COUNTS, [(2025, 2)])
    assert merge_received_records(records_df, tmp_path).version == final.version


def test_merges_records_received_at_min_and_max_timestamps(spark, tmp_path):
    rows = [
        (key, 1, "A", datetime(2025, 1, 1), received_at, None)
        for key, received_at in enumerate([datetime.min, datetime.max])
    ]
    assert collect_tuples(
        merge_received_records(frame(spark, rows, RECORD_SCHEMA), tmp_path).read(COUNTS)
    ) == [(2025, 1, "A", 2)]
