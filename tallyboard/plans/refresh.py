"""Incrementally refresh all sites' report workbooks and charts, rebuilding only those whose source has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.charts.heatmap import draw_heatmaps, invalidate_stale_heatmaps
from tallyboard.charts.trend import draw_trend_charts, withdraw_trend_charts
from tallyboard.operators import archives
from tallyboard.operators.joins import join_on_unskewed_key
from tallyboard.operators.leaderboards import (
    BY_SITE_AND_YEAR,
    Leaderboard,
    group_leaderboard,
)
from tallyboard.plans.archives import (
    finalize_with_file_statuses,
    build_archive_monthly_leaderboard,
)
from tallyboard.plans.exports import export_group_workbooks, export_monthly_workbooks
from tallyboard.schemas import MAX_GROUP_N, MAX_MONTHLY_N, require_top_n
from tallyboard.session import run_concurrently
from tallyboard.sources.scratch import checkpoint, stage
from tallyboard.sources.snapshots import Snapshot, Table

# Validation results for every yearly file processed so far. ``fault`` and ``detail`` are set for unreadable files.
CHECKED_FILES = Table(
    "checked_files",
    "file_id bigint, site_id bigint, year int, file_path string, saved_at timestamp_ntz, fault string, detail string, "
    "has_groups boolean",
)
# One row per current workbook and report type, with the ``run`` that built the report and its output counts.
REPORTS = Table(
    "reports",
    "site_id bigint, year int, report string, file_id bigint, status string, run int, sheet_rows bigint, images bigint",
)


def refresh_reports(
    files: DataFrame, group_n: int, monthly_n: int, output: str
) -> Snapshot:
    """Refresh the workbooks and images under ``output`` and return the state snapshot containing ``REPORTS``.

    Only new files are validated and only changed workbooks are decoded, so a run without new files writes nothing.
    State is committed last, so the next run reprocesses any interrupted work. Placeholder notices overwrite the files
    of reports that are no longer ``ok`` and the heatmaps of groups that no longer exist.
    """
    require_top_n(group_n, MAX_GROUP_N)
    require_top_n(monthly_n, MAX_MONTHLY_N)
    state = Snapshot(
        files.sparkSession, f"{output}/refresh_state/top_{group_n}_and_{monthly_n}"
    )
    yearly_files = archives.filter_yearly_files(files)
    checked_files = state.read(CHECKED_FILES)
    existing_reports = state.read(REPORTS)
    new_files = archives.validate_files(
        join_on_unskewed_key(
            yearly_files, checked_files.select("file_id"), "file_id", "left_anti"
        ),
        yearly_files,
    )
    candidate_files = checked_files.join(
        yearly_files, "file_id", "left_semi"
    ).unionByName(new_files)
    changed_files = checkpoint(
        archives.get_latest_versions(candidate_files).join(
            existing_reports, "file_id", "left_anti"
        )
    )

    if not changed_files.isEmpty():
        rows = stage(
            archives.decoded_rows(yearly_files, changed_files, whole_rows=True)
        )
        group_reports, monthly_reports = run_concurrently(
            files.sparkSession,
            lambda: _rebuild_group_reports(rows, changed_files, group_n, output),
            lambda: _rebuild_monthly_reports(rows, changed_files, monthly_n, output),
        )
        rebuilt_reports = group_reports.unionByName(monthly_reports).withColumn(
            "run", F.lit(state.version + 1)
        )
        state.replace(
            REPORTS,
            existing_reports.join(
                changed_files, list(BY_SITE_AND_YEAR), "left_anti"
            ).unionByName(rebuilt_reports),
        )
    elif new_files.isEmpty():
        return state
    state.append(CHECKED_FILES, new_files)
    state.save()
    return state


def _rebuild_group_reports(
    rows: DataFrame, workbooks: DataFrame, n: int, output: str
) -> DataFrame:
    board = group_leaderboard(
        archives.drop_header_and_blank_rows(rows), n, scope=BY_SITE_AND_YEAR
    )
    board = finalize_with_file_statuses(board, workbooks, needs_groups=False)
    images = draw_heatmaps(board.rows, n, output, board.scope)
    invalidate_stale_heatmaps(board.statuses, images, n, output, board.scope)
    return _summarize_reports(
        "group", board, export_group_workbooks(board, output), images
    )


def _rebuild_monthly_reports(
    rows: DataFrame, workbooks: DataFrame, n: int, output: str
) -> DataFrame:
    board = build_archive_monthly_leaderboard(rows, workbooks, n)
    images = draw_trend_charts(board.rows, n, output, board.scope)
    withdraw_trend_charts(board.refused, n, output, board.scope)
    return _summarize_reports(
        "monthly",
        board,
        export_monthly_workbooks(board, output, archives.infer_sheet_layouts(rows)),
        images,
    )


def _summarize_reports(
    report_kind: str,
    board: Leaderboard,
    written_workbooks: DataFrame,
    images: DataFrame,
) -> DataFrame:
    join_keys = list(board.scope)
    return (
        board.statuses.select(
            *join_keys, F.lit(report_kind).alias("report"), "file_id", "status"
        )
        .join(
            archives.with_site_and_year(written_workbooks).select(
                *join_keys, "sheet_rows"
            ),
            join_keys,
            "left",
        )
        .join(
            images.groupBy(*join_keys).agg(F.count("*").alias("images")),
            join_keys,
            "left",
        )
        .fillna(0, ["sheet_rows", "images"])
    )
