"""Jobs on the sites' workbook archives: ingestion into a table, and both Excel-to-Excel reports.

``files`` is a DataFrame with ``FILE_SCHEMA``; ``read_archive_folder`` builds one from a directory of archives.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators import archives
from tallyboard.operators.leaderboards import (
    BY_SITE_AND_YEAR,
    Leaderboard,
    group_leaderboard,
    monthly_leaderboard,
)
from tallyboard.plans.datasets import write_report_table
from tallyboard.plans.exports import export_monthly_workbooks
from tallyboard.plans.reports import write_group_outputs, write_monthly_outputs
from tallyboard.schemas import (
    MAX_GROUP_N,
    MAX_MONTHLY_N,
    require_data_for,
    require_report_years,
    require_top_n,
)
from tallyboard.session import run_concurrently
from tallyboard.sources.scratch import checkpoint, stage
from tallyboard.sources.tables import write_by_year
from tallyboard.sources.workbooks import read_file_content


@dataclass(frozen=True)
class IngestResult:
    """The stored ``usage`` table, and the yearly files that were ``unreadable``."""

    usage: DataFrame
    unreadable: DataFrame


def ingest_workbooks(files: DataFrame, output: str) -> IngestResult:
    """Load every current workbook into ``<output>/usage``, and list invalid files in ``<output>/unreadable_files``.

    A rerun overwrites only the files of the sites and years for which it has a readable workbook.
    Each sheet is decoded and written in the same task, so sheet rows are never shuffled.
    """
    yearly_files = archives.filter_yearly_files(files)
    validated = archives.validate_files(yearly_files)
    rows = archives.sheet_rows(yearly_files, archives.get_latest_versions(validated))
    usage, unreadable = run_concurrently(
        files.sparkSession,
        lambda: write_by_year(
            rows, f"{output}/usage", validated.filter("fault IS NULL"), grouped=True
        ),
        lambda: write_by_year(
            archives.unreadable_files(validated),
            f"{output}/unreadable_files",
            validated,
        ),
    )
    return IngestResult(usage, unreadable)


@dataclass(frozen=True)
class ArchiveReport:
    """A run's ``leaderboard``, and the stored ``chart_data`` for its N.

    The leaderboard's statuses include the source file and a ``detail`` for each site and year. In addition to the
    usual reasons, a report can be rejected as ``unreadable``, or as ``no_group_column`` if it needs groups.
    """

    leaderboard: Leaderboard
    chart_data: DataFrame


def run_archive_group_report(
    files: DataFrame,
    years: Iterable[int] | None,
    n: int,
    output: str,
    *,
    save_excel: bool = True,
    draw_charts: bool = False,
) -> ArchiveReport:
    """Run the group report for every site, and store what became of each workbook in ``group_report_status``."""
    require_top_n(n, MAX_GROUP_N)
    yearly_files, workbooks = _select_workbooks(files, years)
    board = group_leaderboard(
        archives.sheet_rows(yearly_files, workbooks), n, scope=BY_SITE_AND_YEAR
    )
    board = finalize_with_file_statuses(board, workbooks, needs_groups=True)
    write_report_table(board.statuses, board, f"{output}/group_report_status")
    return ArchiveReport(
        board,
        write_group_outputs(
            board, output, save_excel=save_excel, draw_charts=draw_charts
        ),
    )


def run_archive_monthly_report(
    files: DataFrame,
    years: Iterable[int] | None,
    n: int,
    output: str,
    *,
    draw_charts: bool = False,
) -> ArchiveReport:
    """Run the monthly report for every site, and store what became of each workbook in ``monthly_report_status``."""
    require_top_n(n, MAX_MONTHLY_N)
    yearly_files, workbooks = _select_workbooks(files, years)
    rows = stage(archives.decoded_rows(yearly_files, workbooks, whole_rows=True))
    board = build_archive_monthly_leaderboard(rows, workbooks, n)
    write_report_table(board.statuses, board, f"{output}/monthly_report_status")
    headers = archives.infer_sheet_layouts(rows)
    return ArchiveReport(
        board,
        write_monthly_outputs(board, output, headers=headers, draw_charts=draw_charts),
    )


def round_trip_extra_columns(
    files: DataFrame, years: Iterable[int] | None, n: int, output: str
) -> DataFrame:
    """Write every site's monthly workbooks, then read back the cells of the site-specific extra columns."""
    require_top_n(n, MAX_MONTHLY_N)
    yearly_files, workbooks = _select_workbooks(files, years)
    rows = stage(archives.decoded_rows(yearly_files, workbooks, whole_rows=True))
    layouts = stage(archives.infer_sheet_layouts(rows))
    written = export_monthly_workbooks(
        build_archive_monthly_leaderboard(rows, workbooks, n), output, layouts
    )
    contents = archives.with_site_and_year(written).select(
        *BY_SITE_AND_YEAR, read_file_content(written, output, "workbook")
    )
    return archives.extract_extra_cells(contents, layouts)


def build_archive_monthly_leaderboard(
    rows: DataFrame, workbooks: DataFrame, n: int
) -> Leaderboard:
    """Build the finalized monthly leaderboard from the ``decoded_rows`` of the given workbooks."""
    board = monthly_leaderboard(
        archives.drop_header_and_blank_rows(rows),
        n,
        scope=BY_SITE_AND_YEAR,
        unique_cells=True,
    )
    return finalize_with_file_statuses(board, workbooks, needs_groups=False)


def _select_workbooks(
    files: DataFrame, years: Iterable[int] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the yearly files for the requested years, and the preferred version for each site and year."""
    years = require_report_years(years)
    yearly_files = archives.filter_yearly_files(files, years)
    require_data_for(yearly_files, years)
    return yearly_files, checkpoint(
        archives.select_preferred_versions(archives.validate_files(yearly_files))
    )


def finalize_with_file_statuses(
    board: Leaderboard, workbooks: DataFrame, *, needs_groups: bool
) -> Leaderboard:
    """Finalize a leaderboard with a status for each file from ``select_preferred_versions``, even if it has no rows."""
    status = F.when(F.isnotnull("fault"), "unreadable").when(
        ~F.col("has_groups") & needs_groups, "no_group_column"
    )
    file_statuses = workbooks.select(
        *BY_SITE_AND_YEAR, "file_id", "file_path", "detail", status.alias("file_status")
    )

    def merge_file_statuses(statuses: DataFrame) -> DataFrame:
        return file_statuses.join(statuses, list(BY_SITE_AND_YEAR), "left").selectExpr(
            *BY_SITE_AND_YEAR,
            "coalesce(file_status, status, 'empty') AS status",
            "file_id",
            "file_path",
            "detail",
        )

    return board.with_statuses(merge_file_statuses).settled()
