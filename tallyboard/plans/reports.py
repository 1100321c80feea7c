"""Run the group and monthly reports on a usage table for any number of years at once.

The reports write the workbooks and images named in ``tallyboard.functions.names`` and the ``heatmap_cells`` and
``trend_points`` tables under the output directory. If a rerun has no result for a previously written N, site and
year, a placeholder notice overwrites the stale workbook or image and the matching table rows are cleared.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.charts.heatmap import draw_heatmaps, invalidate_stale_heatmaps
from tallyboard.charts.trend import draw_trend_charts, withdraw_trend_charts
from tallyboard.functions import names
from tallyboard.functions.periods import is_report_year
from tallyboard.operators.heatmaps import heatmap_cells
from tallyboard.operators.leaderboards import (
    Leaderboard,
    group_leaderboard,
    monthly_leaderboard,
)
from tallyboard.operators.trends import trend_points
from tallyboard.plans.datasets import write_report_table
from tallyboard.plans.exports import export_group_workbooks, export_monthly_workbooks
from tallyboard.schemas import (
    MAX_GROUP_N,
    MAX_MONTHLY_N,
    require_columns,
    require_data_for,
    require_report_years,
    require_top_n,
)
from tallyboard.session import run_concurrently
from tallyboard.sources import files
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.workbooks import invalidate_workbooks


def _table_exists(board: Leaderboard, table_path: str) -> bool:
    return files.exists(files.qualify_path(board.statuses.sparkSession, table_path))


def write_group_outputs(
    board: Leaderboard,
    output: str,
    *,
    save_excel: bool = True,
    draw_charts: bool = False,
) -> DataFrame:
    """Write a group leaderboard's workbooks, heatmap cells and images; return the stored cells for its N."""
    board, table_path = board.settled(), f"{output}/heatmap_cells"
    is_rerun = _table_exists(board, table_path)

    def write_images() -> None:
        images = (
            draw_heatmaps(board.rows, board.n, output, board.scope)
            if draw_charts
            else None
        )
        if is_rerun:
            invalidate_stale_heatmaps(
                board.statuses if draw_charts else board.refused,
                images,
                board.n,
                output,
                board.scope,
            )

    cells = heatmap_cells(board.rows, board.scope)
    write_tasks = [lambda: write_report_table(cells, board, table_path), write_images]
    if save_excel:
        write_tasks.append(lambda: export_group_workbooks(board, output))
    elif is_rerun:
        invalidate_workbooks(
            board.refused,
            output,
            names.relative_path(names.GROUP_WORKBOOK, board.scope, board.n),
        )
    stored_cells, *_ = run_concurrently(cells.sparkSession, *write_tasks)
    return stored_cells.filter(F.col("top_n") == board.n).drop("top_n")


def write_monthly_outputs(
    board: Leaderboard,
    output: str,
    *,
    headers: DataFrame | None = None,
    draw_charts: bool = False,
) -> DataFrame:
    """Write a monthly leaderboard's chart points, images and workbooks; return the stored points for its N.

    The workbooks are used to verify the charts, so they are written last and skipped if chart rendering fails.
    """
    board = board.settled()
    table_path = f"{output}/trend_points"
    if _table_exists(board, table_path):
        withdraw_trend_charts(board.refused, board.n, output, board.scope)
    stored_points = write_report_table(
        trend_points(board.rows, board.scope), board, table_path
    )
    if draw_charts:
        draw_trend_charts(board.rows, board.n, output, board.scope)
    export_monthly_workbooks(board, output, headers)
    return stored_points.filter(F.col("top_n") == board.n).drop("top_n")


def filter_years(usage: DataFrame, years: list[int] | None) -> DataFrame:
    """Filter to ``years``, or keep all rows if None. Enables partition pruning on sources partitioned by year."""
    require_columns(usage, "year")
    return usage if years is None else usage.filter(F.col("year").isin(years))


def _validate_leaderboard(board: Leaderboard, years: list[int] | None) -> Leaderboard:
    board = board.refusing(~is_report_year(), "bad_year").settled()
    require_data_for(board.statuses, years)
    return board


def run_group_report(
    usage: DataFrame,
    years: Iterable[int] | None,
    n: int,
    output: str,
    *,
    save_excel: bool = True,
    draw_charts: bool = False,
) -> DataFrame:
    """Run the group report for ``years``, or for all years if None, scanning the source once.

    Returns each year's ``status``, with output metrics for years that are ``ok``. Raises ``InputError`` before
    writing anything if N is invalid, a column is missing, or a requested year is invalid or has no data.
    """
    require_top_n(n, MAX_GROUP_N)
    years = require_report_years(years)
    board = _validate_leaderboard(
        group_leaderboard(filter_years(usage, years), n), years
    )
    cells = write_group_outputs(
        board, output, save_excel=save_excel, draw_charts=draw_charts
    )

    workbook_name = (
        names.render_template(names.GROUP_WORKBOOK, n)
        if save_excel
        else F.lit(None).cast("string")
    )
    sheet_metrics = board.rows.groupBy("year").agg(
        workbook_name.alias("workbook"),
        F.count_distinct("article_group").alias("sheets"),
        F.count("*").alias("sheet_rows"),
        F.sum("usages").alias("total_usages"),
    )
    cell_counts = cells.groupBy("year").agg(F.count("*").alias("heatmap_cells"))
    metrics = sheet_metrics.join(cell_counts, "year", "left").fillna(
        0, ["heatmap_cells"]
    )
    return checkpoint(board.statuses.join(metrics, "year", "left"))


def run_monthly_report(
    usage: DataFrame,
    years: Iterable[int] | None,
    n: int,
    output: str,
    *,
    draw_charts: bool = False,
) -> DataFrame:
    """Run the monthly report. See ``run_group_report`` for parameters, return value and errors."""
    require_top_n(n, MAX_MONTHLY_N)
    years = require_report_years(years)
    board = _validate_leaderboard(
        monthly_leaderboard(filter_years(usage, years), n, unique_cells=True), years
    )
    points = write_monthly_outputs(board, output, draw_charts=draw_charts)

    metrics = points.groupBy("year").agg(
        names.render_template(names.MONTHLY_WORKBOOK, n).alias("workbook"),
        F.count("rank").alias("sheet_rows"),
        F.sum("usages").alias("total_usages"),
        F.count_distinct(F.struct("article_code")).alias("trend_lines"),
        F.count("*").alias("trend_points"),
    )
    return checkpoint(board.statuses.join(metrics, "year", "left"))
