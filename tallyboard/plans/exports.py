"""Export leaderboards and usage tables as Excel workbooks. Each function returns the files that it wrote.

Rejected reports get no workbook. If an earlier run wrote one, it is replaced with a notice.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions import names
from tallyboard.functions.cells import make_cell
from tallyboard.operators.archives import FIELDS
from tallyboard.operators.joins import join_per_group
from tallyboard.operators.leaderboards import (
    BY_SITE_AND_YEAR,
    PREVIEW_COLUMNS,
    Leaderboard,
)
from tallyboard.operators.records import count_records, is_used_in_years, with_groups
from tallyboard.schemas import SHEET_HEADERS
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.tables import write_by_year
from tallyboard.sources.workbooks import invalidate_workbooks, write_workbooks
from tallyboard.sources.xlsx import MAX_DATA_ROWS


def export_group_workbooks(board: Leaderboard, output: str) -> DataFrame:
    """Write one workbook per report, with one sheet per group sorted by month and rank."""
    board, workbook_path = board.settled(), names.relative_path(
        names.GROUP_WORKBOOK, board.scope, board.n
    )
    invalidate_workbooks(board.refused, output, workbook_path)
    return write_workbooks(
        board.rows,
        output,
        workbook=workbook_path,
        sheet="article_group",
        order=["month", "rank"],
        columns=PREVIEW_COLUMNS,
    )


def export_monthly_workbooks(
    board: Leaderboard, output: str, headers: DataFrame | None = None
) -> DataFrame:
    """Write one single-sheet workbook per report, with all input columns and the rank, sorted by month and rank.

    Rows read from workbooks have different columns in each report. For these, ``headers`` provides each report's
    ``header`` and ``rank_column``, and the original ``cells`` are written back unchanged.
    """
    board, workbook_path = board.settled(), names.relative_path(
        names.MONTHLY_WORKBOOK, board.scope, board.n
    )
    invalidate_workbooks(board.refused, output, workbook_path)
    rows = board.rows
    if headers is None:
        columns = [
            name for name in rows.columns if name not in (*board.scope, "src_row")
        ]
    else:
        columns, rank_column = None, F.col("rank_column")
        header = F.array_append(
            "header", make_cell(rank_column, "s", F.lit(SHEET_HEADERS["rank"]))
        )
        rows = rows.join(headers, list(board.scope)).withColumns(
            {
                # Only a rank 1 row can be the first row of a sheet, so other rows do not need the header.
                "header": F.when(F.col("rank") == 1, F.sort_array(header)),
                "cells": F.sort_array(
                    F.array_append("cells", make_cell(rank_column, "n", F.col("rank")))
                ),
            }
        )
    return write_workbooks(
        rows,
        output,
        workbook=workbook_path,
        order=["month", "rank"],
        columns=columns,
        row_count=board.rows.count(),
    )


@dataclass(frozen=True)
class UsageExport:
    """The workbooks ``written``, and the sites and years that are ``too_large`` for a sheet."""

    written: DataFrame
    too_large: DataFrame


def export_usage_workbooks(
    records: DataFrame,
    articles: DataFrame,
    output: str,
    *,
    max_rows: int = MAX_DATA_ROWS,
) -> UsageExport:
    """Convert the raw log into each site's archive of yearly input workbooks.

    A site-year that exceeds the sheet row limit is skipped rather than truncated, and is listed in the
    ``too_large`` table under ``output``.
    """
    report_records = records.filter(is_used_in_years(records))
    add_groups = partial(with_groups, articles=articles)
    usage = checkpoint(
        count_records(
            report_records, "site_id", keep_together=["article_code"], then=add_groups
        )
    )
    row_counts = checkpoint(
        usage.groupBy(*BY_SITE_AND_YEAR).agg(F.count("*").alias("row_count"))
    )
    too_large = row_counts.filter(F.col("row_count") > max_rows)
    write_by_year(too_large, f"{output}/too_large", sites=row_counts)
    workbook_path = names.relative_path(names.USAGE_WORKBOOK, BY_SITE_AND_YEAR)
    invalidate_workbooks(
        too_large.withColumn("status", F.lit("too_large")), output, workbook_path
    )
    written = write_workbooks(
        join_per_group(
            usage, too_large, BY_SITE_AND_YEAR, "left_anti", spread_by="article_code"
        ),
        output,
        workbook=workbook_path,
        order=["month", "article_code"],
        columns=FIELDS,
        row_count=row_counts.agg(F.sum("row_count")).first()[0] or 0,
    )
    return UsageExport(written, too_large)
