"""Validate, select and decode the yearly workbooks in each site's archive.

- A *yearly file* has a path that exactly matches ``names.USAGE_WORKBOOK``, for a year that reports cover.
- It is *readable* if it opens and row 1 of its first sheet has the headers for month, code and count.
- A site's *current workbook* for a year is the most recently saved readable file; ties go to the later arrival.
- Its *sheet rows* are the rows below the header that contain a month, a group, a code or a count.

All files are validated, which decodes only their header. Versions are selected using one metadata row per file. Only
then are the selected sheets decoded, streaming their rows so that sheets can be of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.cells import (
    parse_cell_timestamp,
    label_in,
    number_in,
    whole_number_in,
)
from tallyboard.functions.names import archive_year
from tallyboard.functions.periods import MONTHS, is_report_year
from tallyboard.operators.joins import join_on_unskewed_key, join_per_group
from tallyboard.operators.leaderboards import BY_SITE_AND_YEAR
from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys, top_n_per_group
from tallyboard.schemas import SHEET_HEADERS, require_columns
from tallyboard.sources.scratch import checkpoint, stage
from tallyboard.sources.workbooks import (
    validate_workbooks,
    decode_rows,
    parse_archive_path,
)
from tallyboard.sources.xlsx import MAX_COLUMNS

FIELDS = ("month", "article_group", "article_code", "usages")
REQUIRED_FIELDS = ("month", "article_code", "usages")
SHEET_ROW_SCHEMA = (
    "site_id bigint, year int, src_row bigint, month int, article_group string, article_code string, "
    "usages double, file_id bigint"
)

# The last digits of a floating-point sum depend on summation order, so sums are rounded before comparison.
COMPARISON_DECIMALS = 6

_HEADERS = {field: SHEET_HEADERS[field] for field in FIELDS}
_FIELD_PARSERS = {
    "month": whole_number_in,
    "article_group": label_in,
    "article_code": label_in,
    "usages": number_in,
}
_IS_SHEET_ROW = "src_row > 0 AND coalesce(article_code, article_group, string(month), string(usages)) IS NOT NULL"
_HAS_NULL_FIELD = " OR ".join(f"{field} IS NULL" for field in FIELDS)


def with_year(files: DataFrame) -> DataFrame:
    """Add the ``year`` parsed from each file's path; null if the path is not that of a yearly workbook."""
    require_columns(files, "file_id", "site_id", "file_path", "saved_at", "content")
    return files.withColumn("year", archive_year("file_path"))


def filter_yearly_files(
    files: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the yearly files with their ``year``, optionally restricted to ``years``."""
    yearly_files = with_year(files).filter(is_report_year())
    if years is not None:
        yearly_files = yearly_files.filter(F.col("year").isin(list(years)))
    return yearly_files.select(
        "file_id", "site_id", "year", "file_path", "saved_at", "content"
    )


def validate_files(
    yearly_files: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Validate yearly files once and return their checkpointed metadata, without the content.

    ``fault`` is null for a readable file, otherwise ``not_a_workbook`` or ``missing_column``, explained in ``detail``.
    ``has_groups`` is whether the file has an article group column. If the files were selected by a join, pass the
    original DataFrame as ``source``.
    """
    required_headers = F.lit([SHEET_HEADERS[name] for name in REQUIRED_FIELDS])
    missing_headers = F.array_join(F.array_except(required_headers, "headers"), ", ")
    repartitioned = _repartition_for_decoding(
        yearly_files, yearly_files if source is None else source
    )
    validated_files = validate_workbooks(
        repartitioned, list(_HEADERS.values())
    ).withColumns(
        {
            "fault": F.when(F.isnotnull("error"), "not_a_workbook").when(
                missing_headers != "", "missing_column"
            ),
            "detail": F.coalesce(
                "error",
                F.when(
                    missing_headers != "",
                    F.concat(F.lit("no header "), missing_headers),
                ),
            ),
            "has_groups": F.array_contains("headers", _HEADERS["article_group"]),
        }
    )
    return checkpoint(validated_files.drop("error", "headers"))


def _repartition_for_decoding(files: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition across all cores if ``source`` has few partitions, since decoding costs far more than reading."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if source.rdd.getNumPartitions() > 2 * parallelism
        else files.repartition(parallelism, "file_id")
    )


def unreadable_files(validated_files: DataFrame) -> DataFrame:
    """Return the yearly files that failed validation, with ``fault`` and ``detail``."""
    return validated_files.filter("fault IS NOT NULL").select(
        "file_id", "site_id", "year", "file_path", "fault", "detail"
    )


def get_latest_versions(validated_files: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` latest readable files per site and year. ``rank`` 1 is the current workbook."""
    return top_n_per_group(
        validated_files.filter("fault IS NULL"),
        BY_SITE_AND_YEAR,
        [F.desc("saved_at"), F.desc("file_id")],
        n,
    )


def select_preferred_versions(validated_files: DataFrame) -> DataFrame:
    """Select the current workbook per site and year or, if none is readable, the latest file with its ``fault``."""
    order_by = [F.isnotnull("fault"), F.desc("saved_at"), F.desc("file_id")]
    return top_n_per_group(validated_files, BY_SITE_AND_YEAR, order_by, 1).drop("rank")


def decoded_rows(
    yearly_files: DataFrame,
    selected_files: DataFrame,
    *extra_columns: str,
    whole_rows: bool = False,
) -> DataFrame:
    """Decode every row of the readable ``selected_files``, including the header, and carry over ``extra_columns``.

    With ``whole_rows``, all of the row's ``cells`` are returned after the four typed fields.
    """
    readable_files = selected_files.filter("fault IS NULL").select(
        "file_id", *extra_columns
    )
    files_to_decode = yearly_files.select(*BY_SITE_AND_YEAR, "file_id", "content")
    # Unlike an inner join, a semi join is applied before a folder's files are read.
    files_to_decode = join_on_unskewed_key(
        files_to_decode,
        readable_files,
        "file_id",
        "inner" if extra_columns else "left_semi",
    )
    rows = decode_rows(
        _repartition_for_decoding(files_to_decode, yearly_files),
        _HEADERS,
        whole_rows=whole_rows,
    )
    fields = [_FIELD_PARSERS[field](field).alias(field) for field in FIELDS]
    return rows.select(
        *BY_SITE_AND_YEAR,
        "src_row",
        *fields,
        "file_id",
        *extra_columns,
        *(["cells"] if whole_rows else []),
    )


def drop_header_and_blank_rows(rows: DataFrame) -> DataFrame:
    """Filter the output of ``decoded_rows`` to sheet rows."""
    return rows.filter(_IS_SHEET_ROW)


def sheet_rows(
    yearly_files: DataFrame, selected_files: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the sheet rows of the readable ``selected_files``, as ``SHEET_ROW_SCHEMA``."""
    return drop_header_and_blank_rows(
        decoded_rows(yearly_files, selected_files, *extra_columns)
    )


def infer_sheet_layouts(rows: DataFrame) -> DataFrame:
    """Infer each sheet's ``header`` and the ``rank_column`` in which a report can add its rank.

    Expects the output of ``decoded_rows`` with ``whole_rows``. The rank goes after the last populated column, even one
    without a header, or in the first empty column if there is no room. Most rows of a sheet populate the same columns,
    so the column lists are deduplicated before they are exploded.
    """
    after_last_sql = "array_max(used) + 1"
    first_free_sql = f"array_min(array_except(sequence(0, {MAX_COLUMNS}), used))"
    used_columns = (
        rows.select(*BY_SITE_AND_YEAR, "cells.column")
        .distinct()
        .withColumn("column", F.explode("column"))
    )
    header_cells = rows.filter("src_row = 0").select(
        *BY_SITE_AND_YEAR, F.explode("cells").alias("title")
    )
    return (
        used_columns.unionByName(header_cells, allowMissingColumns=True)
        .groupBy(*BY_SITE_AND_YEAR)
        .agg(
            F.collect_set("column").alias("used"),
            F.collect_list("title").alias("header"),
        )
        .withColumn(
            "rank_column",
            F.expr(
                f"if({after_last_sql} < {MAX_COLUMNS}, {after_last_sql}, {first_free_sql})"
            ),
        )
        .drop("used")
    )


def with_site_and_year(written_files: DataFrame) -> DataFrame:
    """Add the site and year parsed from each written ``workbook`` path."""
    year = F.regexp_extract("workbook", r"([0-9]+)\.xlsx$", 1).cast("int")
    return written_files.select(
        "*", parse_archive_path(F.col("workbook"))[0], year.alias("year")
    )


def extract_extra_cells(reports: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract non-empty cells outside the four fields and the rank from the sites' monthly workbook ``content``.

    ``src_column`` is 1-based, and ``header`` is null unless it is text. One of the four value columns is non-null.
    """

    def build_cell_lookup_sql(cells: str, column: str) -> str:
        return f"get(filter({cells}, found -> found.column = {column}), 0)"

    field_positions = [
        f"array_min(filter(header, title -> title.value = '{name}').column)"
        for name in _HEADERS.values()
    ]
    value_columns = {
        "text_value": F.expr("if(cell.kind = 's', cell.value, NULL)"),
        "number_value": F.when(F.expr("cell.kind = 'n'"), number_in("cell")),
        "date_value": parse_cell_timestamp("cell"),
        "boolean_value": F.expr(
            "if(cell.kind = 'b', try_cast(cell.value AS boolean), NULL)"
        ),
    }
    return (
        decode_rows(reports, {"month": _HEADERS["month"]}, whole_rows=True)
        .filter("src_row > 0")
        .join(
            layouts.selectExpr(
                "*", f"array(rank_column, {', '.join(field_positions)}) AS own"
            ),
            list(BY_SITE_AND_YEAR),
        )
        .selectExpr(
            "*", f"int({build_cell_lookup_sql('cells', 'rank_column')}.value) AS rank"
        )
        .withColumn(
            "cell",
            F.expr(
                "explode(filter(cells, cell -> array_position(own, cell.column) = 0))"
            ),
        )
        .withColumn("title", F.expr(build_cell_lookup_sql("header", "cell.column")))
        .select(
            *BY_SITE_AND_YEAR,
            whole_number_in("month").alias("month"),
            "rank",
            F.expr("cell.column + 1 AS src_column"),
            F.expr("if(title.kind = 's', title.value, NULL) AS header"),
            *[value.alias(name) for name, value in value_columns.items()],
        )
        .dropna(how="all", subset=list(value_columns))
    )


def _with_row_aggregates(
    yearly_files: DataFrame, selected_files: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add sheet row aggregates to each selected file. A file's rows are co-located, so one row per file is shuffled."""
    return selected_files.join(
        sheet_rows(yearly_files, selected_files).groupBy("file_id").agg(*aggregates),
        "file_id",
        "left",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return every file's ``status``, with total and incomplete sheet row counts for readable files."""
    yearly_files = filter_yearly_files(files)
    validated_files = validate_files(yearly_files)
    files_with_counts = _with_row_aggregates(
        yearly_files,
        validated_files,
        F.expr("count(*) AS sheet_rows"),
        F.expr(f"count_if({_HAS_NULL_FIELD}) AS incomplete_rows"),
    )
    current_versions = get_latest_versions(validated_files).select(
        "file_id", F.lit("current").alias("standing")
    )
    yearly_statuses = files_with_counts.join(
        current_versions, "file_id", "left"
    ).selectExpr(
        "file_id",
        "site_id",
        "year",
        "coalesce(fault, standing, 'superseded') AS status",
        "if(fault IS NULL, zeroifnull(sheet_rows), NULL) AS sheet_rows",
        "if(fault IS NULL, zeroifnull(incomplete_rows), NULL) AS incomplete_rows",
    )
    other_statuses = (
        with_year(files)
        .filter(F.isnull("year") | ~is_report_year())
        .selectExpr(
            "file_id",
            "site_id",
            "year",
            "if(year IS NULL, 'other_name', 'bad_year') AS status",
        )
    )
    return yearly_statuses.unionByName(other_statuses, allowMissingColumns=True)


def check_coverage(files: DataFrame, years: Sequence[int]) -> DataFrame:
    """Report whether each site has a current workbook for each requested year, and which months are missing."""
    years = sorted(set(years))
    month_bitmask = F.expr(
        "bit_or(if(month BETWEEN 1 AND 12, shiftleft(1, month), 0)) AS month_bits"
    )
    yearly_files = filter_yearly_files(files, years)
    preferred_versions = _with_row_aggregates(
        yearly_files,
        select_preferred_versions(validate_files(yearly_files)),
        month_bitmask,
    )
    expected_site_years = (
        files.select("site_id")
        .distinct()
        .withColumn("year", F.explode(F.lit(years).cast("array<int>")))
    )
    return expected_site_years.join(
        preferred_versions, list(BY_SITE_AND_YEAR), "left"
    ).selectExpr(
        "site_id",
        "year",
        "CASE WHEN file_id IS NULL THEN 'missing' WHEN fault IS NULL THEN 'present' ELSE 'unreadable' END AS status",
        "if(fault IS NULL, file_id, NULL) AS file_id",
        f"filter(array{MONTHS}, m -> bit_get(zeroifnull(month_bits), m) = 0) AS missing_months",
    )


def diff_revisions(files: DataFrame) -> DataFrame:
    """Return the monthly counts that differ between each current workbook and its previous version.

    Most years have a single file. Those with several are identified from paths alone, and only their files are opened.
    """
    yearly_files = filter_yearly_files(files)
    revised_site_years = checkpoint(
        yearly_files.groupBy(*BY_SITE_AND_YEAR).count().filter("count > 1")
    )
    candidates = stage(
        join_per_group(
            yearly_files,
            revised_site_years,
            BY_SITE_AND_YEAR,
            "left_semi",
            spread_by="file_id",
        )
    )
    versions = get_latest_versions(validate_files(candidates), 2)
    version_pairs = versions.withColumn(
        "versions", F.expr("count(*) OVER (PARTITION BY site_id, year)")
    ).filter("versions = 2")
    return (
        drop_null_keys(sheet_rows(candidates, version_pairs, "rank"), REQUIRED_FIELDS)
        .groupBy(*BY_SITE_AND_YEAR, "month", "article_code")
        .agg(
            F.expr("sum(if(rank = 2, usages, NULL)) AS old_usages"),
            F.expr("sum(if(rank = 1, usages, NULL)) AS new_usages"),
        )
        .filter(
            ~F.round("old_usages", COMPARISON_DECIMALS).eqNullSafe(
                F.round("new_usages", COMPARISON_DECIMALS)
            )
        )
        .withColumn(
            "change",
            F.when(F.isnull("old_usages"), "added")
            .when(F.isnull("new_usages"), "removed")
            .otherwise("changed"),
        )
    )


def consolidated_leaderboard(rows: DataFrame, n: int) -> DataFrame:
    """Sum usage across sites and rank the top ``n`` articles per month, with the distinct site count in ``sites``."""
    totals = (
        drop_null_keys(rows, REQUIRED_FIELDS)
        .groupBy(*YEAR_MONTH, "article_code")
        .agg(
            F.sum("usages").alias("usages"), F.count_distinct("site_id").alias("sites")
        )
    )
    top_articles = top_n_per_group(
        totals,
        YEAR_MONTH,
        [F.round("usages", COMPARISON_DECIMALS).desc(), "article_code"],
        n,
    )
    return top_articles.select(*YEAR_MONTH, "rank", "article_code", "usages", "sites")
