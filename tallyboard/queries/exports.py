"""Queries that export Excel workbooks and read them back, or list the generated sheet and file names."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators import artifacts
from tallyboard.operators.leaderboards import group_leaderboard, monthly_leaderboard
from tallyboard.operators.sheet_names import build_sheet_index
from tallyboard.plans import exports
from tallyboard.queries import GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import read_table
from tallyboard.sources.workbooks import read_written_workbooks, parse_archive_path


def sheet_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's sheet index and sanitized, unique sheet name in its year's workbook."""
    return build_sheet_index(read_table(spark, data_dir, "usage_counts"))


SHEET_NAME_SQL = r"""
WITH RECURSIVE bases AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY article_group)::INTEGER AS sheet_index,
           coalesce(nullif(regexp_replace(left(article_group, 31), '[\\/?*\[\]:]|^''|''$', '_', 'g'), ''), '_') AS base
    FROM (SELECT DISTINCT year, article_group FROM usage_counts WHERE article_group IS NOT NULL AND month IS NOT NULL)
), named AS (
    SELECT year, article_group, sheet_index, base AS sheet_name, [lower(base)] AS taken FROM bases WHERE sheet_index = 1
    UNION ALL
    SELECT year, article_group, sheet_index, free[1], list_append(taken, lower(free[1]))
    FROM (
        SELECT b.*, taken, list_filter(
            list_prepend(base, list_transform(range(2, b.sheet_index + 2),
                                              lambda k: left(base, 30 - length(k::VARCHAR)) || '~' || k)),
            lambda candidate: NOT list_contains(taken, lower(candidate))) AS free
        FROM named n JOIN bases b ON b.year = n.year AND b.sheet_index = n.sheet_index + 1)
)
SELECT year, article_group, sheet_index, sheet_name FROM named"""


def artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that both reports would produce, with their relative paths and chart titles."""
    return artifacts.list_artifacts(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N, MONTHLY_TOP_N
    )


ARTIFACT_NAMES_SQL = f"""
WITH sheets AS (SELECT * FROM ({SHEET_NAME_SQL}) WHERE year BETWEEN 2000 AND 2100),
     years AS (SELECT DISTINCT year FROM usage_counts WHERE month IS NOT NULL AND year BETWEEN 2000 AND 2100)
SELECT 'Plots_top_5_je_Gruppe_' || year || '/heatmap_top5_' || sheet_name || '.png' AS name, 'heatmap' AS kind, year,
       5 AS top_n, article_group, 'Heatmap – Top 5 Artikel pro Monat – Gruppe: ' || article_group AS title FROM sheets
UNION SELECT 'Check_Top5_AllGroups_' || year || '.xlsx', 'group_workbook', year, 5, NULL, NULL FROM sheets
UNION SELECT 'Top_10_articles_of_month_' || year || '/Top_10_Artikel_pro_Monat_' || year || '.xlsx',
             'monthly_workbook', year, 10, NULL, NULL FROM years
UNION SELECT 'Top_10_articles_of_month_' || year || '/Top 10 Artikel pro Monat im Jahr ' || year || '.png',
             'line_chart', year, 10, NULL, 'Verwendungsverlauf der Top 10 Artikel pro Monat im Jahr ' || year
      FROM years"""


def export_group_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each year's group leaderboards as a workbook with a sheet per group, and read the files back."""
    output = new_scratch_path(spark, "group-workbooks")
    board = group_leaderboard(read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N)
    column_types = {
        "month": "int",
        "rank": "int",
        "article_code": "string",
        "usages": "bigint",
    }
    return read_written_workbooks(
        exports.export_group_workbooks(board, output), output, column_types
    )


GROUP_WORKBOOK_ROWS_SQL = f"""
SELECT 'Check_Top5_AllGroups_' || year || '.xlsx' AS workbook, sheet_index, sheet_name,
       row_number() OVER (PARTITION BY year, article_group ORDER BY month, rank)::INTEGER AS sheet_row,
       month, rank, nullif(article_code, '') AS article_code, usages
FROM {sql.GROUP_LEADERS} JOIN ({SHEET_NAME_SQL}) USING (year, article_group)"""


def export_monthly_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each year's monthly leaderboard, with all its columns, as a workbook, and read the files back."""
    output = new_scratch_path(spark, "monthly-workbooks")
    column_types = {
        "month": "int",
        "article_group": "string",
        "article_code": "string",
        "usages": "long",
        "note": "string",
    }
    usage = read_table(spark, data_dir, "usage_counts").select(
        "year", "src_row", *column_types
    )
    written_workbooks = exports.export_monthly_workbooks(
        monthly_leaderboard(usage, MONTHLY_TOP_N), output
    )
    return read_written_workbooks(
        written_workbooks, output, column_types | {"rank": "int"}
    ).drop("sheet_index", "sheet_name")


MONTHLY_WORKBOOK_ROWS_SQL = f"""
SELECT 'Top_10_articles_of_month_' || year || '/Top_10_Artikel_pro_Monat_' || year || '.xlsx' AS workbook,
       row_number() OVER (PARTITION BY year ORDER BY month, rank)::INTEGER AS sheet_row, month,
       nullif(left(article_group, 32767), '') AS article_group, nullif(left(article_code, 32767), '') AS article_code,
       usages, nullif(left(note, 32767), '') AS note, rank
FROM {sql.MONTHLY_LEADERS}"""


def export_usage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw usage records into each site's yearly input workbooks, and read the files back."""
    output = new_scratch_path(spark, "usage-workbooks")
    records = read_table(spark, data_dir, "usage_records")
    articles = read_table(spark, data_dir, "articles")
    column_types = {
        "month": "int",
        "article_group": "string",
        "article_code": "string",
        "usages": "bigint",
    }
    exported_rows = read_written_workbooks(
        exports.export_usage_workbooks(records, articles, output).written,
        output,
        column_types,
    )
    return exported_rows.select(
        *parse_archive_path(exported_rows["workbook"]),
        exported_rows["sheet_row"].cast("bigint").alias("src_row"),
        *column_types,
    )


USAGE_WORKBOOK_ROWS_SQL = f"""
SELECT site_id, 'Archive_Excels_' || year || '/Anzahl_genutzte_Produkte_' || year || '.xlsx' AS file_path,
       row_number() OVER (PARTITION BY site_id, year ORDER BY month, counts.article_code) AS src_row, month,
       nullif(article_group, '') AS article_group, nullif(counts.article_code, '') AS article_code, usages
FROM (SELECT site_id, year, month, article_code, count(*) AS usages FROM {sql.RECORDS} GROUP BY ALL) counts
LEFT JOIN articles USING (article_code) WHERE year BETWEEN 2000 AND 2100
QUALIFY count(*) OVER (PARTITION BY site_id, year) <= 1048575"""
