"""Queries that build heatmap and line chart data and render it as images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.charts.heatmap import draw_heatmaps
from tallyboard.charts.trend import draw_trend_charts
from tallyboard.functions.periods import MONTHS
from tallyboard.operators import archives, grids, heatmaps, trends
from tallyboard.operators.leaderboards import Leaderboard, monthly_leaderboard
from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys, top_n
from tallyboard.operators.standings import group_leaders
from tallyboard.plans.archives import build_archive_monthly_leaderboard
from tallyboard.queries import ARCHIVE_MONTHLY_TOP_N, GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.schemas import MAX_MONTHLY_N
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import read_table

_CELL_KEYS = ("year", "article_group", "article_code", "month")


def _build_heatmap_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_leaders(read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N)


def _build_trend_leaderboard(spark: SparkSession, data_dir: str) -> Leaderboard:
    return monthly_leaderboard(
        read_table(spark, data_dir, "usage_counts"), MONTHLY_TOP_N, unique_cells=True
    ).settled()


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated heatmap cells: each article's mean count in each month it ranked in the top N."""
    return heatmaps.aggregate_cell_means(_build_heatmap_leaders(spark, data_dir))


PIVOT_MEAN_SQL = f"""
SELECT year, article_group, article_code, month, avg(usages) AS value FROM {sql.GROUP_SELECTION}
WHERE article_code IS NOT NULL AND usages IS NOT NULL GROUP BY ALL"""


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense heatmap grids, with null for months outside the top N to distinguish them from a count of 0."""
    return grids.complete_months(
        pivot_mean(spark, data_dir), ["year", "article_group"], MONTHS
    )


COMPLETE_MONTHS_SQL = f"""
WITH means AS ({PIVOT_MEAN_SQL}), months AS (
    SELECT year, article_group, month FROM means
    UNION SELECT year, article_group, unnest(range(1, 13))::INTEGER FROM means)
SELECT year, article_group, article_code, month, value
FROM (SELECT DISTINCT year, article_group, article_code FROM means)
JOIN months USING (year, article_group) LEFT JOIN means USING (year, article_group, article_code, month)"""


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense heatmap grids, with 0 for months in which an article was outside the top N."""
    return heatmaps.build_heatmap_grid(_build_heatmap_leaders(spark, data_dir))


FILL_ZERO_SQL = (
    f"SELECT * REPLACE (coalesce(value, 0) AS value) FROM ({COMPLETE_MONTHS_SQL})"
)


def heatmap_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell with its heatmap's colour scale bounds and its min-max normalized intensity."""
    return heatmaps.with_colour_scale(fill_zero(spark, data_dir))


HEATMAP_SCALE_SQL = f"""
SELECT *, CASE WHEN highest = lowest THEN 0 ELSE (value - lowest) / (highest - lowest) END AS intensity
FROM (SELECT *, min(value) OVER heatmap AS lowest, max(value) OVER heatmap AS highest
      FROM ({FILL_ZERO_SQL}) WINDOW heatmap AS (PARTITION BY year, article_group))"""


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value, label and colour intensity of every cell in each group's yearly heatmap."""
    return heatmaps.heatmap_cells(_build_heatmap_leaders(spark, data_dir))


HEATMAP_CELLS_SQL = f"""
SELECT year, article_group, article_code, month, value, round_even(value, 0)::BIGINT::VARCHAR AS label, intensity
FROM ({HEATMAP_SCALE_SQL})"""


def cell_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heatmap cell's value and formatted label."""
    return heatmap_cells(spark, data_dir).select(*_CELL_KEYS, "value", "label")


CELL_LABEL_SQL = f"SELECT * EXCLUDE (intensity) FROM ({HEATMAP_CELLS_SQL})"


def heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each group's top articles into a wide matrix with one column per calendar month."""
    return heatmaps.build_heatmap_matrix(_build_heatmap_leaders(spark, data_dir))


HEATMAP_MATRIX_SQL = f"""
SELECT year, article_group, article_code,
       {", ".join(f"coalesce(avg(usages) FILTER (month = {month}), 0) AS m{month:02d}" for month in MONTHS)},
       (count(DISTINCT month) FILTER (month NOT BETWEEN 1 AND 12))::INTEGER AS other_months
FROM {sql.GROUP_SELECTION} WHERE article_code IS NOT NULL AND usages IS NOT NULL GROUP BY ALL"""


def pivot_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the populated line chart points, excluding years with duplicate (month, article) keys."""
    return _build_trend_leaderboard(spark, data_dir).rows.select(
        *YEAR_MONTH, "article_code", "usages"
    )


PIVOT_UNIQUE_SQL = f"""
WITH leaders AS {sql.MONTHLY_LEADERS}
SELECT year, month, article_code, usages FROM leaders
WHERE year NOT IN (SELECT year FROM leaders GROUP BY year, month, article_code HAVING count(*) > 1)"""


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points of each year's line chart, with one series per article that reached a monthly top ten."""
    return trends.trend_points(_build_trend_leaderboard(spark, data_dir).rows).drop(
        "rank"
    )


TREND_SERIES_SQL = f"""
WITH points AS ({PIVOT_UNIQUE_SQL})
SELECT m.year, m.month, c.article_code, coalesce(p.usages, 0) AS usages
FROM (SELECT DISTINCT year, month FROM points) m
JOIN (SELECT DISTINCT year, article_code FROM points) c ON c.year = m.year
LEFT JOIN points p ON p.year = m.year AND p.month = m.month AND p.article_code IS NOT DISTINCT FROM c.article_code"""


def trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's line chart as a month-by-article matrix with columns derived from the data."""
    return trends.trend_matrix(_build_trend_leaderboard(spark, data_dir).rows)


TREND_MATRIX_SQL = f"""
SELECT year, month, list(article_code ORDER BY article_code NULLS FIRST) AS article_codes,
       list(usages ORDER BY article_code NULLS FIRST) AS usages
FROM ({TREND_SERIES_SQL}) GROUP BY ALL"""


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (month, article) keys and the smallest N at which each would fail its year's line chart."""
    usage = drop_null_keys(read_table(spark, data_dir, "usage_counts"), YEAR_MONTH)
    return trends.duplicate_cells(top_n(usage, YEAR_MONTH, MAX_MONTHLY_N))


DUPLICATE_CELLS_SQL = f"""
SELECT year, month, article_code, count(*) AS copies, min(rank) AS best_rank,
       list(rank ORDER BY rank)[2] AS fails_from_n
FROM {sql.top_n_subquery(1000, sql.PER_MONTH)} GROUP BY year, month, article_code HAVING count(*) > 1"""


def render_heatmap_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG heatmap per year and group, and return each ``image`` with its output ``folder``."""
    output = new_scratch_path(spark, "heatmaps")
    return draw_heatmaps(
        _build_heatmap_leaders(spark, data_dir), GROUP_TOP_N, output
    ).withColumn("folder", F.lit(output))


def _render_trends(board: Leaderboard) -> DataFrame:
    output = new_scratch_path(board.statuses.sparkSession, "trends")
    images = draw_trend_charts(board.rows, board.n, output, board.scope).withColumn(
        "folder", F.lit(output)
    )
    return board.statuses.join(images, list(board.scope), "left")


def render_trend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG line chart per site and year in the archives; ``status`` explains any missing image."""
    yearly_files = archives.filter_yearly_files(
        read_table(spark, data_dir, "usage_workbooks")
    )
    workbooks = archives.select_preferred_versions(
        archives.validate_files(yearly_files)
    )
    return _render_trends(
        build_archive_monthly_leaderboard(
            archives.decoded_rows(yearly_files, workbooks),
            workbooks,
            ARCHIVE_MONTHLY_TOP_N,
        )
    )


def render_yearly_trend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a PNG line chart per year in the usage table; ``status`` explains any missing image."""
    return _render_trends(_build_trend_leaderboard(spark, data_dir))
