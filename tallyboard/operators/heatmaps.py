"""Build article-by-month heatmap tables for each group, covering the articles that reached a monthly top N."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.labels import format_cell_label, intensity
from tallyboard.functions.periods import MONTHS
from tallyboard.operators.grids import complete_months, fill_zero
from tallyboard.operators.leaderboards import BY_YEAR
from tallyboard.operators.ranking import drop_null_keys

MONTH_COLUMNS = tuple(f"m{month:02d}" for month in MONTHS)


def aggregate_cell_means(
    leaders: DataFrame, scope: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Average ``usages`` per scope, group, article and month as ``value``, skipping null codes and counts."""
    return (
        drop_null_keys(leaders, ["article_code", "usages"])
        .repartition(*scope, "article_group")
        .groupBy(*scope, "article_group", "article_code", "month")
        .agg(F.avg("usages").cast("double").alias("value"))
    )


def build_heatmap_grid(leaders: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Build a dense, zero-filled grid per heatmap, covering months 1-12 and any other month in its data."""
    return fill_zero(
        complete_months(
            aggregate_cell_means(leaders, scope), [*scope, "article_group"], MONTHS
        ),
        "value",
    )


def with_colour_scale(grid: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Add each heatmap's ``lowest`` and ``highest`` value, and each cell's ``intensity`` scaled to that range."""
    window = Window.partitionBy(*scope, "article_group")
    min_max_df = grid.withColumns(
        {"lowest": F.min("value").over(window), "highest": F.max("value").over(window)}
    )
    return min_max_df.withColumn(
        "intensity", intensity(F.col("value"), F.col("lowest"), F.col("highest"))
    )


def heatmap_cells(leaders: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Return every heatmap cell with its ``value``, display ``label`` and colour ``intensity``.

    Every step operates within a single heatmap, so the input is shuffled only once.
    """
    labelled_df = build_heatmap_grid(leaders, scope).withColumn(
        "label", format_cell_label("value")
    )
    return with_colour_scale(labelled_df, scope).drop("lowest", "highest")


def build_heatmap_matrix(
    leaders: DataFrame, scope: Sequence[str] = BY_YEAR
) -> DataFrame:
    """Pivot the heatmaps to wide format, with columns ``m01`` to ``m12``.

    Months outside 1-12 have no column. They are counted in ``other_months`` so that they are not silently dropped.
    """
    month_aggs = [
        F.expr(f"max(if(month = {month}, value, NULL)) AS {name}")
        for month, name in zip(MONTHS, MONTH_COLUMNS)
    ]
    other_months = F.expr("int(count_if(month NOT BETWEEN 1 AND 12)) AS other_months")
    pivoted_df = (
        aggregate_cell_means(leaders, scope)
        .groupBy(*scope, "article_group", "article_code")
        .agg(*month_aggs, other_months)
    )
    return fill_zero(pivoted_df, *MONTH_COLUMNS)
