"""Month-over-month rank changes, year-over-year usage and article group history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.periods import (
    is_calendar_month,
    is_report_year,
    period_to_month,
    period,
    period_to_year,
)
from tallyboard.operators.joins import join_per_group
from tallyboard.operators.ranking import drop_null_keys
from tallyboard.operators.standings import group_leaders
from tallyboard.sources.scratch import checkpoint


def top_n_per_calendar_month(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows with a non-null count per group and calendar month, adding ``period``."""
    valid_df = drop_null_keys(usage, ["usages"]).filter(is_calendar_month())
    return group_leaders(valid_df, n).withColumn("period", period())


def rank_movement(usage: DataFrame, n: int) -> DataFrame:
    """Classify each article's rank change in its group's top ``n`` relative to the previous calendar month.

    Each ranked row is also emitted for the following month, where it supplies ``previous_rank``. A month with no
    ranked rows of its own produces no output.
    """
    stacked_df = top_n_per_calendar_month(usage, n).selectExpr(
        "article_group",
        "article_code",
        "stack(2, period, rank, NULL, period + 1, NULL, rank) AS (period, rank, previous_rank)",
    )
    movement_sql = """CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                       WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END"""
    return (
        stacked_df.repartition("article_group", "period")
        .groupBy("article_group", "period", "article_code")
        .agg(F.min("rank").alias("rank"), F.min("previous_rank").alias("previous_rank"))
        .withColumn(
            "leaders",
            F.count("rank").over(Window.partitionBy("article_group", "period")),
        )
        .filter("leaders > 0 AND article_code IS NOT NULL")
        .withColumns(
            {
                "year": period_to_year(),
                "month": period_to_month(),
                "movement": F.expr(movement_sql),
            }
        )
        .select(
            "year",
            "article_group",
            "month",
            "article_code",
            "rank",
            "previous_rank",
            "movement",
        )
    )


def leaderboard_streaks(usage: DataFrame, n: int) -> DataFrame:
    """Return each streak of consecutive calendar months that an article spent in its group's top ``n``."""
    article_keys = ["article_group", "article_code"]
    # Gaps and islands: the period minus its dense rank is constant within a streak.
    period_rank = F.dense_rank().over(
        Window.partitionBy(*article_keys).orderBy("period")
    )
    return (
        drop_null_keys(top_n_per_calendar_month(usage, n), ["article_code"])
        .withColumn("run", F.col("period") - period_rank)
        .groupBy(*article_keys, "run")
        .agg(
            F.min("period").alias("start"),
            F.expr("int(max(period) - min(period) + 1) AS months"),
            F.min("rank").alias("best_rank"),
            F.sum("usages").alias("usages"),
        )
        .withColumns(
            {
                "start_year": period_to_year("start"),
                "start_month": period_to_month("start"),
            }
        )
        .select(
            *article_keys, "start_year", "start_month", "months", "best_rank", "usages"
        )
    )


def year_over_year(usage: DataFrame) -> DataFrame:
    """Compare each article's annual usage with the previous year, for consecutive years present in the data."""
    valid_df = drop_null_keys(usage, ["month", "article_code", "usages"])
    stacked_df = valid_df.selectExpr(
        "article_code",
        "stack(2, year + 0L, usages, NULL, year + 1L, NULL, usages) AS (year, usages, previous_usages)",
    )
    sum_exprs = [
        F.sum("usages").alias("usages"),
        F.sum("previous_usages").alias("previous_usages"),
    ]
    years = valid_df.select(F.col("year").cast("bigint")).distinct()
    comparable_years = checkpoint(
        years.join(years.selectExpr("year + 1 AS year"), "year", "left_semi")
    )
    return (
        join_per_group(
            stacked_df.groupBy("year", "article_code").agg(*sum_exprs),
            comparable_years,
            ["year"],
            spread_by="article_code",
        )
        .fillna(0, ["usages", "previous_usages"])
        .selectExpr(
            "int(year) AS year",
            "article_code",
            "usages",
            "previous_usages",
            "usages - previous_usages AS difference",
            "if(previous_usages > 0, (usages - previous_usages) / previous_usages, NULL) AS growth",
        )
    )


def group_history(usage: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each article's group, taking each month's group from its lowest ``src_row``.

    Missing months do not close an interval. Rows are first deduplicated per article and month to keep windows small.
    """
    valid_df = drop_null_keys(usage, ["article_code", "article_group"]).filter(
        is_report_year() & is_calendar_month()
    )
    window = Window.partitionBy("article_code").orderBy("valid_from")
    return (
        valid_df.groupBy(
            "article_code", F.make_date("year", "month", F.lit(1)).alias("valid_from")
        )
        .agg(F.min_by("article_group", "src_row").alias("article_group"))
        .withColumns(
            {
                "previous_group": F.lag("article_group").over(window),
                "months_left": F.count("*").over(Window.partitionBy("article_code"))
                - F.rank().over(window)
                + 1,
            }
        )
        .filter("article_group IS DISTINCT FROM previous_group")
        .select(
            "article_code",
            F.row_number().over(window).alias("spell"),
            "article_group",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            (F.col("months_left") - F.lead("months_left", default=0).over(window))
            .cast("int")
            .alias("months"),
        )
    )
