"""Group and monthly leaderboard queries on the usage table, and their underlying ranking steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators import leaderboards, ranking, standings
from tallyboard.operators.ranking import YEAR_GROUP_MONTH, YEAR_MONTH
from tallyboard.queries import GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.schemas import MAX_GROUP_N, MAX_MONTHLY_N
from tallyboard.sources.tables import read_table


def group_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per group and month, excluding years where a top row has null usages."""
    return (
        leaderboards.group_leaderboard(
            read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N
        )
        .settled()
        .rows
    )


GROUP_LEADERBOARD_SQL = f"SELECT year, article_group, month, rank, article_code, usages FROM {sql.GROUP_LEADERS}"


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles per month with all columns, excluding years where a top row has null usages."""
    return (
        leaderboards.monthly_leaderboard(
            read_table(spark, data_dir, "usage_counts"), MONTHLY_TOP_N
        )
        .settled()
        .rows
    )


MONTHLY_LEADERBOARD_SQL = f"SELECT * FROM {sql.MONTHLY_LEADERS}"


def top_n_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 rows per month (the monthly report's maximum N), with columns unchanged."""
    return ranking.top_n_per_month(
        read_table(spark, data_dir, "usage_counts"), MAX_MONTHLY_N
    )


TOP_N_PER_MONTH_SQL = (
    f"SELECT * EXCLUDE (rank) FROM {sql.top_n_subquery(1000, sql.PER_MONTH)}"
)


def top_n_per_group_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 rows per group and month (the group report's maximum N), with columns unchanged."""
    return ranking.top_n_per_group_month(
        read_table(spark, data_dir, "usage_counts"), MAX_GROUP_N
    )


TOP_N_PER_GROUP_MONTH_SQL = (
    f"SELECT * EXCLUDE (rank) FROM {sql.top_n_subquery(200, sql.PER_GROUP)}"
)


def rank_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every row with non-null usages within its month, so any article's rank can be looked up."""
    ranked = ranking.rank_within_groups(
        read_table(spark, data_dir, "usage_counts"), YEAR_MONTH
    )
    return ranked.select(
        "src_row", *YEAR_MONTH, "article_code", "usages", F.col("rank").cast("int")
    )


RANK_IN_MONTH_SQL = f"""
SELECT src_row, year, month, article_code, usages, rank FROM {sql.ranked_subquery(sql.PER_MONTH, "usages IS NOT NULL")}"""


def rank_in_group_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every row with non-null usages within its group and month."""
    ranked = ranking.rank_within_groups(
        read_table(spark, data_dir, "usage_counts"), YEAR_GROUP_MONTH
    )
    return ranked.select(
        "src_row",
        *YEAR_GROUP_MONTH,
        "article_code",
        "usages",
        F.col("rank").cast("int"),
    )


RANK_IN_GROUP_MONTH_SQL = f"""
SELECT src_row, year, article_group, month, article_code, usages, rank
FROM {sql.ranked_subquery(sql.PER_GROUP, "usages IS NOT NULL")}"""


def sort_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the usage table by year, month and descending usage, adding each row's position within its year."""
    return ranking.sort_by_usage(read_table(spark, data_dir, "usage_counts"))


SORT_BY_USAGE_SQL = """
SELECT *, row_number() OVER (PARTITION BY year ORDER BY month NULLS LAST, usages DESC NULLS LAST, src_row) AS position
FROM usage_counts ORDER BY year, position"""


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group leaderboard sorted by year, group, month and rank."""
    return ranking.sort_by_rank(
        group_leaderboard(spark, data_dir), ["year", "article_group"]
    )


SORT_BY_RANK_SQL = f"{GROUP_LEADERBOARD_SQL} ORDER BY year, article_group, month, rank"


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null group or month, leaving those eligible for the group report."""
    return ranking.drop_null_keys(
        read_table(spark, data_dir, "usage_counts"), YEAR_GROUP_MONTH
    )


DROP_NULL_KEYS_SQL = (
    "SELECT * FROM usage_counts WHERE article_group IS NOT NULL AND month IS NOT NULL"
)


def preview_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows and columns of the group sheets, including years that a report would reject."""
    return standings.group_leaders(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N
    )


PREVIEW_PROJECTION_SQL = f"SELECT year, article_group, month, rank, article_code, usages FROM {sql.GROUP_SELECTION}"


def split_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the leaderboard by year and group: row count, distinct months and articles, and total usages."""
    return (
        group_leaderboard(spark, data_dir)
        .groupBy("year", "article_group")
        .agg(
            F.count("*").alias("places"),
            F.size(F.collect_set("month")).alias("months"),
            F.size(F.collect_set("article_code")).alias("articles"),
            F.sum("usages").alias("usages"),
        )
    )


SPLIT_BY_GROUP_SQL = f"""
SELECT year, article_group, count(*) AS places, count(DISTINCT month)::INTEGER AS months,
       count(DISTINCT article_code)::INTEGER AS articles, sum(usages)::BIGINT AS usages
FROM {sql.GROUP_LEADERS} GROUP BY ALL"""
