"""Leaderboard queries for other time windows and sources, and changes in rank and usage over time."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators import movement, standings
from tallyboard.operators.records import count_facts
from tallyboard.queries import GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.sources.tables import read_table


def yearly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per group and year, with the number of months each was in the monthly top five."""
    return standings.yearly_leaderboard(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N
    )


YEARLY_LEADERBOARD_SQL = f"""
WITH totals AS (
    SELECT year, article_group, article_code, sum(usages)::BIGINT AS usages,
           (count(DISTINCT month) FILTER (rank <= 5))::INTEGER AS months_in_top
    FROM {sql.ranked_subquery(sql.PER_GROUP, "usages IS NOT NULL")} WHERE article_code IS NOT NULL GROUP BY ALL)
SELECT year, article_group, rank, article_code, usages, months_in_top
FROM {sql.top_n_subquery(5, "year, article_group", source="totals", tie_break="article_code")}"""


def rolling_year_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles over the rolling 12-month window ending in each month, across year boundaries."""
    return standings.rolling_year_leaderboard(
        read_table(spark, data_dir, "usage_counts"), MONTHLY_TOP_N
    )


ROLLING_YEAR_LEADERBOARD_SQL = f"""
WITH counted AS (
    SELECT * FROM usage_counts WHERE article_code IS NOT NULL AND usages IS NOT NULL AND month BETWEEN 1 AND 12
), spans AS (
    SELECT e.year, e.month, article_code, sum(usages)::BIGINT AS usages, count(DISTINCT c.month)::INTEGER AS months_used
    FROM (SELECT DISTINCT year, month FROM counted) e
    JOIN counted c ON 12 * (e.year::BIGINT - c.year) + e.month - c.month BETWEEN 0 AND 11 GROUP BY ALL)
SELECT year, month, rank, article_code, usages, months_used
FROM {sql.top_n_subquery(10, sql.PER_MONTH, source="spans", tie_break="article_code")}"""


def history_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five per group and month across historical counts and raw records, using current groups."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("usage_counts", "usage_records", "articles")
    ]
    return standings.history_leaderboard(*tables, GROUP_TOP_N)


HISTORY_LEADERBOARD_SQL = f"""
WITH history AS (
    SELECT year, month, article_group, article_code, sum(usages)::BIGINT AS usages
    FROM (SELECT year, month, article_code, usages FROM usage_counts
          UNION ALL SELECT year, month, article_code, 1 FROM {sql.RECORDS}) JOIN articles USING (article_code)
    WHERE usages IS NOT NULL AND year BETWEEN 2000 AND 2100 AND month BETWEEN 1 AND 12 GROUP BY ALL)
SELECT year, article_group, month, rank, article_code, usages
FROM {sql.top_n_subquery(5, sql.PER_GROUP, source="history", tie_break="article_code")}"""


def fact_table_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the group leaderboard from a fact table with a different schema: shipped line items by part type."""
    line_items = read_table(spark, data_dir, "lineitem")
    parts = read_table(spark, data_dir, "part")
    usage = count_facts(
        line_items,
        parts,
        time="l_shipdate",
        article="l_partkey",
        master_key="p_partkey",
        group="p_type",
    )
    return standings.group_leaders(usage, GROUP_TOP_N)


FACT_TABLE_LEADERBOARD_SQL = f"""
WITH shipped AS (
    SELECT year(l_shipdate)::INTEGER AS year, month(l_shipdate)::INTEGER AS month, p_type AS article_group,
           l_partkey AS article_code, count(*) AS usages
    FROM lineitem JOIN part ON p_partkey = l_partkey GROUP BY ALL)
SELECT year, article_group, month, rank, article_code, usages
FROM {sql.top_n_subquery(5, sql.PER_GROUP, source="shipped", tie_break="article_code")}"""


def site_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five per site and month from raw records, with each article's rank across all sites."""
    leaderboard = standings.site_leaderboard(
        read_table(spark, data_dir, "usage_records"), GROUP_TOP_N
    )
    return leaderboard.withColumn(
        "overall_rank", leaderboard["overall_rank"].cast("int")
    )


SITE_LEADERBOARD_SQL = f"""
WITH by_site AS (SELECT site_id, year, month, article_code, count(*) AS usages FROM {sql.RECORDS} GROUP BY ALL)
SELECT site_id, year, month, s.rank, article_code, s.usages, o.usages AS overall_usages, o.rank AS overall_rank
FROM {sql.top_n_subquery(5, "site_id, year, month", source="by_site", tie_break="article_code")} s
JOIN {sql.ranked_subquery(sql.PER_MONTH, "true", sql.RECORD_COUNTS, "article_code")} o USING (year, month, article_code)"""

_CALENDAR_LEADERS = f"""(
    SELECT *, 12 * year::BIGINT + month AS period
    FROM {sql.top_n_subquery(5, sql.PER_GROUP, "usages IS NOT NULL AND month BETWEEN 1 AND 12")})"""


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month rank changes in each group's top five, including articles that entered or left."""
    return movement.rank_movement(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N
    )


RANK_MOVEMENT_SQL = f"""
WITH leaders AS {_CALENDAR_LEADERS}, compared AS (
    SELECT m.year, m.article_group, m.month, article_code, min(rank) FILTER (l.period = m.period) AS rank,
           min(rank) FILTER (l.period < m.period) AS previous_rank
    FROM (SELECT DISTINCT year, article_group, month, period FROM leaders) m
    JOIN leaders l ON l.article_group = m.article_group AND m.period - l.period IN (0, 1)
    WHERE article_code IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM compared"""


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive months in which an article ranked in its group's top five."""
    return movement.leaderboard_streaks(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N
    )


LEADERBOARD_STREAKS_SQL = f"""
WITH leaders AS (SELECT * FROM {_CALENDAR_LEADERS} WHERE article_code IS NOT NULL), starts AS (
    SELECT DISTINCT article_group, article_code, period, year AS start_year, month AS start_month
    FROM leaders ANTI JOIN (SELECT article_group, article_code, period + 1 AS period FROM leaders)
    USING (article_group, article_code, period))
SELECT l.article_group, l.article_code, start_year, start_month, count(DISTINCT l.period)::INTEGER AS months,
       min(rank) AS best_rank, sum(usages)::BIGINT AS usages
FROM leaders l ASOF JOIN starts s
ON l.article_group = s.article_group AND l.article_code = s.article_code AND l.period >= s.period GROUP BY ALL"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's yearly usage with the previous year, including articles present in only one of them."""
    return movement.year_over_year(read_table(spark, data_dir, "usage_counts"))


YEAR_OVER_YEAR_SQL = """
WITH sums AS (
    SELECT year::BIGINT AS year, article_code, sum(usages)::BIGINT AS total FROM usage_counts
    WHERE month IS NOT NULL AND article_code IS NOT NULL AND usages IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT year, article_code, coalesce(this.total, 0) AS usages, coalesce(earlier.total, 0) AS previous_usages
    FROM sums this FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sums) earlier USING (year, article_code))
SELECT * REPLACE (year::INTEGER AS year), usages - previous_usages AS difference,
       if(previous_usages > 0, (usages - previous_usages) / previous_usages, NULL) AS growth
FROM paired WHERE year IN (SELECT year FROM sums INTERSECT SELECT year + 1 FROM sums)"""
