"""Article-level queries for data quality, inactivity, successors and group history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators import movement, quality, records, successors
from tallyboard.queries import MONTHLY_TOP_N, sql
from tallyboard.sources.tables import read_table

REPORT_DATE = date(2025, 11, 1)


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly counts far above an article's median, since one mistyped count can top a leaderboard."""
    return quality.detect_usage_spikes(read_table(spark, data_dir, "usage_counts"))


USAGE_SPIKES_SQL = """
SELECT *, median(usages) OVER article AS median_usages, usages / median(usages) OVER article AS ratio
FROM (SELECT year, month, article_code, sum(usages)::BIGINT AS usages FROM usage_counts
      WHERE article_code IS NOT NULL AND month BETWEEN 1 AND 12 AND usages > 0 GROUP BY ALL)
WINDOW article AS (PARTITION BY year, article_code)
QUALIFY count(*) OVER article >= 6 AND usages >= 20 AND usages >= 5 * median_usages"""


def dormant_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles in the master table with no usage in the twelve months before the report date."""
    articles = read_table(spark, data_dir, "articles")
    usage_records = read_table(spark, data_dir, "usage_records")
    lookback_start = REPORT_DATE.replace(year=REPORT_DATE.year - 1)
    return records.find_dormant_articles(
        articles, usage_records, since=lookback_start, report_date=REPORT_DATE
    )


DORMANT_ARTICLES_SQL = f"""
SELECT article_code, article_group, replaced_by, count(record_id) AS earlier_usages, max(used_at)::DATE AS last_used_on
FROM articles LEFT JOIN (SELECT * FROM {sql.RECORDS} WHERE year >= 2000 AND used_at < TIMESTAMP '2025-11-01')
USING (article_code) GROUP BY article_code, article_group, replaced_by
HAVING count(*) FILTER (used_at >= TIMESTAMP '2024-11-01') = 0"""


def master_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and groups that differ from the master table and would split or misclassify an article in reports."""
    usage = read_table(spark, data_dir, "usage_counts")
    articles = read_table(spark, data_dir, "articles")
    return quality.find_master_mismatches(usage, articles)


MASTER_MISMATCHES_SQL = """
WITH pairs AS (
    SELECT article_code, article_group, count(*) AS row_count, coalesce(sum(usages), 0)::BIGINT AS usages
    FROM usage_counts WHERE article_code IS NOT NULL GROUP BY ALL)
SELECT p.article_code, p.article_group,
       CASE WHEN a.article_code = p.article_code THEN 'other_group' WHEN a.article_code IS NULL THEN 'unknown'
            ELSE 'misspelled' END AS problem,
       a.article_code AS master_code, a.article_group AS master_group, row_count, usages
FROM pairs p LEFT JOIN articles a ON lower(trim(a.article_code, ' ')) = lower(trim(p.article_code, ' '))
QUALIFY row_number() OVER (PARTITION BY p.article_code, p.article_group
                           ORDER BY a.article_code <> p.article_code, a.article_code) = 1
        AND (problem <> 'other_group' OR a.article_group IS DISTINCT FROM p.article_group)"""


def resolve_article_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each article to its current code so that usage can be compared across code changes."""
    return successors.resolve_successors(read_table(spark, data_dir, "articles"))


ARTICLE_SUCCESSORS_SQL = """
WITH RECURSIVE walk AS (
    SELECT article_code, article_code AS reached, [article_code] AS visited FROM articles
    UNION ALL
    SELECT w.article_code, replaced_by, list_append(visited, replaced_by)
    FROM walk w JOIN articles a ON a.article_code = reached
    WHERE replaced_by IS NOT NULL AND NOT list_contains(visited, replaced_by))
SELECT w.article_code,
       CASE WHEN replaced_by IS NOT NULL THEN 'loop' WHEN a.article_code IS NULL THEN 'unlisted'
            WHEN len(visited) = 1 THEN 'current' ELSE 'replaced' END AS status,
       if(replaced_by IS NULL, reached, NULL) AS final_code,
       if(replaced_by IS NULL, len(visited) - 1, NULL)::INTEGER AS hops
FROM walk w LEFT JOIN articles a ON a.article_code = reached
QUALIFY row_number() OVER (PARTITION BY w.article_code ORDER BY len(visited) DESC) = 1"""


def successor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top ten, attributing the usage of replaced articles to their final successor."""
    usage = read_table(spark, data_dir, "usage_counts")
    articles = read_table(spark, data_dir, "articles")
    return successors.successor_leaderboard(usage, articles, MONTHLY_TOP_N)


SUCCESSOR_LEADERBOARD_SQL = f"""
WITH credited AS (
    SELECT year, month, coalesce(s.final_code, article_code) AS final_code, sum(usages)::BIGINT AS usages,
           count(DISTINCT article_code) AS codes
    FROM usage_counts LEFT JOIN ({ARTICLE_SUCCESSORS_SQL}) s USING (article_code)
    WHERE article_code IS NOT NULL AND usages IS NOT NULL GROUP BY ALL)
SELECT year, month, rank, final_code, usages, codes
FROM {sql.top_n_subquery(10, sql.PER_MONTH, source="credited", tie_break="final_code")}"""


def article_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's group history (SCD Type 2); a change splits the article across two groups' reports."""
    return movement.group_history(read_table(spark, data_dir, "usage_counts"))


GROUP_HISTORY_SQL = """
WITH monthly AS (
    SELECT article_code, year, month, arg_min(article_group, src_row) AS article_group FROM usage_counts
    WHERE year BETWEEN 2000 AND 2100 AND month BETWEEN 1 AND 12 AND article_code IS NOT NULL
      AND article_group IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, article_group IS DISTINCT FROM lag(article_group) OVER (PARTITION BY article_code ORDER BY year, month)
           AS moved FROM monthly
), spells AS (
    SELECT article_code, spell, article_group, min(make_date(year, month, 1)) AS valid_from, count(*)::INTEGER AS months
    FROM (SELECT *, (count_if(moved) OVER (PARTITION BY article_code ORDER BY year, month))::INTEGER AS spell
          FROM moves) GROUP BY ALL)
SELECT article_code, spell, article_group, valid_from,
       lead(valid_from) OVER (PARTITION BY article_code ORDER BY spell) AS valid_to, months FROM spells"""
