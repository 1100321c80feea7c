"""End-to-end report runs on the usage table and the raw usage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.leaderboards import group_leaderboard
from tallyboard.plans import datasets, preparation, reports, requests
from tallyboard.plans.resume import ReportAttempt, list_report_years
from tallyboard.queries import GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import read_table

SHORT_TOP_N = 3
LAST_YEAR_BEFORE_STOP = 2020


def run_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the group report for all years and return a status summary per year."""
    usage = read_table(spark, data_dir, "usage_counts")
    return reports.run_group_report(
        usage, None, GROUP_TOP_N, new_scratch_path(spark, "group-report")
    )


GROUP_REPORT_SUMMARY_SQL = f"""
WITH per_group AS (
    SELECT year, count(*) AS sheet_rows, count(usages) AS counted, sum(usages) AS usages,
           count(DISTINCT article_code)
           * (12 + count(DISTINCT month) FILTER (article_code IS NOT NULL AND month NOT BETWEEN 1 AND 12)) AS cells
    FROM {sql.GROUP_SELECTION} GROUP BY year, article_group
), figures AS (
    SELECT year, 'Check_Top5_AllGroups_' || year || '.xlsx' AS workbook, count(*) AS sheets,
           sum(sheet_rows)::BIGINT AS sheet_rows, sum(usages)::BIGINT AS total_usages,
           sum(cells)::BIGINT AS heatmap_cells, if(sum(counted) < sum(sheet_rows), 'null_usages', 'ok') AS status
    FROM per_group GROUP BY year
), statuses AS (
    SELECT year, if(year BETWEEN 2000 AND 2100, coalesce(status, 'empty'), 'bad_year') AS status
    FROM (SELECT DISTINCT year FROM usage_counts) LEFT JOIN figures USING (year))
SELECT * FROM statuses LEFT JOIN (SELECT * FROM figures WHERE status = 'ok') USING (year, status)"""


def run_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly report for all years and return a status summary per year."""
    usage = read_table(spark, data_dir, "usage_counts")
    return reports.run_monthly_report(
        usage, None, MONTHLY_TOP_N, new_scratch_path(spark, "monthly-report")
    )


MONTHLY_REPORT_SUMMARY_SQL = f"""
WITH figures AS (
    SELECT year, 'Top_10_articles_of_month_' || year || '/Top_10_Artikel_pro_Monat_' || year || '.xlsx' AS workbook,
           count(*) AS sheet_rows, sum(usages)::BIGINT AS total_usages, count(DISTINCT [article_code]) AS trend_lines,
           count(DISTINCT [article_code]) * count(DISTINCT month) AS trend_points,
           CASE WHEN count(usages) < count(*) THEN 'null_usages'
                WHEN count(DISTINCT (month, article_code)) < count(*) THEN 'duplicate_cell' ELSE 'ok' END AS status
    FROM {sql.MONTHLY_SELECTION} GROUP BY year
), statuses AS (
    SELECT year, if(year BETWEEN 2000 AND 2100, coalesce(status, 'empty'), 'bad_year') AS status
    FROM (SELECT DISTINCT year FROM usage_counts) LEFT JOIN figures USING (year))
SELECT * FROM statuses LEFT JOIN (SELECT * FROM figures WHERE status = 'ok') USING (year, status)"""


def records_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the group and monthly reports from raw records and return the union of their leaderboards."""
    records = read_table(spark, data_dir, "usage_records")
    articles = read_table(spark, data_dir, "articles")
    output_dir = new_scratch_path(spark, "reports")
    result = preparation.run_reports_from_records(
        records, articles, None, GROUP_TOP_N, MONTHLY_TOP_N, output_dir
    )
    columns = ["year", "month", "article_code", "article_group", "rank", "usages"]
    group_df = result.group.rows.selectExpr("'group' AS report", *columns)
    return group_df.union(
        result.monthly.rows.selectExpr("'monthly' AS report", *columns)
    )


BOTH_REPORTS_SQL = f"""
SELECT 'group' AS report, year, month, article_code, article_group, rank, usages
FROM {sql.top_n_subquery(5, sql.PER_GROUP, "year BETWEEN 2000 AND 2100", sql.RECORD_COUNTS, "article_code")}
UNION ALL
SELECT 'monthly', year, month, article_code, article_group, rank, usages
FROM {sql.top_n_subquery(10, sql.PER_MONTH, "year BETWEEN 2000 AND 2100", sql.RECORD_COUNTS, "article_code")}"""


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered requests, write each valid leaderboard once, and return one result per request."""
    requests_df = read_table(spark, data_dir, "report_requests")
    usage = read_table(spark, data_dir, "usage_counts")
    return requests.process_requests(
        requests_df, usage, new_scratch_path(spark, "requested-reports")
    )


REQUEST_ANSWERS_SQL = rf"""
WITH typed AS (
    SELECT request_id, report_kind, CASE report_kind WHEN 'group' THEN 200 WHEN 'monthly' THEN 1000 END AS largest,
           try_cast(regexp_extract(year_text, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS INTEGER) AS y,
           try_cast(regexp_extract(n_text, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS INTEGER) AS n
    FROM report_requests
), asked AS (
    SELECT *, if(y BETWEEN 2000 AND 2100, y, NULL) AS year, if(n BETWEEN 1 AND largest, n, NULL) AS top_n FROM typed
), rankings AS (
    SELECT 'group' AS kind, * FROM {sql.ranked_subquery(sql.PER_GROUP)}
    UNION ALL SELECT 'monthly', * FROM {sql.ranked_subquery(sql.PER_MONTH)}
), answers AS (
    SELECT request_id, a.year, top_n, count(rank) AS report_rows, sum(usages)::BIGINT AS total_usages,
           CASE WHEN largest IS NULL THEN 'bad_kind' WHEN a.year IS NULL THEN 'bad_year' WHEN top_n IS NULL THEN 'bad_n'
                WHEN count(rank) = 0 THEN 'no_data' WHEN count(usages) < count(rank) THEN 'null_usages'
                WHEN report_kind = 'monthly' AND count(DISTINCT (month, article_code)) < count(rank)
                THEN 'duplicate_cell' ELSE 'ok' END AS status
    FROM asked a LEFT JOIN rankings r ON r.kind = report_kind AND r.year = a.year AND rank <= top_n
    GROUP BY request_id, report_kind, largest, a.year, top_n)
SELECT request_id, year, top_n, status, if(status = 'ok', report_rows, NULL) AS report_rows,
       if(status = 'ok', total_usages, NULL) AS total_usages
FROM answers"""


def write_report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top three and top five for all years to one dataset, refresh the latest year, and return all rows."""
    usage = read_table(spark, data_dir, "usage_counts")
    path = new_scratch_path(spark, "leaderboards")

    def write_leaderboard(df: DataFrame, n: int) -> DataFrame:
        leaderboard = group_leaderboard(df, n).settled()
        return datasets.write_report_table(leaderboard.rows, leaderboard, path)

    write_leaderboard(usage, SHORT_TOP_N)
    write_leaderboard(usage, GROUP_TOP_N)
    latest_year = usage.agg(F.max("year")).first()[0]
    return write_leaderboard(usage.filter(F.col("year") == latest_year), GROUP_TOP_N)


REPORT_DATASET_SQL = " UNION ALL ".join(
    f"""SELECT {n} AS top_n, year, article_group, month, rank, article_code, usages
        FROM {sql.top_n_subquery(n, sql.PER_GROUP)} {sql.QUALIFY_NO_NULL_USAGES}"""
    for n in (3, 5)
)


def resume_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a report run that is interrupted partway through a year, then resume it in a second attempt."""
    usage = read_table(spark, data_dir, "usage_counts")
    output_dir = new_scratch_path(spark, "resumed-report")
    years = list_report_years(usage)

    interrupted_attempt = ReportAttempt(usage, GROUP_TOP_N, output_dir)
    interrupted_attempt.run(year for year in years if year <= LAST_YEAR_BEFORE_STOP)
    for year in years:
        if year > LAST_YEAR_BEFORE_STOP and interrupted_attempt.write([year]):
            break

    resumed_attempt = ReportAttempt(usage, GROUP_TOP_N, output_dir)
    resumed_attempt.run(years)
    return resumed_attempt.leaderboard()


RESUMED_LEADERBOARD_SQL = f"""
SELECT year, article_group, month, rank, article_code, usages, if(year <= 2020, 1, 2) AS attempt
FROM {sql.GROUP_LEADERS} WHERE year BETWEEN 2000 AND 2100"""
