"""Queries that prepare, validate, write and update usage tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.plans import corrections, late_records, preparation
from tallyboard.queries import GROUP_TOP_N, sql
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import read_table, scan_years, write_by_year

REQUESTED_YEARS = (2021, 2023)
FIRST_LOAD_UNTIL = datetime(2025, 7, 1)
FIRST_BATCH_UNTIL = datetime(2025, 10, 1)


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per month and article, join the article groups, and return the persisted usage table."""
    records = read_table(spark, data_dir, "usage_records")
    articles = read_table(spark, data_dir, "articles")
    return preparation.prepare_monthly_usage(
        records, articles, new_scratch_path(spark, "monthly-usage")
    ).usage


MONTHLY_USAGE_SQL = f"SELECT * EXCLUDE (last_received_at) FROM {sql.RECORD_COUNTS}"


def scan_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage table partitioned by year, then read back the requested partitions."""
    path = new_scratch_path(spark, "usage-by-year")
    write_by_year(read_table(spark, data_dir, "usage_counts"), path)
    return scan_years(spark, path, REQUESTED_YEARS)


REQUESTED_YEARS_SQL = "SELECT * FROM usage_counts WHERE year IN (2021, 2023)"


def validate_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usage table into valid and quarantined rows, and return one row per validation error."""
    result = preparation.validate_usage(
        read_table(spark, data_dir, "usage_counts"),
        new_scratch_path(spark, "validated"),
    )
    return result.set_aside.select(
        "src_row", F.explode("faults").alias("fault"), "year"
    )


USAGE_FAULTS_SQL = """
SELECT src_row, 'bad_year' AS fault, year FROM usage_counts WHERE year NOT BETWEEN 2000 AND 2100
UNION ALL SELECT src_row, 'null_month', year FROM usage_counts WHERE month IS NULL
UNION ALL SELECT src_row, 'bad_month', year FROM usage_counts WHERE month NOT BETWEEN 1 AND 12
UNION ALL SELECT src_row, 'null_group', year FROM usage_counts WHERE article_group IS NULL
UNION ALL SELECT src_row, 'null_code', year FROM usage_counts WHERE article_code IS NULL
UNION ALL SELECT src_row, 'null_usages', year FROM usage_counts WHERE usages IS NULL
UNION ALL SELECT src_row, 'repeated_cell', year FROM usage_counts WHERE month IS NOT NULL AND article_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY year, month, article_code ORDER BY src_row) > 1"""


def merge_count_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usage table, merge the count edits into it, and return the updated table."""
    root = new_scratch_path(spark, "corrected-usage")
    corrections.create_usage_store(read_table(spark, data_dir, "usage_counts"), root)
    return corrections.merge_edits(
        read_table(spark, data_dir, "count_edits"), root
    ).read(corrections.USAGE)


EDITED_USAGE_SQL = f"SELECT * FROM {sql.EDITED_COUNTS}"


def refresh_group_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the group leaderboard, refresh it with the count edits, and flag the entries that changed."""
    root = new_scratch_path(spark, "refreshed-leaderboard")
    before = corrections.create_usage_store(
        read_table(spark, data_dir, "usage_counts"), root, n=GROUP_TOP_N
    )
    after = corrections.merge_edits(read_table(spark, data_dir, "count_edits"), root)
    return corrections.diff_leaderboards(before, after)


REFRESHED_LEADERBOARD_SQL = f"""
SELECT year, article_group, month, rank, n.src_row, n.article_code, n.usages,
       n.src_row IS DISTINCT FROM o.src_row OR n.article_code IS DISTINCT FROM o.article_code
       OR n.usages IS DISTINCT FROM o.usages AS changed
FROM {sql.top_n_subquery(5, sql.PER_GROUP, "usages IS NOT NULL", sql.EDITED_COUNTS)} n
LEFT JOIN {sql.top_n_subquery(5, sql.PER_GROUP, "usages IS NOT NULL")} o USING (year, article_group, month, rank)"""


def merge_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw records in three batches, replay one of them, and compare the final counts with the initial load."""
    records = read_table(spark, data_dir, "usage_records")
    root = new_scratch_path(spark, "merged-counts")
    initial_snapshot = late_records.merge_received_records(
        records, root, end=FIRST_LOAD_UNTIL
    )
    late_records.merge_received_records(
        records, root, start=FIRST_LOAD_UNTIL, end=FIRST_BATCH_UNTIL
    )
    late_records.merge_received_records(records, root, start=FIRST_BATCH_UNTIL)
    final_snapshot = late_records.merge_received_records(
        records, root, start=FIRST_LOAD_UNTIL, end=FIRST_BATCH_UNTIL
    )

    initial_counts = initial_snapshot.read(late_records.COUNTS).withColumnRenamed(
        "usages", "initial_usages"
    )
    joined = final_snapshot.read(late_records.COUNTS).join(
        initial_counts, ["year", "month", "article_code"], "left"
    )
    return joined.fillna(0, ["initial_usages"])


MERGED_COUNTS_SQL = f"""
SELECT year, month, article_code, count(*) AS usages,
       count(*) FILTER (received_at < TIMESTAMP '2025-07-01') AS initial_usages
FROM {sql.RECORDS} GROUP BY ALL"""
