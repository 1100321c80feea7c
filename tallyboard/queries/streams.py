"""Streaming queries that process all available input and then return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.queries import GROUP_TOP_N, MONTHLY_TOP_N, sql
from tallyboard.schemas import EDIT_SCHEMA, FILE_SCHEMA, RECORD_SCHEMA
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.snapshots import Snapshot
from tallyboard.sources.tables import read_table
from tallyboard.streaming import edits, records, workbooks
from tallyboard.streaming.runner import read_stream


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, f"{data_dir}/usage_records.parquet", RECORD_SCHEMA)


def stream_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly usage table from the raw record stream."""
    root = new_scratch_path(spark, "usage-stream")
    articles = read_table(spark, data_dir, "articles")
    records.start_monthly_usage(
        _read_record_stream(spark, data_dir), articles, root
    ).awaitTermination()
    return Snapshot(spark, root).read(records.USAGE)


STREAMED_USAGE_SQL = f"SELECT * FROM {sql.RECORD_COUNTS}"


def stream_group_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top five per group and month from the raw record stream."""
    root = new_scratch_path(spark, "leaderboard-stream")
    articles = read_table(spark, data_dir, "articles")
    records.start_group_leaderboard(
        _read_record_stream(spark, data_dir), articles, GROUP_TOP_N, root
    ).awaitTermination()
    return Snapshot(spark, root).read(records.GROUP_LEADERBOARD)


LIVE_LEADERBOARD_SQL = f"""
SELECT year, article_group, month, rank, article_code, usages
FROM {sql.top_n_subquery(5, sql.PER_GROUP, source=sql.RECORD_COUNTS, tie_break="article_code")}"""


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each month's top ten seven days after month end, counting late-arriving records separately."""
    root = new_scratch_path(spark, "month-close-stream")
    records.start_month_close(
        _read_record_stream(spark, data_dir), MONTHLY_TOP_N, root
    ).awaitTermination()
    return Snapshot(spark, root).read(records.CLOSED_LEADERBOARD)


CLOSED_MONTHS_SQL = f"""
WITH closed AS (
    SELECT year, month, article_code, count(*) FILTER (received_at < deadline) AS usages,
           count(*) FILTER (received_at >= deadline) AS late_usages
    FROM (SELECT *, date_trunc('month', used_at) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS deadline FROM {sql.RECORDS})
    WHERE deadline <= (SELECT max(received_at) FROM usage_records) GROUP BY ALL)
SELECT year, month, rank, article_code, usages, late_usages
FROM {sql.top_n_subquery(10, sql.PER_MONTH, "usages > 0", "closed", "article_code")}"""


def stream_edited_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly top ten from the stream of count edits."""
    root = new_scratch_path(spark, "edit-stream")
    usage = read_table(spark, data_dir, "usage_counts")
    edit_stream = read_stream(spark, f"{data_dir}/count_edits.parquet", EDIT_SCHEMA)
    edits.start_edited_leaderboard(
        edit_stream, usage, MONTHLY_TOP_N, root
    ).awaitTermination()
    return Snapshot(spark, root).read(edits.LEADERBOARD)


EDITED_LEADERBOARD_SQL = f"""
SELECT year, month, rank, src_row, article_group, article_code, usages
FROM {sql.top_n_subquery(10, sql.PER_MONTH, "usages IS NOT NULL", sql.EDITED_COUNTS)}"""


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of archived workbooks and return the current usage table."""
    root = new_scratch_path(spark, "workbook-stream")
    workbook_stream = read_stream(
        spark, f"{data_dir}/usage_workbooks.parquet", FILE_SCHEMA
    )
    workbooks.start_workbook_ingest(workbook_stream, root).awaitTermination()
    return workbooks.read_current_usage(Snapshot(spark, root))
