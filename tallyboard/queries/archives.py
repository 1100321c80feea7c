"""Queries on the sites' archives of Excel workbooks."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators import archives
from tallyboard.operators.ranking import top_n_per_group
from tallyboard.plans import archives as jobs
from tallyboard.plans.refresh import REPORTS, refresh_reports
from tallyboard.queries import ARCHIVE_GROUP_TOP_N, ARCHIVE_MONTHLY_TOP_N, MONTHLY_TOP_N
from tallyboard.sources.scratch import new_scratch_path, stage
from tallyboard.sources.tables import read_table

ARCHIVED_YEARS = range(2018, 2024)


def _read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_workbooks")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all current workbooks into one typed usage table, and return the stored table."""
    return jobs.ingest_workbooks(
        _read_workbook_files(spark, data_dir), new_scratch_path(spark, "ingest")
    ).usage


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, rejection reason and row completeness."""
    return archives.audit_files(_read_workbook_files(spark, data_dir))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the years and months for which each site's archive has no usable data."""
    return archives.check_coverage(
        _read_workbook_files(spark, data_dir), ARCHIVED_YEARS
    )


def workbook_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts that changed in the latest revision of each site's yearly workbook."""
    return archives.diff_revisions(_read_workbook_files(spark, data_dir))


def consolidated_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used articles per month across all sites' current workbooks."""
    yearly_files = archives.filter_yearly_files(_read_workbook_files(spark, data_dir))
    latest_versions = archives.get_latest_versions(
        archives.validate_files(yearly_files)
    )
    return archives.consolidated_leaderboard(
        archives.sheet_rows(yearly_files, latest_versions), MONTHLY_TOP_N
    )


def archive_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Excel-to-Excel group report for every site and year, and return the exported leaderboards."""
    output = new_scratch_path(spark, "archive-group-report")
    return jobs.run_archive_group_report(
        _read_workbook_files(spark, data_dir), None, ARCHIVE_GROUP_TOP_N, output
    ).leaderboard.rows


def archive_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Excel-to-Excel monthly report for every site and year, and return the stored chart points."""
    output = new_scratch_path(spark, "archive-monthly-report")
    return jobs.run_archive_monthly_report(
        _read_workbook_files(spark, data_dir), None, ARCHIVE_MONTHLY_TOP_N, output
    ).chart_data


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every site's monthly workbooks and read back the typed cells of the site-specific columns."""
    output = new_scratch_path(spark, "extra-columns")
    return jobs.round_trip_extra_columns(
        _read_workbook_files(spark, data_dir), None, ARCHIVE_MONTHLY_TOP_N, output
    )


def refresh_archive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from each file's first version, refresh with all versions, and return the ``REPORTS`` table."""
    files = _read_workbook_files(spark, data_dir)
    output = new_scratch_path(spark, "refreshed-reports")
    for input_files in (
        stage(top_n_per_group(files, ["site_id", "file_path"], ["file_id"], 1)),
        files,
    ):
        state = refresh_reports(
            input_files, ARCHIVE_GROUP_TOP_N, ARCHIVE_MONTHLY_TOP_N, output
        )
    return state.read(REPORTS)
