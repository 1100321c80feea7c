"""Streaming ingestion of workbooks (``FILE_SCHEMA``).

Each batch appends the sheet rows of files that become the latest version, and updates a small manifest of current
files. The usage table consists of the rows of those files. A new version therefore supersedes the old one without
rewriting other sites' rows, and the cost of a batch scales with its input rather than with the stored data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.operators import archives
from tallyboard.operators.leaderboards import BY_SITE_AND_YEAR
from tallyboard.sources.scratch import stage
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.streaming import runner

CURRENT_FILES = Table(
    "current_files", "site_id bigint, year int, saved_at timestamp_ntz, file_id bigint"
)
SHEET_ROWS = Table("sheet_rows", archives.SHEET_ROW_SCHEMA, ("year",))
UNREADABLE_FILES = Table(
    "unreadable_files",
    "file_id bigint, site_id bigint, year int, file_path string, fault string, detail string",
)


def start_workbook_ingest(
    files: DataFrame, root: str, *, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming workbooks for ``read_current_usage``. Invalid files go to the ``UNREADABLE_FILES`` side table."""
    return runner.start(files, root, _ingest_batch, interval=interval)


def read_current_usage(snapshot: Snapshot) -> DataFrame:
    """Return the sheet rows of the current workbook for each site and year."""
    rows_df = runner.read_side_table(snapshot, SHEET_ROWS)
    return rows_df.join(snapshot.read(CURRENT_FILES), "file_id", "left_semi").select(
        *rows_df.columns
    )


def _ingest_batch(snapshot: Snapshot, batch: DataFrame) -> None:
    yearly_files_df = stage(
        archives.filter_yearly_files(batch).dropDuplicates(["file_id"])
    )
    validated_df = archives.validate_files(yearly_files_df)
    runner.append_to_side_table(
        snapshot, UNREADABLE_FILES, archives.unreadable_files(validated_df)
    )

    join_keys = list(BY_SITE_AND_YEAR)
    version = F.struct("saved_at", "file_id")
    current_df = snapshot.read(CURRENT_FILES)
    new_versions_df = (
        archives.get_latest_versions(validated_df)
        .join(current_df.select(*join_keys, version.alias("listed")), join_keys, "left")
        .filter(F.isnull("listed") | (version > F.col("listed")))
    )
    runner.append_to_side_table(
        snapshot, SHEET_ROWS, archives.sheet_rows(yearly_files_df, new_versions_df)
    )
    combined_df = current_df.unionByName(
        validated_df.select(*current_df.columns, "fault"), allowMissingColumns=True
    )
    snapshot.replace(CURRENT_FILES, archives.get_latest_versions(combined_df))
