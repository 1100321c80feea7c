"""Report tables: Parquet datasets partitioned by N and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.leaderboards import Leaderboard
from tallyboard.sources.tables import read_dataset, write_by_site, write_partitions


def write_report_table(rows: DataFrame, board: Leaderboard, path: str) -> DataFrame:
    """Write rows derived from a leaderboard, partitioned by ``top_n`` and ``year``, and return the full dataset.

    Overwrites the rows of the leaderboard's own reports for the same N, including rejected reports. Files for any
    other N, year or site are left untouched.
    """
    top_n = F.lit(board.n).alias("top_n")
    partition_cols = ["top_n", "year"]
    output_rows = rows.select(top_n, "*")
    report_keys = board.statuses.select(top_n, *board.scope)
    if "site_id" in board.scope:
        write_by_site(output_rows, path, partition_cols, report_keys)
    else:
        write_partitions(
            output_rows.hint("rebalance", *partition_cols),
            path,
            partition_cols,
            replaces=report_keys,
        )
    return read_dataset(rows.sparkSession, path, output_rows.schema)
