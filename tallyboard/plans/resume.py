"""A multi-year group report that can resume after an interruption at any point."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import is_report_year
from tallyboard.operators.leaderboards import group_leaderboard, select_preview_columns
from tallyboard.plans.datasets import write_report_table
from tallyboard.plans.reports import filter_years, write_group_outputs
from tallyboard.schemas import (
    MAX_GROUP_N,
    require_data_for,
    require_report_years,
    require_top_n,
)
from tallyboard.session import run_concurrently
from tallyboard.sources import files
from tallyboard.sources.tables import collect_partition_values, read_dataset


def list_report_years(usage: DataFrame) -> list[int]:
    """Return the valid report years in a usage table, in ascending order."""
    return sorted(
        year
        for (year,) in collect_partition_values(
            usage.filter(is_report_year()), ["year"]
        )
    )


class ReportAttempt:
    """A single attempt to write each year's ``leaderboard`` and ``heatmap_cells`` under ``output``.

    Progress across attempts is tracked only by empty marker files in ``<output>/_progress``: one per attempt and
    one per completed year. Output without a marker is treated as incomplete and overwritten. A year that fails
    validation gets no marker, so it is retried and can complete once its data is fixed.
    """

    def __init__(
        self, usage: DataFrame, n: int, output: str, *, save_excel: bool = False
    ):
        require_top_n(n, MAX_GROUP_N)
        self.usage = usage
        self.n = n
        self.save_excel = save_excel
        self.output = files.qualify_path(usage.sparkSession, output)
        self._progress = f"{self.output}/_progress/top_n={n}"
        self.number = max(self._marked("attempt"), default=0) + 1
        self._mark("attempt", self.number)

    def finished_years(self) -> set[int]:
        """Return the years completed by this or an earlier attempt."""
        return self._marked("finished")

    def run(
        self, years: Iterable[int] | None = None, *, years_per_batch: int = 4
    ) -> list[int]:
        """Process any pending ``years`` in batches and return those completed by this call.

        Each batch scans the source once, and an interruption loses at most one batch of work.
        """
        years = (
            list_report_years(self.usage)
            if years is None
            else require_report_years(years)
        )
        pending_years = sorted(set(years) - self.finished_years())
        completed_years = []
        for start in range(0, len(pending_years), years_per_batch):
            for year in self.write(pending_years[start : start + years_per_batch]):
                self._mark("finished", year)
                completed_years.append(year)
        return completed_years

    def write(self, years: list[int]) -> list[int]:
        """Write the outputs for ``years`` without marking them finished; return the years that passed validation."""
        board = group_leaderboard(filter_years(self.usage, years), self.n).settled()
        require_data_for(board.statuses, years)
        rows = board.rows.withColumn("attempt", F.lit(self.number))
        run_concurrently(
            rows.sparkSession,
            lambda: write_report_table(rows, board, f"{self.output}/leaderboard"),
            lambda: write_group_outputs(board, self.output, save_excel=self.save_excel),
        )
        return sorted(
            row.year for row in board.statuses.collect() if row.status == "ok"
        )

    def leaderboard(self) -> DataFrame:
        """Read the leaderboard rows for completed years, each with the ``attempt`` that wrote it."""
        schema_template = select_preview_columns(
            self.usage.withColumn("rank", F.lit(1))
        ).withColumn("attempt", F.lit(1))
        completed_years = sorted(self.finished_years())
        if not completed_years:
            return schema_template.limit(0)
        stored_rows = read_dataset(
            schema_template.sparkSession,
            f"{self.output}/leaderboard/top_n={self.n}",
            schema_template.schema,
        )
        return filter_years(stored_rows, completed_years)

    def _marked(self, marker_type: str) -> set[int]:
        return {
            int(name)
            for name in files.list_files(f"{self._progress}/{marker_type}")
            if name.isdigit()
        }

    def _mark(self, marker_type: str, marker_id: int) -> None:
        files.write_bytes(f"{self._progress}/{marker_type}/{marker_id}", b"")
