"""Jobs that prepare a usage table: aggregate the raw log, validate a loaded table, and run the downstream reports."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.leaderboards import (
    Leaderboard,
    group_leaderboard,
    monthly_leaderboard,
)
from tallyboard.operators.quality import with_failed_checks
from tallyboard.operators.records import (
    count_records,
    set_aside,
    is_used_in_years,
    with_groups,
)
from tallyboard.plans.reports import write_group_outputs, write_monthly_outputs
from tallyboard.schemas import (
    MAX_GROUP_N,
    MAX_MONTHLY_N,
    require_columns,
    require_data_for,
    require_report_years,
    require_top_n,
)
from tallyboard.session import run_concurrently
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.tables import read_dataset, write_by_year, write_partitions


@dataclass(frozen=True)
class PreparedUsage:
    """The stored ``usage`` table, and the rows rejected while building it (``set_aside``)."""

    usage: DataFrame
    set_aside: DataFrame


def _write_partitioned_by_label(
    rows: DataFrame, path: str, column: str, labels: list[str]
) -> DataFrame:
    """Write rows partitioned by ``column``, overwriting every partition in ``labels``, and return the stored data."""
    spark = rows.sparkSession
    write_partitions(
        rows,
        path,
        [column],
        replaces=spark.range(1).select(F.explode(F.lit(labels)).alias(column)),
    )
    return read_dataset(spark, path, rows.schema)


def _write_rejected_records(
    records: DataFrame, output: str, *, report_years_only: bool
) -> DataFrame:
    rejected = set_aside(records, report_years_only=report_years_only)
    return _write_partitioned_by_label(
        rejected, f"{output}/set_aside", "reason", ["no_time", "no_code", "bad_year"]
    )


def prepare_monthly_usage(
    records: DataFrame, articles: DataFrame, output: str
) -> PreparedUsage:
    """Aggregate the log into ``<output>/usage``. Records missing a timestamp or code go to ``<output>/set_aside``."""
    usage = with_groups(count_records(records), articles)
    stored_usage, rejected = run_concurrently(
        records.sparkSession,
        lambda: write_by_year(usage, f"{output}/usage"),
        lambda: _write_rejected_records(records, output, report_years_only=False),
    )
    return PreparedUsage(stored_usage, rejected)


def validate_usage(usage: DataFrame, output: str) -> PreparedUsage:
    """Split a usage table into ``<output>/verdict=clean`` and ``<output>/verdict=quarantine``, in one write.

    Quarantined rows are unchanged and list their ``faults``.
    """
    validated = with_failed_checks(usage).withColumn(
        "verdict", F.expr("if(size(faults) = 0, 'clean', 'quarantine')")
    )
    stored = _write_partitioned_by_label(
        validated, output, "verdict", ["clean", "quarantine"]
    )
    return PreparedUsage(
        usage=stored.filter("verdict = 'clean'").drop("faults", "verdict"),
        set_aside=stored.filter("verdict = 'quarantine'").drop("verdict"),
    )


@dataclass(frozen=True)
class ReportLeaderboards:
    """The leaderboards for one run's ``group`` and ``monthly`` reports."""

    group: Leaderboard
    monthly: Leaderboard


def run_reports_from_records(
    records: DataFrame,
    articles: DataFrame,
    years: Iterable[int] | None,
    group_n: int,
    monthly_n: int,
    output: str,
    *,
    draw_charts: bool = False,
) -> ReportLeaderboards:
    """Run both reports from the raw log. The log is aggregated once, and the counts are stored and ranked."""
    require_top_n(group_n, MAX_GROUP_N)
    require_top_n(monthly_n, MAX_MONTHLY_N)
    years = require_report_years(years)
    require_columns(records, "record_id", "article_code", "used_at")

    usage = checkpoint(
        with_groups(
            count_records(records.filter(is_used_in_years(records, years))), articles
        )
    )
    require_data_for(usage, years)

    def write_group_report() -> Leaderboard:
        board = group_leaderboard(usage, group_n).settled()
        write_group_outputs(board, output, draw_charts=draw_charts)
        return board

    def write_monthly_report() -> Leaderboard:
        board = monthly_leaderboard(usage, monthly_n).settled()
        write_monthly_outputs(board, output, draw_charts=draw_charts)
        return board

    group_board, monthly_board, *_ = run_concurrently(
        records.sparkSession,
        write_group_report,
        write_monthly_report,
        lambda: write_by_year(usage, f"{output}/usage"),
        lambda: _write_rejected_records(records, output, report_years_only=True),
    )
    return ReportLeaderboards(group_board, monthly_board)
