"""Incrementally update stored monthly counts with newly received records, without rereading earlier records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ranking import YEAR_MONTH
from tallyboard.operators.records import count_records
from tallyboard.schemas import require_columns
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.sources.tables import collect_partition_values

COUNTS = Table(
    "counts", "year int, month int, article_code string, usages bigint", YEAR_MONTH
)

_EPOCH = datetime(1970, 1, 1)


def upsert_counts(
    snapshot: Snapshot, table: Table, updates: DataFrame, *agg_exprs: Column
) -> set[tuple]:
    """Upsert into a table keyed by month and article, rewriting only the month partitions present in ``updates``.

    ``agg_exprs`` are the aggregates that merge a stored row with an incoming one. Returns the months rewritten.
    """
    updates = checkpoint(updates)
    months = collect_partition_values(updates, YEAR_MONTH)
    if snapshot.folders(table, months):
        combined = snapshot.read(table, months).unionByName(updates)
        updates = combined.groupBy(*YEAR_MONTH, "article_code").agg(*agg_exprs)
    if months:
        snapshot.replace(table, updates, months)
    return months


def merge_received_records(
    records: DataFrame,
    root: str,
    *,
    start: datetime = datetime.min,
    end: datetime | None = None
) -> Snapshot:
    """Merge the records received in ``[start, end)`` into the counts stored at ``root``.

    Records are counted in their month of use. Duplicates carry the first arrival's timestamp, so they fall into the
    same interval and the store only needs to track the intervals it has merged. Replayed or overlapping intervals are
    never double-counted. ``records`` must therefore be complete for the interval. Without ``end``, the interval
    extends through the latest record received.
    """
    require_columns(records, "received_at")
    snapshot = Snapshot(records.sparkSession, root)
    received_at = F.col("received_at").cast("timestamp_ntz")
    if end is None:
        latest = (
            records.filter(
                received_at >= _timestamp_ntz_literal(_to_microseconds(start))
            )
            .agg(F.max(received_at))
            .first()[0]
        )
        end_micros = (
            _to_microseconds(start) if latest is None else _to_microseconds(latest) + 1
        )
    else:
        end_micros = _to_microseconds(end)

    merged_intervals = [
        tuple(interval) for interval in snapshot.notes.get("merged_spans", [])
    ]
    gaps = _find_uncovered_intervals(
        _to_microseconds(start), end_micros, merged_intervals
    )
    for gap_start, gap_end in gaps:
        new_counts = count_records(
            records.filter(
                received_at.between(
                    _timestamp_ntz_literal(gap_start),
                    _timestamp_ntz_literal(gap_end - 1),
                )
            )
        )
        upsert_counts(snapshot, COUNTS, new_counts, F.sum("usages").alias("usages"))
    if gaps:
        snapshot.notes["merged_spans"] = sorted(merged_intervals + gaps)
        snapshot.save()
    return snapshot


def _to_microseconds(timestamp: datetime) -> int:
    """Convert to epoch microseconds, so that even ``datetime.max`` can be incremented without overflow."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def _timestamp_ntz_literal(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp literal that is independent of time zone."""
    return F.lit((_EPOCH + timedelta(microseconds=micros)).isoformat()).cast(
        "timestamp_ntz"
    )


def _find_uncovered_intervals(
    start: int, end: int, intervals: list[tuple]
) -> list[tuple]:
    """Return the parts of ``[start, end)`` not covered by any of ``intervals``."""
    gaps = []
    for interval_start, interval_end in [*sorted(intervals), (end, end)]:
        if start < min(interval_start, end):
            gaps.append((start, min(interval_start, end)))
        start = max(start, interval_end)
    return gaps
