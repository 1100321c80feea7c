"""Streaming jobs over raw usage records (``RECORD_SCHEMA``).

No watermark is used: a duplicate can arrive at any time after the original, late records must always be counted, and
one bad timestamp must not cause other records to be dropped. The stream itself is stateless. Counts are persisted in
tables; each batch rewrites only the months it has records for, and checks only its own receipt dates for duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.functions.periods import period, timestamp_to_period
from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys, top_n
from tallyboard.operators.records import (
    filter_valid_records,
    rejection_reason,
    with_groups,
)
from tallyboard.operators.standings import group_leaders
from tallyboard.plans.late_records import upsert_counts
from tallyboard.schemas import RECORD_SCHEMA, require_columns, require_top_n
from tallyboard.sources.scratch import stage
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.sources.tables import collect_partition_values
from tallyboard.streaming import runner

USAGE = Table(
    "usage",
    "year int, month int, article_group string, article_code string, usages bigint, last_received_at timestamp_ntz",
    YEAR_MONTH,
)
REJECTED_RECORDS = Table("set_aside", f"{RECORD_SCHEMA}, reason string")
GROUP_LEADERBOARD = Table(
    "group_leaderboard",
    "year int, article_group string, month int, rank int, article_code string, usages bigint",
    YEAR_MONTH,
)

TIMELINESS = Table(
    "timeliness",
    "year int, month int, article_code string, usages bigint, late_usages bigint",
    YEAR_MONTH,
)
LATE_RECORDS = Table("late_records", RECORD_SCHEMA)
CLOSED_LEADERBOARD = Table(
    "closed_leaderboard",
    "year int, month int, rank int, article_code string, usages bigint, late_usages bigint",
    YEAR_MONTH,
)

# Number of receipt days per partition of the counted IDs table. Within each file, IDs are sorted by day.
_DAYS_PER_PARTITION = 16


def _deduplicate_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Deduplicate records within the batch and against all earlier batches.

    Duplicates are identical rows. Partial aggregation therefore collapses any number of them within the batch before
    the shuffle, and a duplicate in an earlier batch always has the same receipt date.
    """
    id_type = batch.schema["record_id"].dataType.simpleString()
    ids_table = Table(
        "counted_ids",
        f"record_id {id_type}, receipt_day int, receipt_span int",
        ("receipt_span",),
    )
    day = F.expr("zeroifnull(unix_date(date(received_at)))")
    dated_df = batch.withColumns(
        {
            "receipt_day": day,
            "receipt_span": F.floor(day / _DAYS_PER_PARTITION).cast("int"),
        }
    )

    receipt_days = collect_partition_values(dated_df, ["receipt_span", "receipt_day"])
    seen_ids_df = runner.read_side_table(
        snapshot, ids_table, {(span,) for span, _ in receipt_days}, earlier_only=True
    )
    seen_ids_df = seen_ids_df.filter(
        F.col("receipt_day").isin([day for _, day in receipt_days])
    )
    new_df = stage(dated_df.distinct().join(seen_ids_df, "record_id", "left_anti"))
    new_ids_df = new_df.select("record_id", "receipt_day", "receipt_span").hint(
        "rebalance", "receipt_span"
    )
    runner.append_to_side_table(
        snapshot,
        ids_table,
        new_ids_df.sortWithinPartitions("receipt_span", "receipt_day"),
    )
    return new_df.drop("receipt_day", "receipt_span")


def _start_deduplicated_stream(
    records: DataFrame,
    root: str,
    process_batch: Callable[[Snapshot, DataFrame], None],
    **options,
) -> StreamingQuery:
    """Start a streaming query that deduplicates each batch before passing it to ``process_batch``."""
    require_columns(records, "record_id", "article_code", "used_at", "received_at")
    return runner.start(
        records,
        root,
        lambda snapshot, batch: process_batch(
            snapshot, _deduplicate_batch(snapshot, batch)
        ),
        **options,
    )


def _upsert_usage(
    snapshot: Snapshot, batch: DataFrame, articles: DataFrame
) -> set[tuple]:
    counts_df = (
        filter_valid_records(batch)
        .groupBy(*YEAR_MONTH, "article_code")
        .agg(
            F.count("*").alias("usages"), F.max("received_at").alias("last_received_at")
        )
    )
    return upsert_counts(
        snapshot,
        USAGE,
        with_groups(counts_df, articles),
        F.max("article_group").alias("article_group"),
        F.sum("usages").alias("usages"),
        F.max("last_received_at").alias("last_received_at"),
    )


def start_monthly_usage(
    records: DataFrame, articles: DataFrame, root: str, *, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``USAGE``. Records missing a timestamp or code go to the ``REJECTED_RECORDS`` side table."""

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        rejected_df = drop_null_keys(
            batch.withColumn("reason", rejection_reason()), ["reason"]
        )
        runner.append_to_side_table(snapshot, REJECTED_RECORDS, rejected_df)
        _upsert_usage(snapshot, batch, articles)

    return _start_deduplicated_stream(records, root, process_batch, interval=interval)


def start_group_leaderboard(
    records: DataFrame,
    articles: DataFrame,
    n: int,
    root: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``GROUP_LEADERBOARD``. ``USAGE`` keeps counts for all articles, even outside the top N."""
    require_top_n(n)

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        changed_months = _upsert_usage(snapshot, batch, articles)
        snapshot.replace(
            GROUP_LEADERBOARD,
            group_leaders(snapshot.read(USAGE, changed_months), n),
            changed_months,
        )

    projected_df = records.select("record_id", "article_code", "used_at", "received_at")
    return _start_deduplicated_stream(
        projected_df, root, process_batch, interval=interval, fixed={"n": n}
    )


def start_month_close(
    records: DataFrame,
    n: int,
    root: str,
    *,
    grace_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each month to ``CLOSED_LEADERBOARD`` once any record is received ``grace_days`` or more after month end.

    Only records received before that cutoff are ranked. Late records are counted as ``late_usages`` and written to
    the ``LATE_RECORDS`` side table. Both depend on ``received_at`` rather than processing time, so replays are
    deterministic.
    """
    require_top_n(n)
    # Receiving a record closes every month before this period.
    first_open_period = timestamp_to_period(
        f"received_at - INTERVAL {int(grace_days)} DAYS"
    )

    def process_batch(snapshot: Snapshot, batch: DataFrame) -> None:
        flagged_df = filter_valid_records(batch).withColumn(
            "late", period() < first_open_period
        )
        runner.append_to_side_table(snapshot, LATE_RECORDS, flagged_df.filter("late"))
        counts_df = flagged_df.groupBy(*YEAR_MONTH, "article_code").agg(
            F.expr("count_if(NOT late) AS usages"),
            F.expr("count_if(late) AS late_usages"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("usages", "late_usages")]
        changed_months = upsert_counts(snapshot, TIMELINESS, counts_df, *sum_exprs)

        cutoff = batch.agg(
            F.greatest(
                F.max(first_open_period), F.lit(snapshot.notes.get("first_open_period"))
            )
        ).first()[0]
        snapshot.notes["first_open_period"] = cutoff
        unpublished_months = snapshot.partitions(TIMELINESS) - snapshot.partitions(
            CLOSED_LEADERBOARD
        )
        months_to_publish = {
            (year, month)
            for year, month in changed_months | unpublished_months
            if 12 * year + month - 1 < cutoff
        }
        if months_to_publish:
            on_time_df = snapshot.read(TIMELINESS, months_to_publish).filter(
                "usages > 0"
            )
            snapshot.replace(
                CLOSED_LEADERBOARD, top_n(on_time_df, YEAR_MONTH, n), months_to_publish
            )

    fixed_params = {"n": n, "grace_days": grace_days}
    return _start_deduplicated_stream(
        records, root, process_batch, interval=interval, fixed=fixed_params
    )
