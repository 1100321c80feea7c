"""Merge corrections into a stored usage table and keep its stored leaderboard in sync.

The latest edit for each ``src_row`` wins, with ties broken by the highest ``edit_id``. An edit either deletes the
row or upserts it in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import join_on_unskewed_key, join_per_group
from tallyboard.operators.ranking import (
    YEAR_GROUP_MONTH,
    drop_null_keys,
    top_n_per_group,
    top_n,
)
from tallyboard.schemas import USAGE_SCHEMA, InputError, require_columns
from tallyboard.sources.scratch import checkpoint, stage
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.sources.tables import collect_partition_values

USAGE = Table("usage", f"{USAGE_SCHEMA}, edit_id bigint", ("year",))
LEADERBOARD = Table(
    "leaderboard",
    "year int, article_group string, month int, rank int, src_row bigint, article_code string, usages bigint",
    ("year",),
)
# Log of applied edits, including deletes, so that stale edits arriving out of order are ignored.
APPLIED_EDITS = Table(
    "applied_edits", "src_row bigint, edited_at timestamp_ntz, edit_id bigint"
)

# An edit log is appended to, then compacted to the latest edit per row once it has this many parts.
COMPACT_AT_PARTS = 64

_ROW_COLUMNS = (
    "src_row",
    "year",
    "month",
    "article_group",
    "article_code",
    "usages",
    "note",
)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each ``src_row``."""
    return top_n_per_group(
        edits, ["src_row"], [F.desc("edited_at"), F.desc("edit_id")], 1
    ).drop("rank")


def append_new_edits(
    snapshot: Snapshot, edit_log: Table, edits: DataFrame
) -> DataFrame | None:
    """Append each row's latest edit to ``edit_log`` if it is newer than those logged. Return the new edits, or None.

    The log is scanned for the edited rows, but is not shuffled for a small batch and is only rewritten on compaction.
    """
    incoming = stage(get_latest_edits(edits))
    logged_edits = join_on_unskewed_key(
        snapshot.read(edit_log), incoming.select("src_row"), "src_row", "left_semi"
    )
    last_applied = logged_edits.groupBy("src_row").agg(
        F.max(F.struct("edited_at", "edit_id")).alias("applied")
    )
    is_newer = "applied IS NULL OR struct(edited_at, edit_id) > applied"
    new_edits = stage(
        incoming.join(last_applied, "src_row", "left").filter(is_newer).drop("applied")
    )
    if new_edits.isEmpty():
        return None
    snapshot.append(edit_log, new_edits)
    if len(snapshot.folders(edit_log)) >= COMPACT_AT_PARTS:
        snapshot.replace(edit_log, get_latest_edits(snapshot.read(edit_log)))
    return new_edits


def counted_leaders(usage: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows with non-null keys and counts. A stored leaderboard never rejects a year."""
    return top_n(drop_null_keys(usage, [*keys, "usages"]), keys, n)


def create_usage_store(
    usage: DataFrame,
    root: str,
    *,
    n: int | None = None,
    ranked_by: Sequence[str] = YEAR_GROUP_MONTH,
) -> Snapshot:
    """Write a usage table under ``root``, partitioned by year. No-op if the store exists, so it is safe on restart.

    With ``n``, the store also keeps the top ``n`` rows with non-null counts per ``ranked_by``, updated on every merge.
    """
    require_columns(usage, *_ROW_COLUMNS)
    if "year" not in ranked_by:
        raise InputError("a stored leaderboard must be ranked within years")
    snapshot = Snapshot(usage.sparkSession, root)
    if snapshot.version == 0:
        snapshot.replace(USAGE, usage.withColumn("edit_id", F.lit(None)))
        if n is not None:
            snapshot.notes["leaderboard"] = {"n": n, "keys": list(ranked_by)}
            snapshot.replace(
                LEADERBOARD, counted_leaders(snapshot.read(USAGE), ranked_by, n)
            )
        snapshot.save()
    return snapshot


def merge_edits(edits: DataFrame, root: str) -> Snapshot:
    """Merge edits into the store at ``root``. The merge is atomic and idempotent."""
    snapshot = Snapshot(edits.sparkSession, root)
    if apply_edits(snapshot, edits):
        snapshot.save()
    return snapshot


def apply_edits(snapshot: Snapshot, edits: DataFrame) -> bool:
    """Rewrite the edited rows' old and new year partitions, without committing. Return whether any edit was new."""
    require_columns(edits, "edit_id", "edited_at", "deleted", *_ROW_COLUMNS)
    if snapshot.version == 0:
        raise InputError(f"there is no usage store at {snapshot.root}")
    new_edits = append_new_edits(
        snapshot,
        APPLIED_EDITS,
        edits.select(*_ROW_COLUMNS, "edit_id", "edited_at", "deleted"),
    )
    if new_edits is None:
        return False

    leaderboard_config = snapshot.notes.get("leaderboard")
    keys = leaderboard_config["keys"] if leaderboard_config else ["year"]
    upserts = new_edits.filter("NOT deleted").select(*_ROW_COLUMNS, "edit_id")
    superseded_rows = snapshot.read(USAGE).join(new_edits, "src_row", "left_semi")
    affected_keys = checkpoint(
        superseded_rows.select(*keys).union(upserts.select(*keys)).distinct()
    )
    years = collect_partition_values(affected_keys, ["year"])

    unchanged_rows = snapshot.read(USAGE, years).join(new_edits, "src_row", "left_anti")
    snapshot.replace(USAGE, unchanged_rows.unionByName(upserts), years)
    if leaderboard_config:
        unchanged_leaders = snapshot.read(LEADERBOARD, years).join(
            affected_keys, keys, "left_anti"
        )
        affected_rows = join_per_group(
            snapshot.read(USAGE, years),
            affected_keys,
            keys,
            "left_semi",
            spread_by="src_row",
        )
        reranked = counted_leaders(affected_rows, keys, leaderboard_config["n"])
        snapshot.replace(
            LEADERBOARD,
            unchanged_leaders.union(reranked.select(*unchanged_leaders.columns)),
            years,
        )
    return True


def diff_leaderboards(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the ``after`` leaderboard, flagging ranks as ``changed`` if their row or count differs from ``before``."""
    join_keys = [*after.notes["leaderboard"]["keys"], "rank"]
    entry = F.struct("src_row", "article_code", "usages")
    new = after.read(LEADERBOARD)
    old = before.read(LEADERBOARD).select(*join_keys, entry.alias("held_by"))
    return new.join(old, join_keys, "left").select(
        *new.columns, (~entry.eqNullSafe(F.col("held_by"))).alias("changed")
    )
