"""Apply a stream of corrections (``EDIT_SCHEMA``). Results do not depend on arrival order or batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyboard.operators.joins import join_per_group
from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys
from tallyboard.plans import corrections
from tallyboard.plans.corrections import (
    counted_leaders,
    get_latest_edits,
    append_new_edits,
)
from tallyboard.schemas import require_columns, require_top_n
from tallyboard.sources.scratch import checkpoint, stage
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.sources.tables import collect_partition_values
from tallyboard.streaming import runner

_ROW_COLUMNS = ("year", "month", "src_row", "article_group", "article_code", "usages")
_VALUE_SCHEMA = (
    "src_row bigint, article_group string, article_code string, usages bigint"
)

LEADERBOARD = Table(
    "leaderboard", f"year int, month int, rank int, {_VALUE_SCHEMA}", ("year",)
)
# ``cut_off`` marks a truncated candidate set: the month has, or had, more rows ranked below it.
CANDIDATES = Table("reserve", f"{LEADERBOARD.schema}, cut_off boolean", ("year",))
EDITS = Table(
    "edits",
    f"edit_id bigint, edited_at timestamp_ntz, deleted boolean, year int, month int, {_VALUE_SCHEMA}",
)


def start_corrections(
    edits_df: DataFrame, root: str, *, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges incoming edits into the store created by ``create_usage_store`` at ``root``.

    Each micro-batch rewrites the affected year partitions. If only the top rows are needed, at low latency,
    ``start_edited_leaderboard`` is far cheaper.
    """
    return runner.start(edits_df, root, corrections.apply_edits, interval=interval)


def start_edited_leaderboard(
    edits_df: DataFrame,
    usage_df: DataFrame,
    n: int,
    root: str,
    *,
    ranked_by: Sequence[str] = YEAR_MONTH,
    spare_rows: int = 500,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``LEADERBOARD`` as the top ``n`` of ``usage_df`` with all edits applied, without rewriting the source.

    ``CANDIDATES`` holds at most ``n + spare_rows`` top rows per month, to replace rows that leave the top ``n``.
    Each micro-batch appends its edits to ``EDITS`` and ranks them with the affected months' candidates. A month is
    recomputed from ``usage_df`` and ``EDITS`` only when too few candidates remain. ``usage_df`` must not change.
    """
    require_top_n(n)
    require_columns(usage_df, *_ROW_COLUMNS)
    base_df = usage_df.select(*_ROW_COLUMNS)
    keys = list(ranked_by)
    max_rank = n + spare_rows

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        new_edits_df = append_new_edits(
            snapshot,
            EDITS,
            batch_df.select(*_ROW_COLUMNS, "edit_id", "edited_at", "deleted"),
        )
        if new_edits_df is not None:
            _update_candidates(snapshot, new_edits_df, base_df, keys, n, max_rank)

    fixed_params = {"n": n, "keys": keys, "depth": max_rank}
    initial_snapshot = Snapshot(usage_df.sparkSession, root)
    if initial_snapshot.version == 0:
        initial_snapshot.notes["parameters"] = fixed_params
        initial_snapshot.replace(
            CANDIDATES, _select_candidates(base_df, keys, max_rank)
        )
        initial_snapshot.replace(
            LEADERBOARD, initial_snapshot.read(CANDIDATES).filter(F.col("rank") <= n)
        )
        initial_snapshot.save()
    return runner.start(
        edits_df, root, process_batch, interval=interval, fixed=fixed_params
    )


def _select_candidates(df: DataFrame, keys: list[str], max_rank: int) -> DataFrame:
    is_full = F.max("rank").over(Window.partitionBy(*keys)) == max_rank
    return counted_leaders(df, keys, max_rank).withColumn("cut_off", is_full)


def _update_candidates(
    snapshot: Snapshot,
    new_edits_df: DataFrame,
    usage_df: DataFrame,
    keys: list[str],
    n: int,
    max_rank: int,
) -> None:
    """Remove edited rows from the candidates, insert their qualifying new versions and refresh the leaderboard.

    Rows below a truncated candidate set are unknown, so a new version that ranks below its last row is excluded.
    """
    upserts_df = drop_null_keys(
        new_edits_df.filter("NOT deleted"), [*keys, "usages"]
    ).select(*_ROW_COLUMNS)
    superseded_df = snapshot.read(CANDIDATES).join(new_edits_df, "src_row", "left_semi")
    affected_keys_df = stage(
        superseded_df.select(*keys).union(upserts_df.select(*keys)).distinct()
    )
    years = collect_partition_values(affected_keys_df, ["year"])
    if not years:
        return

    existing_df = snapshot.read(CANDIDATES, years)
    affected_df = existing_df.join(affected_keys_df, keys, "left_semi")
    sort_key = F.struct(F.bitwise_not("usages").alias("falling_usages"), "src_row")
    cutoffs_df = checkpoint(
        affected_df.filter("cut_off").groupBy(*keys).agg(F.max(sort_key).alias("floor"))
    )
    eligible_df = join_per_group(
        upserts_df, cutoffs_df, keys, "left", spread_by="src_row"
    )
    eligible_df = eligible_df.filter(
        F.isnull("floor") | (sort_key <= F.col("floor"))
    ).select(*_ROW_COLUMNS)
    ranked_df = checkpoint(
        _select_candidates(
            affected_df.join(new_edits_df, "src_row", "left_anti")
            .select(*_ROW_COLUMNS)
            .union(eligible_df),
            keys,
            max_rank,
        )
        .join(cutoffs_df, keys, "left")
        .selectExpr(*_ROW_COLUMNS, "rank", "cut_off OR floor IS NOT NULL AS cut_off")
    )

    depleted_df = checkpoint(
        cutoffs_df.select(*keys).join(
            ranked_df.filter(F.col("rank") == n), keys, "left_anti"
        )
    )
    if depleted_years := [
        year for (year,) in collect_partition_values(depleted_df, ["year"])
    ]:
        edits_df = get_latest_edits(snapshot.read(EDITS))
        merged_df = usage_df.join(edits_df, "src_row", "left_anti").unionByName(
            edits_df.filter("NOT deleted").select(*_ROW_COLUMNS)
        )
        pruned_df = merged_df.filter(F.col("year").isin(depleted_years))
        recomputed_df = _select_candidates(
            join_per_group(
                pruned_df, depleted_df, keys, "left_semi", spread_by="src_row"
            ),
            keys,
            max_rank,
        )
        ranked_df = ranked_df.join(depleted_df, keys, "left_anti").unionByName(
            recomputed_df
        )
    snapshot.replace(
        CANDIDATES,
        existing_df.join(affected_keys_df, keys, "left_anti").unionByName(ranked_df),
        years,
    )
    snapshot.replace(
        LEADERBOARD, snapshot.read(CANDIDATES, years).filter(F.col("rank") <= n), years
    )
