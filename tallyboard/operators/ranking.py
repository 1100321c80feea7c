"""Skew-tolerant ranking within groups: no group has to fit in a single task.

``top_n`` limits each group before the shuffle. ``with_running_totals`` supports full rankings by
range-partitioning large groups on their sort order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegralType

from tallyboard.schemas import quoted, require_top_n
from tallyboard.session import ROWS_PER_SLICE, SAMPLED_CUTOFF_MIN_BYTES, get_setting
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.tables import estimate_scan_bytes

YEAR_MONTH = ("year", "month")
YEAR_GROUP_MONTH = ("year", "article_group", "month")

# Each map task emits at most N rows per group. Above this N they are first merged in intermediate buckets, because
# N rows from each of several hundred thousand tasks would overload a group's single reduce task.
DIRECT_MERGE_MAX_N = 32
NUM_MERGE_BUCKETS = 256

# Sorting costs several times more than scanning, so large tables are prefiltered with thresholds from a sample.
# The two limits cap the broadcast size of those thresholds.
PREFILTER_SAMPLE_FRACTION = 0.03
MAX_THRESHOLDS = 100_000
MAX_THRESHOLD_KEY_BYTES = 200

# A full ranking uses at most 2^15 ranges, which caps the size of the sample used to compute their bounds.
MAX_BISECTION_DEPTH = 15
SAMPLES_PER_RANGE = 16


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def nan_to_null(df: DataFrame, measure: str = "usages") -> DataFrame:
    """Replace NaN in ``measure`` with null; Spark would otherwise sort it above every number."""
    data_type = df.schema[measure].dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        return df.withColumn(measure, F.nanvl(measure, F.lit(None).cast(data_type)))
    return df


def default_tie_break(df: DataFrame) -> list[str]:
    """Return the default tie-break columns: ``src_row`` if present, otherwise ``article_code``.

    Neither is unique across sites, so ``site_id`` is appended when present.
    """
    columns = df.columns
    return [
        "src_row" if "src_row" in columns else "article_code",
        *(["site_id"] if "site_id" in columns else []),
    ]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order, and add a 1-based ``rank``."""
    require_top_n(n)
    if n > DIRECT_MERGE_MAX_N:
        bucketed_df = df.withColumn("_lane", F.spark_partition_id() % NUM_MERGE_BUCKETS)
        df = _filter_by_row_number(bucketed_df, [*keys, "_lane"], order, n).drop(
            "_lane", "rank"
        )
    return _filter_by_row_number(df, keys, order, n)


def _filter_by_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    # Spark rewrites the filter as a window group limit on both sides of the shuffle. Only the first sort key gets
    # a prefix comparison, which avoids reading the rows, so a hash of all keys goes first.
    window = Window.partitionBy("_key_hash", *keys).orderBy(*order)
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .withColumn("rank", F.row_number().over(window))
        .filter(f"rank <= {n}")
        .drop("_key_hash")
    )


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    *,
    measure: str = "usages",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top ``n`` rows by ``measure`` in each group, with their ``rank``.

    Rows are ranked individually: duplicate articles are not merged, ties never extend the result beyond ``n``, and
    null measures sort last. Null keys are grouped like any other value; see ``drop_null_keys``.
    """
    order = [F.desc_nulls_last(measure), *(tie_break or default_tie_break(df))]
    df = nan_to_null(df, measure)
    if estimate_scan_bytes(df) >= get_setting(
        df.sparkSession, SAMPLED_CUTOFF_MIN_BYTES
    ):
        df = _prefilter_candidates(df, keys, n, measure)
    return top_n_per_group(df, keys, order, n)


def _prefilter_candidates(
    df: DataFrame, keys: Sequence[str], n: int, measure: str
) -> DataFrame:
    """Drop rows that cannot reach the top ``n``, ahead of the sort.

    The n-th largest value in a group's sample is a lower bound on the n-th largest in the whole group, so the
    result is exact for any sample. Groups without a threshold keep all their rows.
    """
    sample_df = df.select(*keys, F.col(measure).alias("_floor")).sample(
        PREFILTER_SAMPLE_FRACTION, seed=0
    )
    thresholds = (
        top_n_per_group(sample_df, keys, [F.desc_nulls_last("_floor")], n)
        .filter(
            (F.col("rank") == n)
            & (F.octet_length(F.concat_ws("", *keys)) <= MAX_THRESHOLD_KEY_BYTES)
        )
        .drop("rank")
        .orderBy(F.desc("_floor"))
        .limit(MAX_THRESHOLDS)
    )
    return (
        df.join(F.broadcast(thresholds), list(keys), "left")
        .filter(F.isnull("_floor") | (F.col(measure) >= F.col("_floor")))
        .select(*map(quoted, df.columns))
    )


def top_n_per_month(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by usage per month, preserving the input columns."""
    return top_n(drop_null_keys(usage, YEAR_MONTH), YEAR_MONTH, n).drop("rank")


def top_n_per_group_month(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by usage per group and month, preserving the input columns."""
    return top_n(drop_null_keys(usage, YEAR_GROUP_MONTH), YEAR_GROUP_MONTH, n).drop(
        "rank"
    )


def descending_sort_key(df: DataFrame, measure: str) -> Column:
    """Return an overflow-safe expression that reverses the sort order of a numeric column."""
    if isinstance(df.schema[measure].dataType, IntegralType):
        return F.bitwise_not(measure)
    return F.negative(measure)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
    *,
    whole_group: dict[str, str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add a per-group cumulative sum for each entry in ``totals``.

    ``order`` is ascending and must be unique within a group. Rows with a null key are dropped. A cumulative sum
    of 1 gives a rank. ``whole_group`` maps names in ``totals`` to additional output columns for the group total.
    If ``in_order`` is set, the output is sorted by ``keys`` and ``order``.

    A small sample detects whether any group exceeds the target range size. If so, rows are range-partitioned on
    bounds from the same sample, each range is summed independently, and groups that span ranges are offset by their
    totals in the preceding ones. This takes one shuffle of the rows, which also sorts them, and each window
    processes at most one range or one row per range.
    """
    whole_group = whole_group or {}
    df = drop_null_keys(df, keys)
    sort_columns = [
        F.col(column) if isinstance(column, str) else column
        for column in [*keys, *order]
    ]
    keyed_df = df.withColumn(
        "_key",
        F.struct(*[column.alias(f"part{i}") for i, column in enumerate(sort_columns)]),
    )
    bounds = _compute_range_bounds(keyed_df, keys)

    def with_window_sums(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        partition_totals = {
            column: F.sum(totals[name]).over(Window.partitionBy(*partition_keys))
            for name, column in whole_group.items()
        }
        return input_df.withColumns(
            _running_sum_exprs(partition_keys, order, totals) | partition_totals
        )

    if not bounds:
        result_df = with_window_sums(df, keys)
        return result_df.orderBy(*sort_columns) if in_order else result_df

    indexed_df = _with_range_index(keyed_df, bounds)
    range_keys = ["_slice", *keys]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_exprs = {name: F.sum(name).over(preceding_window) for name in totals}
    offset_exprs |= {
        column: F.sum(name).over(group_window) - F.col(name)
        for name, column in whole_group.items()
    }
    # Only the first and last group of a range can cross its bounds, so this table has at most two rows per range.
    offsets_df = (
        indexed_df.groupBy(*range_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(
            {f"_{name}_elsewhere": value for name, value in offset_exprs.items()}
        )
        .withColumn("_slices", F.count("*").over(group_window))
        .filter("_slices > 1")
        .drop("_slices", *totals)
    )
    result_df = (
        with_window_sums(indexed_df.repartitionById(len(bounds), "_slice"), range_keys)
        .join(F.broadcast(offsets_df), range_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"_{name}_elsewhere")
                for name in offset_exprs
            }
        )
        .select(*map(quoted, df.drop(*totals).columns), *offset_exprs)
    )
    return result_df.sortWithinPartitions(*sort_columns) if in_order else result_df


def _running_sum_exprs(
    keys: Sequence[str], order: Sequence[Column | str], totals: dict[str, Column]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {name: F.sum(value).over(window) for name, value in totals.items()}


def _compute_range_bounds(keyed_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return each range's lower-bound ``_key`` as JSON, or an empty list if no group exceeds the target range size.

    Ranges are roughly equal in size and their number is a power of two. The amount of data collected depends only
    on that number. The bounds become literals in the plan, so a recomputed partition assigns every row to the same
    range as before.
    """
    rows_per_range = get_setting(keyed_df.sparkSession, ROWS_PER_SLICE)
    samples_per_range = min(SAMPLES_PER_RANGE, rows_per_range)
    sample_df = checkpoint(
        keyed_df.select(*keys, "_key").sample(
            samples_per_range / rows_per_range, seed=0
        )
    )
    max_group_samples, sample_count = (
        sample_df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_group_samples or 0) <= samples_per_range:
        return []
    num_ranges = 2 ** min(
        MAX_BISECTION_DEPTH, math.ceil(math.log2(sample_count / samples_per_range))
    )
    return (
        sample_df.sample(
            min(1.0, num_ranges * samples_per_range / sample_count), seed=1
        )
        .agg(F.sort_array(F.collect_list("_key")).alias("sample"))
        .selectExpr(
            f"transform(sequence(0L, {num_ranges - 1}), i -> to_json(get(sample, i * size(sample) div {num_ranges})))"
        )
        .first()[0]
    )


def _with_range_index(keyed_df: DataFrame, bounds: list[str]) -> DataFrame:
    """Replace ``_key`` with ``_slice``, the index of the range that contains it."""
    # Binary search, unrolled so that Spark can compile it: each step splits every range at its midpoint.
    keyed_df = keyed_df.withColumn("_slice", F.lit(0))
    for depth in range(len(bounds).bit_length() - 1):
        stride = len(bounds) >> depth
        midpoints_json = ",".join(
            bound or "null" for bound in bounds[stride // 2 :: stride]
        )
        midpoint = F.from_json(
            F.lit(f"[{midpoints_json}]"), ArrayType(keyed_df.schema["_key"].dataType)
        )[F.col("_slice")]
        keyed_df = keyed_df.withColumn(
            "_slice",
            F.expr("2 * _slice") + F.when(midpoint <= F.col("_key"), 1).otherwise(0),
        )
    return keyed_df.drop("_key")


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    *,
    measure: str = "usages",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. There is no top-N limit, so the rank is a ``bigint``.

    Rows with a null key or a null or NaN measure are dropped.
    """
    df = drop_null_keys(nan_to_null(df, measure), [measure])
    order = [descending_sort_key(df, measure), *(tie_break or default_tie_break(df))]
    return with_running_totals(df, keys, order, {"rank": F.lit(1)})


def sort_by_usage(usage: DataFrame) -> DataFrame:
    """Sort each year by month and descending usage, nulls last, and add the row number as ``position``."""
    usage = nan_to_null(usage)
    order = [
        F.isnull("month"),
        "month",
        F.isnull("usages"),
        descending_sort_key(usage, "usages"),
        *default_tie_break(usage),
    ]
    return with_running_totals(
        usage, ["year"], order, {"position": F.lit(1)}, in_order=True
    )


def sort_by_rank(leaders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a leaderboard in report order: by ``keys``, then month, then rank."""
    return leaders.orderBy(*keys, "month", "rank")
