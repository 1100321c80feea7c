"""Repartitioning that scales the partition count with the row count, so per-task memory does not grow with a table.

Spark sizes partitions by compressed bytes, but narrow rows take many times that space in a hash table or sorter.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.session import ROWS_PER_TASK, get_setting

# A key is hot if it has more than this fraction of a partition's rows.
HOT_KEY_FRACTION = 0.1
SAMPLES_PER_HOT_KEY = 32
# Partitioning by key is less even than distributing individual rows, so scale the partition count by this factor.
HEADROOM_FACTOR = 1.25
# Hot key hashes become literals in the query plan, so their number is capped.
MAX_CROWDED_KEYS = 10_000


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows. If one is not enough, use at least one per core."""
    num_partitions = math.ceil(row_count / get_setting(spark, ROWS_PER_TASK))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 1
    )


def repartition_by_keys(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so grouping by them needs no further shuffle. No-op if ``num_partitions`` is 1."""
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def repartition_skew_aware(
    rows: DataFrame, row_count: int, key_sets: Sequence[Sequence[str]]
) -> tuple[list[DataFrame], DataFrame]:
    """Repartition each row by the first of ``key_sets`` (ordered coarse to fine) in which its key is not hot.

    Returns a DataFrame per key set, and the remaining rows. Key sets with too many hot keys are skipped.
    Hot keys are detected from one small sample. Regardless of the sample, every row is in exactly one DataFrame.
    """
    spark = rows.sparkSession
    hashes = [F.xxhash64(*keys) for keys in key_sets]
    partitioned_dfs = []
    hot_key_stats = _find_hot_keys(
        rows,
        hashes,
        max(1, HOT_KEY_FRACTION * row_count / get_num_partitions(spark, row_count)),
    )
    for index, keys in enumerate(key_sets):
        hot_hashes, hot_row_count = hot_key_stats.get(index, ([], 0))
        if len(hot_hashes) <= MAX_CROWDED_KEYS:
            is_hot = hashes[index].isin(hot_hashes)
            num_partitions = get_num_partitions(
                spark, math.ceil(HEADROOM_FACTOR * row_count)
            )
            partitioned_dfs.append(
                repartition_by_keys(rows.filter(~is_hot), num_partitions, *keys)
            )
            rows = rows.filter(is_hot)
            row_count = hot_row_count
    return partitioned_dfs, rows


def _find_hot_keys(
    rows: DataFrame, hashes: Sequence[Column], max_rows: float
) -> dict[int, tuple[list[int], int]]:
    """Return, by index in ``hashes``, the values estimated to exceed ``max_rows`` rows and their estimated total rows.

    Each list is truncated to ``MAX_CROWDED_KEYS + 1`` entries.
    """
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / max_rows)
    hot_key_stats = (
        rows.sample(fraction, seed=0)
        .select(F.posexplode(F.array(*hashes)).alias("place", "hash"))
        .groupBy("place", "hash")
        .agg(F.ceil(F.count("*") / fraction).alias("row_count"))
        .filter(F.col("row_count") > max_rows)
        .groupBy("place")
        .agg(
            F.slice(F.collect_list("hash"), 1, MAX_CROWDED_KEYS + 1), F.sum("row_count")
        )
    )
    return {
        index: (hot_hashes, row_count)
        for index, hot_hashes, row_count in hot_key_stats.collect()
    }
