"""Joins and pairwise comparisons on skewed keys.

A single hot key, such as a text with millions of duplicates, may account for a third of all rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.joins import join_per_group
from tallyboard.sources.scratch import stage

_TILE_KEYS = ("bucket", "low_part", "high_part")


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the useful number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, *spread_by: str | Column) -> DataFrame:
    """Add a ``salt`` column that spreads each key's rows over all partitions and is deterministic across retries."""
    return df.withColumn(
        "salt",
        F.pmod(
            F.xxhash64(*spread_by), F.lit(get_num_shuffle_partitions(df.sparkSession))
        ),
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, salting the key to spread its rows across tasks.

    Lookup rows are replicated only for the salts their key uses, so rare keys cost one copy. ``df`` is read twice.
    """
    salted_df = with_salt(df, *spread_by)
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def partition_into_tiles(df: DataFrame, part_rows: int) -> DataFrame:
    """Partition (``bucket``, ``node``, ...) rows so each pair in a bucket is compared in exactly one bounded tile.

    A bucket of up to ``part_rows`` rows is one tile. A larger one is hashed into parts of about that size, and each
    part and each pair of parts is a tile that any task can process. Read the result with ``iter_tile_batches``.
    """
    part_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / part_rows).alias("parts")
    )
    oversized_buckets = stage(part_counts.filter("parts > 1"))
    return (
        join_per_group(df, oversized_buckets, ["bucket"], "left", spread_by="node")
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0, parts - 1)) AS partner",
        )
        .select(
            *df.columns,
            F.least("part", "partner").alias("low_part"),
            F.greatest("part", "partner").alias("high_part"),
            F.expr("part > partner AS in_high_part"),
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "in_high_part")
    )


class TileBatch(NamedTuple):
    """Consecutive tiles. In each, rows ``start:left_end`` are compared with later rows in ``right_start:end``."""

    rows: pa.Table
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def iter_tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch a partition of ``partition_into_tiles`` output so that no tile is split across batches.

    Only one batch and one tile are held in memory at a time.
    """
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        keys = np.stack([table[name].to_numpy() for name in _TILE_KEYS])
        bounds = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        pending_batches = table.slice(bounds[-1]).to_batches()
        if len(bounds) > 1:
            yield _build_tile_batch(table.slice(0, bounds[-1]), bounds)
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield _build_tile_batch(table, np.array([0, len(table)]))


def _build_tile_batch(table: pa.Table, bounds: np.ndarray) -> TileBatch:
    start, end = bounds[:-1], bounds[1:]
    left_end = end - np.add.reduceat(
        table["in_high_part"].to_numpy().astype(np.int64), start
    )
    is_single_part = (
        table["low_part"].to_numpy()[start] == table["high_part"].to_numpy()[start]
    )
    return TileBatch(
        table, start, left_end, np.where(is_single_part, start, left_end), end
    )
