"""Skew-aware joins on low-cardinality keys, such as year or group and month, where one key may dominate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.session import BROADCAST_MAX_BYTES, get_setting

# Matches the bit width of a bigint, so that a set of salts fits in a single bitmask.
NUM_SALT_BUCKETS = 64


def salt(column: str) -> Column:
    """Hash ``column`` to a uniform salt in ``[0, NUM_SALT_BUCKETS)`` that is deterministic across task retries."""
    return F.expr(f"int(pmod(xxhash64({column}), {NUM_SALT_BUCKETS}))")


def join_per_group(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows`` to a checkpointed table with one row per group, without sending a hot key to a single task.

    ``per_group`` is broadcast if its estimated size is small enough. Otherwise it is replicated once per salt
    bucket, and ``rows`` is salted on ``spread_by``.
    """
    if _is_broadcastable(per_group):
        return rows.join(F.broadcast(per_group), list(keys), how)
    return salted_join(rows, per_group.hint("merge"), keys, how, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join on salted keys. Works at any size and, unlike ``join_per_group``, triggers no job to estimate it."""
    replicated_df = per_group.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return (
        rows.withColumn("_salt", salt(spread_by))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_on_unskewed_key(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join on an unskewed key. Estimates the size of ``lookup_df`` and broadcasts it if small, avoiding a shuffle."""
    return rows.join(
        F.broadcast(lookup_df) if _is_broadcastable(lookup_df) else lookup_df,
        join_key,
        how,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return size_bytes <= get_setting(df.sparkSession, BROADCAST_MAX_BYTES)
