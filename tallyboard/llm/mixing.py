"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and repeated as needed to reach its target, and the resulting stream
is split into blocks with a fixed word count. Slot ``i`` is assigned a source by looking up the ``i``-th van der Corput
point in the cumulative source shares, and a source's ``k``-th slot gets its ``k``-th block. As a result, every
contiguous range of slots matches the target proportions to within a few blocks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.batches import column
from tallyboard.llm.skew import get_num_shuffle_partitions
from tallyboard.operators.joins import join_per_group
from tallyboard.schemas import InputError
from tallyboard.sources.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column that maps each source to its weight, using ``default`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def weights_round_robin(weights: Sequence[float]) -> Column:
    """Return a column that assigns weights round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_source_budgets(
    source_sizes: DataFrame,
    weight: Column,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its target word count and global block range.

    Uses water-filling: targets are ``min(room, level * weight)``, where ``room`` is the source's capacity and ``level``
    exhausts the budget. Each prefix of the sources, in saturation order, gives a candidate level for the rest. Every
    candidate is a lower bound and the one for the truly saturated prefix is exact, so the maximum is the true level.
    """
    saturation_window = Window.orderBy(F.try_divide("room", "weight"), "source")
    global_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    saturated_words = F.sum("room").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("room")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("room", "weight").desc(), F.desc("source"))
    )
    name_window = Window.orderBy(F.asc_nulls_last("source"))
    return (
        source_sizes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "room",
            F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0),
        )
        .withColumn(
            "level",
            F.try_divide(
                share * F.sum("source_size").over(global_window) - saturated_words,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least(
                F.col("room").cast("double"),
                F.max("level").over(global_window) * F.col("weight"),
            ),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn("source_no", F.row_number().over(name_window))
        .withColumn("first_point", F.sum("blocks").over(name_window) - F.col("blocks"))
        .drop("room", "level")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    amount: Column,
    order: Sequence[str],
    position: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per source, without moving a whole source into one task.

    ``position`` must increase uniformly from 0 to 1 in sort order. It splits each source into range buckets that are
    summed independently.
    """
    bucket_keys = ["source_no", "lane"]
    bucketed = df.withColumn(
        "lane", F.floor(position * get_num_shuffle_partitions(df.sparkSession))
    )
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(amount).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - F.col("total")
    running_sum = F.sum(amount).over(
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias(output_column)),
        bucket_keys,
    )
    return joined.withColumn(
        output_column, F.col(output_column) + running_sum - amount
    ).drop("lane")


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Return (``slot``, ``source_no``, ``block``) for every block of the mix.

    The first ``2**bits`` van der Corput points are the bit-reversed slot numbers. Bit reversal is a permutation, so
    each source gets exactly one slot per block. Slots whose point lies past the last source's range are unused.
    """
    num_blocks, num_sources = (
        sources.agg(F.sum("blocks"), F.count("*")).fillna(0).first()
    )
    bits = max(1, (num_blocks - 1).bit_length())
    cell_width = max(1, math.ceil(num_blocks / max(num_sources, 1)))
    points = (
        sources.sparkSession.range(2**bits)
        .selectExpr(
            "id AS slot",
            f"bigint(conv(reverse(lpad(bin(id), {bits}, '0')), 2, 10)) AS point",
        )
        .selectExpr("*", f"point DIV {cell_width} AS cell")
    )
    source_ranges = sources.filter("blocks > 0").selectExpr(
        *("source_no", "first_point", "blocks"),
        f"explode(sequence(first_point DIV {cell_width}, (first_point + blocks - 1) DIV {cell_width})) AS cell",
    )
    assignments = join_per_group(points, source_ranges, ["cell"], spread_by="slot")
    assignments = assignments.filter(
        "point - first_point BETWEEN 0 AND blocks - 1"
    ).select("slot", "source_no")
    return _with_exclusive_prefix_sum(
        assignments, "block", F.lit(1), ["slot"], F.col("slot") / 2**bits
    )


def _passages(layout: DataFrame, block_words: int) -> DataFrame:
    """Return one row for each span of a document's words that falls within a single epoch and block."""
    return (
        layout.filter("size > 0 AND offset < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - offset - 1) DIV source_size)) AS epoch"
        )
        .selectExpr("*", "epoch * source_size + offset AS begin")
        .selectExpr("*", "least(begin + size, quota) AS end")
        .selectExpr(
            "*",
            f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(begin, block * {block_words}) AS cut")
        .selectExpr(
            *("source_no", "block", "document", "copy", "epoch"),
            f"cut - block * {block_words} AS place",
            "cut - begin AS first_word",
            f"least(end, (block + 1) * {block_words}) - cut AS words",
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``mix_sources``."""

    sources: DataFrame
    _keyed_docs: DataFrame
    _layout: DataFrame
    _passages: DataFrame
    _id_column: str

    def _names(self) -> tuple[Column, Column]:
        return F.col("document.id").alias(self._id_column), F.col(
            "document.origin.source"
        )

    def schedule(self) -> DataFrame:
        """Return one row per passage: a span of ``words`` words starting at a document's ``first_word``.

        ``slot`` and ``place`` define the reading order. Each slot holds one block, and only a source's last block can
        be partial. Slot numbers may have gaps.
        """
        return self._passages.select(
            "slot", "place", *self._names(), "epoch", "first_word", "words"
        )

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are the id, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self._passages.groupBy("document", "copy").agg(
            F.sum("words").alias("taken")
        )
        doc_id, source = self._names()
        joined = self._layout.join(sampled_counts, ["document", "copy"], "left").fillna(
            {"taken": 0}
        )
        return joined.select(doc_id, "size", "source_size", "target", "taken", source)

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once per epoch in which any of their words are sampled.

        Texts are not truncated, so a source exceeds its target by the remainder of its last sampled document.
        All epochs use the same order, so a source's last scheduled passage determines each document's repeat count.
        Texts are therefore joined to one row per source, which avoids shuffling them if those rows can be broadcast.
        """
        last_passages = self._passages.groupBy("document.origin").agg(
            F.max(F.struct("epoch", "document")).alias("last")
        )
        docs = self._keyed_docs.select("*", "document.origin")
        joined = join_per_group(
            docs, stage(last_passages), ["origin"], spread_by="document"
        )
        num_epochs_sql = "int(last.epoch) + int(document <= last.document)"
        return joined.selectExpr(
            "row", f"explode(array_repeat(0, {num_epochs_sql}))"
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated to sources by weight.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``weights_by_name(...)`` or
    ``F.sqrt("source_size")``; null and negative weights count as 0. No document is sampled more than ``max_epochs``
    times, and a source's shortfall is redistributed to the others. Each source meets its target to the nearest word.

    Words are delimited by ASCII whitespace; null and blank texts are never sampled. A null source is treated as its
    own group. Ids may be null or duplicated, and duplicate rows count separately. Documents are ordered by a hash of
    id, text and ``seed``, so results are deterministic regardless of partitioning. Other columns do not affect the
    plan, and empty input produces empty output.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise InputError(
            "share must not be negative, and max_epochs and block_words must be at least 1"
        )
    # Wrap the source and id in structs to make the join keys null-safe.
    document_key = F.struct(
        F.xxhash64(F.lit(seed), column(id_column), column(text_column)).alias("turn"),
        column(id_column).alias("id"),
        F.struct(column(source_column).alias("source")).alias("origin"),
    ).alias("document")
    word_count = (
        F.coalesce(F.regexp_count(column(text_column), F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size")
    )
    distinct_docs = stage(
        docs.select(document_key, word_count)
        .groupBy("document", "size")
        .agg(F.count("*").alias("copies"))
    )

    total_words = F.col("size") * F.col("copies")
    source_sizes = distinct_docs.groupBy(
        F.col("document.origin.source").alias("source")
    ).agg(F.sum(total_words).alias("source_size"))
    sources = stage(
        _allocate_source_budgets(source_sizes, weight, share, max_epochs, block_words)
    )
    budgets = sources.select(
        F.struct("source").alias("origin"),
        "source_no",
        "source_size",
        "target",
        "quota",
    )
    budgeted_docs = join_per_group(
        distinct_docs.select("*", "document.origin"),
        budgets,
        ["origin"],
        spread_by="document",
    )
    with_offsets = _with_exclusive_prefix_sum(
        budgeted_docs,
        "offset",
        total_words,
        ["document"],
        F.col("document.turn") / 2.0**64 + 0.5,
    )
    layout = stage(
        with_offsets.selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
        .withColumn("offset", F.expr("offset + copy * size"))
        .drop("origin", "copies")
    )
    passages = _passages(layout, block_words).join(
        _assign_block_slots(sources), ["source_no", "block"]
    )
    summary = sources.select("source", "source_size", "weight", "target")
    nonblank_docs = docs.filter(column(text_column).rlike(_WORD_PATTERN)).select(
        document_key, F.struct("*").alias("row")
    )
    return MixPlan(summary, nonblank_docs, layout, passages, id_column)
