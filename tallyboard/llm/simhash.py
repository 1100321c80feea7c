"""Near-duplicate text detection with SimHash, comparing fingerprints 64 at a time in bit planes.

Fingerprints are split into bands. Two within Hamming distance ``radius`` differ in at most ``radius`` bands, so they
share a bucket for some combination of bands. The search is exact: buckets only select the candidate pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyboard.llm.batches import (
    column,
    split_by_size,
    expand_run_lengths,
    with_batch_computed_columns,
)
from tallyboard.llm.components import connected_components, union_components
from tallyboard.llm.skew import (
    salted_left_join,
    partition_into_tiles,
    iter_tile_batches,
)
from tallyboard.schemas import InputError
from tallyboard.sources.scratch import stage

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_BLOCKS_PER_BATCH = 1 << 14
_MAX_KEY_BANDS = 4
_ALL_LANES_MASK = np.uint64(2**64 - 1)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += _unpack_bits(hash_batch).sum(axis=0, dtype=np.int32)
        num_shingles += len(hash_batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view(np.int64)[0]
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``j`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def find_hamming_matches(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``lanes`` of its block of 64. Return the matches as (probe, fingerprint) indices.

    A block's 64 distances are held in bit-sliced counters, one word per binary digit. Counters are initialized to
    overflow exactly when a distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    num_digits = max(1, radius.bit_length())
    initial_count = 2**num_digits - 1 - radius
    counters = [
        np.full_like(lanes, _ALL_LANES_MASK if initial_count >> digit & 1 else 0)
        for digit in range(num_digits)
    ]
    active = np.arange(len(probes))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[i, blocks] ^ (-(probes >> i & 1)).view(np.uint64)
            for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, so only one carry has to propagate.
        parity = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (counters[0] & parity)
        counters[0] ^= parity
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            remaining = np.flatnonzero(lanes)
            active, probes, blocks, lanes, *counters = (
                a[remaining] for a in (active, probes, blocks, lanes, *counters)
            )
    match, lane = np.nonzero(_unpack_bits(lanes))
    return active[match], 64 * blocks[match] + lane


def _lane_range_mask(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    lower_bound_mask = _ALL_LANES_MASK << np.maximum(low, 0).astype(np.uint64)
    return lower_bound_mask & (
        _ALL_LANES_MASK >> np.maximum(64 - high, 0).astype(np.uint64)
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, with the same connectivity as all pairs within ``radius`` in these tiles."""
    for tiles in iter_tile_batches(batches):
        fingerprints = tiles.rows["node"].to_numpy()
        planes = to_bit_planes(fingerprints)
        roots = np.arange(len(fingerprints))
        tile_idx, row_offsets = expand_run_lengths(tiles.left_end - tiles.start)
        row_idx = tiles.start[tile_idx] + row_offsets
        low = np.maximum(tiles.right_start[tile_idx], row_idx + 1)
        high = tiles.end[tile_idx]
        block_counts = np.where(low < high, (high - 1) // 64 - low // 64 + 1, 0)
        for chunk in split_by_size(block_counts, _BLOCKS_PER_BATCH):
            probe_idx, block_offsets = expand_run_lengths(block_counts[chunk])
            probe_idx += chunk.start
            blocks = low[probe_idx] // 64 + block_offsets
            lanes = _lane_range_mask(
                low[probe_idx] - 64 * blocks, high[probe_idx] - 64 * blocks
            )
            matched, neighbours = find_hamming_matches(
                planes, fingerprints[row_idx[probe_idx]], blocks, lanes, radius
            )
            roots = union_components(roots, row_idx[probe_idx[matched]], neighbours)
        min_fingerprints = fingerprints.copy()
        np.minimum.at(min_fingerprints, roots, fingerprints)
        has_edge = fingerprints != min_fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[has_edge],
                "neighbour": min_fingerprints[roots][has_edge],
            }
        )


def build_bucket_masks(num_fingerprints: int, radius: int, part_rows: int) -> list[int]:
    """Return the bit mask of each bucket key. Larger inputs get longer keys, at the cost of more masks."""
    for key_bands in range(1, _MAX_KEY_BANDS + 1):
        if num_fingerprints <= part_rows << 64 * key_bands // (radius + key_bands):
            break
    boundaries = [
        64 * band // (radius + key_bands) for band in range(radius + key_bands + 1)
    ]
    band_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return (
        np.array([sum(key) for key in combinations(band_masks, key_bands)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def fingerprint_components(
    fingerprints: DataFrame, radius: int, part_rows: int
) -> DataFrame:
    """Return (``node``, ``root``) for each fingerprint within ``radius`` of another.

    ``fingerprints`` must be materialized and hold distinct values in ``node``.
    """
    masks = build_bucket_masks(fingerprints.count(), radius, part_rows)
    buckets = [
        F.xxhash64(F.lit(mask_idx), F.col("node").bitwiseAND(mask))
        for mask_idx, mask in enumerate(masks)
    ]
    tiles = partition_into_tiles(
        fingerprints.select("node", F.explode(F.array(*buckets)).alias("bucket")),
        part_rows,
    )
    edges = tiles.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "node bigint, neighbour bigint"
    )
    return connected_components(stage(edges))


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    part_rows: int = 1024,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (bigint) and ``component_id``, the smallest id in its group.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is a single shingle.
    Null and blank texts have fingerprint 0, which is matched like any other. Groups are the connected components of
    fingerprints at most ``radius`` bits apart. Ids do not affect grouping: duplicate rows are preserved, and
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty input
    produces empty output. ``part_rows`` controls the work per task and does not change the result.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise InputError(
            "shingle_words must be at least 1, and radius between 0 and 31"
        )

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text or b"", shingle_words) for text in texts.to_pylist()]]

    texts = docs.select(
        column(id_column).alias("id"), column(text_column).cast("binary").alias("text")
    )
    fingerprints = with_batch_computed_columns(
        texts, F.col("text"), fingerprint_batch, "node bigint"
    )
    fingerprints = stage(
        fingerprints.select("id", "node", F.monotonically_increasing_id().alias("row"))
    )
    distinct_nodes = stage(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    roots = fingerprint_components(distinct_nodes.select("node"), radius, part_rows)
    group_ids = (
        roots.join(distinct_nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("group_id"))
    )
    groups = distinct_nodes.join(
        salted_left_join(roots, group_ids, "root", spread_by=["node"]), "node", "left"
    )
    return salted_left_join(fingerprints, groups, "node", spread_by=["row"]).select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.coalesce("group_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, with all its columns.

    The row with the smallest id is kept, with nulls last. Ties on id are broken by a content hash, and identical
    rows are deduplicated.
    """
    other_cols = [column(name) for name in docs.columns if name != text_column]
    row_key = F.struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).alias("id"),
        F.xxhash64(column(text_column), F.to_json(F.struct(*other_cols))).alias(
            "content"
        ),
    )
    df = docs.select(
        row_key.alias("id"),
        column(text_column).alias("text"),
        F.struct(*other_cols).alias("others"),
    )
    groups = simhash_groups(
        df, id_column="id", shingle_words=shingle_words, radius=radius
    )
    # A string key lets the window and the join share a shuffle. A struct key would be cast between them.
    keyed_df = df.withColumn("id", F.to_json("id"))
    representative_ids = groups.select(F.to_json("component_id").alias("id"))
    deduped_df = keyed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("id").orderBy("id"))
    ).filter("copy = 1")
    representatives = deduped_df.join(representative_ids.distinct(), "id", "left_semi")
    return representatives.select(F.col("text").alias(text_column), "others.*").select(
        *map(column, docs.columns)
    )
