import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyboard.llm.components import connected_components
from tallyboard.llm.skew import (
    salted_left_join,
    partition_into_tiles,
    iter_tile_batches,
)
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows, frame


def shuffled_chain(length):
    nodes = random.Random(1).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        shuffled_chain(300),
        [(150, leaf) for leaf in range(300) if leaf != 150] + [(400, 401), (401, 400)],
    ],
    ids=["no links", "long chain", "hub and a repeated link"],
)
def test_connected_components_merge_across_tasks(spark, settings, pairs):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    roots = reference_components(402, pairs)
    expected = [
        (node, roots[node]) for node in {node for pair in pairs for node in pair}
    ]
    assert_same_rows(
        connected_components(frame(spark, pairs, "node bigint, neighbour bigint")),
        expected,
    )


def test_salted_left_join_preserves_rows_with_hot_unmatched_and_null_keys(spark):
    rows = [(1, number) for number in range(200)] + [(2, 0), (2, 0), (3, 1), (None, 2)]
    lookup_df = frame(
        spark, [(1, "hot"), (2, "rare"), (4, "unused")], "key int, value string"
    )
    result_df = salted_left_join(
        frame(spark, rows, "key int, number int"),
        lookup_df,
        "key",
        spread_by=["number"],
    )
    assert_same_rows(
        result_df,
        [(key, number, {1: "hot", 2: "rare"}.get(key)) for key, number in rows],
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    members = [(0, node) for node in range(90)] + [(1, 100), (1, 101), (2, 102)]
    tiled_table = partition_into_tiles(
        frame(spark, members, "bucket bigint, node bigint"), part_rows=10
    ).toArrow()
    pair_counts, max_tile_size = Counter(), 0
    for tiles in iter_tile_batches(pa.Table.to_batches(tiled_table, max_chunksize=7)):
        nodes = tiles.rows["node"].to_pylist()
        for start, left_end, right_start, end in zip(*tiles[1:]):
            max_tile_size = max(max_tile_size, end - start)
            for left in range(start, left_end):
                pair_counts.update(
                    frozenset((nodes[left], nodes[right]))
                    for right in range(max(right_start, left + 1), end)
                )
    assert pair_counts == Counter(
        map(frozenset, [*combinations(range(90), 2), (100, 101)])
    )
    assert max_tile_size < 45
