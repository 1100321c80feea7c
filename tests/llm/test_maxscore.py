import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.llm.maxscore import InvertedIndexShard, quantize, top_k_search
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "vec_id bigint, weights array<bigint>"


def reference_top_k(query, rows, k):
    hits = [
        (vec_id, sum(a * b for a, b in zip(query, weights))) for vec_id, weights in rows
    ]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


def brute_force_search(queries, rows, k):
    return [
        (query_id, rank, *hit)
        for query_id, query in queries
        for rank, hit in enumerate(
            reference_top_k(query, [row for row in rows if row[0] != query_id], k),
            start=1,
        )
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.integers(0, 40),
    st.floats(0, 1),
    st.integers(-4, 1),
)
def test_shard_search_is_exact_for_sparse_dense_negative_and_tied_weights(
    seed, num_rows, num_terms, density, min_weight
):
    rng = np.random.default_rng(seed)
    weights = rng.integers(min_weight, min_weight + 5, (num_rows + 1, num_terms)) * (
        rng.random((num_rows + 1, num_terms)) < density
    )
    ids = rng.permutation(num_rows)
    shard = InvertedIndexShard(
        ids, pa.array(weights[1:].tolist(), pa.list_(pa.int64()))
    )
    for query in (weights[0], -weights[0]):
        assert list(
            zip(*shard.search(query, 3, np.arange(num_rows)))
        ) == reference_top_k(query, zip(ids, weights[1:]), 3)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), max_size=14), min_size=2, max_size=25
    )
)
def test_shard_search_is_exact_for_any_int64_weights(vectors):
    query, *rows = vectors
    ids = np.arange(len(rows))
    result = InvertedIndexShard(ids, pa.array(rows, pa.list_(pa.int64()))).search(
        np.array(query, np.int64), 1, ids
    )
    assert list(zip(*(array.tolist() for array in result))) == reference_top_k(
        query, enumerate(rows), 1
    )


def test_non_essential_terms_are_probed_and_not_traversed(monkeypatch):
    weights = np.random.default_rng(0).integers(1, 3, (500, 40))
    weights[:5, 0] = 1000
    shard = InvertedIndexShard(np.arange(500), pa.array(weights.tolist()))
    traversed_terms = []
    original_traverse = shard.traverse
    monkeypatch.setattr(
        shard,
        "traverse",
        lambda *args: (traversed_terms.extend(args[-1]), original_traverse(*args)),
    )
    ids, _ = shard.search(np.ones(40, np.int64), 5, np.arange(500))
    assert sorted(ids) == [0, 1, 2, 3, 4] and len(traversed_terms) <= 8


def test_only_rare_terms_have_posting_lists():
    weights = np.ones((90, 3), np.int64)
    weights[10:, 1] = 0
    shard = InvertedIndexShard(np.arange(90), pa.array(weights.tolist()))
    assert shard.rows.tolist() == list(range(10)) and shard.table.shape == (2, 90)


def test_most_dense_rows_are_pruned_before_probing(monkeypatch):
    query, *rows = np.random.default_rng(0).integers(-100, 100, (2001, 64)).tolist()
    shard = InvertedIndexShard(np.arange(2000), pa.array(rows))
    probed_rows = []
    original_probe = shard.probe
    monkeypatch.setattr(
        shard,
        "probe",
        lambda *args: probed_rows.extend(args[-1]) or original_probe(*args),
    )
    assert list(
        zip(*shard.search(np.array(query), 5, np.arange(2000)))
    ) == reference_top_k(query, enumerate(rows), 5)
    assert 0 < len(probed_rows) < len(rows) / 4


@pytest.mark.parametrize("largest", [3, 2**13, 2**16, 2**31, 2**63])
def test_shard_search_is_exact_for_common_and_rare_terms_at_any_integer_width(largest):
    rng = np.random.default_rng(0)
    rows = (
        rng.integers(-largest, largest, (300, 50))
        * (rng.random((300, 50)) < rng.random(50))
    ).tolist()
    rows += [rows[0]] * 100 + [rows[1][:20], [], [0] * 60]
    shard = InvertedIndexShard(np.arange(len(rows)), pa.array(rows))
    for query in rows[:20] + rows[-3:]:
        result = shard.search(np.array(query, np.int64), 5, np.arange(len(rows)))
        assert list(zip(*(array.tolist() for array in result))) == reference_top_k(
            query, enumerate(rows), 5
        )


@pytest.mark.parametrize("total", [2**31 - 1, 2**31, -(2**31), -(2**31) - 1])
def test_scores_at_int32_boundaries_do_not_overflow(total):
    rows = [[total // 2, total - total // 2], [1, 1], [0, 0]]
    result = InvertedIndexShard(np.arange(3), pa.array(rows)).search(
        np.array([1, 1]), 3, np.arange(3)
    )
    assert list(zip(*(array.tolist() for array in result))) == reference_top_k(
        [1, 1], enumerate(rows), 3
    )


def test_results_merged_across_shards_and_query_blocks_match_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 20)).tolist()))
    rows += [(200 + i, rows[0][1]) for i in range(100)]
    corpus_df = spark.createDataFrame(rows, SCHEMA)
    result_df = top_k_search(
        corpus_df.filter("vec_id % 20 = 0"),
        corpus_df,
        5,
        shard_rows=60,
        block_queries=4,
    )
    assert_same_rows(result_df, brute_force_search(rows[::20], rows, 5))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-1, -2]),
        (2, [-1, -2]),
        (3, []),
        (4, [0, 0]),
        (5, [1, 1, 7]),
        (6, [2**30, 0]),
    ]
    valid_rows += [(9, [2**32, 1])]
    rows = valid_rows + [(7, None), (8, [1, None]), (None, [5, 5])]
    corpus_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "rank", "shard", "id"
    )
    assert_same_rows(
        top_k_search(corpus_df, corpus_df, 9),
        brute_force_search(valid_rows, valid_rows, 9),
    )


def test_scores_beyond_64_bits_are_ranked_exactly_across_shards(spark):
    rows = [(vec_id, [2**62 + vec_id, 1]) for vec_id in range(8)]
    rows += [
        (8, [-(2**63), -(2**63)]),
        (9, [2**63 - 1, 0]),
        (10, [1, 2]),
        (11, [0, 3]),
        (12, [2**40, 1]),
    ]
    corpus_df = spark.createDataFrame(rows, SCHEMA)
    expected = [
        (*hit, min(max(score, -(2**63)), 2**63 - 1))
        for *hit, score in brute_force_search(rows, rows, 5)
    ]
    assert_same_rows(top_k_search(corpus_df, corpus_df, 5, shard_rows=4), expected)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, None, math.nan, -math.inf, 1e30, -1e30]
    vectors_df = spark.createDataFrame([(vector,), (None,)], "v array<float>")
    expected = [128, -1, None, None, None, 2**63 - 1, -(2**63)]
    assert collect_tuples(vectors_df, quantize(F.col("v"), 256)) == [
        (expected,),
        (None,),
    ]


def test_empty_input_or_self_match_returns_no_results(spark):
    single_row_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([(1, [1])], [])
    )
    for queries_df, corpus_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_search(queries_df, corpus_df, 5).collect() == []
