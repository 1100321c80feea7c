"""Compare ranking with a pure Python reference on every size-dependent code path."""

import random
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.operators import ranking
from tallyboard.session import ROWS_PER_SLICE, SAMPLED_CUTOFF_MIN_BYTES
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    collect_tuples,
    make_usage_df,
)

SCHEMA = "src_row bigint, key string, usages bigint"
COUNTS = st.one_of(
    st.none(),
    st.integers(-2, 3),
    st.sampled_from([-(2**63), 2**63 - 1, 2**53, 2**53 + 1]),
)


def reference_ranks(rows):
    ordered = sorted(
        rows, key=lambda row: (repr(row[1]), row[2] is None, -(row[2] or 0), row[0])
    )
    return [
        (*row, rank)
        for _, group in groupby(ordered, lambda row: row[1])
        for rank, row in enumerate(group, 1)
    ]


def make_skewed_rows(count):
    rng = random.Random(3)
    keys = ["hot"] * 30 + [None, "x" * 500] * 5 + [f"k{i}" for i in range(20)]
    return [
        (
            src_row,
            rng.choice(keys),
            None if rng.random() < 0.1 else int(rng.paretovariate(1.2)),
        )
        for src_row in rng.sample(range(count), count)
    ]


@examples(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "", None]), COUNTS),
        min_size=8,
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_top_n_and_full_ranking_match_reference(spark, settings, values, n):
    settings({ROWS_PER_SLICE: 2})
    rows = [(src_row, *value) for src_row, value in enumerate(values)]
    df = frame(spark, rows, SCHEMA).repartition(3)
    assert_same_rows(
        ranking.top_n(df, ["key"], n),
        [row for row in reference_ranks(rows) if row[3] <= n],
    )
    assert_same_rows(
        ranking.rank_within_groups(df, ["key"]),
        [row for row in reference_ranks(rows) if None not in row],
    )


@pytest.mark.parametrize("n", [1, 5, 40, 1500])
def test_sampled_cutoffs_do_not_change_top_n(spark, settings, tmp_path, n):
    settings({SAMPLED_CUTOFF_MIN_BYTES: 1})
    rows = make_skewed_rows(20_000) + [
        (20_000 + i, "uncounted", None) for i in range(500)
    ]
    frame(spark, rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/rows")
    top_df = ranking.top_n(spark.read.parquet(f"{tmp_path}/rows"), ["key"], n)
    assert "Sample" in top_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(top_df, [row for row in reference_ranks(rows) if row[3] <= n])


def test_top_n_skips_sampling_for_derived_dataframe(spark, settings, data_dir):
    settings({SAMPLED_CUTOFF_MIN_BYTES: 1})
    derived_df = spark.read.parquet(f"{data_dir}/usage_counts.parquet").distinct()
    assert "Sample" not in physical_plan(ranking.top_n(derived_df, ["year"], 3))


def test_running_and_group_totals_span_slices(spark, settings):
    settings({ROWS_PER_SLICE: 50})
    rows = sorted(row for row in make_skewed_rows(2000) if None not in row)
    result_df = ranking.with_running_totals(
        frame(spark, rows, SCHEMA),
        ["key"],
        ["src_row"],
        {"so_far": F.col("usages")},
        whole_group={"so_far": "total"},
    )
    expected = []
    for key in {row[1] for row in rows}:
        group = [row for row in rows if row[1] == key]
        running_totals = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group, running_totals)
        ]
    assert_same_rows(result_df, expected)


def test_skewed_key_with_tied_counts_is_ranked_across_partitions(spark, settings):
    settings(
        {
            ROWS_PER_SLICE: 500,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = spark.range(60_000).selectExpr("id AS src_row", "'hot' AS key", "1L AS usages")
    ranked_df = ranking.rank_within_groups(df, ["key"])
    stats_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("bool_and(rank = src_row + 1)")
    )
    _, partition_sizes, ranks_correct = zip(*stats_df.collect())
    assert all(ranks_correct) and sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 6


def test_sliced_ranking_supports_floating_point_counts(spark, settings):
    settings({ROWS_PER_SLICE: 1})
    counts = [0.5, float("inf"), -0.0, 0.0, float("-inf"), 1e-300, 0.5, float("nan")]
    rows = [(src_row, "k", count) for src_row, count in enumerate(counts)]
    ranked_df = ranking.rank_within_groups(
        frame(spark, rows, SCHEMA.replace("usages bigint", "usages double")), ["key"]
    )
    assert collect_tuples(ranked_df.orderBy("rank"), "src_row") == [
        (1,),
        (0,),
        (6,),
        (5,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("rows_per_slice", [2, 1000])
def test_sort_by_usage_returns_rows_in_order(spark, settings, rows_per_slice):
    settings({ROWS_PER_SLICE: rows_per_slice})
    rows = [
        (None, "G", "e", 9),
        (2, "G", "d", 1),
        (1, "G", "c", None),
        (1, "G", "a", 2),
        (1, "G", "b", 2),
    ]
    result_df = ranking.sort_by_usage(
        make_usage_df(spark, {2024: rows, 2023: rows}).repartition(3)
    )
    expected = [
        (year, code, position)
        for year in (2023, 2024)
        for position, code in enumerate("abcde", start=1)
    ]
    assert collect_tuples(result_df, "year", "article_code", "position") == expected
