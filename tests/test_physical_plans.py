"""Check executed physical plans for the properties that let the jobs scale on a cluster."""

import pytest
from pyspark.sql import functions as F
from tallyboard.operators.joins import join_per_group
from tallyboard.operators.leaderboards import group_leaderboard
from tallyboard.operators.quality import with_failed_checks
from tallyboard.operators.ranking import with_running_totals
from tallyboard.operators.records import count_records, is_used_in_years
from tallyboard.queries import articles, charts, rankings, standings
from tallyboard.session import BROADCAST_MAX_BYTES, ROWS_PER_SLICE
from tallyboard.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan, collect_tuples


def test_top_n_limits_before_single_shuffle_and_prunes_note_column(spark, small_dir):
    plan = physical_plan(rankings.preview_projection(spark, small_dir))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "5, Partial" in before_shuffle and "5, Final" in after_shuffle
    assert "IsNotNull(article_group)" in before_shuffle and "note" not in plan


def test_large_top_n_is_merged_in_two_stages(spark, small_dir):
    assert (
        physical_plan(rankings.top_n_per_month(spark, small_dir)).count("1000, Partial")
        == 2
    )


def test_heatmap_cells_add_one_shuffle_and_no_join(spark, small_dir):
    plan = physical_plan(charts.heatmap_cells(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_year_filter_is_pushed_down_to_log_scan(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    records = read_table(spark, small_dir, "usage_records")
    plan = physical_plan(
        count_records(records.where(is_used_in_years(records, [2024])))
    )
    assert (
        "GreaterThanOrEqual(used_at,2024-01-01T00:00), LessThan(used_at,2025-01-01T00:00)"
        in plan
    )


def test_leaderboard_is_evaluated_lazily(spark, small_dir):
    usage = read_table(spark, small_dir, "usage_counts")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy", "")
    leaderboard_df = group_leaderboard(usage, 5).rows
    spark.sparkContext.setJobGroup("eager", "")
    assert_same_rows(
        leaderboard_df.collect(), rankings.group_leaderboard(spark, small_dir)
    )
    assert tracker.getJobIdsForGroup("eager") and not tracker.getJobIdsForGroup("lazy")


def test_sliced_sort_shuffles_full_rows_once(spark, small_dir, settings):
    settings({ROWS_PER_SLICE: 100})
    sorted_df = rankings.sort_by_usage(spark, small_dir)
    plan = physical_plan(sorted_df)
    main_plan = plan.split("BroadcastQueryStage")[0]
    assert (
        main_plan.count("Exchange") == 1
        and "note" in main_plan
        and "rangepartitioning" not in plan
    )
    positions = [(row.year, row.position) for row in sorted_df.collect()]
    assert positions == sorted(positions)


@pytest.fixture
def hot_usage(spark, settings):
    """Return usage data with a third of its rows on one hot key, and disable AQE and broadcast joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    settings({"spark.sql.shuffle.partitions": 16, BROADCAST_MAX_BYTES: 1})
    return spark.range(90_000).selectExpr(
        "id AS src_row",
        "int(2024 + id % 3) AS year",
        "int(1 + id % 3) AS month",
        "'G' AS article_group",
        "if(id % 3 = 0, 'hot', string(id)) AS article_code",
        "1L AS usages",
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_validation_distributes_hot_key_across_partitions(hot_usage):
    duplicates_df = with_failed_checks(hot_usage).where(
        "faults = array('repeated_cell')"
    )
    assert duplicates_df.count() == 30_000 - 1
    assert largest_task_share(duplicates_df) < 0.2


def test_uses_salted_join_when_table_is_too_large_to_broadcast(hot_usage):
    joined_df = join_per_group(
        hot_usage, hot_usage.select("year").distinct(), ["year"], spread_by="src_row"
    )
    assert "Broadcast" not in physical_plan(joined_df) and joined_df.count() == 90_000
    assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize(
    "query",
    [
        rankings.group_leaderboard,
        rankings.sort_by_usage,
        charts.trend_series,
        standings.rolling_year_leaderboard,
        standings.history_leaderboard,
        standings.rank_movement,
        articles.master_mismatches,
    ],
)
def test_queries_avoid_python_udfs_and_non_equi_joins(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
        if node in plan
    ]
