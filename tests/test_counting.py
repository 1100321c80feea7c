"""Verify that counting a large log takes one shuffle, with extra shuffles only for skewed keys."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import standings, tasks
from tallyboard.operators.records import count_records
from tallyboard.plans import exports
from tallyboard.session import ROWS_PER_TASK
from tallyboard.sources.scratch import checkpoint
from tests.support import assert_same_rows, frame, physical_plan, collect_tuples

LOG_SCHEMA = (
    "record_id bigint, site_id bigint, article_code string, used_at timestamp_ntz"
)
MASTER_SCHEMA = "article_code string, article_group string"
MAY = datetime(2024, 5, 1)

# All records are synthetic test data.
UNIFORM_RECORDS = [
    (i, i % 41, f"A{i % 397}", datetime(2024, 1 + i % 3, 1)) for i in range(4000)
]
SKEWED_RECORDS = [
    *[(10_000 + i, i % 41, "everywhere", MAY) for i in range(1200)],
    *[(20_000 + i % 1100, 1, "at one site", MAY) for i in range(1200)],
    *[(30_000, 2, "sent again and again", MAY)] * 1200,
]
EDGE_CASE_RECORDS = [
    *UNIFORM_RECORDS[:50],
    *[
        (None, site, code, MAY)
        for site in (1, 1, None)
        for code in ("A1", "everywhere", "at one site")
    ],
    *[(7, 3, code, MAY) for code in ("", " ", "a1", "A1", "everywhere", None)],
    (40_000, None, "A1", MAY),
    (40_001, 3, "A1", None),
]


@pytest.fixture(autouse=True)
def small_tasks_and_no_broadcasts(settings):
    settings({ROWS_PER_TASK: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})


def reference_usage_counts(records):
    deduped = {
        (record_id, site, ts.year, ts.month, code)
        for record_id, site, code, ts in records
        if ts and code is not None
    }
    return [
        (*key, usages)
        for key, usages in Counter(record[1:] for record in deduped).items()
    ]


def shuffle_keys(df):
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        re.sub(r"#\d+L?", "", physical_plan(df)),
    )


def capture_exported_usage(spark, records, master, folder, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exports, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    exports.export_usage_workbooks(
        frame(spark, records, LOG_SCHEMA),
        frame(spark, master, MASTER_SCHEMA),
        str(folder),
    )
    return captured_dfs[0]


def test_log_without_skewed_keys_is_shuffled_once(spark):
    assert shuffle_keys(
        count_records(frame(spark, UNIFORM_RECORDS, LOG_SCHEMA), "site_id")
    ) == ["site_id, year, month, article_code"]


@pytest.mark.parametrize(
    "keep_together", [(), ("article_code",), ("site_id", "year", "month")]
)
@pytest.mark.parametrize("listed", [0, 2, tasks.MAX_CROWDED_KEYS])
def test_counts_handle_duplicates_nulls_and_reused_ids_under_any_partitioning(
    spark, monkeypatch, keep_together, listed
):
    monkeypatch.setattr(tasks, "MAX_CROWDED_KEYS", listed)
    records = UNIFORM_RECORDS + SKEWED_RECORDS + EDGE_CASE_RECORDS
    counts = count_records(
        frame(spark, records, LOG_SCHEMA), "site_id", keep_together=keep_together
    )
    assert_same_rows(counts, reference_usage_counts(records))


@pytest.mark.parametrize("records", [[], [(1, 1, None, MAY), (2, 1, "A", None)] * 1000])
def test_counts_are_empty_without_valid_records(spark, records):
    assert count_records(
        frame(spark, records, LOG_SCHEMA), "site_id", keep_together=["article_code"]
    ).isEmpty()


def test_skewed_keys_are_repartitioned_by_finer_keys_or_returned_as_remainder(spark):
    log = frame(spark, UNIFORM_RECORDS + SKEWED_RECORDS, LOG_SCHEMA)
    key_sets = [["article_code"], ["article_code", "site_id"]]
    (by_article_df, by_site_df), remainder_df = tasks.repartition_skew_aware(
        log, log.count(), key_sets
    )
    assert_same_rows(by_article_df, UNIFORM_RECORDS)
    assert_same_rows(by_site_df, SKEWED_RECORDS[:1200])
    assert_same_rows(remainder_df, SKEWED_RECORDS[1200:])
    assert (
        max(Counter(collect_tuples(by_site_df, F.spark_partition_id())).values()) < 1000
    )


def test_export_group_join_reuses_aggregation_partitioning(
    spark, tmp_path, monkeypatch
):
    usage = capture_exported_usage(
        spark, UNIFORM_RECORDS, [("A1", "G")], tmp_path, monkeypatch
    )
    assert shuffle_keys(usage) == [
        "article_code",
        "article_code",
    ] and "Broadcast" not in physical_plan(usage)


def test_export_joins_groups_for_skewed_and_edge_case_articles(
    spark, tmp_path, monkeypatch
):
    groups = {
        "A1": ["G", "H"],
        "A2": [None],
        "": [""],
        "everywhere": ["G", "G"],
        "at one site": ["H"],
        None: ["N"],
    }
    master = [(code, group) for code in groups for group in groups[code]]
    records = [
        (record_id, site, *rest)
        for record_id, site, *rest in UNIFORM_RECORDS
        + SKEWED_RECORDS
        + EDGE_CASE_RECORDS
        if site is not None
    ]
    expected = [
        (*key, group, code, n)
        for *key, code, n in reference_usage_counts(records)
        for group in groups.get(code, [None])
    ]
    assert_same_rows(
        capture_exported_usage(spark, records, master, tmp_path, monkeypatch), expected
    )


def test_site_leaderboard_splits_only_large_site_months_across_partitions(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        standings,
        "checkpoint",
        lambda df: captured_dfs.append(checkpoint(df)) or captured_dfs[-1],
    )
    large_month_records = [(50_000 + i, 1, f"B{i}", MAY) for i in range(2000)]
    standings.site_leaderboard(
        frame(spark, UNIFORM_RECORDS + large_month_records, LOG_SCHEMA), 5
    )
    key_partitions = set(
        collect_tuples(captured_dfs[0], "site_id", "month", F.spark_partition_id())
    )
    assert [
        key
        for key, count in Counter(row[:2] for row in key_partitions).items()
        if count > 1
    ] == [(1, 5)]


def test_site_leaderboard_matches_single_task_result_on_skewed_and_edge_case_records(
    spark, settings
):
    log = frame(spark, UNIFORM_RECORDS + SKEWED_RECORDS + EDGE_CASE_RECORDS, LOG_SCHEMA)
    multi_task_rows = collect_tuples(standings.site_leaderboard(log, 5))
    settings({ROWS_PER_TASK: log.count()})
    assert_same_rows(multi_task_rows, standings.site_leaderboard(log, 5))
