"""Test that large tables are processed in fixed-size tasks without changing the results."""

import re

import pytest
from pyspark.sql import functions as F

from tallyboard.operators import standings
from tallyboard.operators.records import count_records
from tallyboard.session import ROWS_PER_TASK
from tallyboard.sources import workbooks
from tallyboard.sources.scratch import checkpoint
from tests.sheets import read_workbook
from tests.support import assert_same_rows, physical_plan, collect_tuples


@pytest.fixture
def log(spark):
    """Return 20,000 records with duplicates, nulls and one hot article that accounts for a third of the rows."""
    return (
        spark.range(20_000)
        .selectExpr("id % 19000 AS id")
        .selectExpr(
            "if(id % 101 = 0, NULL, id) AS record_id",
            "nullif(id % 7, 0) AS site_id",
            "if(id % 3 = 0, 'hot', string(nullif(id % 5003, 1))) AS article_code",
            "make_timestamp_ntz(2024, int(nullif(id % 5, 0)), 1, 0, 0, 0) AS used_at",
        )
    )


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_count_records_limits_partition_size(log, settings):
    expected = collect_tuples(count_records(log, "site_id"))
    settings({ROWS_PER_TASK: 1000})
    counts_df = count_records(log, "site_id")
    assert_same_rows(counts_df, expected)
    assert max_partition_rows(counts_df) < 1000
    assert "HashAggregate" not in physical_plan(counts_df).split("Exchange")[-1]


def test_single_sheet_workbooks_are_written_in_parallel_without_sorting_xml(
    spark, tmp_path, settings, monkeypatch
):
    settings({ROWS_PER_TASK: 100})
    monkeypatch.setattr(workbooks, "checkpoint", lambda df: df)
    input_df = spark.range(2000).selectExpr("1999 - id AS id")
    filename = F.expr("concat(id % 40, '.xlsx')")
    plan = physical_plan(
        workbooks.write_workbooks(
            input_df, tmp_path, workbook=filename, order=["id"], columns=["id"]
        )
    )
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["20"]
        and plan.count("Sort [") == 1
    )
    assert read_workbook(tmp_path / "7.xlsx")["Sheet1"] == [
        ["id"],
        *([row_id] for row_id in range(7, 2000, 40)),
    ]


@pytest.mark.parametrize("sheet, shuffles", [(None, 1), ("tab", 2)])
def test_first_shuffle_excludes_workbook_path(
    spark, tmp_path, monkeypatch, sheet, shuffles
):
    monkeypatch.setattr(workbooks, "checkpoint", lambda df: df)
    input_df = spark.range(20).selectExpr("id", "'Sheet1' AS tab")
    filename = F.expr("concat(id % 4, '.xlsx')")
    written_df = workbooks.write_workbooks(
        input_df, tmp_path, workbook=filename, order=["id"], columns=["id"], sheet=sheet
    )
    *later_stages, first_stage = physical_plan(written_df).split("Exchange")
    assert len(later_stages) == shuffles and "_workbook" not in first_stage
    assert read_workbook(tmp_path / "3.xlsx")["Sheet1"] == [
        ["id"],
        [3],
        [7],
        [11],
        [15],
        [19],
    ]


def test_cross_site_totals_limit_partition_size(log, settings, monkeypatch):
    expected = collect_tuples(standings.site_leaderboard(log, 5))
    checkpoints = []
    settings({ROWS_PER_TASK: 1000})
    monkeypatch.setattr(
        standings,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    assert_same_rows(standings.site_leaderboard(log, 5), expected)
    assert [max_partition_rows(df) < 1000 for df in checkpoints] == [True, True]


def test_rolling_totals_limit_partition_size(log, settings):
    usage_df = log.selectExpr(
        "int(2020 + site_id) AS year",
        "month(used_at) AS month",
        "article_code",
        "record_id % 89 - 9 AS usages",
    )
    expected = collect_tuples(standings.rolling_year_leaderboard(usage_df, 10))
    settings({ROWS_PER_TASK: 1000})
    leaderboard_df = standings.rolling_year_leaderboard(usage_df, 10)
    assert_same_rows(leaderboard_df, expected)
    assert re.findall(
        r"hashpartitioning\(article_code#\d+, (\d+)\)", physical_plan(leaderboard_df)
    ) == ["20"]
