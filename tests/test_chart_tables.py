import pytest

from tallyboard.functions.labels import format_cell_label
from tallyboard.operators.heatmaps import heatmap_cells, build_heatmap_matrix
from tallyboard.operators.leaderboards import monthly_leaderboard
from tallyboard.operators.standings import group_leaders
from tallyboard.operators.trends import (
    duplicate_cells,
    trend_matrix,
    trend_points,
    wide_trend,
)
from tallyboard.schemas import InputError, MissingYearError
from tests.support import (
    BASIC_ROWS,
    assert_same_rows,
    frame,
    collect_tuples,
    make_usage_df,
)


def test_heatmap_shows_zero_for_usage_outside_top_n(spark):
    matrix = build_heatmap_matrix(group_leaders(make_usage_df(spark, BASIC_ROWS), 2))
    parts = [("X", 20, 0, 0, 3, 0), ("Y", 0, 0, 0, 9, 0)]
    tools = [("A", 0, 7, 0, 0, 0), ("B", 10, 5, 0, 0, 0), ("C", 30, 0, 0, 0, 0)]
    assert_same_rows(
        matrix.select("article_code", "m01", "m02", "m03", "m04", "m12"), parts + tools
    )


def test_heatmap_averages_duplicates_and_includes_filled_zeros_in_scale(spark):
    cells = heatmap_cells(
        group_leaders(
            make_usage_df(
                spark, [(1, "G", "A", 3), (1, "G", "A", 2), (2, "G", "A", 10)]
            ),
            2,
        )
    )
    expected = [
        (1, 2.5, "2", 0.25),
        (2, 10.0, "10", 1.0),
        *[(month, 0.0, "0", 0.0) for month in range(3, 13)],
    ]
    assert_same_rows(cells.select("month", "value", "label", "intensity"), expected)


def test_out_of_range_month_adds_column_only_to_its_own_heatmap(spark):
    leaders = group_leaders(
        make_usage_df(spark, [(13, "G", "A", 5), (1, "G", "B", 1), (1, "H", "C", 1)]), 2
    )
    assert_same_rows(
        heatmap_cells(leaders).groupBy("article_code").count(),
        [("A", 13), ("B", 13), ("C", 12)],
    )
    assert_same_rows(
        build_heatmap_matrix(leaders).select("article_code", "other_months"),
        [("A", 1), ("B", 0), ("C", 0)],
    )


def test_constant_heatmap_has_zero_intensity(spark):
    cells = heatmap_cells(
        group_leaders(
            make_usage_df(spark, [(month, "G", "A", 4) for month in range(1, 13)]), 1
        )
    )
    assert collect_tuples(cells, "intensity") == [(0.0,)] * 12


def test_labels_match_python_formatting_except_negative_zero(spark):
    values = [0.5, 1.5, 2.5, -2.5, 1234567.5, 2.0**62, 1e20]
    labels = frame(
        spark, [(value,) for value in [*values, -0.4]], "value double"
    ).select(format_cell_label("value"))
    assert collect_tuples(labels) == [(f"{value:.0f}",) for value in values] + [("0",)]


def test_trend_lines_skip_months_without_data(spark):
    leaders = monthly_leaderboard(
        make_usage_df(spark, BASIC_ROWS), 2, unique_cells=True
    ).rows
    wide_df = wide_trend(trend_matrix(leaders), 2024)
    assert wide_df.columns == ["month", "A", "B", "C", "X", "Y"]
    assert_same_rows(
        wide_df, [(1, 0, 0, 30, 20, 0), (2, 7, 5, 0, 0, 0), (4, 0, 0, 0, 3, 9)]
    )
    assert trend_points(leaders).count() == 15
    with pytest.raises(MissingYearError):
        wide_trend(trend_matrix(leaders), 2023)


def test_pivot_handles_null_empty_and_special_character_codes(spark):
    leaders = monthly_leaderboard(
        make_usage_df(spark, [(1, "G", "a.`b", 3), (1, "G", None, 2), (1, "G", "", 1)]),
        5,
    ).rows
    wide_df = wide_trend(trend_matrix(leaders), 2024)
    assert (wide_df.columns, collect_tuples(wide_df)) == (
        ["month", "(no code)", "", "a.`b"],
        [(1, 2, 1, 3)],
    )


def test_pivot_disambiguates_colliding_column_names(spark, tmp_path):
    rows = [
        (1, "G", code, count)
        for count, code in enumerate(
            ["vb-1", "VB-1", "vb-1~2", "month", None, "(no code)"]
        )
    ]
    wide_trend(
        trend_matrix(monthly_leaderboard(make_usage_df(spark, rows), 9).rows), 2024
    ).write.parquet(f"{tmp_path}/wide")
    stored_df = spark.read.parquet(f"{tmp_path}/wide")
    expected = {
        "month": 1,
        "(no code)": 4,
        "(no code)~2": 5,
        "VB-1": 1,
        "month~2": 3,
        "vb-1~3": 0,
        "vb-1~2": 2,
    }
    assert stored_df.select(*expected).first().asDict() == expected


def test_pivot_includes_only_codes_of_requested_site(spark):
    schema = "site_id bigint, year int, month int, article_code string, usages bigint"
    usage = frame(spark, [(1, 2024, 1, "A", 5), (2, 2024, 1, "B", 9)], schema)
    scope = ("site_id", "year")
    matrix = trend_matrix(monthly_leaderboard(usage, 1, scope=scope).rows, scope)
    assert [row.asDict() for row in wide_trend(matrix, 2024, site_id=2).collect()] == [
        {"month": 1, "B": 9}
    ]
    with pytest.raises(InputError, match="site_id"):
        wide_trend(matrix, 2024)


def test_duplicate_cell_rejects_chart_starting_at_reported_n(spark):
    usage = make_usage_df(
        spark, [(1, "G", "A", 9), (1, "G", "B", 5), (1, "H", "A", 2), (1, "G", "A", 1)]
    )
    assert collect_tuples(duplicate_cells(monthly_leaderboard(usage, 10).rows)) == [
        (2024, 1, "A", 3, 1, 3)
    ]
    assert monthly_leaderboard(usage, 2, unique_cells=True).refused.isEmpty()
    assert collect_tuples(monthly_leaderboard(usage, 3, unique_cells=True).refused) == [
        (2024, "duplicate_cell")
    ]
