from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyboard.models.entry import predict_entries
from tallyboard.models.forecast import forecast_with_actuals
from tallyboard.models.groups import suggest_groups
from tallyboard.models.seasons import cluster_by_seasonality
from tallyboard.queries import estimates
from tallyboard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    read_parquet_rows,
    collect_tuples,
    make_usage_df,
)


def read_valid_usage_rows(data_dir):
    rows = read_parquet_rows(data_dir, "usage_counts")
    return [
        r
        for r in rows
        if r["article_code"] is not None
        and r["month"] in range(1, 13)
        and (r["usages"] or 0) > 0
    ]


def test_month_effects_match_per_series_reference_fit(spark, any_dir):
    groups = defaultdict(Counter)
    for row in read_valid_usage_rows(any_dir):
        groups[row["article_group"]][
            (row["article_code"], row["year"]), row["month"]
        ] += row["usages"]
    groups.pop(None)

    def refit(cells, axis, fixed_factors):
        sums, weights = Counter(), Counter()
        for key, value in cells.items():
            sums[key[axis]] += value
            weights[key[axis]] += fixed_factors[key[1 - axis]]
        return {key: sums[key] / weights[key] for key in sums}

    expected = {}
    for group, cells in groups.items():
        factors = dict.fromkeys(range(1, 13), 1.0)
        for _ in range(10):
            factors = refit(cells, 1, refit(cells, 0, factors))
        for month, count in Counter(month for _, month in cells).items():
            expected[group, month, count] = (
                factors[month] * len(factors) / sum(factors.values())
            )
    assert {
        row[:3]: row[3]
        for row in collect_tuples(estimates.fit_month_effects(spark, any_dir))
    } == pytest.approx(expected)


def test_seasonality_clusters_reduce_residual_variance(spark, data_dir):
    sums = defaultdict(lambda: np.zeros(12))
    for row in read_valid_usage_rows(data_dir):
        sums[row["article_code"]][row["month"] - 1] += row["usages"]
    codes, totals, *model_outputs = zip(
        *collect_tuples(estimates.cluster_season_profiles(spark, data_dir))
    )
    profiles, clusters, distances = map(np.array, model_outputs)

    assert dict(zip(codes, totals)) == {
        code: months.sum() for code, months in sums.items() if months.sum() >= 100
    }
    assert np.allclose(profiles, [sums[code] / sums[code].sum() for code in codes])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert np.allclose(
        distances, np.linalg.norm(profiles - centroids[clusters], axis=1)
    )
    assert (distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    usage = make_usage_df(
        spark,
        [
            (1, "G", "A", 100),
            (1, "G", "B", 300),
            (7, "G", "C", 100),
            (7, "G", "rare", 99),
        ],
    )
    assignments = {
        row.article_code: (row.cluster, row.distance)
        for row in cluster_by_seasonality(usage).collect()
    }
    assert (
        assignments.keys() == {"A", "B", "C"}
        and assignments["A"] == assignments["B"] != assignments["C"]
    )
    assert cluster_by_seasonality(usage, min_usages=1000).isEmpty()


def test_forecast_covers_every_article_and_month(spark, any_dir):
    sums = Counter()
    for row in read_valid_usage_rows(any_dir):
        sums[row["article_code"], row["year"], row["month"]] += row["usages"]
    codes = {code for code, year, _ in sums if year == 2022}
    results = collect_tuples(estimates.forecast_article_usage(spark, any_dir))
    expected = [
        (code, m, sums[code, 2023, m], sums[code, 2022, m])
        for code in codes
        for m in range(1, 13)
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in results], expected)
    assert all(0 <= row[2] < float("inf") for row in results)


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, data_dir):
    usage = read_table(spark, data_dir, "usage_counts")
    results = collect_tuples(forecast_with_actuals(usage, 2022))
    forecast, actual, last_year = np.array([row[2:] for row in results]).T
    assert abs(forecast - actual).sum() < 0.9 * abs(last_year - actual).sum()
    history_only_df = forecast_with_actuals(
        usage.filter("year <= 2022").repartition(3), 2022
    )
    assert_same_rows(
        history_only_df.select("article_code", "month", "forecast"),
        [row[:3] for row in results],
    )


def test_forecast_preserves_seasonality_and_predicts_zero_for_retired_articles(spark):
    def make_year_rows(last_active_month):
        seasonal = [
            (month, "G", "summer", 90 if month == 7 else 30) for month in range(1, 13)
        ]
        return seasonal + [
            (month, "G", "retired", 50) for month in range(1, last_active_month + 1)
        ]

    usage = make_usage_df(
        spark,
        {2020: make_year_rows(12), 2021: make_year_rows(12), 2022: make_year_rows(6)},
    )
    forecast = {
        row[:2]: row[2] for row in collect_tuples(forecast_with_actuals(usage, 2022))
    }
    assert forecast["summer", 7] > 2 * forecast["summer", 1] > 50
    assert {forecast["retired", month] for month in range(1, 13)} == {0}


def test_entry_labels_match_leaderboard(spark, any_dir):
    reference_sql = """
        WITH standings AS (
            SELECT 12 * (year - 2023) + month AS m, article_group, article_code, min(place) <= 5 AS led
            FROM (SELECT *, row_number() OVER (PARTITION BY year, article_group, month ORDER BY -usages, src_row) place
                  FROM usage_counts WHERE article_group IS NOT NULL AND article_code IS NOT NULL
                  AND usages IS NOT NULL AND month BETWEEN 1 AND 12) GROUP BY ALL)
        SELECT m, article_group, article_code, earlier.led, coalesce(standings.led, false)
        FROM (SELECT * REPLACE (m + 1 AS m) FROM standings) earlier
        LEFT JOIN standings USING (m, article_group, article_code) WHERE m BETWEEN 1 AND 12"""
    results = collect_tuples(estimates.predict_leaderboard_entry(spark, any_dir))
    assert_same_rows([row[:5] for row in results], run_sql(any_dir, reference_sql)[1])
    assert all(0 <= row[5] <= 1 for row in results)


def test_entry_probabilities_beat_persistence_baseline_without_data_leakage(
    spark, data_dir
):
    usage = read_table(spark, data_dir, "usage_counts")
    results = collect_tuples(predict_entries(usage, 5, 2023))
    was_top_n, is_top_n, probability = np.array([row[3:] for row in results], float).T
    assert ((probability - is_top_n) ** 2).mean() <= 0.7 * (
        (was_top_n - is_top_n) ** 2
    ).mean()

    history_only = collect_tuples(
        predict_entries(usage.filter("year < 2023 OR month < 6"), 5, 2023)
    )
    assert {row[:3]: row[5] for row in history_only} == pytest.approx(
        {row[:3]: row[5] for row in results if row[0] <= 6}
    )


def test_entry_prediction_falls_back_to_persistence_without_history(spark):
    usage = make_usage_df(spark, [(1, "G", "A", 2), (1, "G", "B", 1)], year=2023)
    assert_same_rows(
        predict_entries(usage, 1, 2023).select("article_code", "probability"),
        [("A", 1), ("B", 0)],
    )


def test_group_suggestions_meet_accuracy_threshold_on_held_out_articles(
    spark, data_dir
):
    results = collect_tuples(estimates.predict_missing_group(spark, data_dir))
    reference_sql = """SELECT article_code, if(article_group IS NULL, 'missing', 'held_out'), article_group FROM articles
                WHERE article_name IS NOT NULL AND (article_group IS NULL OR right(article_code, 1) IN ('0', '1'))"""
    assert_same_rows([row[:3] for row in results], run_sql(data_dir, reference_sql)[1])
    assert (
        np.mean(
            [
                group == predicted
                for _, role, group, predicted in results
                if role == "held_out"
            ]
        )
        >= 0.75
    )


def test_group_suggestions_ignore_case_and_whitespace_and_return_known_groups(spark):
    training_rows = [
        ("Hex bolt", "Bolts"),
        ("Long bolt", "Bolts"),
        ("Weißöl fein", "Oils "),
    ]
    training_df = frame(
        spark, training_rows, "article_name string, article_group string"
    )
    names = [
        ("a", "  WEISSÖL\tgrob"),
        ("b", "weißöl grob"),
        ("c", "unheard of"),
        ("d", ""),
    ]
    articles = frame(spark, names, "article_code string, article_name string")
    suggestions = suggest_groups(training_df, articles).select(
        "article_code", "predicted_group"
    )
    assert_same_rows(
        suggestions, [("a", "Oils "), ("b", "Oils "), ("c", "Bolts"), ("d", "Bolts")]
    )
    assert (
        collect_tuples(
            suggest_groups(training_df.limit(0), articles), "predicted_group"
        )
        == [(None,)] * 4
    )
