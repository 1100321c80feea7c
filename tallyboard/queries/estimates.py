"""Approximate aggregates, fitted models and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.models import entry, forecast, groups, seasons
from tallyboard.operators import sketches
from tallyboard.operators.ranking import YEAR_GROUP_MONTH
from tallyboard.queries import GROUP_TOP_N
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.tables import read_table, write_by_year

LAST_TRAINING_YEAR = 2022


def approx_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for articles that account for at least 0.5% of a month's raw usage records."""
    return sketches.estimate_frequent_articles(
        read_table(spark, data_dir, "usage_records")
    )


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's distinct article count per month and per year (null ``month``) from stored sketches."""
    records = read_table(spark, data_dir, "usage_records")
    articles = read_table(spark, data_dir, "articles")
    stored_sketches = write_by_year(
        sketches.article_sketches(records, articles),
        new_scratch_path(spark, "article-sketches"),
    )
    yearly_estimates = sketches.estimate_distinct_articles(
        stored_sketches, ["year", "article_group"]
    )
    return sketches.estimate_distinct_articles(
        stored_sketches, YEAR_GROUP_MONTH
    ).unionByName(yearly_estimates, allowMissingColumns=True)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of monthly counts per group and year, as a baseline for the top N."""
    return sketches.estimate_usage_quantiles(
        read_table(spark, data_dir, "usage_counts")
    )


def fit_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each group's monthly seasonal factors, controlling for the baseline usage of its active articles."""
    return seasons.month_effects(read_table(spark, data_dir, "usage_counts"))


def cluster_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign articles to five clusters by their seasonal usage profile."""
    return seasons.cluster_by_seasonality(read_table(spark, data_dir, "usage_counts"))


def forecast_article_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's forecast and actual usage for the year after the training period."""
    return forecast.forecast_with_actuals(
        read_table(spark, data_dir, "usage_counts"), LAST_TRAINING_YEAR
    )


def predict_leaderboard_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's probability of ranking in its group's top five next month, for the year after training."""
    return entry.predict_entries(
        read_table(spark, data_dir, "usage_counts"), GROUP_TOP_N, LAST_TRAINING_YEAR + 1
    )


def predict_missing_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a group for each article whose group is missing.

    Articles whose code ends in 0 or 1 are held out of training and also scored, to measure accuracy.
    """
    split_label = F.expr(
        """CASE WHEN article_group IS NULL THEN 'missing' WHEN right(article_code, 1) IN ('0', '1') THEN 'held_out'
                ELSE 'training' END"""
    )
    articles = (
        read_table(spark, data_dir, "articles")
        .filter("article_name IS NOT NULL")
        .withColumn("role", split_label)
    )
    predictions = groups.suggest_groups(
        articles.filter("role = 'training'"), articles.filter("role <> 'training'")
    )
    return predictions.select(
        "article_code", "role", "article_group", "predicted_group"
    )
