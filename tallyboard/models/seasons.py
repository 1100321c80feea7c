"""Seasonality models: monthly factors per group, and clusters of articles with similar seasonal profiles."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import MONTHS, sums_by_month
from tallyboard.operators.quality import filter_valid_usage
from tallyboard.session import run_concurrently
from tallyboard.sources.scratch import checkpoint


def month_effects(usage: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit usage as a level per article and year times a ``factor`` per month, separately for each group.

    Levels and factors are fitted alternately, on observed months only, and a group's factors average 1. Series with
    the same observed months affect each step only through their sums, so Spark pre-aggregates a group of any size to
    at most 4,095 observation patterns. All iterations run on those aggregates without rescanning the data.
    """
    series = (
        filter_valid_usage(usage)
        .filter("article_group IS NOT NULL")
        .groupBy("article_group", "article_code", "year")
        .agg(sums_by_month().alias("sums"))
    )
    month_bitmask = F.expr(
        " + ".join(f"if(sums[{i}] > 0, {1 << i}, 0)" for i in range(len(MONTHS)))
    )
    sums = F.expr(
        f"array({', '.join(f'sum(double(sums[{i}]))' for i in range(len(MONTHS)))})"
    )
    patterns = series.groupBy("article_group", month_bitmask).agg(
        F.count("*").alias("series"), sums.alias("sums")
    )

    def fit_group(group: pa.Table) -> pa.Table:
        totals = (
            group["sums"].combine_chunks().flatten().to_numpy().reshape(-1, len(MONTHS))
        )
        month_indices = np.flatnonzero(totals.any(axis=0))
        totals = totals[:, month_indices]
        observed_mask = totals > 0
        factors = np.ones(len(month_indices))
        for _ in range(iterations):
            levels = totals.sum(axis=1) / (observed_mask @ factors)
            factors = totals.sum(axis=0) / (levels @ observed_mask)
        return pa.table(
            {
                "article_group": pa.repeat(
                    group["article_group"][0], len(month_indices)
                ),
                "month": pa.array(month_indices + 1, pa.int32()),
                "cells": group["series"].to_numpy() @ observed_mask,
                "factor": factors / factors.mean(),
            }
        )

    group_type = usage.schema["article_group"].dataType.simpleString()
    return (
        patterns.select("article_group", "series", "sums")
        .groupBy("article_group")
        .applyInArrow(
            fit_group,
            f"article_group {group_type}, month int, cells bigint, factor double",
        )
    )


def cluster_by_seasonality(
    usage: DataFrame, clusters: int = 5, *, min_usages: int = 100, n_init: int = 4
) -> DataFrame:
    """Cluster articles with k-means on ``profile``, each month's share of their total usage.

    Articles below ``min_usages`` are excluded, as their shares are mostly noise. ``distance`` is the Euclidean
    distance to the centroid of the article's ``cluster``.
    """
    profiles = checkpoint(
        filter_valid_usage(usage)
        .groupBy("article_code")
        .agg(F.sum("usages").alias("total_usages"), sums_by_month().alias("sums"))
        .filter(F.col("total_usages") >= min_usages)
        .selectExpr(
            "article_code",
            "total_usages",
            "transform(sums, s -> s / total_usages) AS profile",
        )
    )
    assignments = _fit_kmeans(profiles, clusters, n_init)
    means_sql = ", ".join(f"avg(profile[{i}])" for i in range(len(MONTHS)))
    centroids = assignments.groupBy("cluster").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(len(MONTHS))
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of input size.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "article_code",
        "total_usages",
        "profile",
        "cluster",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def _fit_kmeans(profiles: DataFrame, clusters: int, n_init: int) -> DataFrame:
    """Add ``cluster`` from the best of ``n_init`` random restarts, since one run can converge to a poor local optimum.

    Identical profiles are deduplicated into one weighted point, so the initial centroids are always distinct.
    """
    features = array_to_vector("profile")
    distinct_profiles = checkpoint(
        profiles.groupBy("profile").count().sortWithinPartitions("profile")
    )
    first_profiles = sorted(row.profile for row in distinct_profiles.take(clusters + 1))
    if len(first_profiles) <= clusters:
        position = F.array_position(
            F.lit(first_profiles).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster", position.cast("int") - 1)

    points = distinct_profiles.withColumn("features", features)
    options = {
        "k": clusters,
        "initMode": "random",
        "tol": 1e-3,
        "weightCol": "count",
        "predictionCol": "cluster",
    }
    fit_jobs = [
        partial(KMeans(seed=seed, **options).fit, points) for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles.withColumn("features", features))
