"""Approximate aggregations using sketches: fixed-size summaries that are built per task and merge losslessly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ranking import YEAR_GROUP_MONTH, YEAR_MONTH, drop_null_keys
from tallyboard.operators.records import filter_valid_records, with_groups

# A frequent-items sketch tracking T items has a maximum error of (this factor / T) * row count.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_frequent_articles(
    records: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find articles with at least ``min_support`` of a month's log rows, in one pass and without deduplication.

    Articles below ``min_support - tolerance`` are never reported. The estimation error is at most ``tolerance / 2``
    of the month's rows.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    max_frequent_items = math.ceil(1 / (min_support - tolerance))
    return (
        filter_valid_records(records)
        .groupBy(*YEAR_MONTH)
        .agg(
            F.expr(
                f"approx_top_k(article_code, {max_frequent_items}, {max_items_tracked}) AS frequent"
            ),
            F.count("*").alias("month_rows"),
        )
        .selectExpr(
            *YEAR_MONTH,
            "inline(frequent) AS (article_code, usages_estimate)",
            "month_rows",
        )
        .filter(
            F.col("usages_estimate")
            >= F.col("month_rows") * (min_support - tolerance / 2)
        )
    )


def article_sketches(records: DataFrame, articles: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the articles used per year, group and month, to store and merge later."""
    used_articles = (
        filter_valid_records(records).select(*YEAR_MONTH, "article_code").distinct()
    )
    # Hash the codes first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("article_code"), _DISTINCT_PRECISION)
    articles_with_groups = drop_null_keys(
        with_groups(used_articles, articles), ["article_group"]
    )
    return articles_with_groups.groupBy(*YEAR_GROUP_MONTH).agg(sketch.alias("sketch"))


def estimate_distinct_articles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into ``articles_estimate`` per ``keys``. Filter them first to select a range of months."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("articles_estimate")
    )


def estimate_usage_quantiles(
    usage: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles and the exact maximum of the monthly counts per year and group."""
    estimates = F.percentile_approx(
        "usages", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        drop_null_keys(usage, ["month", "article_group", "usages"])
        .groupBy("year", "article_group")
        .agg(
            F.count("*").alias("row_count"),
            *[
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("usages").alias("max_usages"),
        )
    )
