"""Predict the probability that an article is in its group's top N next month, using logistic regression.

Group sizes differ by orders of magnitude, so usage is normalised to a *margin*: the log ratio of an article's count
to its group's top-N cutoff for that month.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import is_calendar_month, period_to_month, period
from tallyboard.operators.joins import join_per_group
from tallyboard.operators.ranking import drop_null_keys, top_n
from tallyboard.schemas import require_columns
from tallyboard.sources.scratch import checkpoint


def _trailing_window_sql(aggregate: str, max_lag: int, min_lag: int) -> str:
    """Build SQL for a per-article window aggregate from ``max_lag`` to ``min_lag`` months before the target month."""
    frame = f"RANGE BETWEEN {max_lag - 1} PRECEDING AND {min_lag - 1} PRECEDING"
    return f"{aggregate} OVER (PARTITION BY article_code, article_group ORDER BY period {frame})"


_HISTORY_FEATURES = {
    "year_margin": _trailing_window_sql("avg(margin)", 12, 1),
    "year_led": _trailing_window_sql("avg(double(led))", 12, 1),
    "margin_a_year_ago": _trailing_window_sql("max(margin)", 12, 12),
    "margin_two_years_ago": _trailing_window_sql("max(margin)", 24, 24),
}
_FEATURES = (
    "double(led)",
    "margin",
    "year_margin",
    "year_led",
    "coalesce(margin_a_year_ago, year_margin)",
    "coalesce(margin_two_years_ago, margin_a_year_ago, year_margin)",
    "double(margin_a_year_ago IS NULL)",
    "greatest(year_margin, 0)",
    "1 / (1D + greatest(usages, 0))",
)


def _compute_monthly_standings(usage: DataFrame, n: int) -> DataFrame:
    """Return the maximum count, margin and top-N flag (``led``) per group, article and active month."""
    require_columns(
        usage, "src_row", "year", "month", "article_group", "article_code", "usages"
    )
    valid_usage = drop_null_keys(
        usage, ["article_group", "article_code", "usages"]
    ).filter(is_calendar_month())
    valid_usage = valid_usage.select(
        "article_group", period().alias("period"), "article_code", "usages", "src_row"
    )
    group_keys = ["article_group", "period"]
    cutoffs = checkpoint(
        top_n(valid_usage, group_keys, n)
        .groupBy(*group_keys)
        .agg(
            F.expr(f"max(if(rank = {n}, usages, 0)) AS cut"),
            F.collect_set("article_code").alias("leaders"),
        )
    )
    max_usage = valid_usage.groupBy(*group_keys, "article_code").agg(
        F.max("usages").alias("usages")
    )
    return join_per_group(
        max_usage, cutoffs, group_keys, spread_by="article_code"
    ).selectExpr(
        *group_keys,
        "article_code",
        "usages",
        "array_contains(leaders, article_code) AS led",
        "log1p(greatest(usages, 0)) - log1p(greatest(cut, 0)) AS margin",
    )


def predict_entries(usage: DataFrame, n: int, year: int) -> DataFrame:
    """Predict the top-N ``probability`` for each month of ``year`` and each article active in the previous month.

    ``leads`` is the actual outcome. The model is trained on outcomes before ``year``, and each prediction uses only
    earlier months.
    """
    window_sql = "OVER (PARTITION BY article_code, article_group ORDER BY period)"
    dataset = checkpoint(
        _compute_monthly_standings(usage.filter(F.col("year") <= year), n)
        .withColumns({name: F.expr(sql) for name, sql in _HISTORY_FEATURES.items()})
        .selectExpr(
            "period + 1 AS target",
            "article_group",
            "article_code",
            "led AS led_before",
            f"coalesce(lead(period) {window_sql} = period + 1 AND lead(led) {window_sql}, false) AS leads",
            f"array({', '.join(_FEATURES)}) AS features",
        )
    )
    training_df = dataset.filter(f"target < {12 * year}")
    scoring_df = dataset.filter(f"target BETWEEN {12 * year} AND {12 * year + 11}")

    return scoring_df.select(
        period_to_month("target").alias("month"),
        "article_group",
        "article_code",
        "led_before",
        "leads",
        _fit_probability_expr(training_df).alias("probability"),
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over ``features``."""
    if training_df.select("leads").distinct().count() < 2:
        # Training requires both classes, so fall back to predicting the previous month's outcome.
        return F.col("led_before").cast("double")
    examples = training_df.select(
        array_to_vector("features").alias("features"), F.expr("double(leads) AS label")
    )
    model = LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4).fit(examples)
    terms = [
        f"{weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
