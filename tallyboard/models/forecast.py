"""Forecast each article's monthly usage for the coming year.

An article's expected usage is its level times its seasonal factor, both estimated from its own history with more weight
on recent years. The forecast is the median rather than the mean, since it is evaluated by absolute error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.periods import MONTHS, period, sums_by_month
from tallyboard.operators.joins import join_per_group
from tallyboard.operators.quality import filter_valid_usage
from tallyboard.sources.scratch import checkpoint

# The weight of a year relative to the following year.
YEAR_DECAY = 0.6
# Cap monthly usage at this multiple of the article's geometric mean, to limit the impact of a mistyped count.
SPIKE_FACTOR = 6.0
# The prior strength, in uses, for shrinking a month's mean towards the article's level.
LEVEL_EVIDENCE = 2.0
# The probability that a month is left blank although the article was active.
BLANK_RATE = 0.04
# The probability that an active article is retired in a given month.
RETIREMENT_RATE = 0.02


def aggregate_yearly_usage(usage: DataFrame) -> DataFrame:
    """Return one row per article and active year, with its twelve monthly totals in ``sums``."""
    return checkpoint(
        filter_valid_usage(usage)
        .groupBy("article_code", "year")
        .agg(sums_by_month().alias("sums"))
    )


def forecast_usage(yearly_usage: DataFrame, last_year: int) -> DataFrame:
    """Forecast the next twelve months for the articles used in ``last_year``. Later years in the input are ignored.

    Each article is computed from its own few rows, one per month, so all steps share one shuffle by article.
    """
    history = yearly_usage.filter(F.col("year") <= last_year)
    # A month with no rows for any article was not recorded, so treat it as missing data rather than zero usage.
    has_usage_sql = ", ".join(f"max(sums[{month - 1}]) > 0" for month in MONTHS)
    recorded_months = checkpoint(
        history.groupBy("year").agg(F.expr(f"array({has_usage_sql}) AS recorded"))
    )
    article_window = Window.partitionBy("article_code")

    monthly_stats = (
        join_per_group(history, recorded_months, ["year"], spread_by="article_code")
        .repartition("article_code")
        .selectExpr(
            "article_code", "year", "recorded", "posexplode(sums) AS (at, usages)"
        )
        .selectExpr(
            "article_code",
            "year",
            "at + 1 AS month",
            "usages",
            "recorded[at] AS recorded",
        )
        .withColumn("period", period())
        .withColumns(
            {
                "first_use": F.min(F.expr("if(usages > 0, period, NULL)")).over(
                    article_window
                ),
                "last_use": F.max(F.expr("if(usages > 0, period, NULL)")).over(
                    article_window
                ),
                "typical": F.exp(F.avg(F.log("usages")).over(article_window)),
            }
        )
        .filter(f"last_use >= {12 * last_year}")
        .withColumn(
            "weight",
            F.expr(
                f"if(recorded AND period >= first_use, pow({YEAR_DECAY}, {last_year}L - year), 0)"
            ),
        )
        .groupBy("article_code", "month")
        .agg(
            F.expr(f"sum(weight * least(usages, {SPIKE_FACTOR} * typical)) AS seen"),
            F.expr("sum(weight) AS exposure"),
            F.expr(f"sum(if(year = {last_year}, usages, 0)) AS last_year"),
            F.expr("bool_or(recorded AND period > last_use) AS silent"),
        )
    )
    expected_sql = f"(seen + {LEVEL_EVIDENCE}) / (exposure + {LEVEL_EVIDENCE} / level)"
    no_usage_log_prob = F.expr(
        f"if(silent, ln({BLANK_RATE} + {1 - BLANK_RATE} * exp(-expected)), 0)"
    )
    return (
        monthly_stats.withColumn(
            "level",
            F.sum("seen").over(article_window) / F.sum("exposure").over(article_window),
        )
        .withColumn("expected", F.expr(expected_sql))
        .withColumn(
            "retired",
            F.exp(F.sum(no_usage_log_prob).over(article_window)) < RETIREMENT_RATE,
        )
        .selectExpr(
            "article_code",
            "month",
            "double(if(retired, 0, floor(expected + 0.25))) AS forecast",
            "last_year",
        )
    )


def forecast_with_actuals(usage: DataFrame, last_year: int) -> DataFrame:
    """Return the forecast for the year after ``last_year``, alongside the ``actual`` and ``last_year`` usage."""
    yearly_usage = aggregate_yearly_usage(usage)
    actuals = yearly_usage.filter(F.col("year") == last_year + 1)
    return (
        forecast_usage(yearly_usage, last_year)
        .join(actuals, "article_code", "left")
        .selectExpr(
            "article_code",
            "month",
            "forecast",
            "coalesce(sums[month - 1], 0) AS actual",
            "last_year",
        )
    )
