"""Predict an article's group from the words in its name.

The model has one rule per word: the most common group among articles with that word, weighted by confidence. The
prediction is a weighted vote over a name's words. Rules and articles are both DataFrames, so neither the vocabulary
nor the number of groups is limited, and a word that appears in every name still joins to only one rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ranking import top_n_per_group
from tallyboard.schemas import require_columns
from tallyboard.sources.scratch import stage

# A pseudocount of articles in other groups, added when computing a rule's confidence to down-weight rare words.
RULE_SMOOTHING = 2


def _explode_words(articles: DataFrame, *keep_columns: str) -> DataFrame:
    # Normalise to uppercase, which maps a sharp s to SS so that all spellings match.
    normalised_name = F.upper(F.translate("article_name", "ẞ", "ß"))
    words = F.regexp_extract_all(normalised_name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return articles.select(
        *keep_columns, F.explode(F.array_distinct(words)).alias("word")
    )


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Return the predicted group and vote ``weight`` for each ``word`` in the training articles' names.

    Weights are integers, so their sums, and therefore ties, do not depend on summation order.
    """
    return (
        _explode_words(training_df, "article_group")
        .groupBy("word", "article_group")
        .count()
        .groupBy("word")
        .agg(
            F.expr(
                "min(struct(-count, article_group)).article_group AS predicted_group"
            ),
            F.expr(
                f"bigint(1000000 * pow(max(count) / (sum(count) + {RULE_SMOOTHING}), 3)) AS weight"
            ),
        )
    )


def suggest_groups(training_df: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``predicted_group`` to articles. Names with no known word fall back to the largest training group."""
    require_columns(training_df, "article_name", "article_group")
    require_columns(articles, "article_code", "article_name")
    training_df = training_df.filter(
        "article_name IS NOT NULL AND article_group IS NOT NULL"
    )
    votes = (
        _explode_words(articles, "article_code")
        .join(stage(learn_rules(training_df)), "word")
        .groupBy("article_code", "predicted_group")
        .agg(F.sum("weight").alias("weight"))
    )
    predictions = top_n_per_group(
        votes, ["article_code"], [F.desc("weight"), "predicted_group"], 1
    )
    group_sizes = training_df.groupBy("article_group").count()
    largest_group = (
        group_sizes.orderBy(F.desc("count"), "article_group")
        .limit(1)
        .select("article_group")
        .scalar()
    )
    return articles.join(
        predictions.select("article_code", "predicted_group"), "article_code", "left"
    ).withColumn("predicted_group", F.coalesce("predicted_group", largest_group))
