"""Data quality checks for the usage table: invalid rows, master data mismatches and usage spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import is_calendar_month, sums_by_month
from tallyboard.operators.joins import NUM_SALT_BUCKETS, salt
from tallyboard.operators.ranking import YEAR_MONTH, drop_null_keys
from tallyboard.schemas import FIRST_YEAR, LAST_YEAR, quoted, require_columns
from tallyboard.sources.scratch import stage

QUALITY_CHECKS = {
    "bad_year": f"year IS NULL OR year NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    "null_month": "month IS NULL",
    "bad_month": "month NOT BETWEEN 1 AND 12",
    "null_group": "article_group IS NULL",
    "null_code": "article_code IS NULL",
    "null_usages": "usages IS NULL OR isnan(usages)",
    "repeated_cell": "src_row > _first_row",
}


def with_failed_checks(usage: DataFrame) -> DataFrame:
    """Add ``faults``, an array naming the ``QUALITY_CHECKS`` that a row fails; empty for a valid row.

    Duplicate keys are detected with an aggregate rather than a window, so hot keys are partially aggregated before
    the shuffle. The few duplicate keys are joined back with salting, replicated only to the salts their rows use.
    """
    require_columns(
        usage, "src_row", "year", "month", "article_group", "article_code", "usages"
    )
    cell_keys = [*YEAR_MONTH, "article_code"]
    salted_df = usage.withColumn("_salt", salt("src_row"))
    duplicates_df = stage(
        drop_null_keys(salted_df, cell_keys)
        .groupBy(*cell_keys)
        .agg(
            F.expr("min(src_row) AS _first_row"),
            F.expr("count(*) AS copies"),
            F.expr("bit_or(shiftleft(1L, _salt)) AS salts"),
        )
        .filter("copies > 1")
        .withColumn("_salt", F.expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"))
        .filter("bit_get(salts, _salt) = 1")
        .drop("copies", "salts")
    )
    checks_sql = ", ".join(
        f"if({condition}, '{check_name}', '')"
        for check_name, condition in QUALITY_CHECKS.items()
    )
    failed_checks = F.expr(f"array_remove(array({checks_sql}), '') AS faults")
    return salted_df.join(duplicates_df, [*cell_keys, "_salt"], "left").select(
        *map(quoted, usage.columns), failed_checks
    )


def find_master_mismatches(usage: DataFrame, articles: DataFrame) -> DataFrame:
    """Return (code, group) pairs that disagree with the master data: wrong group, misspelled code or unknown code."""
    require_columns(articles, "article_code", "article_group")
    usage_pairs = (
        drop_null_keys(usage, ["article_code"])
        .groupBy("article_code", "article_group")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("usages")).alias("usages"),
        )
    )
    master_entry = F.struct("article_code", "article_group")
    normalized_code = F.lower(F.trim("article_code"))
    exact_lookup = articles.select("article_code", master_entry.alias("listed"))
    normalized_lookup = articles.groupBy(normalized_code.alias("spelling")).agg(
        F.min(master_entry).alias("similar")
    )
    return (
        usage_pairs.join(exact_lookup, "article_code", "left")
        .filter("listed IS NULL OR listed.article_group IS DISTINCT FROM article_group")
        .withColumn("spelling", normalized_code)
        .join(normalized_lookup, "spelling", "left")
        .selectExpr(
            "article_code",
            "article_group",
            """CASE WHEN listed IS NOT NULL THEN 'other_group' WHEN similar IS NOT NULL THEN 'misspelled'
                    ELSE 'unknown' END AS problem""",
            "coalesce(listed, similar).article_code AS master_code",
            "coalesce(listed, similar).article_group AS master_group",
            "row_count",
            "usages",
        )
    )


def filter_valid_usage(usage: DataFrame) -> DataFrame:
    """Keep rows with a non-null article code, a valid calendar month and a positive usage count."""
    require_columns(usage, "year", "month", "article_code", "usages")
    return usage.filter(is_calendar_month()).filter(
        "article_code IS NOT NULL AND usages > 0"
    )


def detect_usage_spikes(
    usage: DataFrame, *, factor: float = 5, min_usages: int = 20, min_months: int = 6
) -> DataFrame:
    """Return months in which an article's usage is at least ``factor`` times its median non-zero month that year.

    Each article and year is aggregated to one row of twelve monthly sums, so the exact median needs one aggregation.
    """
    middle_sum_sql = (
        "double(get(used, int((size(used) - 1) / 2))) + get(used, int(size(used) / 2))"
    )
    return (
        filter_valid_usage(usage)
        .groupBy("year", "article_code")
        .agg(sums_by_month().alias("sums"))
        .filter(f"array_max(sums) >= {min_usages}")
        .withColumn("used", F.expr("sort_array(array_remove(sums, 0))"))
        .filter(f"size(used) >= {min_months}")
        .selectExpr(
            "year",
            "article_code",
            f"({middle_sum_sql}) / 2 AS median_usages",
            "posexplode(sums) AS (at, usages)",
        )
        .filter(f"usages >= {min_usages} AND usages >= {factor} * median_usages")
        .selectExpr(
            "year",
            "at + 1 AS month",
            "article_code",
            "usages",
            "median_usages",
            "usages / median_usages AS ratio",
        )
    )
