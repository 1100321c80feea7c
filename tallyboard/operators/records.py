"""Aggregate the raw log, one record per usage event, into counts per month and article."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.joins import salt
from tallyboard.operators.tasks import (
    repartition_by_keys,
    repartition_skew_aware,
    get_num_partitions,
)
from tallyboard.schemas import FIRST_YEAR, LAST_YEAR, require_columns


def is_used_between(records: DataFrame, start: date, end: date) -> Column:
    """Return a predicate for ``start <= used_at < end``. Unlike ``year(used_at)``, it is pushed down to the scan."""
    start_at, end_at = (
        F.lit(day.isoformat()).cast(records.schema["used_at"].dataType)
        for day in (start, end)
    )
    return (F.col("used_at") >= start_at) & (F.col("used_at") < end_at)


def is_used_in_years(records: DataFrame, years: Sequence[int] | None = None) -> Column:
    """Return a predicate for ``used_at`` falling in one of ``years``, which defaults to all reporting years."""
    year_ranges = (
        [(FIRST_YEAR, LAST_YEAR)] if years is None else [(year, year) for year in years]
    )
    predicates = [
        is_used_between(records, date(first, 1, 1), date(last + 1, 1, 1))
        for first, last in year_ranges
    ]
    return reduce(or_, predicates, F.lit(False))


def rejection_reason() -> Column:
    """Return an expression for a record's rejection reason, which is null for valid records."""
    return F.expr(
        "CASE WHEN used_at IS NULL THEN 'no_time' WHEN article_code IS NULL THEN 'no_code' END"
    )


def set_aside(records: DataFrame, *, report_years_only: bool = False) -> DataFrame:
    """Return the deduplicated records that are excluded from the counts, with their rejection ``reason``."""
    reason = rejection_reason()
    is_rejected = F.expr("used_at IS NULL OR article_code IS NULL")
    if report_years_only:
        reason = F.coalesce(reason, F.lit("bad_year"))
        is_rejected |= ~is_used_in_years(records)
    return records.filter(is_rejected).distinct().withColumn("reason", reason)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a timestamp and an article code, and add ``year`` and ``month``. Does not deduplicate."""
    require_columns(records, "used_at", "article_code")
    valid_df = records.filter("used_at IS NOT NULL AND article_code IS NOT NULL")
    return valid_df.withColumns(
        {"year": F.year("used_at"), "month": F.month("used_at")}
    )


def count_records(
    records: DataFrame,
    *extra_keys: str,
    keep_together: Sequence[str] = (),
    then: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> DataFrame:
    """Count distinct records as ``usages`` per year, month, article and any ``extra_keys``.

    The input row count is computed first, and a large log is aggregated after one shuffle into fixed-size
    partitions. Only skewed keys are split into partial counts, which a second shuffle sums.

    ``keep_together`` is a subset of the grouping keys. Rows that share these keys are co-located in one partition,
    unless that would cause skew. ``then`` is a row-wise transformation of the counts, such as a lookup. It is applied
    before the union, so that a join on the ``keep_together`` keys reuses the partitioning without another shuffle.
    """
    require_columns(records, "record_id", *extra_keys)
    keys = [*extra_keys, "year", "month", "article_code"]
    valid_df = filter_valid_records(records).select("record_id", *keys)
    row_count = records.count()
    num_partitions = get_num_partitions(records.sparkSession, row_count)
    if num_partitions == 1:
        return then(
            valid_df.distinct().groupBy(*keys).agg(F.count("*").alias("usages"))
        )
    partitioned_dfs, skewed_df = repartition_skew_aware(
        valid_df, row_count, [keep_together, keys] if keep_together else [keys]
    )
    count_dfs = [
        *(_count_distinct_sorted(df, keys) for df in partitioned_dfs),
        _count_distinct_salted(skewed_df, keys, num_partitions),
    ]
    return reduce(DataFrame.unionByName, map(then, count_dfs))


def _count_distinct_sorted(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct record IDs per key as the dense rank of the last ID.

    This needs one sort, whereas a distinct count builds four hash tables. The sort is by article first, which is
    the order required by a join to the master table.
    """
    window = Window.partitionBy(*reversed(keys)).orderBy("record_id")
    usages = F.dense_rank().over(window).cast("bigint")
    is_last = F.lead(F.lit(False), default=True).over(window)
    return (
        records.select(*keys, usages.alias("usages"), is_last.alias("_last"))
        .filter("_last")
        .drop("_last")
    )


def _count_distinct_salted(
    records: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Count distinct record IDs in two stages. Salting on the ID splits hot keys but keeps duplicates co-located."""
    salted_df = repartition_by_keys(
        records.withColumn("_salt", salt("record_id")), num_partitions, *keys, "_salt"
    )
    partial_counts = (
        salted_df.distinct().groupBy(*keys, "_salt").agg(F.count("*").alias("usages"))
    )
    return (
        repartition_by_keys(partial_counts, num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum("usages"), F.lit(0)).alias("usages"))
    )


def with_groups(counts: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the master table's ``article_group`` before ``article_code``; null for unmatched or ungrouped codes.

    Call this after aggregation, so that the join sees one row per article and month instead of one per event.
    """
    require_columns(articles, "article_code", "article_group")
    columns = counts.columns
    columns.insert(columns.index("article_code"), "article_group")
    return counts.join(
        articles.select("article_code", "article_group"), "article_code", "left"
    ).select(*columns)


def count_facts(
    facts: DataFrame,
    master: DataFrame,
    *,
    time: str,
    article: str,
    master_key: str,
    group: str,
) -> DataFrame:
    """Build a usage table from any fact table with one row per usage event.

    ``time`` and ``article`` name columns of ``facts``; ``master_key`` and ``group`` name columns of ``master``,
    which must have one row per article. Article codes keep their type, so numeric codes break ties numerically.
    """
    records = facts.select(
        F.col(time).cast("timestamp_ntz").alias("used_at"),
        F.col(article).alias("article_code"),
    )
    counts = (
        filter_valid_records(records)
        .groupBy("year", "month", "article_code")
        .agg(F.count("*").alias("usages"))
    )
    return with_groups(
        counts, master.select(master_key, group).toDF("article_code", "article_group")
    )


def find_dormant_articles(
    articles: DataFrame, records: DataFrame, *, since: date, report_date: date
) -> DataFrame:
    """Return master articles with no usage in ``[since, report_date)``, with their earlier count and last-used date.

    A single recent record excludes an article, so recent IDs are nulled to deduplicate those rows before the shuffle.
    """
    require_columns(records, "record_id", "article_code", "used_at")
    is_earlier = ~is_used_between(records, since, report_date)
    usage_summary = (
        records.filter(is_used_between(records, date(FIRST_YEAR, 1, 1), report_date))
        .select(
            "article_code",
            F.when(is_earlier, F.col("record_id")).alias("record_id"),
            F.when(is_earlier, F.to_date("used_at")).otherwise(since).alias("used_on"),
        )
        .distinct()
        .groupBy("article_code")
        .agg(
            F.count("*").alias("earlier_usages"), F.max("used_on").alias("last_used_on")
        )
    )
    return (
        articles.select("article_code", "article_group", "replaced_by")
        .join(usage_summary, "article_code", "left")
        .filter(F.isnull("last_used_on") | (F.col("last_used_on") < since))
        .withColumn("earlier_usages", F.zeroifnull("earlier_usages"))
    )
