"""Leaderboards over time ranges and sources other than a single month of the usage table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.periods import (
    is_calendar_month,
    is_report_year,
    period_to_month,
    period,
    period_to_year,
)
from tallyboard.operators.joins import NUM_SALT_BUCKETS
from tallyboard.operators.leaderboards import select_preview_columns
from tallyboard.operators.ranking import (
    YEAR_GROUP_MONTH,
    YEAR_MONTH,
    drop_null_keys,
    rank_within_groups,
    top_n,
)
from tallyboard.operators.records import count_records, is_used_in_years, with_groups
from tallyboard.operators.tasks import repartition_by_keys, get_num_partitions
from tallyboard.sources.scratch import checkpoint


def group_leaders(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows per group and month as a lazy plan, without rejecting any year."""
    return select_preview_columns(
        top_n(drop_null_keys(usage, YEAR_GROUP_MONTH), YEAR_GROUP_MONTH, n)
    )


def yearly_leaderboard(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` articles per group and year, with the number of months each was in the top ``n``."""
    valid_rows = drop_null_keys(usage, [*YEAR_GROUP_MONTH, "usages"])
    keys = ["year", "article_group", "article_code"]
    totals = (
        drop_null_keys(valid_rows, ["article_code"])
        .groupBy(*keys)
        .agg(F.sum("usages").alias("usages"))
    )
    months_in_top = (
        group_leaders(valid_rows, n)
        .groupBy(*keys)
        .agg(F.size(F.collect_set("month")).alias("months_in_top"))
    )
    return (
        top_n(totals, ["year", "article_group"], n)
        .join(months_in_top, keys, "left")
        .withColumn("months_in_top", F.zeroifnull("months_in_top"))
        .select(
            "year", "article_group", "rank", "article_code", "usages", "months_in_top"
        )
    )


def rolling_year_leaderboard(usage: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` articles over a rolling window of twelve calendar months ending in each month with data.

    Each monthly sum becomes two deltas to its article's total: added in its own month and subtracted twelve months
    later. The running sum is valid until the next delta, which avoids shuffling a sum once per window it falls in.

    The input is counted eagerly so that partitions have a fixed size. Skewed articles are salted and pre-aggregated
    before all their months are shuffled to one partition.
    """
    valid_rows = (
        drop_null_keys(usage, ["article_code", "usages"])
        .filter(is_calendar_month())
        .withColumn("period", period())
    )
    keys = ["article_code", "period"]
    usage_sum = F.sum("usages").alias("usages")
    num_partitions = get_num_partitions(usage.sparkSession, usage.count())
    partial_sums = valid_rows
    if num_partitions > 1:
        salted = valid_rows.select(*keys, "usages").withColumn(
            "_salt", F.spark_partition_id() % NUM_SALT_BUCKETS
        )
        partial_sums = (
            repartition_by_keys(salted, num_partitions, *keys, "_salt")
            .groupBy(*keys, "_salt")
            .agg(usage_sum)
        )
    article_window = Window.partitionBy("article_code").orderBy("since")
    totals = (
        repartition_by_keys(partial_sums, num_partitions, "article_code")
        .groupBy(*keys)
        .agg(usage_sum)
        .selectExpr(
            "article_code",
            "stack(2, period, usages, 1, period + 12, -usages, -1) AS (since, usages, months)",
        )
        .withColumns(
            {
                "usages": F.sum("usages").over(article_window),
                "months_used": F.sum("months").over(article_window).cast("int"),
                "until": F.lead("since").over(article_window),
            }
        )
        .filter("months_used > 0 AND until > since")
        .selectExpr(
            "explode(sequence(since, until - 1)) AS period",
            "article_code",
            "usages",
            "months_used",
        )
    )
    return (
        top_n(totals, ["period"], n)
        .join(valid_rows.select("period").distinct(), "period", "left_semi")
        .select(
            period_to_year().alias("year"),
            period_to_month().alias("month"),
            "rank",
            "article_code",
            "usages",
            "months_used",
        )
    )


def history_leaderboard(
    usage: DataFrame, records: DataFrame, articles: DataFrame, n: int
) -> DataFrame:
    """Build the group leaderboard from historical sheets and the raw log, using current groups for all years."""
    columns = [*YEAR_MONTH, "article_code", "usages"]
    sheet_counts = (
        drop_null_keys(usage, columns)
        .filter(is_report_year() & is_calendar_month())
        .select(*columns)
    )
    log_counts = count_records(records.filter(is_used_in_years(records)))
    totals = (
        sheet_counts.unionByName(log_counts)
        .groupBy(*YEAR_MONTH, "article_code")
        .agg(F.sum("usages").alias("usages"))
    )
    return group_leaders(with_groups(totals, articles), n)


def site_leaderboard(records: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` articles per site and month, with their count and rank across all sites.

    Each site-month is counted in one partition unless it is large, so it is pruned to its top ``n`` before the shuffle.
    """
    article_keys = [*YEAR_MONTH, "article_code"]
    site_keys = ["site_id", *YEAR_MONTH]
    site_counts = checkpoint(count_records(records, "site_id", keep_together=site_keys))
    repartitioned = repartition_by_keys(
        site_counts,
        get_num_partitions(records.sparkSession, records.count()),
        *article_keys
    )
    totals = checkpoint(
        repartitioned.groupBy(*article_keys).agg(
            F.sum("usages").alias("overall_usages")
        )
    )
    overall_ranks = rank_within_groups(
        totals, YEAR_MONTH, measure="overall_usages"
    ).withColumnRenamed("rank", "overall_rank")
    return (
        top_n(site_counts, site_keys, n)
        .join(overall_ranks, article_keys)
        .select(
            "site_id",
            *YEAR_MONTH,
            "rank",
            "article_code",
            "usages",
            "overall_usages",
            "overall_rank"
        )
    )
