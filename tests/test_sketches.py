import math
from collections import Counter, defaultdict

from tallyboard.operators import sketches
from tallyboard.queries import estimates
from tests.support import run_sql, collect_tuples


def check_frequent_items(actual, exact_counts):
    monthly_totals = Counter()
    for (year, month, _), count in exact_counts.items():
        monthly_totals[year, month] += count
    reported = {row[:3]: row[3:] for row in actual}
    assert len(reported) == len(actual) and reported.keys() <= exact_counts.keys()
    for key, count in exact_counts.items():
        total = monthly_totals[key[:2]]
        if key in reported:
            assert (
                count >= 0.004 * total
                and abs(reported[key][0] - count) <= 0.001 * total
                and reported[key][1] == total
            )
        else:
            assert count < 0.005 * total


def test_frequent_articles(spark, any_dir):
    query = """SELECT year(used_at), month(used_at), article_code, count(*) FROM usage_records
                   WHERE used_at IS NOT NULL AND article_code IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_sql(any_dir, query)[1]}
    check_frequent_items(
        collect_tuples(estimates.approx_top_articles(spark, any_dir)), exact_counts
    )


def test_frequent_articles_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 1000 < 500 THEN id % 1000 div 5 WHEN id % 1000 < 503 THEN 100 ELSE id + 1000 END"
    columns = [
        f"string({code_expr}) AS article_code",
        "TIMESTAMP_NTZ '2024-01-01' AS used_at",
    ]
    records_df = spark.range(300_000).selectExpr(*columns)
    actual = collect_tuples(sketches.estimate_frequent_articles(records_df))
    assert len(actual) == 100
    check_frequent_items(
        actual,
        Counter(
            (2024, 1, code) for (code,) in collect_tuples(records_df, "article_code")
        ),
    )


def test_distinct_articles(spark, any_dir):
    query = """SELECT year(used_at) AS y, article_group, month(used_at) AS m, count(DISTINCT article_code)
                   FROM usage_records JOIN articles USING (article_code)
                   WHERE used_at IS NOT NULL AND article_group IS NOT NULL GROUP BY y, article_group, ROLLUP (m)"""
    exact_counts = {row[:3]: row[3] for row in run_sql(any_dir, query)[1]}
    actual = collect_tuples(estimates.approx_distinct_articles(spark, any_dir))
    assert len(actual) == len(exact_counts)
    assert all(
        abs(row[3] - exact_counts[row[:3]]) <= 0.03 * exact_counts[row[:3]]
        for row in actual
    )


def test_stored_sketches_merge_across_month_range(spark):
    records_df = spark.range(120_000).selectExpr(
        "string(id % 40000 + id div 40000 * 20000) AS article_code",
        "make_timestamp_ntz(2024, int(id div 40000) + 1, 1, 0, 0, 0) AS used_at",
    )
    articles_df = spark.range(80_000).selectExpr(
        "string(id) AS article_code", "'G' AS article_group"
    )
    sketches_df = sketches.article_sketches(records_df, articles_df).filter(
        "month <= 2"
    )
    ((_, estimate),) = collect_tuples(
        sketches.estimate_distinct_articles(sketches_df, ["article_group"])
    )
    assert abs(estimate - 60_000) <= 0.03 * 60_000


def check_quantiles(usage_df):
    values = defaultdict(list)
    for year, group, month, usages in collect_tuples(
        usage_df.orderBy("usages"), "year", "article_group", "month", "usages"
    ):
        if None not in (group, month, usages):
            values[year, group].append(usages)
    actual = collect_tuples(sketches.estimate_usage_quantiles(usage_df))
    assert len(actual) == len(values)
    for year, group, row_count, *quantiles, max_usages in actual:
        sorted_values = values[year, group]
        assert (row_count, max_usages) == (len(sorted_values), sorted_values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * row_count)
            max_rank = math.ceil((probability + 0.002) * row_count)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_quantiles(spark, any_dir):
    check_quantiles(spark.read.parquet(f"{any_dir}/usage_counts.parquet"))


def test_quantiles_for_large_group(spark):
    columns = [
        "2024 AS year",
        "'G' AS article_group",
        "1 AS month",
        "xxhash64(id) div 100000 AS usages",
    ]
    check_quantiles(spark.range(200_000, numPartitions=8).selectExpr(*columns))
