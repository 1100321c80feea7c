"""Validate and process a batch of user-entered report requests, ranking once per report kind."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.ranking import (
    YEAR_GROUP_MONTH,
    YEAR_MONTH,
    drop_null_keys,
    top_n,
)
from tallyboard.plans.reports import filter_years
from tallyboard.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    MAX_GROUP_N,
    MAX_MONTHLY_N,
    require_columns,
)
from tallyboard.sources.scratch import checkpoint
from tallyboard.sources.tables import write_partitions

_RANK_KEYS_BY_KIND = {"group": YEAR_GROUP_MONTH, "monthly": YEAR_MONTH}
_REPORT_KEYS = ["report_kind", "top_n", "year"]


def parse_bounded_int(
    col_name: str, min_value: int | Column, max_value: int | Column
) -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding whitespace; return null if invalid or out of range."""
    parsed = F.regexp_extract(col_name, r"(?U)\A\s*([+-]?[0-9]+)\s*\z", 1).try_cast(
        "int"
    )
    return F.when(parsed.between(min_value, max_value), parsed)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's ``year`` and ``top_n``, setting ``mistake`` to an error code if the request is invalid."""
    require_columns(requests, "request_id", "report_kind", "year_text", "n_text")
    kind = F.col("report_kind")
    max_n = F.when(kind == "group", MAX_GROUP_N).when(kind == "monthly", MAX_MONTHLY_N)
    error_code = (
        F.when(max_n.isNull(), "bad_kind")
        .when(F.isnull("year"), "bad_year")
        .when(F.isnull("top_n"), "bad_n")
    )
    return requests.select(
        "request_id",
        "report_kind",
        parse_bounded_int("year_text", FIRST_YEAR, LAST_YEAR).alias("year"),
        parse_bounded_int("n_text", 1, max_n).alias("top_n"),
    ).withColumn("mistake", error_code)


def process_requests(requests: DataFrame, usage: DataFrame, output: str) -> DataFrame:
    """Write each distinct valid leaderboard, partitioned by kind, N and year, and return a status per request.

    A top N is a prefix of any larger top N, so each kind is ranked once at the maximum requested N. The valid
    ranges of year and N allow 121,200 distinct reports, which bounds the data collected and broadcast here.
    """
    require_columns(usage, "year", "month", "article_group", "article_code", "usages")
    parsed_requests = validate_requests(requests)
    reports = checkpoint(
        parsed_requests.filter("mistake IS NULL").select(*_REPORT_KEYS).distinct()
    )
    ranking_params = (
        reports.groupBy("report_kind")
        .agg(F.collect_set("year"), F.max("top_n"))
        .collect()
    )
    params_by_kind = {kind: (years, n) for kind, years, n in ranking_params}
    rankings = [
        _rank_for_report_kind(usage, kind, *params_by_kind.get(kind, ([], 1)))
        for kind in _RANK_KEYS_BY_KIND
    ]
    ranked = checkpoint(reduce(DataFrame.union, rankings))

    rows = ranked.join(F.broadcast(reports), ["report_kind", "year"]).filter(
        "rank <= top_n"
    )
    outcomes = checkpoint(
        rows.groupBy(*_REPORT_KEYS).agg(
            F.expr(
                """CASE WHEN bool_or(usages IS NULL) THEN 'null_usages' WHEN bool_or(repeats_cell) THEN 'duplicate_cell'
                        ELSE 'ok' END AS outcome"""
            ),
            F.count("*").alias("report_rows"),
            F.sum("usages").alias("total_usages"),
        )
    )
    valid_rows = rows.join(
        F.broadcast(outcomes.filter("outcome = 'ok'")), _REPORT_KEYS, "left_semi"
    ).drop("repeats_cell")
    write_partitions(
        valid_rows.hint("rebalance", *_REPORT_KEYS),
        output,
        _REPORT_KEYS,
        replaces=reports,
    )

    return parsed_requests.join(F.broadcast(outcomes), _REPORT_KEYS, "left").selectExpr(
        "request_id",
        "year",
        "top_n",
        "coalesce(mistake, outcome, 'no_data') AS status",
        "if(outcome = 'ok', report_rows, NULL) AS report_rows",
        "if(outcome = 'ok', total_usages, NULL) AS total_usages",
    )


def _rank_for_report_kind(
    usage: DataFrame, kind: str, years: list[int], n: int
) -> DataFrame:
    partition_keys = _RANK_KEYS_BY_KIND[kind]
    cell_window = Window.partitionBy(*partition_keys, "article_code").orderBy("rank")
    is_duplicate_cell = (
        F.row_number().over(cell_window) > 1 if kind == "monthly" else F.lit(False)
    )
    return top_n(
        drop_null_keys(filter_years(usage, years), partition_keys), partition_keys, n
    ).select(
        F.lit(kind).alias("report_kind"),
        *YEAR_GROUP_MONTH,
        "rank",
        "article_code",
        "usages",
        is_duplicate_cell.alias("repeats_cell"),
    )
