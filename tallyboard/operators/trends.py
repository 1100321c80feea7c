"""Line chart data: one series for every article that reached a monthly top N.

The input is the rows of ``monthly_leaderboard(..., unique_cells=True)``, since a series has one value per month.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.grids import complete_months, fill_zero
from tallyboard.operators.leaderboards import BY_YEAR
from tallyboard.schemas import InputError, MissingYearError

NO_CODE = "(no code)"


def duplicate_cells(leaders: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Find articles ranked more than once in a month, with the smallest N at which the duplicate fails the chart."""
    return (
        leaders.groupBy(*scope, "month", "article_code")
        .agg(
            F.count("*").alias("copies"),
            F.sort_array(F.collect_list("rank")).alias("ranks"),
        )
        .filter("copies > 1")
        .selectExpr(
            *scope,
            "month",
            "article_code",
            "copies",
            "ranks[0] AS best_rank",
            "get(ranks, 1) AS fails_from_n",
        )
    )


def trend_points(leaders: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Return a point per series for each month with leaders. Outside the top N, ``usages`` is 0 and ``rank`` null."""
    columns = [*scope, "month", "article_code", "usages", "rank"]
    return fill_zero(complete_months(leaders.select(*columns), scope), "usages").select(
        *columns
    )


def trend_matrix(leaders: DataFrame, scope: Sequence[str] = BY_YEAR) -> DataFrame:
    """Return one row per month with the chart's ``article_codes`` in ascending order and the matching ``usages``."""
    return (
        trend_points(leaders, scope)
        .groupBy(*scope, "month")
        .agg(
            F.sort_array(F.collect_list(F.struct("article_code", "usages"))).alias(
                "points"
            )
        )
        .selectExpr(
            *scope,
            "month",
            "points.article_code AS article_codes",
            "points.usages AS usages",
        )
    )


def wide_trend(matrix: DataFrame, year: int, **scope: object) -> DataFrame:
    """Pivot one chart of a ``trend_matrix`` to a column per article. Only the column names are collected.

    ``scope`` filters on the matrix's other keys, such as ``site_id=2``. Spark column names are case-insensitive, so a
    code that collides with ``month`` or an earlier code gets the suffix ``~2``, ``~3`` and so on.
    """
    if missing_keys := set(matrix.columns) - {
        "year",
        "month",
        "article_codes",
        "usages",
        *scope,
    }:
        raise InputError(
            f"the matrix has a chart for each {', '.join(sorted(missing_keys))}; say which one is wanted"
        )
    for key, value in {"year": year, **scope}.items():
        matrix = matrix.filter(F.col(key) == value)
    first_row = matrix.select("article_codes").first()
    if first_row is None:
        raise MissingYearError([year])
    names = _make_unique_names(
        [
            "month",
            *(
                NO_CODE if code is None else str(code)
                for code in first_row.article_codes
            ),
        ]
    )
    return matrix.selectExpr(
        "month", *[f"usages[{index}]" for index in range(len(names) - 1)]
    ).toDF(*names)


def _make_unique_names(names: list[str]) -> list[str]:
    reserved = {name.casefold() for name in names}
    unique_names = {}
    for name in names:
        if name.casefold() in unique_names:
            name = next(
                candidate
                for n in count(2)
                if (candidate := f"{name}~{n}").casefold() not in reserved
            )
            reserved.add(name.casefold())
        unique_names[name.casefold()] = name
    return list(unique_names.values())
