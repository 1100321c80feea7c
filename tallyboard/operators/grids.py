"""Densify sparse article-by-month data into a complete grid for charting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_months(
    cells: DataFrame, chart_keys: Sequence[str], required_months: Sequence[int] = ()
) -> DataFrame:
    """Add rows so that each article covers every month in its chart, plus ``required_months``.

    ``cells`` must have at most one row per chart, ``article_code`` and ``month``. Value columns are null in the
    added rows. A chart contains at most N articles per month, so window functions can fill the gaps without a join.
    """
    value_columns = [
        name
        for name in cells.columns
        if name not in (*chart_keys, "article_code", "month")
    ]
    chart_months = F.collect_set("month").over(Window.partitionBy(*chart_keys))
    article_window = Window.partitionBy(*chart_keys, "article_code").orderBy("month")
    # Each row generates the missing months before it; an article's last row also generates those after it.
    return (
        cells.withColumn(
            "months",
            F.array_union(
                chart_months, F.lit(list(required_months)).cast("array<int>")
            ),
        )
        .withColumns(
            {
                "before": F.lag("month").over(article_window),
                "after": F.lead("month").over(article_window),
            }
        )
        .withColumn("shown", F.explode("months"))
        .filter(
            "(before IS NULL OR shown > before) AND (after IS NULL OR shown <= month)"
        )
        .withColumns(
            {name: F.expr(f"if(shown = month, {name}, NULL)") for name in value_columns}
        )
        .selectExpr(*chart_keys, "article_code", "shown AS month", *value_columns)
    )


def fill_zero(cells: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in ``columns`` with 0. A filled 0 means "not in the month's top N", not necessarily "unused"."""
    return cells.withColumns({name: F.zeroifnull(name) for name in columns})
