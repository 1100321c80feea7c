"""Totals of the usage table, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ranking import YEAR_GROUP_MONTH, drop_null_keys


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Count rows, usages and distinct articles used at each ``level``: group and month, group, month, and year.

    Spark adds the article to the first shuffle key for the distinct count, so even a whole year is evenly distributed.
    """
    grouping_sets = [
        list(YEAR_GROUP_MONTH),
        ["year", "article_group"],
        ["year", "month"],
        ["year"],
    ]
    return (
        drop_null_keys(usage, [*YEAR_GROUP_MONTH, "usages"])
        .groupingSets(grouping_sets, *YEAR_GROUP_MONTH)
        .agg(
            F.expr(
                "array('group_month', 'group', 'month', 'year')[int(grouping_id())] AS level"
            ),
            F.expr("count(*) AS row_count"),
            F.expr("sum(usages) AS usages"),
            F.expr(
                "count(DISTINCT if(usages > 0, article_code, NULL)) AS articles_used"
            ),
        )
        .select("level", *YEAR_GROUP_MONTH, "row_count", "usages", "articles_used")
    )
