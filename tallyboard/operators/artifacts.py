"""Preview the files that the two reports would write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions import names
from tallyboard.functions.periods import is_report_year
from tallyboard.operators.sheet_names import with_sheet_names
from tallyboard.sources.scratch import checkpoint


def list_artifacts(usage: DataFrame, group_n: int, monthly_n: int) -> DataFrame:
    """List the relative ``name``, ``kind`` and chart ``title`` of each output file, without computing rankings."""
    dated_usage = usage.filter(is_report_year() & F.isnotnull("month"))
    year_groups = checkpoint(dated_usage.select("year", "article_group").distinct())
    non_null_groups = year_groups.filter("article_group IS NOT NULL")

    def select_distinct_years(df: DataFrame) -> DataFrame:
        return df.select("year").distinct().withColumn("article_group", F.lit(None))

    def build_artifact_rows(
        df: DataFrame, kind: str, n: int, name: str, title: str | None = None
    ) -> DataFrame:
        return df.select(
            names.render_template(name, n).alias("name"),
            F.lit(kind).alias("kind"),
            "year",
            F.lit(n).alias("top_n"),
            F.col("article_group").cast("string"),
            (names.render_template(title, n) if title else F.lit(None)).alias("title"),
        )

    return (
        build_artifact_rows(
            with_sheet_names(non_null_groups),
            "heatmap",
            group_n,
            names.HEATMAP_IMAGE,
            names.HEATMAP_TITLE,
        )
        .union(
            build_artifact_rows(
                select_distinct_years(non_null_groups),
                "group_workbook",
                group_n,
                names.GROUP_WORKBOOK,
            )
        )
        .union(
            build_artifact_rows(
                select_distinct_years(year_groups),
                "line_chart",
                monthly_n,
                names.TREND_IMAGE,
                names.TREND_TITLE,
            )
        )
        .union(
            build_artifact_rows(
                select_distinct_years(year_groups),
                "monthly_workbook",
                monthly_n,
                names.MONTHLY_WORKBOOK,
            )
        )
    )
