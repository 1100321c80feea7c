"""Templates for input and output file names and chart titles."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names, chart titles and axis labels that report users expect. Each placeholder is ``n`` or a column name.
USAGE_WORKBOOK = "Archive_Excels_{year}/Anzahl_genutzte_Produkte_{year}.xlsx"
GROUP_WORKBOOK = "Check_Top{n}_AllGroups_{year}.xlsx"
HEATMAP_IMAGE = "Plots_top_{n}_je_Gruppe_{year}/heatmap_top{n}_{sheet_name}.png"
HEATMAP_TITLE = "Heatmap – Top {n} Artikel pro Monat – Gruppe: {article_group}"
MONTHLY_WORKBOOK = (
    "Top_{n}_articles_of_month_{year}/Top_{n}_Artikel_pro_Monat_{year}.xlsx"
)
TREND_IMAGE = (
    "Top_{n}_articles_of_month_{year}/Top {n} Artikel pro Monat im Jahr {year}.png"
)
TREND_TITLE = "Verwendungsverlauf der Top {n} Artikel pro Monat im Jahr {year}"
MONTH_AXIS_LABEL = "Monat"
ARTICLE_AXIS_LABEL = "ArtikelCode"
USAGE_AXIS_LABEL = "Anzahl der Verwendungen"
COLOUR_AXIS_LABEL = "Nutzungen"

SITE_FOLDER = "site_{site_id}"

# Placeholder message that replaces a workbook or image when a rerun produces no result for it.
STALE_OUTPUT_MESSAGE = "Withdrawn: the latest run has no result here ({reason})"


def render_template(template: str, n: int | None = None) -> Column:
    """Render a template using the row's column values and ``n``."""
    parts = []
    for text, field, _, _ in Formatter().parse(template.replace("{n}", str(n))):
        parts.append(F.lit(text))
        if field:
            parts.append(F.expr(f"string({field})"))
    return F.concat(*parts)


def relative_path(template: str, scope: Sequence[str], n: int | None = None) -> Column:
    """Build a file path relative to the output folder. Site-scoped reports go in a per-site subfolder."""
    return render_template(
        f"{SITE_FOLDER}/{template}" if "site_id" in scope else template, n
    )


def archive_year(file_path: str) -> Column:
    """Extract the year from a path that fully matches ``USAGE_WORKBOOK`` with both years equal; otherwise null."""
    prefix, infix, suffix = (rf"\Q{text}\E" for text in USAGE_WORKBOOK.split("{year}"))
    return F.regexp_extract(
        file_path, rf"\A{prefix}([0-9]{{4}}){infix}\1{suffix}\z", 1
    ).try_cast("int")
