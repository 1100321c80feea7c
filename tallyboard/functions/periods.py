"""Calendar months as integer period indexes that are consecutive across year boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.schemas import FIRST_YEAR, LAST_YEAR

MONTHS = tuple(range(1, 13))


def is_calendar_month() -> Column:
    """Check whether ``month`` is between 1 and 12. Source sheets can also contain 0, 13 and null."""
    return F.expr("month BETWEEN 1 AND 12")


def is_report_year() -> Column:
    """Check whether ``year`` is within the supported reporting range."""
    return F.expr(f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")


def period() -> Column:
    """Convert ``year`` and ``month`` to a period index: the number of months since January of year 0."""
    return F.expr("12L * year + month - 1")


def timestamp_to_period(timestamp_expr: str) -> Column:
    """Convert a timestamp expression to a period index."""
    return F.expr(f"12L * year({timestamp_expr}) + month({timestamp_expr}) - 1")


def period_to_year(period_column: str = "period") -> Column:
    """Extract the year from a period index."""
    return F.expr(f"int(({period_column} - pmod({period_column}, 12)) div 12)")


def period_to_month(period_column: str = "period") -> Column:
    """Extract the month (1 to 12) from a period index."""
    return F.expr(f"int(pmod({period_column}, 12) + 1)")


def sums_by_month(measure: str = "usages") -> Column:
    """Aggregate ``measure`` into an array of monthly sums, January to December, with 0 for months without rows."""
    sums = ", ".join(f"sum(if(month = {month}, {measure}, 0))" for month in MONTHS)
    return F.expr(f"array({sums})")
