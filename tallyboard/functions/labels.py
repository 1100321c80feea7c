"""Column expressions for heatmap cell labels and colour intensity."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_cell_label(value: Column | str) -> Column:
    """Round half to even and format as an integer string, without separators or ``-0``."""
    rounded = F.rint(value)
    return F.coalesce(
        rounded.try_cast("bigint").cast("string"), F.format_string("%.0f", rounded)
    )


def intensity(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale ``value`` to a colour intensity in [0, 1]. Return 0 if the bounds are equal."""
    return F.coalesce(
        F.try_divide(value - min_value, max_value - min_value), F.lit(0.0)
    )
