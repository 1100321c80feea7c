"""Schema definitions, parameter limits, and input validation that runs before any output is written."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

USAGE_SCHEMA = "src_row bigint, year int, month int, article_group string, article_code string, usages bigint, note string"
RECORD_SCHEMA = (
    "record_id bigint, site_id bigint, article_code string, used_at timestamp_ntz, received_at timestamp_ntz, "
    "note string"
)
EDIT_SCHEMA = (
    f"edit_id bigint, edited_at timestamp_ntz, deleted boolean, {USAGE_SCHEMA}"
)
FILE_SCHEMA = "file_id bigint, site_id bigint, file_path string, saved_at timestamp_ntz, content binary"

# Maps column names to workbook headers.
SHEET_HEADERS = {
    "month": "month",
    "article_group": "ArtikelGruppe",
    "article_code": "ArtikelCode",
    "usages": "Number of Usages",
    "rank": "Rank",
}

# Year range and maximum N supported by reports.
FIRST_YEAR = 2000
LAST_YEAR = 2100
MAX_GROUP_N = 200
MAX_MONTHLY_N = 1000

_INTEGER = ("a whole number", (IntegralType,))
_NUMBER = ("a number", (NumericType,))
_TEXT = ("text", (StringType,))
_LABEL = ("text or a whole number", (StringType, IntegralType))
_TIMESTAMP = ("a timestamp", (TimestampNTZType, TimestampType))

_ACCEPTED_TYPES = {
    "article_code": _LABEL,
    "article_group": _LABEL,
    "article_name": _TEXT,
    "content": ("binary", (BinaryType,)),
    "deleted": ("a boolean", (BooleanType,)),
    "edit_id": _INTEGER,
    "edited_at": _TIMESTAMP,
    "file_id": _INTEGER,
    "file_path": _TEXT,
    "month": _INTEGER,
    "n_text": _TEXT,
    "received_at": _TIMESTAMP,
    "record_id": _LABEL,
    "replaced_by": _LABEL,
    "report_kind": _TEXT,
    "request_id": _LABEL,
    "saved_at": _TIMESTAMP,
    "site_id": _INTEGER,
    "src_row": _INTEGER,
    "usages": _NUMBER,
    "used_at": _TIMESTAMP,
    "year": _INTEGER,
    "year_text": _TEXT,
}


class InputError(ValueError):
    """Raised when an input table or parameter is invalid."""


class MissingYearError(InputError):
    """Raised when the source has no data for a requested year."""

    def __init__(self, years: Iterable[int]):
        self.years = sorted(years)
        super().__init__(f"no data for year {', '.join(map(str, self.years))}")


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + column.replace("`", "``") + "`"


def require_columns(df: DataFrame, *columns: str) -> None:
    """Validate that the columns exist and have accepted types, reporting all errors in one ``InputError``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name in columns:
        type_description, accepted_types = _ACCEPTED_TYPES.get(
            name, ("any type", (DataType,))
        )
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual_types[name], accepted_types):
            errors.append(
                f"column {name} must be {type_description}, not {actual_types[name].simpleString()}"
            )
    if errors:
        raise InputError("; ".join(errors))


def require_top_n(n: int, max_n: int | None = None) -> None:
    """Validate that ``n`` is a positive integer and does not exceed ``max_n``, if given."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise InputError(f"N must be a whole number of at least 1, not {n!r}")
    if max_n is not None and n > max_n:
        raise InputError(f"N must be between 1 and {max_n}, not {n}")


def require_report_years(years: Iterable[int] | None) -> list[int] | None:
    """Validate that the years are in range and return them sorted and deduplicated. ``None`` means all years."""
    if years is None:
        return None
    years = sorted(set(years))
    invalid_years = [year for year in years if not FIRST_YEAR <= year <= LAST_YEAR]
    if invalid_years:
        raise InputError(
            f"years must be between {FIRST_YEAR} and {LAST_YEAR}, not {invalid_years}"
        )
    return years


def require_data_for(df: DataFrame, years: list[int] | None) -> None:
    """Raise ``MissingYearError`` if a requested year has no rows. Collects at most one row per requested year."""
    if not years:
        return
    year_rows = df.filter(F.col("year").isin(years)).select("year").distinct().collect()
    missing_years = set(years) - {row.year for row in year_rows}
    if missing_years:
        raise MissingYearError(missing_years)
