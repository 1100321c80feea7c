"""Test helpers for building DataFrames, comparing rows, and inspecting files and query plans."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyboard.schemas import USAGE_SCHEMA

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# (month, group, article, usages). Covers a tie at the top-2 cutoff, a month with few rows, a missing month,
# and a top-ranked article that later drops out of the ranking.
BASIC_ROWS = [
    (1, "Tools", "B", 10),
    (1, "Tools", "A", 10),
    (1, "Tools", "C", 30),
    (1, "Parts", "X", 20),
    (2, "Tools", "A", 7),
    (2, "Tools", "B", 5),
    (2, "Tools", "C", 1),
    (4, "Parts", "X", 3),
    (4, "Parts", "Y", 9),
]


def make_arrow_table(rows, schema):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_usage_df(spark, rows, year=2024, schema=USAGE_SCHEMA):
    """Build a usage DataFrame from (month, group, article, usages) rows in sheet order, or a dict of year to rows."""
    rows_by_year = rows if isinstance(rows, dict) else {year: rows}
    rows_with_year = [
        (year, *row) for year, year_rows in rows_by_year.items() for row in year_rows
    ]
    return frame(
        spark,
        [
            (row_number, *row, None)
            for row_number, row in enumerate(rows_with_year, start=1)
        ],
        schema,
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_tuples(df, *columns):
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order. Either may be a DataFrame."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_comparable,
                collect_tuples(rows) if hasattr(rows, "toArrow") else rows,
            )
        )
        for rows in (actual, expected)
    )
    missing = list(expected_counts - actual_counts)[:5]
    unexpected = list(actual_counts - expected_counts)[:5]
    assert (
        not missing and not unexpected
    ), f"missing {str(missing)[:900]}, surplus {str(unexpected)[:900]}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def fingerprint(folder):
    """Map each file under `folder` to its inode and modification time, to detect rewrites."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


def physical_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
