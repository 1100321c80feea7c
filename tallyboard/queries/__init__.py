"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries run the operators and jobs with standard parameters. Any output files go to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB
reference implementation, and the tests assert that both return the same result.
"""

GROUP_TOP_N = 5
MONTHLY_TOP_N = 10
ARCHIVE_GROUP_TOP_N = 3
ARCHIVE_MONTHLY_TOP_N = 5
