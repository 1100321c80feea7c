"""Parquet I/O for input tables, year-partitioned tables and report datasets that reruns partially overwrite."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyboard.schemas import USAGE_SCHEMA, MissingYearError, quoted, require_data_for
from tallyboard.sources import files
from tallyboard.sources.scratch import checkpoint


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a partitioned dataset. Given a ``schema``, use its column order and treat a missing path as empty."""
    path = files.qualify_path(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    if not files.exists(path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty at planning time."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Return the input size in bytes if ``rows`` is a simple file scan, or 0 if it is more expensive to recompute."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "View"):
        plan = plan.child()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return 0
    return plan.relation().sizeInBytes()


def partition_path(keys: Sequence[str], values: Sequence) -> str:
    """Build a relative Hive-style partition path. Values are not escaped, so they must be numbers or plain words."""
    return "/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True))


def collect_partition_values(rows: DataFrame, keys: Sequence[str]) -> set[tuple]:
    """Collect the distinct partition values in ``rows``. Only one tuple per partition reaches the driver."""
    return {tuple(row) for row in rows.select(*keys).distinct().collect()}


def write_partitions(
    rows: DataFrame, path: str, keys: Sequence[str], replaces: DataFrame | None = None
) -> None:
    """Write ``rows`` partitioned by ``keys``, using dynamic partition overwrite to preserve other partitions.

    ``replaces`` lists the partitions in scope for this run. If an existing one has no new rows, e.g. because its
    report is now rejected, its files are overwritten with empty Parquet files.
    """
    spark = rows.sparkSession
    path = files.qualify_path(spark, path)
    stale_partitions = set()
    if replaces is not None and files.exists(path):
        stale_partitions = collect_partition_values(
            replaces, keys
        ) - collect_partition_values(rows, keys)

    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*keys).parquet(path)
    for partition_dir in (
        f"{path}/{partition_path(keys, values)}" for values in stale_partitions
    ):
        empty_table = to_arrow_schema(rows.drop(*keys).schema).empty_table()
        for name in files.list_files(partition_dir):
            if name.endswith(".parquet.crc"):
                # Truncate Hadoop's local checksum file; Hadoop skips verification when it is empty.
                files.write_bytes(f"{partition_dir}/{name}", b"")
            elif name.endswith(".parquet"):
                _write_parquet_file(f"{partition_dir}/{name}", empty_table)


def _write_parquet_file(uri: str, rows: pa.Table) -> None:
    with files.replacing(uri) as stream:
        pq.write_table(rows, stream, store_schema=False)


def _site_file_path(path: str, keys: Sequence[str], place: Sequence) -> str:
    return f"{path}/{partition_path(keys, place[:-1])}/site_{place[-1]}.parquet"


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches wherever a value in ``columns`` changes, yielding (key values, slice) pairs."""
    for batch in batches:
        run_ends = {
            end
            for name in columns
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield [batch[name][start].as_py() for name in columns], batch[start:end]


def _stage_site_files(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Stream each contiguous (keys, site) group to a hidden staging file; return its keys, site and ``draft`` path."""
    columns = [*keys, "site_id"]
    listing_schema = rows.select(*columns, F.lit("").alias("draft")).schema

    def write_staging_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(listing_schema)
        for key_values, group in groupby(
            _split_batches_by_key(batches, columns), itemgetter(0)
        ):
            chunks = (batch.drop_columns(keys) for _, batch in group)
            first, tmp_path = next(chunks), files.new_staging_path(
                _site_file_path(path, keys, key_values)
            )
            with files.writing(tmp_path) as stream, pq.ParquetWriter(
                stream, first.schema, store_schema=False
            ) as writer:
                for chunk in chain([first], chunks):
                    writer.write_batch(chunk)
            yield pa.record_batch(
                [[value] for value in (*key_values, tmp_path)], schema=schema
            )

    return checkpoint(rows.mapInArrow(write_staging_files, listing_schema))


def write_by_site(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    replaces: DataFrame,
    *,
    grouped: bool = False,
) -> None:
    """Write ``rows`` partitioned by ``keys``, with one file per site that is replaced atomically, like its workbook.

    A rerun's cost scales with its input; it never touches other sites' files and can be interrupted without data
    loss. All files are staged before any is replaced. ``replaces`` lists the keys and sites in scope for this run,
    including those with no rows. Set ``grouped`` to skip the shuffle when each file's rows are already contiguous
    within one Spark partition, as they are for a decoded workbook.
    """
    path, columns = files.qualify_path(rows.sparkSession, path), [*keys, "site_id"]
    is_rerun = files.exists(path)
    empty_table = to_arrow_schema(rows.drop(*keys).schema).empty_table()
    if not grouped:
        rows = rows.repartition(
            files.get_io_task_count(rows.sparkSession), *columns
        ).sortWithinPartitions(*columns)

    def commit_file(file: Row) -> None:
        uri = _site_file_path(path, keys, file[:-1])
        if file.draft is None:
            if files.exists(uri):
                _write_parquet_file(uri, empty_table)
        elif files.exists(file.draft):
            files.put_in_place(file.draft, uri)

    staged_df = _stage_site_files(rows, path, keys)
    if is_rerun:
        staged_df = staged_df.join(
            replaces.select(*columns).distinct(), columns, "full"
        )
        staged_df = staged_df.repartition(
            files.get_io_task_count(rows.sparkSession), *columns
        )
    staged_df.foreach(commit_file)


def write_by_year(
    usage: DataFrame,
    path: str,
    sites: DataFrame | None = None,
    *,
    grouped: bool = False,
) -> DataFrame:
    """Write a table partitioned by year and read it back. Uses ``write_by_site`` if ``sites`` is given.

    Each task writes its own rows for each year, so a large year is never bottlenecked on a single task.
    """
    if sites is None:
        write_partitions(usage, path, ["year"])
    else:
        write_by_site(usage, path, ["year"], sites, grouped=grouped)
    return read_dataset(usage.sparkSession, path, usage.schema)


def scan_years(
    spark: SparkSession, path: str, years: Iterable[int], schema: str = USAGE_SCHEMA
) -> DataFrame:
    """Read the given years of a year-partitioned table without listing or opening files in other partitions.

    Raises ``MissingYearError`` for a year without rows rather than returning an empty result.
    """
    spark_schema = StructType.fromDDL(schema)
    path = files.qualify_path(spark, path)
    year_dirs = {year: f"{path}/year={year}" for year in years}
    if not year_dirs:
        return spark.createDataFrame([], spark_schema)
    missing_years = [
        year for year, year_dir in year_dirs.items() if not files.exists(year_dir)
    ]
    if missing_years:
        raise MissingYearError(missing_years)
    usage = (
        spark.read.schema(spark_schema)
        .option("basePath", path)
        .parquet(*year_dirs.values())
    )
    require_data_for(usage, list(year_dirs))
    return usage.select(*map(quoted, spark_schema.names))
