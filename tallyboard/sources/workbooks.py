"""Excel workbooks as a Spark source and sink. Workbooks are not splittable, so work is parallelized across files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tallyboard.functions import names
from tallyboard.functions.cells import (
    DATE_CELL_TYPE,
    cells_as_xml,
    columns_as_xml,
    make_cell,
)
from tallyboard.operators.sheet_names import SheetNamer
from tallyboard.operators.tasks import get_num_partitions
from tallyboard.schemas import SHEET_HEADERS, InputError
from tallyboard.sources import files, xlsx
from tallyboard.sources.scratch import checkpoint

DEFAULT_SHEET = "Sheet1"

_CELL_TYPE = pa.struct({"kind": pa.string(), "value": pa.string()})
_WHOLE_ROW_TYPE = pa.list_(pa.struct([("column", pa.int32()), *_CELL_TYPE]))
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified": pa.timestamp("us", "UTC")}
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {"workbook": pa.string(), "sheets": pa.int64(), "sheet_rows": pa.int64()}
)
_SITE_FOLDER = names.SITE_FOLDER.format(site_id="(-?[0-9]+)")

# Excel serial dates for 1900-03-01 (earlier ones are affected by the 1900 leap year bug) and the day after 9999-12-31.
_FIRST_DAY, _END_DAY = 61, 2_958_466

# Tasks yield a batch to Spark once it reaches roughly this size in memory, regardless of sheet size.
_BATCH_BYTES = 8 << 20
_CELL_OVERHEAD = 100
# Convert rows to Arrow in smaller chunks, since Python GC overhead grows with the number of buffered rows.
_CHUNK_BYTES = 128 << 10


def parse_archive_path(relative_path: Column) -> list[Column]:
    """Parse a path relative to the archive root into ``site_id`` and the ``file_path`` within that site's archive."""
    site_dir_pattern = f"^{_SITE_FOLDER}/"
    return [
        F.zeroifnull(
            F.regexp_extract(relative_path, site_dir_pattern, 1).try_cast("bigint")
        ).alias("site_id"),
        F.regexp_replace(relative_path, site_dir_pattern, "").alias("file_path"),
    ]


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as a DataFrame with ``FILE_SCHEMA``.

    Each site's archive is a ``site_<id>`` directory. Year directories outside a site directory default to site 0,
    so a single archive needs no restructuring. Site directories are listed on the executors, and a file is opened
    only if its ``content`` is still needed after all filters on the other columns.
    """
    root = files.qualify_path(spark, root)
    if not files.exists(root):
        raise InputError(f"there is no folder of archives at {root}")
    entries = files.list_entries(root)

    def list_nested_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subdir in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            yield _to_listing_batch(
                files.list_entries(f"{root}/{subdir}", recursive=True), f"{subdir}/"
            )

    subdirs = pa.table(
        {
            "folder": pa.array(
                [name for name, entry in entries.items() if not entry.is_file],
                pa.string(),
            )
        }
    )
    subdirs_df = spark.createDataFrame(subdirs).repartition(
        files.get_io_task_count(spark), "folder"
    )
    root_files_df = spark.createDataFrame(pa.table(_to_listing_batch(entries, "")))
    listing_df = checkpoint(
        subdirs_df.mapInArrow(list_nested_files, root_files_df.schema).union(
            root_files_df
        )
    )
    return listing_df.select(
        F.xxhash64("path", "modified").alias("file_id"),
        *parse_archive_path(F.col("path")),
        F.col("modified").cast("timestamp_ntz").alias("saved_at"),
        read_file_content(listing_df, root, "path"),
    )


def read_file_content(listing_df: DataFrame, folder: str, path: str) -> Column:
    """Return a ``content`` column that reads each row's ``path`` under ``folder`` on executors, in small batches."""
    folder = files.qualify_path(listing_df.sparkSession, folder)

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contents = (
            files.read_bytes(f"{folder}/{name}")
            for batch in batches
            for name in batch.to_pylist()
        )
        return (
            pa.array(chunk, pa.binary())
            for chunk in _batch_by_size((content, len(content)) for content in contents)
        )

    return read(path).alias("content")


def _to_listing_batch(found: dict[str, FileInfo], prefix: str) -> pa.RecordBatch:
    rows = [
        {"path": prefix + name, "modified": entry.mtime}
        for name, entry in found.items()
        if entry.is_file
    ]
    return pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_bytes: int = _BATCH_BYTES
) -> Iterator[list]:
    batch, buffered_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        buffered_bytes += size
        if buffered_bytes >= target_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def validate_workbooks(workbooks: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Validate workbooks, replacing ``content`` with the subset of ``headers`` found in row 1 of the first sheet.

    Unreadable files are reported in the ``error`` column instead of failing the job. No other row is decoded.
    """

    def validate_file(content: bytes) -> tuple[str | None, list[str]]:
        try:
            actual_headers = {
                value for _, value in xlsx.Workbook(content).checked_header().values()
            }
        except MemoryError:
            raise
        except Exception as error:
            # The content is already in memory, so any other error means a bad file and is not retryable.
            return f"{type(error).__name__}: {error}", []
        return None, [header for header in headers if header in actual_headers]

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, matched_headers = zip(
                *(validate_file(content.as_py()) for content in batch["content"])
            )
            validated_batch = batch.drop_columns("content").append_column(
                "error", pa.array(errors, pa.string())
            )
            yield validated_batch.append_column(
                "headers", pa.array(matched_headers, pa.list_(pa.string()))
            )

    validation_fields = StructType.fromDDL("error string, headers array<string>")
    return workbooks.mapInArrow(
        validate_batches,
        StructType([*workbooks.drop("content").schema, *validation_fields]),
    )


def decode_rows(
    workbooks: DataFrame, fields: dict[str, str], *, whole_rows: bool = False
) -> DataFrame:
    """Decode the ``content`` of validated workbooks into one row per non-empty row of the first sheet.

    Each row has a ``src_row`` (0 for the header) and, for each of ``fields``, the cell from the leftmost column
    with the matching header. If ``whole_rows`` is set, the full row is also returned in ``cells``.
    """

    def read_rows(file: dict) -> Iterator[tuple[tuple, xlsx.Cells]]:
        workbook = xlsx.Workbook(file["content"], dates=whole_rows)
        column_indices = None
        for row_number, cells in workbook.rows():
            if column_indices is None:
                index_by_header = {
                    value: column
                    for column, (_, value) in sorted(cells.items(), reverse=True)
                }
                column_indices = [
                    index_by_header.get(header) for header in fields.values()
                ]
            row = (row_number - 1, *map(cells.get, column_indices))
            yield (
                (*row, _decode_whole_row(cells, workbook.days_after_1900))
                if whole_rows
                else row
            ), cells

    dtypes = (
        {"src_row": pa.int64()}
        | dict.fromkeys(fields, _CELL_TYPE)
        | ({"cells": _WHOLE_ROW_TYPE} if whole_rows else {})
    )
    return _flat_map_workbooks(workbooks, read_rows, pa.schema(dtypes))


def _decode_whole_row(cells: xlsx.Cells, epoch_offset_days: int) -> list[tuple]:
    return [
        (
            (column, cell_type, value)
            if cell_type != DATE_CELL_TYPE
            else (column, *_decode_date_cell(value, epoch_offset_days))
        )
        for column, (cell_type, value) in sorted(cells.items())
    ]


def _decode_date_cell(value: str, epoch_offset_days: int) -> tuple[str, str]:
    with suppress(ValueError):
        if _FIRST_DAY <= (serial_date := float(value) + epoch_offset_days) < _END_DAY:
            return DATE_CELL_TYPE, str(serial_date)
    return "n", value


def _flat_map_workbooks(
    workbooks: DataFrame,
    read_rows: Callable[[dict], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map files with ``read_rows``, which yields (row, source cells), keeping all file columns but ``content``."""
    metadata_schema = workbooks.drop("content").schema

    def decode_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sized_rows = (
            (
                (file_index, *row),
                sum([_CELL_OVERHEAD + len(value) for _, value in cells.values()]),
            )
            for file_index in range(len(batch))
            for row, cells in read_rows(batch.slice(file_index, 1).to_pylist()[0])
        )
        for rows in _batch_by_size(sized_rows, _CHUNK_BYTES):
            file_indices, *decoded_columns = zip(*rows)
            file_metadata = batch.select(metadata_schema.names).take(
                pa.array(file_indices, pa.int32())
            )
            columns = [*file_metadata, *map(pa.array, decoded_columns, schema.types)]
            yield pa.RecordBatch.from_arrays(
                columns, [*metadata_schema.names, *schema.names]
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _batch_by_size(
                (chunk, chunk.get_total_buffer_size()) for chunk in decode_chunks(batch)
            ):
                yield from pa.Table.from_batches(chunks).combine_chunks().to_batches()

    return workbooks.mapInArrow(
        decode_batches, StructType([*metadata_schema, *from_arrow_schema(schema)])
    )


def write_workbooks(
    rows: DataFrame,
    folder: str,
    *,
    workbook: Column,
    order: Sequence[str],
    columns: Sequence[str] | None,
    sheet: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Write each row to the file at its ``workbook`` path under ``folder``, overwriting existing files.

    Sheets contain ``columns`` with their display headers. If ``columns`` is None, rows must provide ``header``
    and ``cells``. If ``sheet`` is set, each workbook has one sheet per value of that column, in ascending order.
    The task count is derived from ``row_count``; if it is omitted, the rows are counted first.

    Sheets are numbered by row and rendered in parallel; the single task that writes a file only streams finished XML.
    Returns ``workbook``, ``sheets`` and ``sheet_rows`` for each file, once all are written.
    """
    spark = rows.sparkSession
    folder = files.qualify_path(spark, folder)
    if columns is None:
        row_xml = cells_as_xml("cells", "_row")
    else:
        row_xml = columns_as_xml([rows.schema[name] for name in columns], "_row")
    header_labels = [F.lit(SHEET_HEADERS.get(name, name)) for name in columns or ()]
    header = F.array(
        *[
            make_cell(F.lit(index), "s", label)
            for index, label in enumerate(header_labels)
        ]
    )
    num_tasks = max(
        files.get_io_task_count(spark),
        get_num_partitions(spark, rows.count() if row_count is None else row_count),
    )
    sheet_keys = ["_workbook", "_sheet"] if sheet else ["_workbook"]
    window = Window.partitionBy(*sheet_keys).orderBy(*order)
    rendered_df = (
        # Add the path after the shuffle, since it is much larger than the columns it is derived from.
        rows.repartition(num_tasks, workbook, *([sheet] if sheet else []))
        .withColumns(
            {
                "_workbook": workbook,
                "_sheet": F.col(sheet) if sheet else F.lit(DEFAULT_SHEET),
            }
        )
        .withColumns(
            {
                "_row": F.row_number().over(window) + 1,
                "_next": F.lead("_workbook").over(window),
            }
        )
        .withColumn("_header", F.col("header") if columns is None else header)
        .withColumn(
            "_xml",
            F.concat_ws(
                "", F.when(F.expr("_row = 2"), cells_as_xml("_header", "1")), row_xml
            ),
        )
        # Follow each sheet's last row with a row-count trailer record, which sorts to the end of the workbook.
        .withColumn(
            "_tally", F.expr("explode(if(_next IS NULL, array(0, _row - 1), array(0)))")
        )
        .select("_workbook", "_sheet", "_row", "_xml", "_tally")
    )
    # The window already sorted single-sheet workbooks. Avoid buffering their XML, which is several times the row size.
    if sheet:
        rendered_df = rendered_df.repartition(num_tasks, "_workbook")
        rendered_df = rendered_df.sortWithinPartitions(
            "_workbook", "_tally", "_sheet", "_row"
        )
    records_df = rendered_df.selectExpr(
        "_workbook", "_tally", "if(_tally = 0, string(_sheet), NULL) AS sheet", "_xml"
    )
    return checkpoint(
        records_df.mapInArrow(
            partial(store_workbooks, folder), from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )


def store_workbooks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted (workbook, row count, sheet, XML) records to files; the executor side of ``write_workbooks``.

    When a task is killed, truncated input can look like a normal end of data. Each workbook therefore ends with
    trailer records (null sheet) and is committed only if their counts sum to the number of rows written.
    """

    def iter_sheets(
        records: Iterator[tuple], expected_counts: list[int]
    ) -> Iterator[tuple[str, Iterator[str]]]:
        namer = SheetNamer()
        for sheet_name, sheet_records in groupby(records, itemgetter(2)):
            if sheet_name is None:
                expected_counts.extend(map(itemgetter(1), sheet_records))
            else:
                yield namer.take(sheet_name), map(itemgetter(3), sheet_records)

    records = (
        row
        for batch in batches
        for row in zip(*[c.to_numpy(zero_copy_only=False) for c in batch.columns])
    )
    for name, workbook_records in groupby(records, itemgetter(0)):
        expected_counts = []
        with files.replacing(f"{folder}/{name}") as stream:
            sheet_count, row_count = xlsx.write_workbook(
                stream, iter_sheets(workbook_records, expected_counts)
            )
            if row_count != sum(expected_counts):
                raise EOFError(f"the input for {name} broke off after {row_count} rows")
        yield pa.record_batch(
            [[name], [sheet_count], [row_count]], schema=_WRITE_RESULT_SCHEMA
        )


def invalidate_workbooks(reports_df: DataFrame, folder: str, workbook: Column) -> None:
    """Overwrite any existing workbook for these reports with a notice giving the report's ``status``."""
    folder = files.qualify_path(reports_df.sparkSession, folder)

    def invalidate_workbook(report: Row) -> None:
        if files.exists(uri := f"{folder}/{report.workbook}"):
            files.write_bytes(
                uri,
                xlsx.build_notice_workbook(
                    names.STALE_OUTPUT_MESSAGE.format(reason=report.status)
                ),
            )

    if files.exists(folder):
        reports_df.select(workbook.alias("workbook"), "status").foreach(
            invalidate_workbook
        )


def read_written_workbooks(
    written_df: DataFrame, folder: str, columns: dict[str, str]
) -> DataFrame:
    """Read the files listed by ``write_workbooks`` back from storage.

    ``columns`` maps the sheets' columns, from left to right, to their types. Each data row includes its
    ``workbook``, ``sheet_index``, ``sheet_name`` and ``sheet_row``.
    """
    spark = written_df.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_rows(file: dict) -> Iterator[tuple[tuple, xlsx.Cells]]:
        workbook = xlsx.Workbook(files.read_bytes(f"{folder}/{file['workbook']}"))
        for sheet_index, sheet_name in enumerate(workbook.sheet_names):
            for row_number, cells in workbook.rows(sheet_index):
                yield (
                    sheet_index + 1,
                    sheet_name,
                    row_number - 1,
                    *map(cells.get, range(len(columns))),
                ), cells

    position_fields = {
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "sheet_row": pa.int32(),
    }
    paths_df = written_df.select("workbook").repartition(files.get_io_task_count(spark))
    cast_exprs = [
        f"CAST({name}.value AS {dtype}) AS {name}" for name, dtype in columns.items()
    ]
    rows = _flat_map_workbooks(
        paths_df,
        read_rows,
        pa.schema(position_fields | dict.fromkeys(columns, _CELL_TYPE)),
    )
    return rows.where("sheet_row > 0").selectExpr(
        "workbook", *position_fields, *cast_exprs
    )
