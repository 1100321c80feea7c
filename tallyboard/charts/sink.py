"""Image sink that writes one PNG per row of a chart DataFrame."""

import posixpath
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tallyboard.charts.canvas import Canvas, render_placeholder_png
from tallyboard.functions import names
from tallyboard.sources import files
from tallyboard.sources.scratch import checkpoint

_IMAGE_METADATA_SCHEMA = pa.schema(
    {"width": pa.int32(), "height": pa.int32(), "size_bytes": pa.int64()}
)


def write_images(
    charts_df: DataFrame,
    folder: str,
    render_fn: Callable[[dict], Canvas],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Render each row and write it to the relative path in ``image``, overwriting any existing file.

    Runs eagerly and returns ``keep_cols`` plus each image's ``width``, ``height`` and ``size_bytes``.
    """
    spark = charts_df.sparkSession
    folder = files.qualify_path(spark, folder)
    keep_cols = list(keep_cols)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = []
            for row_idx in range(batch.num_rows):
                (chart,) = batch.slice(row_idx, 1).to_pylist()
                canvas = render_fn(chart)
                png = canvas.to_png(chart["title"])
                files.write_bytes(f"{folder}/{chart['image']}", png)
                height, width = canvas.pixels.shape
                metadata.append(
                    {"width": width, "height": height, "size_bytes": len(png)}
                )
            columns = [
                *batch.select(keep_cols).columns,
                *pa.RecordBatch.from_pylist(metadata, _IMAGE_METADATA_SCHEMA).columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*keep_cols, *_IMAGE_METADATA_SCHEMA.names]
            )

    schema = StructType(
        [
            *charts_df.select(keep_cols).schema,
            *from_arrow_schema(_IMAGE_METADATA_SCHEMA),
        ]
    )
    return checkpoint(
        charts_df.repartition(files.get_io_task_count(spark), "image").mapInArrow(
            write_partition, schema
        )
    )


def invalidate_stale_images(
    reports_df: DataFrame,
    folder: str,
    path: Column,
    suffix: str | None = None,
    written_df: DataFrame | None = None,
) -> None:
    """Overwrite the reports' images from previous runs with a placeholder showing the report's ``status``.

    ``path`` is matched exactly unless ``suffix`` is given, in which case all images that start with ``path`` and end
    with ``suffix`` match. Images listed in ``written_df`` are left untouched.
    """
    folder = files.qualify_path(reports_df.sparkSession, folder)

    def list_matching_images(prefix: str) -> list[str]:
        if suffix is None:
            return [prefix] if files.exists(f"{folder}/{prefix}") else []
        parent = posixpath.dirname(prefix)
        candidates = (
            f"{parent}/{name}" for name in files.list_files(f"{folder}/{parent}")
        )
        return [
            image
            for image in candidates
            if image.startswith(prefix) and image.endswith(suffix)
        ]

    def find_existing_images(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for report in (report for batch in batches for report in batch.to_pylist()):
            if images := list_matching_images(report["image"]):
                yield pa.record_batch(
                    {"image": images, "status": [report["status"]] * len(images)}
                )

    def write_placeholder(row: Row) -> None:
        reason = "no_leaders" if row.status == "ok" else row.status
        files.write_bytes(
            f"{folder}/{row.image}",
            render_placeholder_png(names.STALE_OUTPUT_MESSAGE.format(reason=reason)),
        )

    num_partitions = reports_df.sparkSession.sparkContext.defaultParallelism
    paths_df = reports_df.select(path.alias("image"), "status").repartition(
        num_partitions, "image"
    )
    existing_df = paths_df.mapInArrow(
        find_existing_images, "image string, status string"
    )
    (
        existing_df
        if written_df is None
        else existing_df.join(written_df, "image", "left_anti")
    ).foreach(write_placeholder)
