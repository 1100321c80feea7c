"""Shared streaming utilities: a file source and exactly-once micro-batch processing.

Each job stores everything under one root directory: the Spark checkpoint in ``_checkpoint``, its tables as
snapshots, and side tables partitioned by batch ID. Restarting with the same root resumes from the checkpoint.
"""

import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyboard.schemas import InputError
from tallyboard.sources import files
from tallyboard.sources.snapshots import Snapshot, Table
from tallyboard.sources.tables import empty_dataframe, partition_path, write_partitions


def read_stream(
    spark: SparkSession, path: str, schema: str, *, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet file, or a directory of incoming Parquet files, with an explicit schema."""
    path = files.qualify_path(spark, path)
    if not files.exists(path):
        raise InputError(f"there is nothing to stream at {path}")
    parent, name = posixpath.split(path)
    # The file source accepts a single file only through a glob pattern.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{parent}/{{{name}}}")
    )


def start(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[Snapshot, DataFrame], object],
    *,
    interval: str | None = None,
    fixed: dict | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch and commit its changes together with the batch ID.

    A committed batch that Spark replays after a restart is detected by its ID and skipped. With an ``interval``
    such as ``"5 minutes"`` the query keeps running; otherwise it stops after processing all available data.
    ``fixed`` holds the parameters that the stored tables depend on, which must not change across restarts.
    """
    spark = stream.sparkSession
    root = files.qualify_path(spark, root)
    stored_params = Snapshot(spark, root).notes.get("parameters", fixed)
    if stored_params != fixed:
        raise InputError(
            f"the job at {root} was started with {stored_params}, not {fixed}"
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot(spark, root)
        last_batch_id = snapshot.notes.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"the tables at {root} are at batch {last_batch_id}, but its checkpoint is at {batch_id}"
            )
        if batch_id > last_batch_id:
            snapshot.notes |= {"batch_id": batch_id, "parameters": fixed}
            process_batch(snapshot, batch)
            snapshot.save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    return writer.trigger(**trigger).start()


def append_to_side_table(snapshot: Snapshot, table: Table, df: DataFrame) -> None:
    """Write the current batch's rows to an append-only table. A retried batch overwrites its own partitions."""
    output_df = df.to(StructType.fromDDL(table.schema)).withColumn(
        "batch_id", F.lit(snapshot.notes["batch_id"])
    )
    write_partitions(
        output_df, f"{snapshot.root}/{table.name}", [*table.partition_by, "batch_id"]
    )


def read_side_table(
    snapshot: Snapshot,
    table: Table,
    partitions: Collection[tuple] | None = None,
    *,
    earlier_only: bool = False,
) -> DataFrame:
    """Read a side table, or selected partitions, as of the snapshot, excluding rows from uncommitted batches.

    While a batch is being processed, ``earlier_only`` excludes rows written by a failed attempt at that batch.
    """
    path = f"{snapshot.root}/{table.name}"
    schema = StructType.fromDDL(table.schema)
    requested_dirs = (
        [path]
        if partitions is None
        else [f"{path}/{partition_path(table.partition_by, p)}" for p in partitions]
    )
    existing_dirs = [
        directory for directory in requested_dirs if files.exists(directory)
    ]
    if not existing_dirs:
        return empty_dataframe(snapshot.spark, schema)
    df = (
        snapshot.spark.read.schema(f"{table.schema}, batch_id bigint")
        .option("basePath", path)
        .parquet(*existing_dirs)
    )
    return df.filter(
        F.col("batch_id") <= snapshot.notes.get("batch_id", -1) - earlier_only
    ).select(*schema.names)
