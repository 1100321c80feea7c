"""Snapshot-versioned Parquet tables with crash-safe read-modify-write updates.

Overwriting a Parquet partition in place is not atomic and can lose its only copy. Instead, an update writes changed
partitions to new directories, then commits a small manifest listing the active directories. Until that manifest
exists, readers and restarted jobs see the previous snapshot. Nothing is ever deleted. Assumes a single writer.
"""

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyboard.sources import files
from tallyboard.sources.tables import empty_dataframe, partition_path


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, DDL schema and integer partition columns."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()


class Snapshot:
    """The latest committed state of the tables under ``root``, plus this instance's uncommitted changes.

    ``notes`` is metadata committed atomically with the tables. Jobs use it to track which input has been processed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        manifests = [
            name
            for name in files.list_files(f"{self.root}/_snapshots")
            if name.endswith(".json")
        ]
        state = (
            json.loads(files.read_bytes(f"{self.root}/_snapshots/{manifests[-1]}"))
            if manifests
            else {}
        )
        self.version: int = state.get("version", 0)
        self.notes: dict = state.get("notes", {})
        # Table name -> partition path -> space-separated IDs of the writes that make up the partition.
        self._writes: dict[str, dict[str, str]] = state.get("writes", {})

    def partitions(self, table: Table) -> set[tuple]:
        """Return the values of the table's non-empty partitions."""
        return {
            tuple(map(int, re.findall(r"=(-?\d+)", subdir)))
            for subdir in self._writes.get(table.name, {})
        }

    def folders(
        self, table: Table, partitions: Collection[tuple] | None = None
    ) -> list[str]:
        """Return the active data directories of a table or the given partitions, excluding superseded ones."""
        writes = self._writes.get(table.name, {})
        subdirs = (
            writes
            if partitions is None
            else [partition_path(table.partition_by, p) for p in partitions]
        )
        locations = (
            (write_id, subdir)
            for subdir in sorted(subdirs)
            for write_id in writes.get(subdir, "").split()
        )
        return [
            f"{self.root}/{table.name}/{write_id}/{subdir}"
            for write_id, subdir in locations
        ]

    def read(
        self, table: Table, partitions: Collection[tuple] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        schema = StructType.fromDDL(table.schema)
        paths = self.folders(table, partitions)
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.name}"
        )
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[tuple] | None = None
    ) -> None:
        """Overwrite a table or the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        writes = {} if partitions is None else dict(self._writes.get(table.name, {}))
        for values in partitions or ():
            writes.pop(partition_path(table.partition_by, values), None)
        self._writes[table.name] = writes | self._write(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table without rewriting existing data."""
        writes = self._writes.setdefault(table.name, {})
        for subdir, write_id in self._write(table, df).items():
            writes[subdir] = f"{writes.get(subdir, '')} {write_id}".lstrip()

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        write_id = f"write=v{self.version + 1}-{uuid.uuid4().hex}"
        output_path = f"{self.root}/{table.name}/{write_id}"
        df.to(StructType.fromDDL(table.schema)).write.partitionBy(
            *table.partition_by
        ).parquet(output_path)
        return dict.fromkeys(
            files.list_partitions(output_path, table.partition_by), write_id
        )

    def save(self) -> None:
        """Atomically commit all pending changes to the tables and ``notes``."""
        self.version += 1
        state = {"version": self.version, "notes": self.notes, "writes": self._writes}
        manifest_path = f"{self.root}/_snapshots/{self.version:012d}.json"
        if files.exists(manifest_path):
            raise RuntimeError(f"another job has updated {self.root} in the meantime")
        files.write_bytes(
            manifest_path, json.dumps(state, indent=1, sort_keys=True).encode()
        )
