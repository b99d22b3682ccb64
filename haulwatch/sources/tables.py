"""Append-only and snapshot Parquet tables with a fixed schema."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulwatch.session import PARQUET_OPTIONS, session_options
from haulwatch.sources.files import Folder
from haulwatch.sources.guard import (
    BatchRejectedError,
    conform_to_schema,
    require_non_null,
)

# The directory where Spark's streaming file sink logs its committed files.
SINK_METADATA_DIR = "_spark_metadata"

BATCH_PREFIX = "batch_"
VERSION_PREFIX = "version_"


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `rows` as Parquet, failing if `path` already exists."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with session_options(rows.sparkSession, PARQUET_OPTIONS):
        writer.parquet(path, mode="error", partitionBy=list(partition_by) or None)


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by `columns` to avoid small files, splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *columns) if columns else rows


@dataclass
class Table(ABC):
    """A Parquet directory with a fixed schema."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""

    def _empty(self) -> DataFrame:
        return conform_to_schema(
            self.spark.range(1).where("false").select(), self.schema
        )


@dataclass
class AppendTable(Table):
    """An append-only table that can be read as a stream.

    It is written either by `append` or by a single streaming sink, never both.

    Attributes:
        required: Columns that `append` requires to be non-null.
    """

    required: Sequence[str] = ()

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return self._empty()
        # Without a unique option, Spark treats scans of one path as equal even if the files differ.
        reader = self.spark.read.schema(self.schema).option("listing", uuid.uuid4().hex)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def stream(self, **options: object) -> DataFrame:
        """Stream the table from the beginning. `options` are passed to Spark's file source."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(recursiveFileLookup=True, **options).parquet(self.path)

    def append(self, rows: DataFrame, batch_id: int | str | None = None) -> None:
        """Append a batch atomically, rejecting it on a schema mismatch or a null required value.

        A batch whose `batch_id` already exists is skipped, which makes retries idempotent.
        """
        folder, attempt_id = self.folder, uuid.uuid4().hex
        if (folder / SINK_METADATA_DIR).exists():
            raise BatchRejectedError(
                f"readers of {self.path} see only what its streaming sink writes"
            )
        destination = (
            folder / f"{BATCH_PREFIX}{attempt_id if batch_id is None else batch_id}"
        )
        if destination.exists():
            return
        rows = conform_to_schema(rows, self.schema)
        require_non_null(rows, self.required)
        # Spark's readers skip names that start with an underscore.
        staging_dir = folder / f"_staged_{attempt_id}"
        write_parquet(rows, staging_dir.path)
        staging_dir.move_to(destination)

    def batch_ids(self) -> list[str]:
        """Return the IDs of the appended batches, sorted lexicographically."""
        return [
            name.removeprefix(BATCH_PREFIX) for name in self.folder.names(BATCH_PREFIX)
        ]

    def read_batches(self, batch_ids: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{BATCH_PREFIX}{batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty()
        )

    def sink(self, rows: DataFrame, has_checkpoint: bool) -> DataStreamWriter:
        """Return a streaming append writer. Raise if it would hide stored rows or skip new ones."""
        has_sink_metadata = bool((self.folder / SINK_METADATA_DIR).names())
        if has_sink_metadata and not has_checkpoint:
            raise BatchRejectedError(
                f"the stream that wrote {self.path} has lost its saved progress, and a new one "
                "would skip as many batches as are stored: restore it, or start a new table"
            )
        if not has_sink_metadata and self.folder.names(BATCH_PREFIX):
            raise BatchRejectedError(
                f"a streaming sink would hide the batches appended to {self.path}"
            )
        return (
            conform_to_schema(rows, self.schema)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass
class SnapshotTable(Table):
    """A single-writer table that stores each full snapshot in a new versioned subdirectory.

    Readers use the latest version with a `_SUCCESS` marker, so they never see a partial write,
    and the previous version remains current if a write fails.

    Attributes:
        partition_by: Partition columns for each version.
        keep_versions: If set, the number of most recent versions written by this instance to
            retain. Versions from earlier runs are never deleted.
        on_replace: Called with the path of each new version, for example to update a catalog.
    """

    partition_by: Sequence[str] = ()
    keep_versions: int | None = None
    on_replace: Callable[[str], None] | None = None
    _written: deque[str] = field(default_factory=deque, init=False, repr=False)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the given `version` if it is still retained."""
        if version is None:
            version = self.current_version()
        elif not self._is_complete(version):
            raise LookupError(f"{self.path} has no version {version}")
        if version is None:
            return self._empty()
        rows = self.spark.read.schema(self.schema).parquet(self.version_path(version))
        return rows.select(*self.schema.names) if self.partition_by else rows

    def replace(self, rows: DataFrame) -> None:
        """Write `rows` as a new snapshot. They may be derived from the current snapshot."""
        path = self.version_path(max(self._attempts(), default=0) + 1)
        rows = conform_to_schema(rows, self.schema)
        write_parquet(rebalance_by(rows, self.partition_by), path, self.partition_by)
        self._written.append(path)
        if self.on_replace:
            self.on_replace(path)
        while self.keep_versions and len(self._written) > self.keep_versions:
            Folder(self.spark, self._written.popleft()).remove()

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(filter(self._is_complete, self._attempts()))

    def current_version(self) -> int | None:
        return next(filter(self._is_complete, reversed(self._attempts())), None)

    def current_path(self) -> str:
        """Return the current snapshot's path, or an empty placeholder directory if none exists."""
        if version := self.current_version():
            return self.version_path(version)
        placeholder = self.folder / "empty"
        placeholder.create()
        return placeholder.path

    def version_path(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:09d}"

    def _attempts(self) -> list[int]:
        names = self.folder.names(VERSION_PREFIX)
        return [int(name.removeprefix(VERSION_PREFIX)) for name in names]

    def _is_complete(self, version: int) -> bool:
        return Folder(self.spark, f"{self.version_path(version)}/_SUCCESS").exists()
