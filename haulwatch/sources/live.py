"""Partitioned tables that support streaming reads and writes and can be rewritten between runs.

Spark's file sink hides files that it did not write, and its file source treats any new file as new
data. Rewritten rows therefore go into a separate directory:

    streamed_000000/part=g000000/...    streaming output that has been compacted
    streamed_000000/part=g000001/...    streaming output written after compaction
    settled_000000/part=g000000/...     the compacted rows

Batch reads union the settled data with later streamed generations. Streaming queries see only the
streamed directory, so their checkpoints stay valid. Files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from haulwatch.functions.times import utc_date
from haulwatch.schemas import BIGINT, STRING, schema_of
from haulwatch.sources.files import Folder
from haulwatch.sources.guard import BatchRejectedError, conform_to_schema
from haulwatch.sources.layout import (
    ROUTE_PARTITION_PREDICATE,
    advisory_partition_size,
    with_route_key,
)
from haulwatch.sources.tables import (
    SINK_METADATA_DIR,
    AppendTable,
    Table,
    rebalance_by,
    write_parquet,
)

STREAMED = "streamed_"
SETTLED = "settled_"
PART = "part=g"


@dataclass(frozen=True)
class TableSegment:
    """A live table subdirectory and the SQL predicate that selects its current rows."""

    name: str
    folder: Folder
    condition: str

    @property
    def is_sink(self) -> bool:
        return (self.folder / SINK_METADATA_DIR).exists()


@dataclass
class LiveTable(Table):
    """An incrementally written table that supports one writer at a time.

    Attributes:
        date_column: The partition column containing the UTC date of the `dated_by` column.
        by_route: Whether each date is further partitioned by route.
    """

    date_column: str
    dated_by: str
    by_route: bool = False

    @property
    def partitions(self) -> StructType:
        route_fields = {"route_key": BIGINT} if self.by_route else {}
        return schema_of(part=STRING, **{self.date_column: DateType()}, **route_fields)

    def read(self) -> DataFrame:
        return self.read_with_layout().select(*self.schema.names)

    def read_with_layout(self) -> DataFrame:
        """Read the table with its partition columns (for pruning) and the source `file` path."""
        schema = schema_of(self.schema, self.partitions)
        columns = [*schema.names, "_metadata.file_path AS file"]
        # Without a unique option, Spark treats scans of one path as equal even if the files differ.
        reader = self.spark.read.schema(schema).option("listing", uuid.uuid4().hex)
        scans = (
            reader.parquet(segment.folder.path).where(segment.condition)
            for segment in self.sections()
        )
        return reduce(DataFrame.union, (scan.selectExpr(*columns) for scan in scans))

    def sections(self) -> list[TableSegment]:
        """Return the segments that contain the current rows."""
        base_predicate = ROUTE_PARTITION_PREDICATE if self.by_route else "true"
        uncompacted_predicate = f"part >= 'g{self._generation()}' AND {base_predicate}"
        predicates = dict.fromkeys(self.folder.names(SETTLED)[-1:], base_predicate)
        predicates |= dict.fromkeys(self._streamed_names(), uncompacted_predicate)
        return [
            TableSegment(name, self.folder / name, predicate)
            for name, predicate in predicates.items()
        ]

    def stream(self, **options: object) -> DataFrame:
        """Stream the current writer's output. `options` are passed to Spark's file source."""
        return self.streamed()[-1].stream(**options)

    def streamed(self) -> list[AppendTable]:
        """Return each writer's original output as a table, oldest first."""
        paths = (f"{self.path}/{name}" for name in self._streamed_names())
        return [AppendTable(self.spark, path, self.schema) for path in paths]

    def sink(self, rows: DataFrame, has_checkpoint: bool) -> DataStreamWriter:
        """Return a streaming append writer. Raise if it would hide, skip or duplicate rows."""
        *_, latest = tables = self.streamed()
        if not has_checkpoint and any(
            (table.folder / SINK_METADATA_DIR).names() for table in tables
        ):
            raise BatchRejectedError(
                f"the stream that wrote {self.path} has lost its saved progress, and a new one "
                "would skip or repeat rows: recover the streams first"
            )
        if (
            latest.folder.names(PART)
            and not (latest.folder / SINK_METADATA_DIR).exists()
        ):
            raise BatchRejectedError(
                f"a streaming sink would hide the batches appended to {self.path}"
            )
        output_df = self._laid_out(rows).withColumn(
            "part", lit(f"g{self._generation()}")
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            *self.partitions.names
        )
        return writer.option("path", latest.path)

    def begin_writer(self) -> None:
        """Create a new sink directory for a stream whose batch IDs restart at 0.

        Downstream streams switch to it on their next start, so let them catch up first.
        """
        (self.folder / f"{STREAMED}{len(self._streamed_names()):06d}").create()

    def append(self, rows: DataFrame) -> None:
        """Add a batch whole, to a table that has no streaming sink."""
        folder = self.streamed()[-1].folder
        if (folder / SINK_METADATA_DIR).exists():
            raise BatchRejectedError(
                f"readers of {self.path} see only what its streaming sink writes"
            )
        name = f"{PART}{self._generation()}_{uuid.uuid4().hex}"
        self._staged(rows).move_to(folder / name)

    def compact(self) -> None:
        """Compact newly streamed rows into a few large files. Stop the writer first."""
        generation = self._generation()
        uncompacted_df = self.read_with_layout().where(f"part >= 'g{generation}'")
        compacted_dir = self.folder / max(
            self.folder.names(SETTLED), default=f"{SETTLED}{generation}"
        )
        staging_dir = self._staged(uncompacted_df.select(*self.schema.names))
        compacted_dir.create()
        staging_dir.move_to(compacted_dir / f"{PART}{generation}")

    def replace(self, rows: DataFrame) -> None:
        """Replace the contents. Downstream streams do not receive `rows`. Stop the writer first."""
        generation = self._generation()
        self._staged(rows, f"{PART}{generation}").move_to(
            self.folder / f"{SETTLED}{generation}"
        )

    def _staged(self, rows: DataFrame, subfolder: str = "") -> Folder:
        """Write `rows` to a new staging directory (or its `subfolder`) that readers ignore."""
        staging_dir = self.folder / f"staged_{uuid.uuid4().hex}"
        partition_cols = self.partitions.names[1:]
        rebalanced_df = rebalance_by(self._laid_out(rows), partition_cols)
        with advisory_partition_size(self.spark):
            write_parquet(
                rebalanced_df, f"{staging_dir.path}/{subfolder}", partition_cols
            )
        return staging_dir

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        dated_df = conform_to_schema(rows, self.schema).withColumn(
            self.date_column, utc_date(self.dated_by)
        )
        return with_route_key(dated_df) if self.by_route else dated_df

    def _generation(self) -> str:
        """Return the current write generation: the last settled generation plus one, or zero."""
        latest_settled = self.folder.names(SETTLED)[-1:]
        parts = (
            part for name in latest_settled for part in (self.folder / name).names(PART)
        )
        return f"{max((int(part.removeprefix(PART)) + 1 for part in parts), default=0):06d}"

    def _streamed_names(self) -> list[str]:
        if names := self.folder.names(STREAMED):
            return names
        (self.folder / f"{STREAMED}{0:06d}").create()
        return self.folder.names(STREAMED)
