"""Start streaming queries with their checkpoint, trigger and state store configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulwatch.config import StreamSettings
from haulwatch.functions.times import to_interval_string, shift_time
from haulwatch.session import PARQUET_OPTIONS, session_options
from haulwatch.sources.files import Folder
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.live import LiveTable
from haulwatch.sources.tables import AppendTable, Table

STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
ROCKSDB_STATE_STORE = f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"

DEFAULT_OPTIONS = {
    # State grows with fleet size, so keep it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch has one file per route. Avoid the listing job Spark would launch for 32 or more paths.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Avoid skew: otherwise every reading from a high-volume device is shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local file system, Spark's default checkpoint manager spawns several processes per rename.
LOCAL_CHECKPOINT_OPTIONS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Stream:
    """A started streaming query, its output table, and the session config keys to unset on stop."""

    name: str
    query: StreamingQuery
    table: Table
    held_options: Sequence[str] = ()

    def drained(self) -> DataFrame:
        """Wait for a drain-mode query to terminate and read its table. Raise if the query failed."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        self.query.stop()
        for key in self.held_options:
            self.table.spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRunner:
    """Starts streams in a lakehouse. Reusing a stream name resumes from its checkpoint."""

    lake: Lakehouse
    settings: StreamSettings = field(default_factory=StreamSettings)

    def append(
        self, name: str, df: DataFrame, table: AppendTable | LiveTable | None = None
    ) -> Stream:
        """Append `df` exactly once to `table`, which defaults to the feed called `name`."""
        table = table or self.lake.feed(name, df.schema)
        return self._start(name, table.sink(df, self.lake.has_progress(name)), table)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        table: Table,
        mode: str = "append",
    ) -> Stream:
        """Write each micro-batch to `table` using `handler`, with at-least-once semantics."""
        return self._start(
            name, df.writeStream.outputMode(mode).foreachBatch(handler), table
        )

    def watermark_of(self, stream: Stream) -> Column:
        """Return a reading stream's latest watermark in unshifted event time, or null if none."""
        watermarks = (
            progress.eventTime.get("watermark")
            for progress in stream.query.recentProgress
        )
        latest_watermark = lit(max(filter(None, watermarks), default=None)).cast(
            "timestamp_ltz"
        )
        return shift_time(latest_watermark, -self.settings.time_shift)

    def _start(self, name: str, writer: DataStreamWriter, table: Table) -> Stream:
        if self.settings.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=to_interval_string(self.settings.trigger)
            )
        checkpoint = self.lake.checkpoint(name)
        spark = self.lake.spark
        sink_options = self._unset(PARQUET_OPTIONS)
        # A query copies the session config at start, but its sink keeps reading the original,
        # so these options must stay set until the stream stops.
        for key, value in sink_options.items():
            spark.conf.set(key, value)
        with session_options(spark, self._options(checkpoint)):
            query = writer.start(
                queryName=self.lake.catalog.prefix + name, checkpointLocation=checkpoint
            )
        return Stream(name, query, table, tuple(sink_options))

    def _options(self, checkpoint: str) -> dict[str, str]:
        """Return the defaults not set in the session, overridden by `settings.spark_options`."""
        spark = self.lake.spark
        defaults = dict(DEFAULT_OPTIONS)
        if Folder(spark, checkpoint).is_local:
            defaults |= LOCAL_CHECKPOINT_OPTIONS
        return self._unset(defaults) | dict(self.settings.spark_options)

    def _unset(self, options: Mapping[str, str]) -> dict[str, str]:
        conf = self.lake.spark.conf
        return {
            key: value for key, value in options.items() if conf.get(key, None) is None
        }
