"""Replay historical data through streams, as a single backlog or in its original batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from haulwatch.config import StreamSettings
from haulwatch.sources.files import Folder
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.sources.tables import AppendTable, write_parquet
from haulwatch.sources.workspace import new_workspace_path
from haulwatch.streaming.pipeline import StreamGroup
from haulwatch.streaming.runner import Stream, StreamRunner

REPLAY_BATCH_COLUMN = "delivery"


def create_replay_runner(spark: SparkSession, **settings: object) -> StreamRunner:
    """Create a drain-mode runner on a scratch lakehouse, passing `settings` to `StreamSettings`."""
    return StreamRunner(
        Lakehouse.scratch(spark), StreamSettings(drain=True, **settings)
    )


class ReplayBatches:
    """Partitions rows by an integer batch `number` and replays them one batch at a time.

    The rows are partitioned in a single pass. Iterating releases the batches in ascending order,
    so a stream that is drained in the loop body processes each as one micro-batch.
    """

    def __init__(self, rows: DataFrame, number: Column):
        spark = rows.sparkSession
        workspace = new_workspace_path(spark, "deliveries")
        self._waiting = Folder(spark, f"{workspace}/waiting")
        self._inbox = AppendTable(spark, f"{workspace}/inbox", rows.schema)
        self._inbox.folder.create()
        write_parquet(
            rows.withColumn(REPLAY_BATCH_COLUMN, number),
            self._waiting.path,
            [REPLAY_BATCH_COLUMN],
        )

    def __iter__(self) -> Iterator[int]:
        for number in sorted(
            int(name.partition("=")[2])
            for name in self._waiting.names(REPLAY_BATCH_COLUMN)
        ):
            self.release(number)
            yield number

    def release(self, number: int) -> None:
        """Move batch `number` into the stream's source directory, if it has any rows."""
        partition_name = f"{REPLAY_BATCH_COLUMN}={number}"
        if (staged_dir := self._waiting / partition_name).exists():
            staged_dir.move_to(self._inbox.folder / partition_name)

    def read(self) -> DataFrame:
        """Return the rows released so far."""
        return self._inbox.read()

    def stream(self) -> DataFrame:
        return self._inbox.stream()

    def play(
        self,
        runner: StreamRunner,
        start_stream: Callable[[StreamRunner, DataFrame], Stream],
    ) -> Stream:
        """Start a stream, process each batch in order, then stop the stream."""
        with StreamGroup(runner) as group:
            stream = start_stream(group.runner, self.stream())
            group.add(stream)
            for _ in self:
                group.catch_up()
        return stream
