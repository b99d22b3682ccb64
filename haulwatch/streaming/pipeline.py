"""Run bronze, silver and gold as three concurrent streams, chained through their tables."""

from __future__ import annotations

import itertools
import logging
import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from haulwatch.streaming.monitor import get_stream_health
from haulwatch.streaming.runner import Stream, StreamRunner
from haulwatch.streaming.stages import start_bronze, start_gold, start_silver

log = logging.getLogger(__name__)

STATUS_INTERVAL_S = 30

# How often a stream without a trigger interval polls for new input.
POLLING_OPTIONS = {"spark.sql.streaming.pollingDelay": "100ms"}


class StreamGroup:
    """A group of concurrent streams. As a context manager, it stops them all on exit.

    Start streams through `runner`, upstream first, and register each with `add`. An `availableNow`
    stream would terminate before its upstream has written, so in drain mode all streams instead
    run with a zero-interval trigger until `catch_up` returns.
    """

    def __init__(self, runner: StreamRunner):
        self.streams: list[Stream] = []
        self.is_draining = runner.settings.drain
        if self.is_draining:
            settings = runner.settings
            options = POLLING_OPTIONS | dict(settings.spark_options)
            polling_settings = replace(
                settings, drain=False, trigger=timedelta(), spark_options=options
            )
            runner = replace(runner, settings=polling_settings)
        self.runner = runner

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def add(self, stream: Stream) -> None:
        self.streams.append(stream)
        log.info("started %s as %s", stream.name, stream.query.id)

    def add_layers(self, messages: DataFrame) -> None:
        """Start the bronze, silver and gold streams on a stream of messages."""
        lake = self.runner.lake
        self.add(start_bronze(self.runner, messages))
        self.add(
            start_silver(self.runner, lake.readings.stream(), lake.vehicles.read())
        )
        self.add(start_gold(self.runner, lake.silver.stream()))

    def catch_up(self) -> None:
        """Block until every stream has processed all currently available input."""
        for stream in self.streams:
            stream.query.processAllAvailable()

    def wait(self) -> None:
        """Catch up in drain mode. Otherwise block until a stream terminates, raising any error."""
        if self.is_draining:
            self.catch_up()
            self.log_status()
            return
        for elapsed_s in itertools.count():
            if elapsed_s % STATUS_INTERVAL_S == 0:
                self.log_status()
            for stream in self.streams:
                if not stream.query.isActive:
                    stream.query.awaitTermination()
                    return
            time.sleep(1)

    def log_status(self) -> None:
        for stream in self.streams:
            log.info(
                "%s (%s): %s",
                stream.name,
                stream.query.id,
                stream.query.status["message"],
            )

    def health(self, messages: DataFrame | None = None) -> DataFrame:
        """Return one `get_stream_health` row per stream. Bronze lag requires `messages`."""
        lake = self.runner.lake
        sources = {
            "silver": lake.bronze.read().select("ingestion_time"),
            "gold": lake.silver.read().select("ingestion_time"),
        }
        if messages is not None:
            sources["bronze"] = messages.select("kafka_enqueue_time")
        queries = {stream.name: stream.query for stream in self.streams}
        return get_stream_health(lake.spark, queries, sources)

    def stop(self) -> None:
        """Stop all streams in reverse start order. Interrupted batches are rerun on restart."""
        for stream in reversed(self.streams):
            stream.stop()


def run_pipeline(runner: StreamRunner, messages: DataFrame) -> None:
    """Run the bronze-to-gold pipeline until caught up in drain mode, or indefinitely otherwise."""
    with StreamGroup(runner) as group:
        group.add_layers(messages)
        group.wait()
