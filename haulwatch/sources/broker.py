"""Message topics backed by a Kafka-compatible broker or a Parquet directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulwatch import schemas
from haulwatch.functions import alias_columns
from haulwatch.sources.tables import AppendTable

log = logging.getLogger(__name__)

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


class Topic(Protocol):
    """A source and sink of rows in the `MESSAGES` schema."""

    def read(self, spark: SparkSession) -> DataFrame: ...

    def stream(self, spark: SparkSession) -> DataFrame: ...

    def write(self, messages: DataFrame) -> None: ...


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only directory of Parquet files."""

    path: str
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendTable(spark, self.path, schemas.MESSAGES).read()

    def stream(self, spark: SparkSession) -> DataFrame:
        limit = self.max_files_per_trigger
        options = {"maxFilesPerTrigger": limit} if limit else {}
        return AppendTable(spark, self.path, schemas.MESSAGES).stream(**options)

    def write(self, messages: DataFrame) -> None:
        AppendTable(messages.sparkSession, self.path, schemas.MESSAGES).append(messages)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    If `username` is set, the connection uses SASL PLAIN over TLS. `options` are passed through to
    the connector and override the derived options.
    """

    servers: str
    name: str
    username: str | None = None
    password: str = field(default="", repr=False)
    max_offsets_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.read_options())
        )

    def write(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(format="kafka", **self.write_options())

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate data loss."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return options | self._connection_options()

    def write_options(self) -> dict[str, str]:
        """Return sink options that require acknowledgement from all in-sync replicas."""
        return {"topic": self.name, "kafka.acks": "all"} | self._connection_options()

    def _connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{PLAIN_LOGIN_MODULE} required {credentials};"
            )
        return options | dict(self.options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the `MESSAGES` schema."""
    return records.select(
        *alias_columns(
            kafka_partition="partition",
            kafka_offset="offset",
            kafka_enqueue_time="timestamp",
            msg_key="key",
            msg_value="value",
        )
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to Kafka sink columns. The key determines the Kafka partition."""
    return messages.select(*alias_columns(key="msg_key", value="msg_value"))


def publish(messages: DataFrame, topic: Topic) -> int:
    """Write `messages` to `topic` and return the number written."""
    observation = Observation()
    topic.write(messages.observe(observation, F.count("*").alias("messages")))
    count = observation.get["messages"]
    log.info("published %d messages to %s", count, topic)
    return count


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
