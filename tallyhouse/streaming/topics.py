"""Kafka and file-based implementations of the order event topic.

Both use the same message schema: ``kafka_offset``, ``kafka_partition``, ``appended_at`` and
``payload``.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import EPOCH
from tallyhouse.operators.ranking import ROW_BITS
from tallyhouse.sources.filesystem import VISIBLE_FILES_GLOB, FileSystem
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.schemas import TOPIC_MESSAGES_SCHEMA

logger = logging.getLogger(__name__)

ARRIVAL_ORDER = ("appended_at", "kafka_partition", "kafka_offset")


class Topic(Protocol):
    """Interface for reading and publishing order events."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish each row's ``payload``, blocking until all are written."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str
    name: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self._connection(), subscribe=self.name, startingOffsets="earliest"
        )
        if self.max_messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch)
        return kafka_records_to_messages(reader.load())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return kafka_records_to_messages(reader.load())

    def publish(self, payloads: DataFrame) -> None:
        records = payloads.selectExpr("payload AS value")
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with broker timestamps in UTC."""
    return records.selectExpr(
        "offset AS kafka_offset",
        "partition AS kafka_partition",
        f"{EPOCH} + unix_micros(timestamp) * INTERVAL 1 MICROSECOND AS appended_at",
        "string(value) AS payload",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with one numbered segment directory per append."""

    folder: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_MESSAGES_SCHEMA)
        if self.max_files_per_batch:
            if not self.times_follow_arrival(spark):
                raise ValueError(
                    f"the files in {self.folder} were not modified in their order of arrival, so"
                    " batches of a set size could see a copy before its original; set no size"
                )
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(f"{self.folder}/segment-*")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def publish(self, payloads: DataFrame) -> None:
        segments = FileSystem(payloads.sparkSession, self.folder).names(self.folder)
        # Each task acts as a topic partition. Offsets increase across segments, with gaps.
        row_in_task = f"monotonically_increasing_id() % {1 << ROW_BITS}"
        self._add_segment(
            payloads.selectExpr(
                f"{len(segments) << ROW_BITS} + {row_in_task} AS kafka_offset",
                "spark_partition_id() AS kafka_partition",
                "localtimestamp() AS appended_at",
                "payload",
            )
        )

    def append(self, messages: DataFrame, files: int) -> None:
        """Append recorded messages, range-partitioned by arrival order into ``files`` files."""
        self._add_segment(messages.repartitionByRange(files, *ARRIVAL_ORDER))

    def _add_segment(self, messages: DataFrame) -> None:
        fs = FileSystem(messages.sparkSession, self.folder)
        staging_dir = f"{self.folder}/_draft-{uuid4().hex}"
        write_parquet(messages, staging_dir)
        for mtime_ms, name in enumerate(
            fs.names(staging_dir), start=time.time_ns() // 1_000_000
        ):
            fs.set_modified_millis(f"{staging_dir}/{name}", mtime_ms)
        fs.rename(
            staging_dir, f"{self.folder}/segment-{len(fs.names(self.folder)):08d}"
        )

    def times_follow_arrival(self, spark: SparkSession) -> bool:
        """Return whether modification times, which set Spark's read order, match arrival order."""
        mtimes = FileSystem(spark, self.folder).modified_millis(
            f"{self.folder}/segment-*/{VISIBLE_FILES_GLOB}"
        )
        return all(earlier < later for earlier, later in pairwise(mtimes))


def replay_topic(messages: DataFrame, topic_dir: str, batches: int = 3) -> FolderTopic:
    """Append recorded messages to a folder topic for replay over ``batches`` micro-batches.

    If the storage can't keep modification times in order, log a warning and use a single batch.
    """
    files_per_batch = max(1, messages.rdd.getNumPartitions())
    topic = FolderTopic(topic_dir, files_per_batch)
    topic.append(messages, batches * files_per_batch)
    if topic.times_follow_arrival(messages.sparkSession):
        return topic
    logger.warning(
        "%s keeps no order of files: replaying in one batch, not %d", topic_dir, batches
    )
    return FolderTopic(topic_dir)
