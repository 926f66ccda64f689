"""Base class for streaming jobs: output table, checkpointing and micro-batch handling."""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import default_settings, is_local
from tallyhouse.sources.table import empty_relation_sql
from tallyhouse.sources.warehouse import STREAMING, Warehouse
from tallyhouse.streaming.lookups import CachedLookup
from tallyhouse.streaming.sinks import MicroBatch
from tallyhouse.streaming.topics import Topic

# State grows with the topic, so keep it on disk and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk, Spark's default checkpoint file manager spawns several shell processes per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Batches are coalesced to one write task per this many rows to avoid creating many small files.
MIN_ROWS_PER_TASK = 25_000


class StreamJob(ABC):
    """Keeps the table ``streaming/<name>`` up to date from a topic.

    Offsets are checkpointed inside the table's directory. Spark commits them only after
    :meth:`store` returns, so a stopped job resumes without data loss.

    ``subsets`` are SQL predicates on the output of :meth:`feed`. Matching rows are counted in the
    same pass that caches the batch.
    """

    name: ClassVar[str]
    columns: ClassVar[StructType | str]
    output_mode: ClassVar[str] = "update"
    subsets: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.table = warehouse.table(STREAMING, self.name)
        self.checkpoint = f"{self.table.folder}/_checkpoint"
        self.lookups: list[CachedLookup] = []

    @abstractmethod
    def feed(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the rows to write."""

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Write a micro-batch. Implementations must be idempotent."""

    def declare(self) -> None:
        """Create the job's tables if they do not exist."""
        self.table.declare(self.columns)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, topic: Topic, poll_seconds: float | None = 1) -> StreamingQuery:
        """Start the streaming query. With ``poll_seconds=None``, it stops once it has caught up."""
        self.declare()
        trigger = {"processingTime": f"{poll_seconds} seconds"}
        with default_settings(self.spark, self._settings()):
            return (
                self.feed(topic.stream(self.spark))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._handle)
                .trigger(
                    **({"availableNow": True} if poll_seconds is None else trigger)
                )
                .start()
            )

    def catch_up(self, topic: Topic) -> DataFrame:
        """Process all messages currently available in the topic and return the result."""
        try:
            self.start(topic, poll_seconds=None).awaitTermination()
        finally:
            for lookup in self.lookups:
                lookup.release()
        return self.read()

    def _settings(self) -> dict[str, object]:
        if not is_local(self.spark):
            return dict(STATE_SETTINGS)
        # Each shuffle partition has its own state store, and local mode needs only one per core.
        cores = self.spark.sparkContext.defaultParallelism
        settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        return (
            settings | LOCAL_DISK_SETTINGS
            if self.checkpoint.startswith("file:")
            else settings
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Counting evaluates the whole batch, which the state store requires even on a replay.
            count_exprs = [f"count_if({condition})" for condition in self.subsets]
            row_count, *subset_counts = batch_df.selectExpr(
                "count(*)", *count_exprs
            ).first()
            if row_count:
                coalesced_df = self._adaptive(batch_df).coalesce(
                    math.ceil(row_count / MIN_ROWS_PER_TASK)
                )
                subset_sizes = dict(zip(self.subsets, subset_counts, strict=True))
                self.store(
                    MicroBatch(
                        coalesced_df,
                        row_count,
                        self._stream_id(),
                        batch_id,
                        subset_sizes,
                    )
                )
        finally:
            batch_df.unpersist()

    def _adaptive(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a batch to the job's session, because AQE is disabled in the stream's session."""
        return self.spark.sql(empty_relation_sql(batch_df.schema)).union(batch_df)

    def _stream_id(self) -> str:
        return json.loads(self.table.files.read_text(f"{self.checkpoint}/metadata"))[
            "id"
        ]
