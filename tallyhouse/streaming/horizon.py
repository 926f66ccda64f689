"""Deduplicate events with bounded state, for topics too large to retain every event id."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import epoch_micros
from tallyhouse.operators.dedup import deduplicate_arrow_batches
from tallyhouse.operators.joins import prefilter
from tallyhouse.sources.schemas import LANDED_EVENTS_SCHEMA, TOPIC_MESSAGES_SCHEMA
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.decoding import decode_valid_messages
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import MicroBatch, append_batch


class HorizonDeduplicator(StreamJob):
    """Deduplicates valid messages, keeping each id in state for ``horizon`` of broker time.

    A duplicate that arrives after the horizon may be emitted again, but no event is lost. Spark
    drops messages that are behind the watermark, such as those from a lagging partition, so these
    are deduplicated against the stored events instead.
    """

    name = "recent_events"
    columns = StructType(
        [field for field in LANDED_EVENTS_SCHEMA if field.name != "ingested_at"]
    )
    output_mode = "append"

    def __init__(
        self, warehouse: Warehouse, horizon: timedelta = timedelta(hours=24)
    ) -> None:
        super().__init__(warehouse)
        self.horizon_micros = horizon // timedelta(microseconds=1)

    def feed(self, messages: DataFrame) -> DataFrame:
        """Emit deduplicated events, plus the raw messages needed to recover late events."""
        raw_df = messages.withColumn("broker_micros", epoch_micros("appended_at"))
        events = decode_valid_messages(raw_df).select(
            *self.columns.names, "broker_micros"
        )
        deduplicated_df = (
            deduplicate_arrow_batches(events, "event_id")
            .withColumn("broker_time", F.timestamp_micros("broker_micros"))
            .withWatermark("broker_time", f"{self.horizon_micros} microseconds")
            .dropDuplicatesWithinWatermark(["event_id"])
            .select(*self.columns.names)
        )
        return deduplicated_df.unionByName(raw_df, allowMissingColumns=True)

    def store(self, batch: MicroBatch) -> None:
        """Append new and late events, and record the latest broker time."""
        new_df = batch.rows.filter("event_id IS NOT NULL").select(*self.columns.names)
        min_micros, max_micros = batch.rows.agg(
            F.min("broker_micros"), F.max("broker_micros")
        ).first()
        metadata = self.table.current().notes
        previous_max_micros = metadata.get("latest_micros", min_micros)
        # Late event ids never enter the state store, so check the table for duplicates until then.
        recheck_until = metadata.get("unsure_until_micros")
        watermark = previous_max_micros - self.horizon_micros
        if min_micros <= watermark:
            late_messages = batch.rows.filter(f"broker_micros <= {watermark}")
            late_events = decode_valid_messages(
                late_messages.select(*TOPIC_MESSAGES_SCHEMA.names)
            )
            new_df = new_df.union(late_events.select(*new_df.columns)).dropDuplicates(
                ["event_id"]
            )
            horizon_end = (
                late_messages.agg(F.max("broker_micros")).first()[0]
                + self.horizon_micros
            )
            recheck_until = (
                horizon_end
                if recheck_until is None
                else max(horizon_end, recheck_until)
            )
        if recheck_until is not None and min_micros < recheck_until:
            existing_df = prefilter(self.table.read(), new_df, ["event_id"], batch.size)
            new_df = new_df.join(existing_df, "event_id", "left_anti")
        metadata = {
            "latest_micros": max(max_micros, previous_max_micros),
            "unsure_until_micros": recheck_until,
        }
        append_batch(self.table, batch, new_df, **metadata)


def count_emitted_copies(messages: DataFrame, emitted_df: DataFrame) -> DataFrame:
    """Count the valid input ``messages`` and output ``copies`` for each emitted event."""
    return (
        decode_valid_messages(messages)
        .selectExpr("event_id", "false AS is_copy")
        .unionByName(emitted_df.selectExpr("event_id", "true AS is_copy"))
        .groupBy("event_id")
        .agg(
            F.expr("count_if(NOT is_copy) AS messages"),
            F.expr("count_if(is_copy) AS copies"),
        )
        .filter("copies > 0")
    )
