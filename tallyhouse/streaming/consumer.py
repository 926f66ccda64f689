"""Ingest order events into the landing table exactly once and quarantine invalid messages."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import LANDED_EVENTS_SCHEMA
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import AUDIT, Warehouse
from tallyhouse.streaming.decoding import EVENT_FIELDS, decode
from tallyhouse.streaming.events import deduplicate_by_arrival
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import MicroBatch, insert_if_absent

QUARANTINE = "quarantined_messages"
QUARANTINE_COLUMNS = (
    "kafka_partition int, kafka_offset bigint, reason string, payload string"
)
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
IS_VALID = "reason IS NULL"
IS_INVALID = "reason IS NOT NULL"


class InvalidMessageError(ValueError):
    """Raised when a consumer in strict mode reads an invalid message."""


class EventConsumer(StreamJob):
    """Writes the first valid message for each event id to the landing table.

    Existing rows are never overwritten. Each consumer ``group`` has its own checkpoint, so a new
    group replays the topic from the start and inserts only missing events. In ``strict`` mode, the
    consumer fails on the first batch with an invalid message and writes nothing from that batch.
    """

    name = "landed_events"
    columns = LANDED_EVENTS_SCHEMA
    subsets = (IS_VALID, IS_INVALID)
    optional_fields: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self, warehouse: Warehouse, group: str = "landing", strict: bool = False
    ) -> None:
        super().__init__(warehouse)
        self.checkpoint = f"{self.checkpoint}/{group}"
        self.strict = strict
        self.quarantine = warehouse.table(AUDIT, QUARANTINE)
        self._inherited = Table(self.spark, f"{self.checkpoint}/inherited-ids")

    def declare(self) -> None:
        """Create the tables and, on a group's first run, snapshot the existing event ids."""
        super().declare()
        self.quarantine.declare(QUARANTINE_COLUMNS)
        version = self.table.current()
        if version.rows and not self.table.files.exists(f"{self.checkpoint}/metadata"):
            existing_ids_df = self.table.read(version).selectExpr(
                "lower(event_id) AS identity"
            )
            self._inherited.replace(
                existing_ids_df, parts=[part.name for part in version.parts]
            )

    def feed(self, messages: DataFrame) -> DataFrame:
        """Decode once, then deduplicate events by id and invalid messages by partition and offset.

        Existing event ids seed the deduplication state in the first batch and take precedence over
        incoming messages.
        """
        keyed_df = decode(messages, self.optional_fields).withColumns(
            {
                "identity": F.expr(
                    "if(reason IS NULL, event_id, kafka_partition || ':' || kafka_offset)"
                ),
                "payload": F.expr("if(reason IS NULL, NULL, payload)"),
            }
        )
        if self._inherited.exists():
            (folder,) = self._inherited.current_folders()
            existing_ids_df = self.spark.readStream.schema("identity string").parquet(
                folder
            )
            keyed_df = keyed_df.unionByName(existing_ids_df, allowMissingColumns=True)
        columns = [
            *EVENT_FIELDS,
            *self.optional_fields,
            *POSITION_COLUMNS,
            "reason",
            "payload",
        ]
        return deduplicate_by_arrival(keyed_df, "identity", columns).filter(
            "kafka_offset IS NOT NULL"
        )

    def store(self, batch: MicroBatch) -> None:
        """Insert valid events into the landing table and quarantine invalid messages."""
        valid = batch.subset(IS_VALID)
        invalid = batch.subset(IS_INVALID)
        if self.strict and (row := invalid.rows.orderBy(*POSITION_COLUMNS).first()):
            raise InvalidMessageError(
                f"{row.reason} at partition {row.kafka_partition}, offset {row.kafka_offset}"
            )
        events = valid.rows.withColumn("ingested_at", F.localtimestamp())
        seeded_parts = (
            self._inherited.current().notes["parts"] if self._inherited.exists() else []
        )
        inserts = [
            (self.table, valid, events, {"event_id": "lower(event_id)"}, seeded_parts),
            (
                self.quarantine,
                invalid,
                invalid.rows,
                {column: column for column in POSITION_COLUMNS},
            ),
        ]
        run_concurrently(self.spark, lambda args: insert_if_absent(*args), inserts)

    def read_with_origin(self) -> DataFrame:
        """Return the landing table with an ``is_new`` flag for rows inserted by this group."""
        version = self.table.current()
        stream_id = self._stream_id()
        group_parts = [part for part in version.parts if part.writer == stream_id]
        other_parts = [part for part in version.parts if part not in group_parts]
        return (
            self.table.read_parts(other_parts, version.schema)
            .selectExpr("*", "false AS is_new")
            .union(
                self.table.read_parts(group_parts, version.schema).selectExpr(
                    "*", "true"
                )
            )
        )
