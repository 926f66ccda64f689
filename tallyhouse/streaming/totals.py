"""Running totals of order events, updated incrementally between daily builds.

Every metric is a sum, minimum, maximum or sketch, so batches can be merged in any order.
No watermark is needed as a result, and late events are always counted.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import amount_or_zero
from tallyhouse.functions.sketches import estimate_distinct_count, build_hll_sketch
from tallyhouse.functions.times import truncate_to_hour
from tallyhouse.sources.warehouse import MARTS, Warehouse
from tallyhouse.streaming.decoding import decode_valid_messages
from tallyhouse.streaming.events import PLACED, decode_unique_events
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.lookups import CachedLookup
from tallyhouse.streaming.sinks import (
    MicroBatch,
    merge_batch,
    read_merged,
    get_committed_batch_ids,
)

# An event is late if it reaches the broker more than this long after its event time.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class RunningTotals(StreamJob):
    """Base class for streaming jobs that maintain a table of running totals.

    ``merges`` maps each metric to its SQL aggregate function; other columns form the grouping key.
    ``event_columns`` lists the required event fields, the only ones that the stream shuffles.
    """

    columns: ClassVar[str]
    merges: ClassVar[Mapping[str, str]]
    event_columns: ClassVar[tuple[str, ...]]

    @abstractmethod
    def contributions(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's increments as rows of the target table. Keys need not be unique."""

    def feed(self, messages: DataFrame) -> DataFrame:
        return decode_unique_events(messages, self.event_columns)

    def store(self, batch: MicroBatch) -> None:
        if set(get_committed_batch_ids(self.table.current())) - {batch.stream_id}:
            raise RuntimeError(
                f"{self.name} has lost its checkpoint and would count events twice"
            )
        merge_batch(self.table, batch, self.contributions(batch), self.merge)

    def read(self) -> DataFrame:
        return read_merged(self.table, self.merge)

    def merge(self, df: DataFrame) -> DataFrame:
        """Aggregate partial totals to one row per key."""
        schema = StructType.fromDDL(self.columns)
        key_columns = [column for column in schema.names if column not in self.merges]
        agg_exprs = [
            F.expr(
                f"CAST({agg_fn}({name}) AS {schema[name].dataType.simpleString()}) AS {name}"
            )
            for name, agg_fn in self.merges.items()
        ]
        return df.groupBy(*key_columns).agg(*agg_exprs)


class EventTypeCounts(RunningTotals):
    """Event count, total value and latest event time per event type."""

    name = "event_type_counts"
    columns = "event_type string, total bigint, total_value decimal(28,2), latest_event_at timestamp_ntz"
    merges = {"total": "sum", "total_value": "sum", "latest_event_at": "max"}
    event_columns = ("event_type", "total_value", "event_timestamp")

    def contributions(self, batch: MicroBatch) -> DataFrame:
        return batch.rows.selectExpr(
            "event_type",
            "1L AS total",
            "coalesce(total_value, 0) AS total_value",
            "event_timestamp AS latest_event_at",
        )


class HourlyActivity(RunningTotals):
    """Event counts by event-time hour and type. Late events are counted separately, not dropped."""

    name = "hourly_activity"
    columns = (
        "hour_start timestamp_ntz, event_type string,"
        " on_time_events bigint, late_events bigint, on_time_value decimal(28,2)"
    )
    merges = {"on_time_events": "sum", "late_events": "sum", "on_time_value": "sum"}
    event_columns = ("event_type", "total_value", "event_timestamp", "appended_at")

    def contributions(self, batch: MicroBatch) -> DataFrame:
        is_on_time = F.expr(f"appended_at - event_timestamp <= {LATENESS_THRESHOLD}")
        return batch.rows.filter("event_timestamp IS NOT NULL").select(
            truncate_to_hour("event_timestamp").alias("hour_start"),
            "event_type",
            is_on_time.cast("bigint").alias("on_time_events"),
            (~is_on_time).cast("bigint").alias("late_events"),
            amount_or_zero(F.when(is_on_time, F.col("total_value"))).alias(
                "on_time_value"
            ),
        )


class RevenueByState(RunningTotals):
    """Placed order counts and revenue by day and customer state.

    Each batch uses the current version of the customer dimension, so a daily rebuild takes
    effect without a restart. Unmatched customers are grouped under a null state.
    """

    name = "revenue_by_state"
    columns = "event_date date, customer_state string, placed_events bigint, revenue decimal(28,2)"
    merges = {"placed_events": "sum", "revenue": "sum"}
    event_columns = ("event_type", "customer_id", "total_value", "event_timestamp")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        dim_customers = warehouse.table(MARTS, "dim_customers")
        self.states = CachedLookup(dim_customers, "customer_sk", "customer_state")
        self.lookups = [self.states]

    def contributions(self, batch: MicroBatch) -> DataFrame:
        placed_events = batch.rows.filter(
            f"event_type = '{PLACED}' AND event_timestamp IS NOT NULL"
        )
        placed_events = placed_events.withColumnRenamed("customer_id", "customer_sk")
        return self.states.add_to(placed_events, batch.size).selectExpr(
            "date(event_timestamp) AS event_date",
            "customer_state",
            "1L AS placed_events",
            "coalesce(total_value, 0) AS revenue",
        )


class DailyCustomers(RunningTotals):
    """Valid message count and approximate distinct customer count per day.

    Redelivery doesn't affect the estimate, so the stream stores a daily HLL sketch and no IDs.
    """

    name = "daily_customers"
    columns = "event_date date, messages bigint, customers binary"
    merges = {"messages": "sum", "customers": "hll_union_agg"}
    event_columns = ("event_timestamp", "customer_id")

    def feed(self, messages: DataFrame) -> DataFrame:
        return decode_valid_messages(messages).select(*self.event_columns).dropna()

    def contributions(self, batch: MicroBatch) -> DataFrame:
        return batch.rows.groupBy(F.expr("date(event_timestamp) AS event_date")).agg(
            F.expr("count(*) AS messages"),
            build_hll_sketch("customer_id").alias("customers"),
        )

    def read(self) -> DataFrame:
        approx_customers = estimate_distinct_count("customers").alias(
            "approx_customers"
        )
        return super().read().select("event_date", "messages", approx_customers)
