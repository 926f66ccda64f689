"""Store optional seller and product attributions for order events alongside the landing table."""

from __future__ import annotations

from tallyhouse.sources.warehouse import MARTS, STREAMING, Warehouse
from tallyhouse.streaming.consumer import IS_VALID, EventConsumer
from tallyhouse.streaming.lookups import CachedLookup
from tallyhouse.streaming.sinks import MicroBatch, insert_if_absent

ATTRIBUTIONS = "event_attributions"
ATTRIBUTION_COLUMNS = (
    "event_id string, event_type string, order_id string,"
    " seller_id string, product_id string, seller_sk string, product_sk string"
)
IS_ATTRIBUTED = f"{IS_VALID} AND (seller_id IS NOT NULL OR product_id IS NOT NULL)"


class AttributionConsumer(EventConsumer):
    """Event consumer that also looks up surrogate keys for seller and product IDs.

    An ID missing from its dimension at processing time is kept, with a null surrogate key.
    """

    subsets = (*EventConsumer.subsets, IS_ATTRIBUTED)
    optional_fields = ("seller_id", "product_id")

    def __init__(
        self, warehouse: Warehouse, group: str = "landing", strict: bool = False
    ) -> None:
        super().__init__(warehouse, group, strict)
        self.attributions = warehouse.table(STREAMING, ATTRIBUTIONS)
        self.lookups = [
            CachedLookup(
                warehouse.table(MARTS, "dim_sellers"), "seller_id", "seller_sk"
            ),
            CachedLookup(
                warehouse.table(MARTS, "dim_products"), "product_id", "product_sk"
            ),
        ]

    def declare(self) -> None:
        """Create the base consumer's tables and the attributions table."""
        super().declare()
        self.attributions.declare(ATTRIBUTION_COLUMNS)

    def store(self, batch: MicroBatch) -> None:
        """Write the batch to the landing table, then insert its attributions."""
        super().store(batch)
        attributed_batch = batch.subset(IS_ATTRIBUTED)
        events_df = attributed_batch.rows
        for lookup in self.lookups:
            events_df = lookup.add_to(events_df, attributed_batch.size)
        insert_if_absent(
            self.attributions, attributed_batch, events_df, {"event_id": "event_id"}
        )
