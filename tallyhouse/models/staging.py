"""Staging models: cast and rename raw string columns without dropping rows.

Values that fail to cast become null. ``tallyhouse.quality.casts`` reports these values and can
optionally fail the build.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.parsing import (
    read_double,
    read_integer,
    read_money,
    read_timestamp,
    read_uuid,
)
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

# Default for a missing product category, and the declared lengths of address fields.
UNNAMED_CATEGORY = "produto_sem_nome"
ZIP_PREFIX_LENGTH = 5
STATE_LENGTH = 2


@dataclass(frozen=True)
class StagingSpec:
    """Staging rules for one table, keyed by source column. Unlisted columns pass through."""

    source: str
    readers: Mapping[str, Callable[[str], str]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def select_list(self) -> list[str]:
        """Return the SQL expressions that select the staged columns from the source table."""
        return [
            f"{self._staged_value(column)} AS {self.renames.get(column, column)}"
            for column in SOURCE_SCHEMAS[self.source].names
        ]

    def apply(self, source_df: DataFrame) -> DataFrame:
        """Apply the staging rules to the source DataFrame."""
        return source_df.selectExpr(*self.select_list())

    def _staged_value(self, column: str) -> str:
        if column in self.readers:
            return self.readers[column](column)
        if column in self.max_lengths:
            return f"left({column}, {self.max_lengths[column]})"
        if column in self.defaults:
            return f"coalesce({column}, '{self.defaults[column]}')"
        return column


STAGING_MODELS = {
    "stg_orders": StagingSpec(
        "raw_orders",
        readers={
            "order_purchase_timestamp": read_timestamp,
            "order_approved_at": read_timestamp,
            "order_delivered_carrier_date": read_timestamp,
            "order_delivered_customer_date": read_timestamp,
            "order_estimated_delivery_date": read_timestamp,
        },
    ),
    "stg_customers": StagingSpec(
        "raw_customers",
        max_lengths={"customer_zip_code_prefix": ZIP_PREFIX_LENGTH},
    ),
    "stg_order_items": StagingSpec(
        "raw_order_items",
        readers={
            "order_item_id": read_integer,
            "shipping_limit_date": read_timestamp,
            "price": read_money,
            "freight_value": read_money,
        },
    ),
    "stg_order_payments": StagingSpec(
        "raw_order_payments",
        readers={
            "payment_sequential": read_integer,
            "payment_installments": read_integer,
            "payment_value": partial(read_money, precision=10),
        },
    ),
    "stg_reviews": StagingSpec(
        "raw_order_reviews",
        readers={
            "review_score": read_integer,
            "review_creation_date": read_timestamp,
            "review_answer_timestamp": read_timestamp,
        },
    ),
    "stg_products": StagingSpec(
        "raw_products",
        readers={
            "product_name_lenght": read_integer,
            "product_description_lenght": read_integer,
            "product_photos_qty": read_integer,
            "product_weight_g": read_integer,
            "product_length_cm": read_integer,
            "product_height_cm": read_integer,
            "product_width_cm": read_integer,
        },
        defaults={"product_category_name": UNNAMED_CATEGORY},
        renames={
            "product_name_lenght": "product_name_length",
            "product_description_lenght": "product_description_length",
        },
    ),
    "stg_sellers": StagingSpec(
        "raw_sellers",
        max_lengths={
            "seller_zip_code_prefix": ZIP_PREFIX_LENGTH,
            "seller_state": STATE_LENGTH,
        },
    ),
    "stg_geolocations": StagingSpec(
        "raw_geolocation",
        readers={"geolocation_lat": read_double, "geolocation_lng": read_double},
        max_lengths={"geolocation_zip_code_prefix": ZIP_PREFIX_LENGTH},
    ),
    "stg_product_category": StagingSpec("raw_category_translation"),
    "stg_order_events": StagingSpec("landed_events", readers={"event_id": read_uuid}),
}
