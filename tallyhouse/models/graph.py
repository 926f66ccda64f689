"""Dependency graph of the warehouse models."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import dimensions, facts, intermediate, marts, reports
from tallyhouse.models.dimensions import Calendar
from tallyhouse.models.staging import STAGING_MODELS
from tallyhouse.operators.joins import find_hot_keys
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import MARTS, Sources, Warehouse, open_sources

# Spark broadcasts tables below this size, so profiling their join keys isn't worth an extra job.
SMALL_SOURCE_BYTES = 10 * 1024 * 1024


def _staging_property(name: str) -> cached_property[DataFrame]:
    staging = STAGING_MODELS[name]
    return cached_property(
        lambda models: staging.apply(models.sources.source(staging.source))
    )


class Models:
    """Expose each model as a lazy DataFrame attribute, such as ``models.fct_orders``.

    A model is planned from the source tables on first access, unless :meth:`use` has supplied a
    materialized copy, in which case it and its downstream models read that copy. Planning a fact
    over large tables scans the join keys to detect hot keys with too many rows for a single task.
    """

    def __init__(self, sources: Sources, calendar: Calendar | None = None) -> None:
        self.sources = sources
        self.calendar = calendar or Calendar()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Models:
        """Load models from a warehouse, or plan them all from a folder of Parquet source tables."""
        sources = open_sources(spark, data_dir)
        return (
            cls.from_warehouse(sources)
            if isinstance(sources, Warehouse)
            else cls(sources)
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Models:
        """Read the marts materialized in ``warehouse``, and plan the rest from its raw layer."""
        mart_tables = warehouse.tables(MARTS)
        metadata = (
            mart_tables["dim_date"].current().notes if "dim_date" in mart_tables else {}
        )
        models = cls(
            warehouse, Calendar(*map(date.fromisoformat, metadata.get("calendar", ())))
        )
        for name, table in mart_tables.items():
            models.use(name, table.read())
        return models

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Override the model ``name`` with ``df`` in all subsequently built plans."""
        setattr(self, name, df)

    stg_orders = _staging_property("stg_orders")
    stg_customers = _staging_property("stg_customers")
    stg_order_items = _staging_property("stg_order_items")
    stg_order_payments = _staging_property("stg_order_payments")
    stg_reviews = _staging_property("stg_reviews")
    stg_products = _staging_property("stg_products")
    stg_sellers = _staging_property("stg_sellers")
    stg_geolocations = _staging_property("stg_geolocations")
    stg_product_category = _staging_property("stg_product_category")
    stg_order_events = _staging_property("stg_order_events")

    @cached_property
    def int_orders(self) -> DataFrame:
        return intermediate.int_orders(self.stg_orders, self.stg_customers)

    @cached_property
    def int_orders_metrics(self) -> DataFrame:
        return intermediate.int_orders_metrics(self.stg_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.sources.spark, self.calendar)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products, self.stg_product_category)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return dimensions.dim_reviews(self.stg_reviews)

    @cached_property
    def dim_geolocations(self) -> DataFrame:
        return dimensions.dim_geolocations(self.stg_geolocations)

    @cached_property
    def order_headers(self) -> DataFrame:
        return facts.order_headers(
            self.int_orders_metrics, self.stg_customers, self._flooded_customer_ids
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(
            self.order_headers,
            self.stg_order_payments,
            self.calendar,
            self._flooded_order_ids,
        )

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.fct_order_items(
            self.stg_order_items,
            self.order_headers,
            self._item_lookup(self.dim_products, "product_id", source="raw_products"),
            self._item_lookup(self.dim_sellers, "seller_id", source="raw_sellers"),
            self.calendar,
            self._flooded_item_keys(),
        )

    @cached_property
    def fct_order_payments(self) -> DataFrame:
        return facts.fct_order_payments(self.stg_order_payments, self.order_headers)

    @cached_property
    def dated_orders(self) -> DataFrame:
        return marts.dated_orders(self.fct_orders, self.dim_date)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return marts.mart_orders(self.dated_orders, self.dim_customers)

    @cached_property
    def mart_sales_performance(self) -> DataFrame:
        return marts.mart_sales_performance(self.fct_order_items, self.dim_products)

    @cached_property
    def rpt_cancel_rate(self) -> DataFrame:
        return reports.rpt_cancel_rate(self.mart_orders)

    @cached_property
    def rpt_delivery_by_state(self) -> DataFrame:
        return reports.rpt_delivery_by_state(self.mart_orders)

    @cached_property
    def rpt_order_status(self) -> DataFrame:
        return reports.rpt_order_status(self.mart_orders)

    @cached_property
    def _flooded_customer_ids(self) -> list[str]:
        return self._flooded(self.stg_customers, "customer_id", source="raw_customers")

    @cached_property
    def _flooded_order_ids(self) -> list[str]:
        # Scanning the headers runs their join, which finds more hot keys only if customers have any.
        if self._flooded_customer_ids:
            return find_hot_keys(self.order_headers, "order_id")
        return self._flooded(self.int_orders_metrics, "order_id", source="raw_orders")

    def _flooded_item_keys(self) -> dict[str, list[str]]:
        return {
            "order_id": self._flooded_order_ids,
            "product_id": self._flooded(
                self.dim_products, "product_id", source="raw_products"
            ),
            "seller_id": self._flooded(
                self.dim_sellers, "seller_id", source="raw_sellers"
            ),
        }

    def _flooded(self, df: DataFrame, key: str, source: str) -> list[str]:
        return [] if self._is_small(source) else find_hot_keys(df, key)

    def _item_lookup(self, dimension: DataFrame, key: str, source: str) -> DataFrame:
        if self._is_small(source):
            return dimension
        unknown_or_duplicate_ids = facts.find_unknown_or_duplicate_ids(
            self.stg_order_items, dimension, key
        )
        return materialize(unknown_or_duplicate_ids, "irregular-ids")

    def _is_small(self, source: str) -> bool:
        return self.sources.total_bytes(source) < SMALL_SOURCE_BYTES
