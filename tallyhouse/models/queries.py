"""Entry points for computing individual models from a folder of source tables.

Staging and intermediate models are views, returned as lazy DataFrames. All other models are
materialized as tables in a scratch warehouse and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.graph import Models
from tallyhouse.plans.build import build_tables
from tallyhouse.sources.warehouse import MARTS, Warehouse


def _materialize_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    build_tables(Models.from_folder(spark, data_dir), warehouse, [name])
    return warehouse.table(MARTS, name).read()


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their five timestamps parsed; unparseable values become null."""
    return Models.from_folder(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with typed item numbers, shipping limit dates and decimal amounts."""
    return Models.from_folder(spark, data_dir).stg_order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with typed numeric columns and decimal amounts."""
    return Models.from_folder(spark, data_dir).stg_order_payments


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with the zip code truncated to its prefix."""
    return Models.from_folder(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with zip code and state truncated to their declared lengths."""
    return Models.from_folder(spark, data_dir).stg_sellers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with typed measurements and a placeholder for missing categories."""
    return Models.from_folder(spark, data_dir).stg_products


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with typed scores and timestamps, leaving the text unchanged."""
    return Models.from_folder(spark, data_dir).stg_reviews


def stg_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation points with numeric coordinates."""
    return Models.from_folder(spark, data_dir).stg_geolocations


def stg_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English names of product categories."""
    return Models.from_folder(spark, data_dir).stg_product_category


def stg_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested order events with their ids in canonical form."""
    return Models.from_folder(spark, data_dir).stg_order_events


def int_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders joined to the customers who placed them."""
    return Models.from_folder(spark, data_dir).int_orders


def int_orders_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their delivery time in fractional days."""
    return Models.from_folder(spark, data_dir).int_orders_metrics


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension, with one row and address per unique customer."""
    return _materialize_mart(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension, with English category names."""
    return _materialize_mart(spark, data_dir, "dim_products")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the seller dimension."""
    return _materialize_mart(spark, data_dir, "dim_sellers")


def dim_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the geolocation dimension."""
    return _materialize_mart(spark, data_dir, "dim_geolocations")


def dim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the review dimension."""
    return _materialize_mart(spark, data_dir, "dim_reviews")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order fact table: customer and date keys, payment total and delivery time."""
    return _materialize_mart(spark, data_dir, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the item fact table: units sold, with customer, product, seller and date keys."""
    return _materialize_mart(spark, data_dir, "fct_order_items")


def fct_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the payment fact table: one row per payment linked to a known customer."""
    return _materialize_mart(spark, data_dir, "fct_order_payments")


def mart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the denormalised order table for dashboards."""
    return _materialize_mart(spark, data_dir, "mart_orders")


def mart_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the denormalised sales table for dashboards."""
    return _materialize_mart(spark, data_dir, "mart_sales_performance")


def rpt_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly cancellation rate and return it in ascending month order."""
    return _materialize_mart(spark, data_dir, "rpt_cancel_rate").orderBy("month_date")


def rpt_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mean delivery time by customer state."""
    return _materialize_mart(spark, data_dir, "rpt_delivery_by_state")


def rpt_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order counts by status."""
    return _materialize_mart(spark, data_dir, "rpt_order_status")
