"""Schemas for all warehouse source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def string_schema(*columns: str) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(column, StringType()) for column in columns])


# Schemas of the nine CSV extracts. Column order and spelling match the source files.
RAW_SCHEMAS = {
    "raw_orders": string_schema(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_customers": string_schema(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_order_items": string_schema(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": string_schema(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": string_schema(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_products": string_schema(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_sellers": string_schema(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "raw_geolocation": string_schema(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "raw_category_translation": string_schema(
        "product_category_name",
        "product_category_name_english",
    ),
}

LANDED_EVENTS_SCHEMA = (
    StructType()
    .add("event_id", StringType())
    .add("event_type", StringType())
    .add("order_id", StringType())
    .add("customer_id", StringType())
    .add("total_value", DecimalType(18, 2))
    .add("event_timestamp", TimestampNTZType())
    .add("ingested_at", TimestampNTZType())
    .add("kafka_offset", LongType())
    .add("kafka_partition", IntegerType())
)

TOPIC_MESSAGES_SCHEMA = (
    StructType()
    .add("kafka_offset", LongType())
    .add("kafka_partition", IntegerType())
    .add("appended_at", TimestampNTZType())
    .add("payload", StringType())
)

ARCHIVED_FILES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("run_date", DateType())
    .add("file_name", StringType())
    .add("file_text", StringType())
)

SOURCE_SCHEMAS = {
    **RAW_SCHEMAS,
    "landed_events": LANDED_EVENTS_SCHEMA,
    "order_event_topic": TOPIC_MESSAGES_SCHEMA,
    "extract_files": ARCHIVED_FILES_SCHEMA,
}
