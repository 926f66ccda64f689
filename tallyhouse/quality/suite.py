"""Data-quality check definitions. Add new checks here."""

from __future__ import annotations

from tallyhouse.quality.checks import (
    accepted_values,
    chronology,
    non_negative,
    not_null,
    satisfies,
    unique,
    unique_combination,
)

# Accepted values for order status and payment type.
ORDER_STATUSES = (
    "processing",
    "approved",
    "created",
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Checks on the staging models built from the daily extracts.
EXTRACT_CHECKS = (
    *not_null(
        "stg_orders",
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    ),
    unique("stg_orders", "order_id"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    chronology("stg_orders", "order_approved_at", "order_delivered_customer_date"),
    *not_null(
        "stg_order_items", "order_id", "order_item_id", "product_id", "seller_id"
    ),
    *not_null("stg_order_items", "price", "freight_value"),
    unique_combination("stg_order_items", "order_id", "order_item_id"),
    *not_null("stg_order_payments", "order_id", "payment_sequential", "payment_type"),
    *not_null("stg_order_payments", "payment_installments", "payment_value"),
    accepted_values("stg_order_payments", "payment_type", PAYMENT_TYPES),
    unique_combination("stg_order_payments", "order_id", "payment_sequential"),
    *not_null("stg_products", "product_id"),
    unique("stg_products", "product_id"),
    *not_null("stg_customers", "customer_id", "customer_unique_id"),
    unique("stg_customers", "customer_id"),
    *not_null("stg_sellers", "seller_id"),
    unique("stg_sellers", "seller_id"),
    *not_null("stg_product_category", "product_category_name"),
    unique("stg_product_category", "product_category_name"),
)

# Checks on the landed events, which exist only where the event consumer runs.
EVENT_CHECKS = (
    *not_null("stg_order_events", "event_id"),
    unique("stg_order_events", "event_id"),
)

STAGING_CHECKS = EXTRACT_CHECKS + EVENT_CHECKS

# Checks for values that cast successfully but are out of range. Run on demand, not daily.
RANGE_CHECKS = (
    satisfies("stg_order_items", "price", "> 0"),
    satisfies("stg_order_items", "freight_value", ">= 0"),
    satisfies("stg_order_payments", "payment_value", ">= 0"),
    satisfies("stg_order_payments", "payment_installments", ">= 1"),
    satisfies("stg_reviews", "review_score", "BETWEEN 1 AND 5"),
    satisfies("stg_products", "product_weight_g", "> 0"),
    satisfies("stg_geolocations", "geolocation_lat", "BETWEEN -90 AND 90"),
    satisfies("stg_geolocations", "geolocation_lng", "BETWEEN -180 AND 180"),
)

# Checks on the single row of sales KPIs.
KPI_CHECKS = (
    *not_null(
        "sales_kpis", "total_orders", "gmv", "total_freight_revenue", "avg_ticket"
    ),
    *non_negative("sales_kpis", "gmv", "total_freight_revenue", "avg_ticket"),
)
