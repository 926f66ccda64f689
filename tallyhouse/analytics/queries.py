"""Analytics queries that run against a warehouse or directly against source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    allocation,
    baskets,
    customers,
    dashboard,
    estimates,
    logistics,
    orders,
    payments,
    reviews,
    sales,
)
from tallyhouse.models.graph import Models
from tallyhouse.sources.scratch import materialize


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs: order count, GMV, freight revenue and average ticket."""
    return sales.sales_kpis(Models.from_folder(spark, data_dir).fct_order_items)


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by sales and by review score."""
    models = Models.from_folder(spark, data_dir)
    return sales.seller_ranking(
        models.fct_order_items, models.dim_sellers, models.stg_reviews
    )


def category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product categories by revenue and by units sold."""
    return sales.category_leaders(
        Models.from_folder(spark, data_dir).mart_sales_performance
    )


def top_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers in each category and their category share."""
    models = Models.from_folder(spark, data_dir)
    return sales.top_sellers_by_category(models.stg_order_items, models.stg_products)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of payments and installment rate."""
    return payments.payment_mix(Models.from_folder(spark, data_dir).fct_order_payments)


def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due per month after splitting payments into installments."""
    models = Models.from_folder(spark, data_dir)
    return payments.installment_receivables(
        models.stg_order_payments, models.stg_orders
    )


def item_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments by method to its sellers and products, exact to the cent."""
    models = Models.from_folder(spark, data_dir)
    return allocation.item_payment_allocation(
        models.stg_order_items, models.stg_order_payments
    )


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs for every combination of month, state and category filters."""
    models = Models.from_folder(spark, data_dir)
    return dashboard.sales_dashboard_cube(
        models.stg_order_items,
        models.int_orders,
        models.dim_customers,
        models.dim_products,
    )


def order_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders by purchase month."""
    return orders.order_funnel_by_month(Models.from_folder(spark, data_dir).stg_orders)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of orders and payments, with running totals."""
    models = Models.from_folder(spark, data_dir)
    return orders.daily_sales_trend(models.mart_orders, models.dim_date)


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and payments by quarter and day of week."""
    models = Models.from_folder(spark, data_dir)
    return orders.sales_by_weekday(models.fct_orders, models.dim_date)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.customer_cohort_retention(
        Models.from_folder(spark, data_dir).dated_orders
    )


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, total spend and spend decile."""
    return customers.customer_value_deciles(
        Models.from_folder(spark, data_dir).mart_orders
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address history with effective date ranges."""
    models = Models.from_folder(spark, data_dir)
    return customers.customer_address_history(models.stg_orders, models.stg_customers)


def late_delivery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries by state."""
    models = Models.from_folder(spark, data_dir)
    return reviews.late_delivery_reviews(
        models.int_orders, models.dim_customers, models.stg_reviews
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median coordinates of each zip prefix."""
    return logistics.zip_centroids(Models.from_folder(spark, data_dir).stg_geolocations)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average freight and delivery time by seller-to-customer distance."""
    models = Models.from_folder(spark, data_dir)
    return logistics.freight_by_distance(
        models.stg_order_items,
        models.int_orders_metrics,
        models.stg_customers,
        models.stg_sellers,
        materialize(logistics.zip_centroids(models.stg_geolocations), "zip-centroids"),
    )


def seller_dispatch_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rate of carrier handovers after the shipping deadline."""
    models = Models.from_folder(spark, data_dir)
    return logistics.seller_dispatch_punctuality(
        models.stg_order_items, models.stg_orders
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.products_bought_together(
        Models.from_folder(spark, data_dir).stg_order_items
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product to a family of products linked by co-purchases."""
    return baskets.product_families(Models.from_folder(spark, data_dir).stg_order_items)


def approx_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order count and average ticket by category and overall."""
    return estimates.approx_sales_kpis(
        Models.from_folder(spark, data_dir).mart_sales_performance
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time for each state."""
    return estimates.approx_delivery_percentiles(
        Models.from_folder(spark, data_dir).mart_orders
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 30-day active customers for each day."""
    models = Models.from_folder(spark, data_dir)
    return estimates.approx_active_customers(models.dated_orders, models.dim_date)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling products using a top-k sketch instead of exact counts."""
    return estimates.approx_top_products(
        Models.from_folder(spark, data_dir).stg_order_items
    )
