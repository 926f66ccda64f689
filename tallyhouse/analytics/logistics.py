"""Logistics analytics: geocoding, freight cost by distance and on-time dispatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import safe_divide
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import split_join
from tallyhouse.operators.medians import exact_medians

BAND_KM = 250


def zip_centroids(stg_geolocations: DataFrame) -> DataFrame:
    """Return the median of each zip prefix's distinct coordinates, which is robust to outliers."""
    points = (
        stg_geolocations.selectExpr(
            "geolocation_zip_code_prefix AS zip_code_prefix",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        .filter("zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")
        .distinct()
    )
    medians = exact_medians(points, "zip_code_prefix", ["lat", "lng"])
    return medians.withColumnRenamed("row_count", "points")


def with_coordinates(
    addresses: DataFrame, centroids: DataFrame, entity: str
) -> DataFrame:
    """Add ``<entity>_lat`` and ``<entity>_lng`` by joining on ``<entity>_zip_code_prefix``.

    Unmatched zip prefixes get null coordinates.
    """
    zip_column = f"{entity}_zip_code_prefix"
    coordinates = centroids.selectExpr(
        f"zip_code_prefix AS {zip_column}",
        f"lat AS {entity}_lat",
        f"lng AS {entity}_lng",
    )
    return split_join(addresses, coordinates, zip_column, "left")


def shipping_distance_km() -> Column:
    """Return the great-circle distance between a row's seller and customer coordinates."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def freight_by_distance(
    stg_order_items: DataFrame,
    int_orders_metrics: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Compute average freight and delivery time by seller-to-customer distance band.

    ``centroids`` is read twice, so the caller should materialize it.
    """
    destinations = with_coordinates(stg_customers, centroids, "customer")
    orders = split_join(int_orders_metrics, destinations, "customer_id")
    distance_band = (F.floor(shipping_distance_km() / BAND_KM) * BAND_KM).cast("int")
    return (
        stg_order_items.transform(split_join, orders, "order_id")
        .transform(
            split_join, with_coordinates(stg_sellers, centroids, "seller"), "seller_id"
        )
        .groupBy(distance_band.alias("band_km"))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                "try_divide(double(sum(freight_value)), count(freight_value)) AS avg_freight"
            ),
            F.expr("avg(delivery_days) AS avg_delivery_days"),
        )
    )


def seller_dispatch_punctuality(
    stg_order_items: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Compute each seller's late dispatch rate and the average delay of late shipments.

    A shipment is one seller's part of an order. It is late if the carrier handover is after the
    shipping deadline, and is excluded if either timestamp is missing. If rows conflict on either
    timestamp, the earliest is used.
    """
    shipments = (
        stg_order_items.filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("due_at"))
    )
    handovers = stg_orders.groupBy("order_id").agg(
        F.min("order_delivered_carrier_date").alias("handed_over_at")
    )
    return (
        split_join(shipments, handovers, "order_id")
        .withColumn("days_late", days_between("due_at", "handed_over_at"))
        .filter("days_late IS NOT NULL")
        .groupBy("seller_id")
        .agg(
            F.expr("count(*) AS shipments"),
            F.expr("count_if(days_late > 0) AS late_shipments"),
            F.expr("avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late"),
        )
        .withColumn("late_rate", safe_divide("late_shipments", "shipments"))
    )
