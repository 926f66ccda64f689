"""Dimension tables. Only customers are deduplicated; quality checks report other duplicates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import split_join

# Weekday names are padded with spaces to the length of "Wednesday".
WEEKDAY_NAME_LENGTH = 9

CUSTOMER_ADDRESS_COLUMNS = (
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first_day: date = date(2016, 1, 1)
    last_day: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before its first day"
            )

    def covers(self, timestamp_col: str) -> Column:
        """Check whether a timestamp falls within the date range."""
        return F.expr(
            f"date({timestamp_col}) BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )

    def date_key(self, timestamp_col: str) -> Column:
        """Return the ``date_sk`` for a timestamp, or null if it is outside the date range."""
        return F.when(
            self.covers(timestamp_col), surrogate_key(F.to_date(timestamp_col))
        )


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    num_days = (calendar.last_day - calendar.first_day).days + 1
    days = spark.range(0, num_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{calendar.first_day}', int(id)) AS date_day"
    )
    return days.withColumn("date_sk", surrogate_key("date_day")).selectExpr(
        "date_sk",
        "date_day",
        "year(date_day) AS year",
        "month(date_day) AS month",
        "quarter(date_day) AS quarter",
        f"rpad(date_format(date_day, 'EEEE'), {WEEKDAY_NAME_LENGTH}) AS day_of_week",
        "weekday(date_day) >= 5 AS is_weekend",
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Deduplicate on ``customer_unique_id``, keeping the address of the lowest ``customer_id``."""
    customers = stg_customers.withColumn(
        "customer_sk", surrogate_key("customer_unique_id")
    )
    deduplicated = first_per_key(
        customers, ["customer_sk"], order_by=["customer_id", *CUSTOMER_ADDRESS_COLUMNS]
    )
    return deduplicated.select(
        "customer_sk", "customer_unique_id", *CUSTOMER_ADDRESS_COLUMNS
    )


def dim_products(stg_products: DataFrame, stg_product_category: DataFrame) -> DataFrame:
    """Build the product dimension, with measurements and English category names where available."""
    return split_join(
        stg_products, stg_product_category, "product_category_name", "left"
    ).select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    """Build the seller dimension by adding a surrogate key."""
    return stg_sellers.select(surrogate_key("seller_id").alias("seller_sk"), "*")


def dim_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Build the review dimension by adding a surrogate key."""
    return stg_reviews.select(surrogate_key("review_id").alias("review_sk"), "*")


def dim_geolocations(stg_geolocations: DataFrame) -> DataFrame:
    """Build the geolocation dimension, keyed by zip code prefix and coordinates."""
    # Escape dashes so that a trailing dash in a zip code can't be mistaken for the latitude's sign.
    # Adding zero normalises -0.0 to 0.0, the same coordinate with a different string form.
    key = surrogate_key(
        F.expr("replace(geolocation_zip_code_prefix, '-', '(dash)')"),
        F.col("geolocation_lat") + 0.0,
        F.col("geolocation_lng") + 0.0,
    )
    return stg_geolocations.select(key.alias("geolocation_sk"), "*")
