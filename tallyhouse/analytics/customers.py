"""Customer analytics: cohort retention, spend deciles and address history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money, safe_divide
from tallyhouse.functions.keys import foreign_key
from tallyhouse.functions.times import month_label
from tallyhouse.models.dimensions import CUSTOMER_ADDRESS_COLUMNS
from tallyhouse.operators.joins import split_join
from tallyhouse.operators.ranking import number_rows


def customer_cohort_retention(dated_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # Each customer's set is bounded by the number of calendar months, regardless of order count.
    customer_months = dated_orders.groupBy("customer_sk").agg(
        F.expr("collect_set(trunc(date_day, 'month')) AS months")
    )
    cohort_activity = (
        customer_months.selectExpr(
            "array_min(months) AS cohort", "explode(months) AS month"
        )
        .groupBy("cohort", "month")
        .agg(F.expr("count(*) AS active_customers"))
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        F.expr(
            "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since"
        ),
        "active_customers",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", safe_divide("active_customers", "cohort_size"))


def customer_value_deciles(mart_orders: DataFrame) -> DataFrame:
    """Return each customer's order count, total spend and spend decile (1 is the highest).

    Orders that are duplicated in the mart are counted once.
    """
    customer_totals = (
        mart_orders.groupBy("customer_unique_id", "order_sk")
        .agg(
            F.max("payment_value").alias("paid"),
            F.min("date_day").alias("first_day"),
            F.max("date_day").alias("last_day"),
        )
        .groupBy("customer_unique_id")
        .agg(
            F.expr("count(*) AS total_orders"),
            sum_money("paid").alias("total_spent"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    ranked, num_customers = number_rows(
        customer_totals, [F.desc("total_spent"), "customer_unique_id"]
    )
    decile = F.expr(f"int(1 + 10 * position DIV {num_customers})")
    return ranked.select(*customer_totals.columns, decile.alias("spend_decile"))


def customer_address_history(
    stg_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 address history; the customer dimension keeps only one per customer.

    An address is valid from its purchase date (inclusive) to ``valid_to`` (exclusive), which is
    null for the current address. The latest purchase of each day is used, with ties broken by the
    greatest address.
    """
    purchases = split_join(stg_orders, stg_customers, "customer_id").select(
        "customer_unique_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.struct(*CUSTOMER_ADDRESS_COLUMNS).alias("address"),
    )
    daily_addresses = (
        purchases.filter("customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL")
        .groupBy("customer_unique_id", F.expr("date(purchased_at) AS valid_from"))
        .agg(F.expr("max(struct(purchased_at, address)).address AS address"))
    )
    # Each customer's window partition has at most one row per day, regardless of order count.
    customer_window = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    return (
        daily_addresses.withColumn("previous", F.lag("address").over(customer_window))
        .filter("address IS DISTINCT FROM previous")
        .select(
            foreign_key("customer_unique_id").alias("customer_sk"),
            "customer_unique_id",
            "address.*",
            "valid_from",
            F.lead("valid_from").over(customer_window).alias("valid_to"),
        )
    )
