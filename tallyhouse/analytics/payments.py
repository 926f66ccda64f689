"""Payment analytics: payment method mix and installment receivables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# The last month of the supported date range.
LAST_MONTH = "DATE '9999-12-01'"


def payment_mix(fct_order_payments: DataFrame) -> DataFrame:
    """Compute each payment method's share of payments, total value and installment rate."""
    method_totals = materialize(
        fct_order_payments.groupBy("payment_type").agg(
            F.expr("count(*) AS payments"),
            sum_money("payment_value").alias("payment_value"),
            F.expr("count_if(payment_installments > 1) / count(*) AS installment_rate"),
        ),
        "payment-methods",
    )
    share = F.col("payments") / method_totals.agg(F.sum("payments")).scalar()
    return method_totals.select(
        "payment_type",
        "payments",
        share.alias("payment_share"),
        "payment_value",
        "installment_rate",
    )


def installment_receivables(
    stg_order_payments: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Compute the installment count and amount due per month; amounts reconcile to total payments.

    Each payment is split into equal monthly installments starting in the purchase month, with
    leftover cents added to the first. If the installment count is null or at most one, the payment
    is due immediately. A payment that cannot be scheduled is reported as a single installment with
    a null month and an ``unplaced_reason`` of ``no_purchase_time`` or ``ends_after_9999``.
    """
    purchases = stg_orders.groupBy("order_id").agg(
        F.expr("trunc(date(min(order_purchase_timestamp)), 'month') AS purchase_month")
    )
    payments = stg_order_payments.filter("payment_value IS NOT NULL")
    reason = f"""CASE WHEN purchase_month IS NULL THEN 'no_purchase_time'
                      WHEN payment_installments > months_between({LAST_MONTH}, purchase_month) + 1
                      THEN 'ends_after_9999' END"""
    # Pre-aggregate by installment plan so that only a few rows are exploded into months.
    plans = (
        split_join(payments, purchases, "order_id", "left")
        .selectExpr(
            f"{reason} AS unplaced_reason",
            "if(unplaced_reason IS NULL, purchase_month, NULL) AS first_month",
            "if(unplaced_reason IS NULL, greatest(payment_installments, 1), 1) AS months",
            "bigint(payment_value * 100) AS cents",
        )
        .groupBy("unplaced_reason", "first_month", "months")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("sum(cents DIV months) AS monthly_cents"),
            F.expr("sum(cents % months) AS odd_cents"),
        )
    )
    due_month = F.format_string("%04d-%02d", F.year("due"), F.month("due"))
    amount = F.expr("(monthly_cents + if(later = 0, odd_cents, 0)) * 0.01BD")
    return (
        plans.withColumn("later", F.expr("explode(sequence(0, months - 1))"))
        .withColumn("due", F.add_months("first_month", "later"))
        .groupBy(
            F.when(F.isnotnull("due"), due_month).alias("due_month"), "unplaced_reason"
        )
        .agg(
            F.sum("payments").alias("installments"),
            sum_money(amount).alias("amount_due"),
            sum_money(F.when(F.col("later") > 0, amount)).alias("from_earlier_months"),
        )
    )
