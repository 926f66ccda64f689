"""Allocate each order's payments across its sellers and products, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TOTAL_TYPE
from tallyhouse.operators.joins import split_join
from tallyhouse.operators.ranking import number_in_groups
from tallyhouse.sources.scratch import materialize

# Orders with more lines than this are joined and ranked across multiple tasks.
MAX_LINES_PER_TASK = 100_000

LINE_KEYS = ("order_id", "seller_id", "product_id")


def item_payment_allocation(
    stg_order_items: DataFrame, stg_order_payments: DataFrame
) -> DataFrame:
    """Allocate each order's total per payment method to its lines, pro rata by price plus freight.

    Uses the largest remainder method: shares are truncated toward zero, and leftover cents go to
    the lines with the largest remainders. Lines are weighted equally if none has a positive amount.
    A payment with no matching lines is not split.
    """
    payments = (
        stg_order_payments.filter("payment_value IS NOT NULL")
        .groupBy("order_id", "payment_type")
        .agg(F.expr("sum(bigint(payment_value * 100)) AS paid"))
    )
    skewed_items, regular_items = _split_skewed_orders(
        _select_item_weights(stg_order_items)
    )
    skewed_lines = materialize(_aggregate_line_weights(skewed_items), "order-lines")
    is_oversized = F.col("lines") > MAX_LINES_PER_TASK
    oversized_lines = skewed_lines.filter(is_oversized)
    regular_lines = skewed_lines.filter(~is_oversized)
    lines = _aggregate_line_weights_windowed(
        regular_items.union(regular_lines.select(*LINE_KEYS, "weight"))
    )
    remainder_order = [
        F.desc("cut"),
        F.asc_nulls_last("seller_id"),
        F.asc_nulls_last("product_id"),
    ]

    payment_window = Window.partitionBy("order_id", "payment_type")
    oversized_orders = oversized_lines.select("order_id").distinct()
    has_oversized = not oversized_orders.isEmpty()
    regular_payments = (
        payments.join(oversized_orders, "order_id", "left_anti")
        if has_oversized
        else payments
    )
    ranked = _add_payment_shares(
        regular_payments.join(lines, "order_id", "left")
    ).withColumns(
        {
            "place": F.row_number().over(payment_window.orderBy(*remainder_order)),
            "given": F.sum("cents").over(payment_window),
        }
    )
    if has_oversized:
        shares = _add_payment_shares(
            split_join(payments, oversized_lines, "order_id")
        ).withColumn("payment", F.struct("order_id", "payment_type"))
        allocated = shares.groupBy("payment").agg(F.sum("cents").alias("given"))
        ranked_oversized = split_join(
            number_in_groups(shares, "payment", remainder_order), allocated, "payment"
        )
        ranked = ranked.unionByName(ranked_oversized.drop("payment"))

    cents_expr = "if(paid < 0, -1, 1) * (cents + if(place <= abs(paid) - given, 1, 0))"
    return ranked.selectExpr(
        "order_id",
        "payment_type",
        "seller_id",
        "product_id",
        f"CAST({cents_expr} * 0.01BD AS {MONEY_TOTAL_TYPE}) AS allocated_value",
    )


def _select_item_weights(stg_order_items: DataFrame) -> DataFrame:
    weight_expr = "(coalesce(price, 0) + coalesce(freight_value, 0)) * 100 AS weight"
    return stg_order_items.filter("order_id IS NOT NULL").selectExpr(
        *LINE_KEYS, weight_expr
    )


def _split_skewed_orders(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split items into those from skewed orders (too many items for one task) and the rest.

    Items are counted by a hash of the order ID to reduce shuffle size. A hash collision can only
    misclassify a small order as skewed, which does not affect the result.
    """
    hashed = items.withColumn("order_hash", F.xxhash64("order_id"))
    counts = hashed.groupBy("order_hash").count()
    skewed_keys = materialize(
        counts.filter(F.col("count") > MAX_LINES_PER_TASK), "busy-orders"
    )
    return (
        split_join(hashed, skewed_keys, "order_hash", "left_semi").select(
            *items.columns
        ),
        split_join(hashed, skewed_keys, "order_hash", "left_anti").select(
            *items.columns
        ),
    )


def _aggregate_line_weights(items: DataFrame) -> DataFrame:
    """Return each line's ``weight`` and its order's total (``whole``), for orders of any size."""
    lines = items.groupBy(*LINE_KEYS).agg(_line_weight(F.sum("weight")))
    order_totals = lines.groupBy("order_id").agg(
        F.expr("sum(weight) AS whole"), F.expr("count(*) AS lines")
    )
    return _apply_equal_weight_fallback(split_join(lines, order_totals, "order_id"))


def _aggregate_line_weights_windowed(items: DataFrame) -> DataFrame:
    """Like :func:`_aggregate_line_weights`, but for orders that fit in one task.

    Accepts items or pre-aggregated lines. Window functions compute line and order totals with one
    shuffle and one sort, which the payments join reuses. Grouping by line would add a shuffle.
    """
    # Use more partitions because items outnumber lines; AQE coalesces the small ones.
    num_partitions = 2 * int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    order_window = Window.partitionBy("order_id")
    sorted_window = order_window.orderBy("seller_id", "product_id")
    line_window = sorted_window.rangeBetween(Window.currentRow, Window.currentRow)
    weighted = items.hint("rebalance", num_partitions, "order_id").select(
        *LINE_KEYS,
        _line_weight(F.sum("weight").over(line_window)),
        (F.row_number().over(sorted_window) == F.rank().over(sorted_window)).alias(
            "is_first"
        ),
    )
    totals = {
        "whole": F.sum("weight").over(order_window),
        "lines": F.count("*").over(order_window),
    }
    return _apply_equal_weight_fallback(
        weighted.filter("is_first").drop("is_first").withColumns(totals)
    )


def _line_weight(total: Column) -> Column:
    return F.greatest(total, F.lit(0)).cast("decimal(28,0)").alias("weight")


def _apply_equal_weight_fallback(lines: DataFrame) -> DataFrame:
    weight = F.expr("if(whole = 0, 1, weight)")
    total = F.expr("if(whole = 0, lines, whole)")
    return lines.withColumns({"weight": weight, "whole": total})


def _add_payment_shares(payment_lines: DataFrame) -> DataFrame:
    """Add each line's truncated share of the payment (``cents``) and the remainder (``cut``)."""
    return payment_lines.selectExpr(
        "*",
        "coalesce(abs(paid) * weight DIV whole, abs(paid)) AS cents",
        "abs(paid) * weight % whole AS cut",
    )
