"""Market basket analysis: products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize


def products_bought_together(stg_order_items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two sold independently.
    """
    baskets = _to_baskets(stg_order_items)
    order_counts = baskets.item_counts()
    return (
        baskets.recurring_pairs()
        .transform(split_join, order_counts.toDF("item_a", "orders_a"), "item_a")
        .transform(split_join, order_counts.toDF("item_b", "orders_b"), "item_b")
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "shared AS orders_together",
            f"double(shared) * {baskets.count()} / (double(orders_a) * orders_b) AS lift",
        )
    )


def product_families(stg_order_items: DataFrame) -> DataFrame:
    """Group sold products into families, the connected components of the recurring pairs graph.

    The family ID is the lowest product ID in it. A product with no edges forms its own family.
    """
    edges = _to_baskets(stg_order_items).recurring_pairs().select("item_a", "item_b")
    members = materialize(
        connected_components(edges).toDF("product_id", "component"), "members"
    )
    families = members.groupBy("component").agg(
        F.expr("min(product_id) AS family_id"), F.expr("count(*) AS family_size")
    )
    products = stg_order_items.select("product_id").dropna().distinct()
    family_lookup = split_join(members, families, "component")
    return products.join(family_lookup, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(family_id, product_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def _to_baskets(stg_order_items: DataFrame) -> Baskets:
    return Baskets(
        stg_order_items.selectExpr("order_id AS basket", "product_id AS item").dropna()
    )
