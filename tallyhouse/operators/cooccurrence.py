"""Compute exact counts of item pairs that co-occur in at least two baskets of any size.

A small basket fits in one row and produces a bounded number of pairs. A large basket would produce
quadratically many, even if none occurred twice. Large baskets therefore use the prefix filter from
set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006): each item is excluded from the
largest basket that contains it. A pair can only lose its largest shared basket this way, so any
pair sharing two or more is still generated as a candidate, and one lookup corrects its count.

A large basket thus generates candidates only from items that also appear in a larger one: the
largest generates none, and the second largest generates no false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# Maximum items collected into one row. Baskets with more input rows are treated as large.
ITEMS_PER_BLOCK = 64


class Baskets:
    """Basket data, materialized once and reused for item and co-occurrence counts.

    ``basket_items`` must have non-null ``basket`` and ``item`` columns. Duplicate rows count once.
    """

    def __init__(
        self, basket_items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
    ) -> None:
        self._items_per_block = items_per_block
        large_baskets = materialize(
            _count_basket_items(basket_items).filter(f"size > {items_per_block}"),
            "large-baskets",
        )
        self._ordinary = materialize(
            split_join(basket_items, large_baskets, "basket", "left_anti")
            .groupBy("basket")
            .agg(F.collect_set("item").alias("items"))
            .select("items"),
            "ordinary-baskets",
        )
        self._in_large = materialize(
            split_join(basket_items, large_baskets, "basket").distinct(),
            "large-basket-items",
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self._ordinary.count() + self._in_large.select("basket").distinct().count()
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        items = self._ordinary.selectExpr("explode(items) AS item")
        return (
            items.unionByName(self._in_large.select("item"))
            .groupBy("item")
            .agg(F.expr("count(*) AS baskets"))
        )

    def recurring_pairs(self) -> DataFrame:
        """Return pairs (``item_a`` < ``item_b``) with a ``shared`` basket count of at least two."""
        excluded_items = materialize(
            self._in_large.groupBy("item").agg(
                F.expr("max(struct(size, basket)) AS largest")
            ),
            "withheld-items",
        )
        prefixes = split_join(self._in_large, excluded_items, "item").filter(
            "basket != largest.basket"
        )
        small_baskets = self._ordinary.selectExpr(
            "items AS guests", "items AS hosts", "true AS same_block"
        )
        pair_counts = (
            small_baskets.unionByName(
                self._block_pairs(prefixes.select("basket", "item"))
            )
            .withColumn("guest", F.explode("guests"))
            .withColumn("host", F.explode("hosts"))
            .filter("guest < host OR NOT same_block")
            .selectExpr(
                "least(guest, host) AS item_a", "greatest(guest, host) AS item_b"
            )
            .groupBy("item_a", "item_b")
            .agg(F.expr("count(*) AS meetings"))
        )
        return self._add_missed_meeting(pair_counts, excluded_items).filter(
            "shared > 1"
        )

    def _block_pairs(self, basket_items: DataFrame) -> DataFrame:
        """Split each basket into blocks and pair the blocks to distribute it across tasks."""
        blocks = (
            split_join(basket_items, _count_basket_items(basket_items), "basket")
            .withColumn("blocks", F.expr(f"ceil(size / {self._items_per_block})"))
            .groupBy("basket", F.expr("pmod(xxhash64(item), blocks) AS block"))
            .agg(F.collect_list("item").alias("hosts"))
        )
        replicated_blocks = blocks.selectExpr(
            "basket",
            "block AS home",
            "hosts AS guests",
            "explode(sequence(0, block)) AS block",
        )
        return replicated_blocks.join(
            blocks.hint("merge"), ["basket", "block"]
        ).selectExpr("guests", "hosts", "home = block AS same_block")

    def _add_missed_meeting(
        self, pair_counts: DataFrame, excluded_items: DataFrame
    ) -> DataFrame:
        """Add back any co-occurrence dropped by the prefix filter.

        Of the baskets that the two items were excluded from, only the smaller can contain both.
        """
        return (
            pair_counts.transform(
                split_join, excluded_items.toDF("item_a", "largest_a"), "item_a", "left"
            )
            .transform(
                split_join, excluded_items.toDF("item_b", "largest_b"), "item_b", "left"
            )
            .withColumn(
                "basket",
                F.expr("if(largest_a < largest_b, largest_a, largest_b).basket"),
            )
            .withColumn("item", F.expr("if(largest_a < largest_b, item_b, item_a)"))
            .transform(split_join, self._in_large, ["basket", "item"], "left")
            .selectExpr(
                "item_a", "item_b", "meetings + int(size IS NOT NULL) AS shared"
            )
        )


def _count_basket_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(F.expr("count(*) AS size"))
