"""Generic operators match brute-force results and handle data skew."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.dedup import (
    deduplicate_arrow_batches,
    first_per_key,
    filter_unique_keys,
)
from tallyhouse.operators.joins import MAX_BROADCAST_KEYS, prefilter, split_join
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.ranking import number_in_groups, number_rows, with_ranks
from tallyhouse.session import create_summary_df
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    sort_rows,
    rows_of,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_split_join_triggers_skew_optimization_when_plain_join_does_not(spark):
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    totals_df = (
        spark.range(20_000).selectExpr("id % 10000 AS key").groupBy("key").count()
    )

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))

    with settings(spark, LARGE_DATA_SETTINGS):
        plain_join_df = aggregate_by_key(facts_df.join(totals_df, "key", "left"))
        split_join_df = aggregate_by_key(split_join(facts_df, totals_df, "key", "left"))
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(split_join_df)
        assert rows_of(split_join_df) == rows_of(plain_join_df)


def test_prefilter_broadcasts_only_a_small_batch(spark):
    large_df = spark.range(100)
    batch_df = spark.range(3)
    assert rows_of(prefilter(large_df, batch_df, ["id"], 3)) == [(0,), (1,), (2,)]
    assert prefilter(large_df, batch_df, ["id"], MAX_BROADCAST_KEYS + 1) is large_df


def test_first_per_key_sorts_nulls_last_and_keeps_rows_intact(spark):
    rows = [
        ("a", None, "x"),
        ("a", 2, "y"),
        ("a", 1, None),
        (None, 5, "z"),
        (None, 6, "a"),
    ]
    df = create_summary_df(spark, rows, "key string, place int, text string")
    assert rows_of(first_per_key(df, ["key"], ["place"])) == [
        (None, 5, "z"),
        ("a", 1, None),
    ]


def test_filter_unique_keys_drops_null_and_duplicate_keys(spark):
    rows = [("a", 1), ("a", 1), ("b", None), (None, 3)]
    df = create_summary_df(spark, rows, "key string, n int")
    assert rows_of(filter_unique_keys(df, "key")) == [("b", None)]


def test_deduplicate_arrow_batches_reduces_duplicates_and_keeps_all_keys(spark):
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )
    key_counts = Counter(
        key for (key,) in deduplicate_arrow_batches(df, "key").collect()
    )
    assert (key_counts.pop("hot"), key_counts.pop(None)) == (3, 3)
    assert key_counts == Counter(map(str, range(1, 30_000, 3)))


def test_rankings_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (key, rng.choice([0, rng.randrange(50)]), rng.choice([None, 0.5, rng.random()]))
        for key in range(300)
    ]
    df = create_summary_df(spark, rows, "key int, a int, b double")

    def get_expected_rank(row, i):
        if row[i] is not None:
            return 1 + sum(other[i] is not None and other[i] > row[i] for other in rows)

    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_ranks(df, {"rank_a": "a", "rank_b": "b"}, "key")
        numbered_df, row_count = number_rows(df, [F.desc("a"), "key"])
        group_numbered_df = number_in_groups(df, "a", ["key"])

    assert rows_of(ranked_df) == [
        (*row, get_expected_rank(row, 1), get_expected_rank(row, 2)) for row in rows
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert row_count == len(rows)
    assert rows_of(numbered_df, "position", "key") == [
        (i, row[0]) for i, row in enumerate(sorted_rows)
    ]
    assert rows_of(group_numbered_df, "key", "place") == [
        (key, sum(other[1] == a for other in rows[: key + 1])) for key, a, _ in rows
    ]


@pytest.mark.parametrize("max_held_rows", [0, 20, 50_000])
def test_medians_are_exact_on_in_memory_and_sort_based_paths(spark, max_held_rows):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.gauss(0, 50) for _ in range(n)]
        for n in (1, 2, 3, 40, 3000, 3001)
    }
    groups["two clumps"] = [-80.0] * 500 + [80.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows += [(None, 1.0), ("no values", None)]
    df = create_summary_df(spark, rows, "key string, value double").repartition(5)
    with_negated_df = df.withColumn("negated", -F.col("value"))

    with settings(spark, NO_COALESCE_CONF):
        medians_df = exact_medians(
            with_negated_df, "key", ["value", "negated"], max_held_rows
        )

    expected = [
        (key, len(values) + 1, statistics.median(values), -statistics.median(values))
        for key, values in groups.items()
    ]
    assert rows_of(medians_df) == sort_rows([*expected, ("no values", 1, None, None)])


@pytest.mark.parametrize("items_per_block", [1, 3, 128, 1000])
def test_recurring_pairs_match_brute_force(spark, items_per_block):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(90), size)) for size in [60, 40, 40, 1] + [2, 3, 5] * 15
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += rows[-1:] * 200

    actual = Baskets(
        create_summary_df(spark, rows, "basket int, item int"), items_per_block
    )

    assert actual.count() == len(baskets)
    assert rows_of(actual.item_counts()) == sorted(item_counts.items())
    assert rows_of(actual.recurring_pairs()) == sort_rows(
        (a, b, count) for (a, b), count in pair_counts.items() if count > 1
    )


def test_recurring_pairs_avoids_pair_explosion_for_large_basket(spark):
    # Enumerating this basket's 5 billion pairs would not finish.
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    pairs_df = Baskets(large_basket_df.union(two_item_baskets_df)).recurring_pairs()
    assert rows_of(pairs_df.groupBy(F.expr("item_b - item_a"), "shared").count()) == [
        (1, 2, 50_000)
    ]


@pytest.mark.parametrize("links_at_once", [1, 10, 1000])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, links_at_once
):
    monkeypatch.setattr(
        "tallyhouse.operators.components.BATCHES_AT_ONCE", links_at_once
    )
    chain = list(range(150))
    random.Random(4).shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(1000, leaf) for leaf in range(1001, 1100)]
    edges += [(2000, 2001), (2001, 2000), (2000, 2001), (3000, 3000)]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components_df = connected_components(
            create_summary_df(spark, edges, "a int, b int")
        )

    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in members_df.collect()) == [
        list(range(150)),
        list(range(1000, 1100)),
        [2000, 2001],
        [3000],
    ]
