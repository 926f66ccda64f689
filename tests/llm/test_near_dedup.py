"""Test SuperMinHash against the published algorithm, and duplicate groups against brute force."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.llm import near_dedup, queries, superminhash
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_copies,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    read_corpus,
    replace_words,
)
from tests.support import LARGE_DATA_SETTINGS, sort_rows, rows_of, settings


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    shingle_ids = {}
    shingle_sets = [
        {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles}
        for shingles in shingle_sets
    ]
    components = [doc_id for doc_id, _ in rows]
    eligible_indices = [
        i
        for i, shingles in enumerate(shingle_sets)
        if shingles and components[i] is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        intersection_size = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= percent * max_size
            else 0
        )
        if 100 * intersection_size >= percent * (
            min_size + max_size - intersection_size
        ):
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return sort_rows(
        (doc_id, len(shingles), component, doc_id == component)
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, components, strict=True
        )
    )


def reference_signature(elements, size):
    slots = [superminhash.EMPTY_SLOT] * size
    for element in elements:
        states = [
            (int(element) + superminhash.GAMMA * step) % 2**64
            for step in range(1, size + 1)
        ]
        permutation = list(range(size))
        for rank, random_bits in enumerate(
            superminhash.mix64(np.array(states, np.uint64)).tolist()
        ):
            swap_index = rank + (random_bits % 2**32 * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            slots[permutation[rank]] = min(
                slots[permutation[rank]], rank << 32 | random_bits >> 32
            )
    return slots


def test_early_stopping_preserves_signatures():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 9, 40, 400)
    ]
    expected = [reference_signature(elements, 32) for elements in sets]
    assert superminhash.compute_signatures(sets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2000, 60), dtype=np.uint64)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(list(s), 128)
        for s in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force_groups(read_corpus(corpus), width=3, percent=85)
    assert rows_of(queries.near_duplicates(spark, corpus)) == expected


def test_pair_is_linked_at_threshold_but_not_below(spark):
    at_threshold = generate_text(22, seed=1).split()
    below_threshold = generate_text(21, seed=2).split()
    documents_df = create_documents_df(
        spark,
        [
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:19],
                below_threshold,
                below_threshold[:18],
            )
        ],
    )
    groups_df = find_near_duplicate_groups(
        documents_df, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    assert rows_of(groups_df) == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 19, 2, True),
        (3, 16, 3, True),
    ]


def test_large_group_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 15_000)
    rng = random.Random(0)
    base_text = generate_text(60, seed=1)
    chain_text = generate_text(300, seed=2)
    texts = [
        replace_words(base_text, *rng.sample(range(60), rng.randint(2, 4)))
        for _ in range(400)
    ]
    texts += [
        replace_words(chain_text, *range(0, prefix_length, 6))
        for prefix_length in range(0, 300, 18)
    ]
    texts += [f"{base_text} ending{i}" for i in range(300)]
    rng.shuffle(texts)
    expected = brute_force_groups(list(enumerate(texts)), width=3, percent=85)
    assert 20 < sum(is_representative for *_, is_representative in expected) < 400
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            rows_of(
                find_near_duplicate_groups(
                    create_documents_df(spark, texts), SimilarityConfig(3, 0.85)
                )
            )
            == expected
        )


def test_large_group_with_poor_first_pivot_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 15_000)
    links_in_tiles_spy = Mock(wraps=near_dedup._links_in_tiles)
    monkeypatch.setattr(near_dedup, "_links_in_tiles", links_in_tiles_spy)
    base_text = generate_text(100, seed=1)
    texts = [replace_words(base_text, 10, 20, 30)] + [
        f"{base_text} ending{i}" for i in range(2000)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityConfig(3, 0.85, max_miss=1e-15)
    )
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 1), (1, 2000)]
    assert links_in_tiles_spy.call_args.args[0].count() < 2 * len(texts)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    spark, awkward_corpus
):
    documents_df = queries.read_documents(spark, awkward_corpus)
    expected_groups = brute_force_groups(
        read_corpus(awkward_corpus), width=5, percent=80
    )
    deduplicated_df = drop_near_copies(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (doc_id,)
        for doc_id, *_, is_representative in expected_groups
        if is_representative
    ]


def test_rows_with_duplicate_ids_are_linked_through_any_of_their_texts(spark):
    text_a = generate_text(100, seed=1)
    text_b = generate_text(100, seed=2)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, text_a),
        (3, text_b),
        (4, replace_words(text_b, 0)),
    ]
    groups_df = find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 1),
    ]


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(threshold=0.1).band_rows()
