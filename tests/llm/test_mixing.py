"""Test mixing targets against exact fractions, and sampling rates against optimality conditions."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm import mixing, queries
from tests.llm.corpora import read_corpus, write_corpus
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_executed_plan,
    sort_rows,
    rows_of,
    settings,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus):
    rows = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in read_corpus(corpus, "doc_id", "text", "source")
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    result = queries.source_mix(spark, corpus).collect()
    assert sort_rows((row.doc_id, row.source, row.size) for row in result) == sort_rows(
        rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    sources = ["hot"] * 6 + ["rare", None, "unwanted"]
    rows = [(i, "word " * (1 + i * i % 97), "en", sources[i % 9]) for i in range(900)]
    data_dir = write_corpus(tmp_path_factory.mktemp("lopsided"), rows)
    weights_df = spark.createDataFrame(
        [("hot", 2), ("rare", 3), (None, 1)], ["source", "weight"]
    )
    return (
        queries.read_documents(spark, data_dir),
        weights_df,
        mixing.MixConfig(budget=0.6, max_copies=3),
    )


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(lopsided):
    sample_counts_df = mixing.compute_sample_counts(*lopsided)
    assert "Python" not in get_executed_plan(sample_counts_df)
    result = sample_counts_df.collect()
    assert {row.copies for row in result if row.source == "unwanted"} == {0}
    for source in ("hot", "rare", None):
        source_rows = [row for row in result if row.source == source]
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 3]
        assert max(tilts) == pytest.approx(min(tilts))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )


def test_resampling_is_independent_of_partitioning(spark, lopsided):
    documents_df, weights_df, config = lopsided
    expected_counts = Counter(
        dict(rows_of(mixing.compute_sample_counts(*lopsided), "doc_id", "copies"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        resampled_df = mixing.resample_documents(
            documents_df.repartition(5), weights_df, config
        )
        assert resampled_df.columns == documents_df.columns
        assert Counter(row.doc_id for row in resampled_df.collect()) == expected_counts


def test_oversized_budget_samples_weighted_sources_at_max_copies(lopsided):
    documents_df, weights_df, _ = lopsided
    sample_counts_df = mixing.compute_sample_counts(
        documents_df, weights_df, mixing.MixConfig(budget=9, max_copies=2)
    )
    assert rows_of(sample_counts_df.select("source", "copies").distinct()) == [
        (None, 2),
        ("hot", 2),
        ("rare", 2),
        ("unwanted", 0),
    ]
