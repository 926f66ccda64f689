"""Tests for word splitting, the word cache, bitsets and running totals."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import bitsets, texts
from tallyhouse.llm.arrays import iter_batch_slices
from tallyhouse.llm.running_totals import with_exclusive_running_total
from tests.llm.corpora import tricky_texts
from tests.support import LARGE_DATA_SETTINGS, rows_of, settings


@given(st.lists(tricky_texts, min_size=1, max_size=5))
def test_split_words_concatenate_to_original_text(input_texts):
    words = texts.split_words(pa.array(["skipped", *input_texts])[1:]).to_pylist()
    assert ["".join(text_words) for text_words in words] == input_texts


def test_split_words_attaches_whitespace_to_next_word():
    words = texts.split_words(pa.array(["a  b,\nc\xa0 d ", ""])).to_pylist()
    assert words == [["a", "  b", ",", "\nc\xa0 d", " "], []]


def test_oversized_item_gets_its_own_batch():
    assert list(iter_batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_full_word_cache_evicts_entries_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(texts, "MEMO_BYTES", 500)
    cache = texts.WordCache(pc.utf8_upper)
    for start in range(0, 1000, 10):
        words = pa.array([f"w{i}" for i in (1, *range(start, start + 20), 1)])
        assert cache(words) == pc.utf8_upper(words)
        assert len(cache.values) < 60


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        corrupt_df.select(texts.map_texts(pc.utf8_upper, "string")).first()[0] == "A�B"
    )


def test_folded_bitset_has_no_false_negatives(spark):
    df = spark.range(-500, 500)
    keys_df = spark.range(-500, 500, 97)
    assert rows_of(bitsets.split_by_keys(df, "id", keys_df)[0]) == rows_of(keys_df)
    with settings(spark, {bitsets.MAX_BROADCAST_WORDS_KEY: "2"}):
        candidates, unmatched = map(rows_of, bitsets.split_by_keys(df, "id", keys_df))
    assert set(rows_of(keys_df)) < set(candidates)
    assert sorted(candidates + unmatched) == rows_of(df)


def test_running_totals_span_range_partitions_of_large_group(spark):
    df = spark.range(20_000).withColumn("is_large", F.col("id") >= 10)
    with settings(spark, LARGE_DATA_SETTINGS):
        totals_df = with_exclusive_running_total(
            df, F.col("id"), ["id"], within=["is_large"]
        )
        actual = [total for _, total in rows_of(totals_df, "id", "total_before")]
    assert actual == [
        *accumulate(range(9), initial=0),
        *accumulate(range(10, 19_999), initial=0),
    ]
