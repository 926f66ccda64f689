"""Test the merge tree against naive BPE, and the codec against the ``tokenizers`` library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.arrays import build_list_array
from tallyhouse.llm.merge_tree import MergeTable
from tests.llm.corpora import (
    sha256_hex,
    create_documents_df,
    reference_token_ids,
    read_corpus,
    tricky_texts,
)
from tests.support import sort_rows, rows_of

# The first merge needs the result of a later one, so merging all pairs of a rank at once is wrong.
MERGES = [(3, 0, 7), (0, 1, 3), (0, 0, 4), (4, 4, 5), (1, 2, 6), (6, 3, 8), (2, 2, 9)]


def reference_bpe_merge(word):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], MERGES[rank][2], *word[position + 2 :]]
    return word


@pytest.mark.parametrize("count", [12, 2000], ids=["one by one", "in step"])
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    words = [rng.choices([0, 0, 1, 2], k=rng.randint(1, 70)) for _ in range(count)]
    merged = MergeTable(MERGES).apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert build_list_array(*merged).to_pylist() == [
        reference_bpe_merge(word) for word in words
    ]


@pytest.fixture(scope="session")
def codec(tokenizer_path):
    return bpe.BytePairCodec(tokenizer_path)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(codec, library, texts):
    ids = codec.encoder()(pa.array(texts))
    expected = [reference_token_ids(library, text) for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids, False) for token_ids in expected
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    id_lists = [
        random.Random(seed).choices([*range(300), 10**6], k=seed) for seed in range(200)
    ]
    df = spark.createDataFrame(
        [*enumerate(id_lists), (200, None)], "number int, ids array<int>"
    )
    decoded = rows_of(df.select("number", bpe.decode_ids(codec, F.col("ids"))))
    assert [text for _, text in decoded] == [
        library.decode(ids, False) for ids in [*id_lists, []]
    ]


def test_encode_and_decode_compose_as_column_expressions(spark, codec, library):
    texts = ["Héllo,  wörld<|endoftext|>", None]
    df = create_documents_df(spark, texts).select(
        "doc_id", bpe.decode_ids(codec, bpe.encode_text(codec))
    )
    assert rows_of(df) == [
        (0, library.decode(reference_token_ids(library, texts[0]), False)),
        (1, ""),
    ]


def test_round_trip_digests_match_reference_tokenizer(spark, corpus, word_library):
    encoded = [
        (doc_id, reference_token_ids(word_library, text))
        for doc_id, text in read_corpus(corpus)
    ]
    assert rows_of(queries.byte_pair_round_trip(spark, corpus)) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(word_library.decode(ids, False)),
        )
        for doc_id, ids in encoded
    )


def test_rejects_option_that_changes_token_ids(tokenizer_path, tmp_path):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(str(tmp_path / "dropout.json"))
