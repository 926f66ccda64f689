"""Test per-word and chunked encoding against the tokenizers library run on whole texts."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizer import SharedTokenizer, preserves_word_boundaries
from tests.llm.corpora import (
    TRICKY_FRAGMENTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    read_corpus,
    tricky_texts,
)
from tests.support import sort_rows, rows_of


@pytest.fixture(scope="session")
def encode(spark, tokenizer_path):
    return SharedTokenizer(spark, tokenizer_path).encoder()


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_token_ids(encode, library, texts):
    assert encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_tokenizer_that_merges_words_falls_back_to_whole_text_encoding(
    spark, tokenizer_path, tmp_path
):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    assert preserves_word_boundaries(config)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    path = tmp_path / "joining.json"
    path.write_text(json.dumps(config))
    ids = (
        SharedTokenizer(spark, str(path)).encoder()(pa.array(["t h e", ""])).to_pylist()
    )
    assert ids == [reference_token_ids(Tokenizer.from_file(str(path)), "the"), []]


def test_token_counts_match_reference(spark, corpus, word_library):
    reference_counts = [
        (i, text or "", len(reference_token_ids(word_library, text)))
        for i, text in read_corpus(corpus)
    ]
    expected = [
        (i, len(text.encode()), n_tokens, n_tokens > 2048)
        for i, text, n_tokens in reference_counts
    ]
    assert rows_of(queries.document_token_counts(spark, corpus)) == sort_rows(expected)


def test_chunk_boundaries_do_not_affect_token_counts(spark, tokenizer_path, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TRICKY_FRAGMENTS, k=size)) for size in range(20, 220)
    ] * 2
    texts += ["".join(rng.choices("ẹ́İ'l ", k=size)) for size in range(100, 300)]
    texts += [
        f"{generate_text(50, seed=1)} {'ab' * 2000} {generate_text(50, seed=2)}",
        " " * 900 + "a",
        "中，" * 900,
    ]
    counts_df = count_tokens(
        create_documents_df(spark, texts), tokenizer_path, chunk_length=100, overlap=60
    )
    expected = [
        (i, len(reference_token_ids(library, text))) for i, text in enumerate(texts)
    ]
    assert rows_of(counts_df, "doc_id", "n_tokens") == expected
