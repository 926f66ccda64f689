"""Test the forward algorithm against brute-force enumeration, and the model on held-out texts."""

import math
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import language_id, queries, segmentation
from tallyhouse.llm.segmentation import Lattice, Vocabulary
from tests.llm.corpora import create_documents_df, read_corpus, write_corpus
from tests.support import sort_rows, rows_of

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aab",
    b"abab",
    "é".encode(),
]
SMALL_VOCABULARY = Vocabulary(PIECES)
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def enumerate_segmentations(data):
    if not data:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


@given(st.lists(st.text("abé", max_size=6), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    likelihoods, counts = [], np.zeros(len(PIECES))
    for weight, word in enumerate(words, start=1):
        paths = enumerate_segmentations(word.encode())
        path_probs = np.array([PROBABILITIES[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, prob in zip(paths, path_probs[:, 0], strict=True):
            np.add.at(counts, path, weight * prob / path_probs[:, 0].sum())
    lattice = Lattice(SMALL_VOCABULARY, pa.array(words))
    log_probs = np.log(PROBABILITIES)
    assert np.allclose(lattice.log_likelihoods(log_probs), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_counts(log_probs[:, 0], np.arange(len(words)) + 1), counts
    )


def test_very_long_word_does_not_underflow():
    lattice = Lattice(SMALL_VOCABULARY, pa.array(["z" * 5000]))
    expected = 5000 * math.log(PROBABILITIES[ord("z"), 0])
    assert lattice.log_likelihoods(np.log(PROBABILITIES))[0, 0] == pytest.approx(
        expected
    )


@given(st.lists(st.text("abé", max_size=30), max_size=4), st.integers(1, 9))
def test_log_likelihoods_are_independent_of_window_size(extra_words, window_bytes):
    words = pa.array(["ababababaab", *extra_words])
    log_probs = np.log(PROBABILITIES)
    with patch.object(segmentation, "LATTICE_BYTES", window_bytes):
        windowed_scores = SMALL_VOCABULARY.log_likelihoods(words, log_probs)
    assert np.array_equal(
        windowed_scores, Lattice(SMALL_VOCABULARY, words).log_likelihoods(log_probs)
    )


def test_all_rows_are_scored_and_only_texts_without_letters_are_undetermined(
    spark, corpus
):
    result = queries.document_languages(spark, corpus).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2,
            not any(map(str.isalpha, text or "")),
        )
        for doc_id, text in read_corpus(corpus)
    ]
    actual = [(row.doc_id, row.held_out, row.lang_pred == "und") for row in result]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(0 <= row.score <= 1 for row in result)


def test_held_out_texts_are_classified_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows = read_corpus(medium_data, "doc_id", "text", "lang")
    true_labels = {i: lang for i, _, lang in rows if crc32(str(i).encode()) % 4 == 2}
    masked_corpus = write_corpus(
        tmp_path, [(i, t, "xx" if i in true_labels else lang) for i, t, lang in rows]
    )
    predicted = dict(
        rows_of(queries.document_languages(spark, masked_corpus), "doc_id", "lang_pred")
    )
    assert "xx" not in predicted.values()
    assert np.mean([predicted[i] == lang for i, lang in true_labels.items()]) > 0.97


def test_training_sample_is_bounded_and_deduplicated(spark):
    labelled_df = spark.range(30_000).selectExpr(
        "if(id < 20000, 'many', 'copied') AS lang",
        "'text ' || least(id, 20049) AS text",
    )
    languages, sample_df = language_id.sample_training_data(
        labelled_df, sample_size=100
    )
    sizes = {
        languages[i]: size for i, size in rows_of(sample_df.groupBy("language").count())
    }
    assert sizes["copied"] == 50
    assert 80 <= sizes["many"] <= 100
    assert rows_of(
        language_id.sample_training_data(labelled_df.repartition(3), 100)[1]
    ) == rows_of(sample_df)


def test_prediction_uses_full_text_and_breaks_ties_by_language_order(spark, vocabulary):
    labelled_rows = [
        ("the cat and the dog", "en"),
        ("the cat and the dog", "us"),
        ("кот и пёс", "ru"),
    ]
    model = language_id.train(
        spark.createDataFrame(labelled_rows, ["text", "lang"]), vocabulary
    )
    mostly_russian = "the cat " * 2000 + "кот и пёс " * 9000
    documents_df = create_documents_df(spark, [mostly_russian, "THE DOG!", "1", None])
    assert rows_of(language_id.identify_languages(documents_df, model)) == [
        (0, "ru", 1.0),
        (1, "en", pytest.approx(0.5, abs=0.01)),
        (2, "und", 0.0),
        (3, "und", 0.0),
    ]
    assert rows_of(
        language_id.filter_by_language(documents_df, model, 0.4), "doc_id"
    ) == [(0,), (1,)]
    assert rows_of(
        language_id.filter_by_language(documents_df, model, 0.4, ["en"]), "doc_id"
    ) == [(1,)]


def test_without_labels_only_texts_without_letters_are_rejected(spark, vocabulary):
    documents_df = create_documents_df(spark, ["some words", "123"]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    model = language_id.train(documents_df, vocabulary)
    assert rows_of(language_id.filter_by_language(documents_df, model)) == [
        (0, "some words", None)
    ]
