"""Test each corpus pipeline stage on edge-case input, and the pipeline end to end."""

from collections import Counter
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.corpora import (
    reference_token_ids,
    generate_text,
    replace_words,
    write_corpus,
)
from tests.support import rows_of


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, awkward_corpus, name, stage
):
    documents_df = queries.read_documents(spark, awkward_corpus)
    output_df = stage(spark, documents_df, awkward_corpus)
    assert output_df.dtypes == documents_df.dtypes, name
    assert set() < set(output_df.collect()) <= set(documents_df.collect()), name


def test_last_stage_encodes_all_edge_case_rows(spark, awkward_corpus, word_library):
    documents_df = queries.read_documents(spark, awkward_corpus)
    encoded = corpus_pipeline.encode_tokens(
        spark, documents_df, awkward_corpus
    ).collect()
    assert Counter((row.doc_id, *row.ids) for row in encoded) == Counter(
        (row.doc_id, *reference_token_ids(word_library, row.text))
        for row in documents_df.collect()
    )


def test_pipeline_applies_all_stages(spark, tmp_path, word_library):
    texts = {doc_id: generate_text(100, seed=doc_id) for doc_id in range(1, 21)}
    texts |= {0: texts[1], 21: replace_words(texts[2], 99), 22: "404 !!!", 23: None}
    rows = [(i, text, "en", "books" if i % 2 else "web") for i, text in texts.items()]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(row.doc_id for row in result) == {i: 1 + i % 2 for i in range(1, 21)}
    assert all(
        row.ids == reference_token_ids(word_library, texts[row.doc_id])
        for row in result
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.fixture
def two_stages(monkeypatch):
    """Replace the pipeline stages with two fast mocks that filter out document IDs 1 and 2."""
    first_stage = Mock(wraps=lambda spark, df, data_dir: df.filter("doc_id != 1"))
    second_stage = Mock(wraps=lambda spark, df, data_dir: df.filter("doc_id != 2"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    return first_stage, second_stage


def test_failed_job_resumes_from_incomplete_stage(spark, tmp_path, two_stages):
    data_dir = write_corpus(tmp_path, [(1,), (2,), (3,)])
    work_dir = str(tmp_path / "work")
    first_stage, second_stage = two_stages
    second_stage.side_effect = RuntimeError("made-up crash")
    with pytest.raises(RuntimeError, match="made-up crash"):
        corpus_pipeline.materialize_stages(spark, data_dir, work_dir)
    second_stage.side_effect = None
    for _ in range(2):
        tables = corpus_pipeline.materialize_stages(spark, data_dir, work_dir)
        assert rows_of(tables[-1].read(), "doc_id") == [(3,)]
        assert (first_stage.call_count, second_stage.call_count) == (1, 2)


def test_changed_input_reruns_all_stages(spark, tmp_path, two_stages, capsys):
    work_dir = str(tmp_path / "work")
    corpus_pipeline.materialize_stages(spark, write_corpus(tmp_path, [(3,)]), work_dir)
    corpus_pipeline.main([write_corpus(tmp_path, [(1,), (2,), (4,)]), work_dir])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "2"], ["second", "1"]]
    assert rows_of(spark.read.parquet(report[-1][2]), "doc_id") == [(4,)]
