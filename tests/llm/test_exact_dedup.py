"""Test exact deduplication against its SQL definition, and Bloom filter candidate selection."""

from pyspark.sql import functions as F

from tallyhouse.llm import bitsets, queries
from tallyhouse.llm.exact_dedup import drop_copies, split_duplicate_candidates
from tests.llm.corpora import assert_matches_sql
from tests.support import get_executed_plan, rows_of


def test_duplicate_groups_match_sql_definition(spark, corpus):
    assert_matches_sql(
        queries.exact_duplicates(spark, corpus), "exact_duplicates", corpus
    )


def test_undersized_bloom_filter_does_not_change_results(
    spark, medium_data, monkeypatch
):
    monkeypatch.setattr(bitsets, "MAX_BROADCAST_WORDS", 3)
    groups = queries.exact_duplicates(spark, medium_data)
    assert_matches_sql(groups, "exact_duplicates", medium_data)


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    key = F.expr(
        "CASE WHEN id < 20000 THEN -1 WHEN id < 22000 THEN id DIV 2 ELSE id END"
    )
    candidates_df, unique_df = split_duplicate_candidates(spark.range(60_000), key)
    assert unique_df.agg(F.min("id")).first()[0] >= 22_000
    assert candidates_df.count() + unique_df.count() == 60_000
    assert unique_df.count() > 0.97 * 38_000


def test_keeps_one_row_per_text_and_preserves_columns(spark, awkward_corpus):
    documents = queries.read_documents(spark, awkward_corpus)
    deduplicated_df = drop_copies(documents)
    expected_ids = documents.groupBy(F.coalesce("text", F.lit(""))).agg(
        F.max("doc_id").alias("doc_id")
    )
    assert deduplicated_df.columns == documents.columns
    assert rows_of(deduplicated_df, "doc_id") == rows_of(expected_ids, "doc_id")
    assert set(deduplicated_df.collect()) <= set(documents.collect())
    assert "Python" not in get_executed_plan(deduplicated_df)


def test_tie_break_on_equal_ids_is_independent_of_input_order(spark):
    rows = [
        (1, "same", {"by": "a"}),
        (1, "same", {"by": "b"}),
        (2, None, None),
        (2, "", None),
    ]
    schema = "doc_id long, text string, row map<string, string>"
    for input_rows in (rows, rows[::-1]):
        documents = spark.createDataFrame(input_rows, schema)
        assert sorted(map(tuple, drop_copies(documents).collect())) == [
            rows[1],
            rows[3],
        ]
