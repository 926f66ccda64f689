"""Report queries that run each operator over a full table with its production settings.

The data directory contains ``documents.parquet`` and ``embeddings.parquet``, and is never modified.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language_id, mixing, neighbours, spans
from tallyhouse.llm.exact_dedup import find_duplicate_groups
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tallyhouse.llm.personal_data import SEED_RULES, find_personal_data
from tallyhouse.llm.secret_scan import BASE_RULES, find_secrets
from tallyhouse.llm.segmentation import Vocabulary
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenizer import resolve_tokenizer_path
from tallyhouse.sources.scratch import scratch_folder

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RULES = mixing.MixConfig(budget=1.5, max_copies=2)
CONTEXT_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = Vocabulary.from_rank_file(resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    model = language_id.train(documents.filter(~is_held_out), vocabulary)
    return language_id.identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 20 = 0"), count=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.compute_sample_counts(documents, weights, MIX_RULES).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_documents(spark, data_dir), config)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP, card and phone spans, detected by rule or by context."""
    spans_df = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(spans_df, F.col("base_spans"), SEED_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of password assignments, access keys and long hex strings.

    Counts and digest cover those three kinds. ``spans`` also lists credentials of known formats.
    """
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin([rule.kind for rule in BASE_RULES])
    )
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), base_spans, BASE_RULES
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(
        read_documents(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text decoded from them."""
    codec = bpe.BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))
    round_trip_df = read_documents(spark, data_dir).select(
        "doc_id", bpe.round_trip(codec).alias("coded")
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(cast(coded.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, rules: Iterable[spans.Rule]
) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *[
            spans.count_spans(base_spans, rule.kind).alias(f"n_{rule.kind}")
            for rule in rules
        ],
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
