"""Transform raw documents into a tokenized training data mix.

Each stage takes a session, the previous stage's output, and the data directory. Stage output is
materialized as Parquet, so losing an executor only reruns tasks from the current stage. Every stage
except the last preserves its input schema, and all stages return empty output for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe, language_id, mixing, queries
from tallyhouse.llm.exact_dedup import drop_copies
from tallyhouse.llm.near_dedup import drop_near_copies
from tallyhouse.llm.segmentation import Vocabulary
from tallyhouse.llm.tokenizer import resolve_tokenizer_path
from tallyhouse.session import get_session
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.table import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no single top-scoring language.

    The language classifier is trained on the labelled documents and also applied to unlabelled ones.
    """
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY)
    )
    return language_id.filter_by_language(docs, language_id.train(docs, vocabulary))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Documents are linked if they share 80% of their five-word shingles. Documents with no words or
    a null ID are always kept.
    """
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Upsampled rows keep the original document ID.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.resample_documents(docs, weights, queries.MIX_RULES)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a hash of the decoded text. Null text has no tokens."""
    codec = bpe.BytePairCodec(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    encoded = docs.select(
        "doc_id", "lang", "source", bpe.round_trip(codec).alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.ids",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``."""
    return materialize_stages(spark, sf_dir, scratch_folder(spark, "pipeline"))[
        -1
    ].read()


def materialize_stages(
    spark: SparkSession, data_dir: str, work_dir: str
) -> list[Table]:
    """Refresh each stage's table in ``work_dir`` and return the tables in stage order.

    Each table stores a fingerprint of its input, and a stage is skipped if the fingerprint still
    matches, so an interrupted job resumes at the first incomplete stage. The source documents are
    fingerprinted by path, size and modification time. Use a new ``work_dir`` after changing stages
    or settings.
    """
    docs = queries.read_documents(spark, data_dir)
    fs = FileSystem(spark, data_dir)
    path = f"{data_dir}/documents.parquet"
    fingerprint = [fs.qualified(path), fs.total_bytes(path), *fs.modified_millis(path)]
    tables = [Table(spark, f"{work_dir}/{name}") for name, _ in STAGES]
    for table, (_, stage) in zip(tables, STAGES, strict=True):
        if not table.exists() or table.current().notes.get("made_from") != fingerprint:
            table.replace(stage(spark, docs, data_dir), made_from=fingerprint)
        docs = table.read()
        fingerprint = [part.name for part in table.current().parts]
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and Parquet directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a training mix of token ids."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work", help="a shared folder for the stages' results; reuse it to resume"
    )
    args = parser.parse_args(argv)
    tables = materialize_stages(get_session(), args.data, args.work)
    for table, (name, _) in zip(tables, STAGES, strict=True):
        (part,) = table.current().parts
        print(name, part.rows, table.part_folder(part), sep="\t")


if __name__ == "__main__":
    main()
