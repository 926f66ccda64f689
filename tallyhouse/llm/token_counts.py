"""Compute exact token counts, splitting very long documents into overlapping chunks across tasks.

Each chunk is encoded with offsets. A tokenizer finds pre-tokens from left to right and encodes each
independently, so a split affects only the adjacent pre-tokens. All other pre-token boundaries are
stable. If two adjacent chunks share a stable boundary, the left chunk matches the full text's
encoding up to that boundary and the right chunk matches it afterwards, so their counts can be
merged there. If any overlap has no shared stable boundary, the document is split again with a
larger overlap, until the chunks align or it fits in a single chunk.

Null text is treated as empty and has zero tokens. Each row is counted separately, including rows
with null or duplicate ids. Extra columns are never read. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Encoding

from tallyhouse.llm.texts import map_texts, valid_utf8_text
from tallyhouse.llm.tokenizer import SharedTokenizer
from tallyhouse.sources.scratch import materialize

OVERLAP_GROWTH_FACTOR = 8

# Number of pre-tokens a split can affect, e.g. a letter and its accents, or both halves of "'ll".
UNSTABLE_PRE_TOKENS = 2

CHUNKS_PER_BATCH = 64

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
CHUNK_SCHEMA = pa.schema({"row": pa.int64(), "start": pa.int64(), "text": pa.string()})
ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int64(),
        "tokens": pa.int64(),
        "head": _BOUNDARIES_TYPE,
        "tail": _BOUNDARIES_TYPE,
    }
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_length: int = 32_768,
    overlap: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.

    Chunks initially start ``chunk_length`` characters apart and share ``overlap`` characters. Texts
    that fit in a single chunk are counted directly, without a shuffle.
    """
    if not 0 < overlap <= chunk_length:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    encode = tokenizer.encoder()
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = (F.col("n_bytes") > chunk_length) & (
        F.length("text") > chunk_length + overlap
    )
    token_count = map_texts(
        lambda block: pc.list_value_length(encode(block)), "int"
    ).cast("long")
    counts = texts.where(~needs_chunking).select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )

    # Encoding is CPU-heavy per byte, so set the partition count to prevent size-based coalescing.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pending = texts.where(needs_chunking).withColumn(
        "row", F.monotonically_increasing_id()
    )
    while True:
        pending = materialize(pending, "long-texts")
        chunks = _split_into_chunks(pending, chunk_length, overlap).repartition(
            num_partitions, "row", "start"
        )
        merged = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, tokenizer, overlap)),
            "spliced-counts",
        )
        aligned = pending.join(merged.where("is_aligned"), "row")
        counts = counts.union(aligned.select(counts.columns))
        unaligned = merged.where("NOT is_aligned")
        if unaligned.isEmpty():
            return counts
        pending = pending.join(unaligned, "row", "left_semi")
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk_length = max(chunk_length, overlap)


def find_stable_boundaries(encoding: Encoding, length: int, margin: int) -> np.ndarray:
    """Return the character offset and preceding token count of each stable boundary in a chunk.

    Boundaries within ``margin`` characters of either end are excluded, because a special token may
    have been split there.
    """
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    indices = np.flatnonzero(np.diff(encoding.word_ids)) + 1
    indices = indices[
        (starts[indices] >= margin) & (starts[indices] <= length - margin)
    ]
    indices = indices[UNSTABLE_PRE_TOKENS:-UNSTABLE_PRE_TOKENS]
    # Normalisation can expand one character into two pre-tokens with no offset between them.
    indices = indices[
        (starts[indices] >= ends[indices - 1]) & (starts[indices] > starts[indices - 1])
    ]
    return np.column_stack([starts[indices], indices])


def _split_into_chunks(texts: DataFrame, length: int, overlap: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {
                "row": row.as_py(),
                "start": start,
                "text": text[start : start + length + overlap],
            }
            for batch in batches
            for row, text in zip(batch["row"], map(str, batch["text"]), strict=True)
            for start in range(0, max(1, len(text) - overlap), length)
        )
        for chunk_batch in batched(chunks, CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk_batch, CHUNK_SCHEMA)

    return texts.select("row", "text").mapInArrow(
        split_batches, from_arrow_schema(CHUNK_SCHEMA)
    )


def _encode_chunks(
    chunks: DataFrame, tokenizer: SharedTokenizer, overlap: int
) -> DataFrame:
    """Count each chunk's tokens, in total and before each stable boundary in its two overlaps."""

    def encode_chunk(row: int, start: int, text: str) -> dict:
        encoding = tokenizer.library().encode(text, add_special_tokens=False)
        offsets, tokens_before = find_stable_boundaries(
            encoding, len(text), tokenizer.longest_special
        ).T
        head, tail = (
            list(
                zip(
                    (start + offsets[mask]).tolist(),
                    tokens_before[mask].tolist(),
                    strict=True,
                )
            )
            for mask in (offsets < overlap, offsets >= len(text) - overlap)
        )
        return {
            "row": row,
            "start": start,
            "tokens": len(encoding),
            "head": head,
            "tail": tail,
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                encode_chunk(**chunk.as_py()) for chunk in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(records, ENCODED_CHUNK_SCHEMA)

    return chunks.mapInArrow(encode_batches, from_arrow_schema(ENCODED_CHUNK_SCHEMA))


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document and flag whether all adjacent chunks align.

    Each chunk contributes its tokens before the first boundary it shares with the next chunk, minus
    the next chunk's tokens before that boundary. The last chunk contributes all of its tokens.
    """
    return (
        encoded_chunks.withColumn(
            "next", F.lead("head").over(Window.partitionBy("row").orderBy("start"))
        )
        .withColumn(
            "seam", F.expr("array_min(array_intersect(map_keys(tail), map_keys(next)))")
        )
        .withColumn(
            "share", F.expr("if(next IS NULL, tokens, tail[seam] - next[seam])")
        )
        .groupBy("row")
        .agg(
            F.sum("share").alias("n_tokens"),
            F.expr("every(share IS NOT NULL) AS is_aligned"),
        )
    )
