"""Write a corpus as token ids to seekable files, and read back all or selected documents.

Documents are globally sorted by id, and each task streams its partition into files of bounded size.
A Parquet manifest, committed last by Spark, lists each file with its id range and starting token
offset. Each task attempt uses unique file names, so orphaned files from a lost executor never
appear in the manifest.

Null text is treated as empty and stored as just the end token id. Null ids sort last. Rows with
duplicate ids are all stored, ordered by text hash. Each text is stored as a single frame,
regardless of length. Extra columns are never read. Empty input produces an empty manifest.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import iter_batch_slices
from tallyhouse.llm.running_totals import with_exclusive_running_total
from tallyhouse.llm.seekable import TokenFileReader, TokenFileWriter
from tallyhouse.llm.texts import blocks, cache_per_worker, valid_utf8_text
from tallyhouse.llm.tokenizer import SharedTokenizer
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.parquet import write_parquet
from tallyhouse.sources.scratch import materialize

MANIFEST = "manifest"

# Bounds memory use: a file's index tables stay in memory while it is written or read.
MAX_FILE_DOCUMENTS = 250_000

TOKENS_PER_BATCH = 1 << 20

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
STORED_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to ``folder``.

    The folder must not already contain a manifest. A file is closed once it reaches ``file_tokens``
    tokens. Token ids are stored in two bytes if they all fit, otherwise in four.
    """
    spark = documents.sparkSession
    if FileSystem(spark, folder).exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds token files already")
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    token_bytes = 2 if max(tokenizer.largest_id, end_id) < 2**16 else 4
    encode = cache_per_worker(tokenizer.encoder())
    uri = FileSystem(spark, folder).arrow_uri(folder)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
        token_lists = chain.from_iterable(map(encode, blocks(batch["text"])))
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), token_lists, strict=True
        ):
            yield doc_id, np.append(token_ids.values.to_numpy(), end_id)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(uri)
        fs.create_dir(root)
        encoded_docs = chain.from_iterable(map(encode_batch, batches))
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex}.zst"
            with fs.open_output_stream(f"{root}/{file_name}", None, 1 << 20) as stream:
                writer = TokenFileWriter(stream, token_bytes)
                for doc_id, token_ids in islice(
                    chain([first_doc], encoded_docs), MAX_FILE_DOCUMENTS
                ):
                    writer.add(doc_id, token_ids)
                    if writer.tokens >= file_tokens:
                        break
                writer.finish()
            non_null_ids = [
                doc_id for doc_id in writer.doc_ids if doc_id is not None
            ] or [None]
            entry = (
                file_name,
                non_null_ids[0],
                non_null_ids[-1],
                len(writer.doc_ids),
                writer.tokens,
            )
            yield pa.record_batch([[value] for value in entry], MANIFEST_SCHEMA)

    files = materialize(
        documents.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .mapInArrow(write_files, from_arrow_schema(MANIFEST_SCHEMA)),
        "token-files",
    )
    manifest = with_exclusive_running_total(files, F.col("tokens"), ["file"])
    write_parquet(
        manifest.withColumnRenamed("total_before", "start"), f"{folder}/{MANIFEST}"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents or only ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` contains little-endian
    unsigned 32-bit integers. Only the files and frames of the requested documents are read.
    """
    uri = FileSystem(spark, folder).arrow_uri(folder)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    files = spark.read.parquet(f"{folder}/{MANIFEST}")
    if requested_ids is not None:
        id_array = F.lit(sorted(requested_ids)).cast("array<long>")
        files = files.where(
            F.exists(id_array, lambda i: i.between(files.first_id, files.last_id))
        )

    def read_frames(
        reader: TokenFileReader, base_offset: int
    ) -> Iterator[pa.RecordBatch]:
        frames = np.flatnonzero(
            [
                requested_ids is None or doc_id in requested_ids
                for doc_id in reader.doc_ids
            ]
        )
        token_counts = np.diff(reader.starts)[frames]
        for batch_slice in iter_batch_slices(token_counts, TOKENS_PER_BATCH):
            batch_doc_ids = [reader.doc_ids[frame] for frame in frames[batch_slice]]
            token_ids = [
                reader.read(frame).astype("<u4").tobytes()
                for frame in frames[batch_slice]
            ]
            offsets = base_offset + reader.starts[frames[batch_slice]]
            yield pa.record_batch(
                [batch_doc_ids, offsets, token_counts[batch_slice], token_ids],
                STORED_DOCUMENT_SCHEMA,
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from read_frames(TokenFileReader(stream), entry["start"])

    partitioned_files = files.select("file", "start").repartitionByRange(
        max(1, files.count()), "file"
    )
    return partitioned_files.mapInArrow(
        read_files, from_arrow_schema(STORED_DOCUMENT_SCHEMA)
    )
