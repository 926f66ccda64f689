"""Tests for token file round trips, random access and corruption detection."""

import io
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import zstandard

from tallyhouse.llm import queries
from tallyhouse.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from tallyhouse.llm.token_files import read_tokens, write_tokens
from tallyhouse.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    reference_token_ids,
    generate_text,
    read_corpus,
)
from tests.support import LARGE_DATA_SETTINGS, sort_rows, rows_of, settings

DOCUMENTS = {-3: [1, 2, 3] * 50, 0: [70_000], None: [5, 0]}


def build_token_file_bytes():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, token_bytes=4)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def decode_token_file(data):
    reader = TokenFileReader(io.BytesIO(data))
    return {
        doc_id: reader.read(frame).tolist()
        for frame, doc_id in enumerate(reader.doc_ids)
    }


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_standard_zstd_decoder_reads_file_as_single_array():
    reader = zstandard.ZstdDecompressor().stream_reader(
        build_token_file_bytes(), read_across_frames=True
    )
    assert reader.read() == b"".join(map(packed, DOCUMENTS.values()))
    assert decode_token_file(build_token_file_bytes()) == DOCUMENTS


def test_bit_flip_or_truncation_never_returns_incorrect_documents():
    # Simulate corruption by truncating the file or flipping a bit at each byte offset.
    data = build_token_file_bytes()
    for offset in range(len(data)):
        with pytest.raises(CorruptFileError):
            decode_token_file(data[:offset])
        try:
            decoded = decode_token_file(
                data[:offset] + bytes([data[offset] ^ 4]) + data[offset + 1 :]
            )
        except CorruptFileError:
            continue
        assert decoded == DOCUMENTS


def test_corrupt_frame_does_not_affect_other_frames():
    reader = TokenFileReader(io.BytesIO(bytes(8) + build_token_file_bytes()[8:]))
    assert reader.read(1).tolist() == DOCUMENTS[0]
    with pytest.raises(CorruptFileError):
        reader.read(0)


def test_stored_tokens_match_reference_in_doc_id_order(spark, corpus, byte_library):
    encoded = [
        (i, [*reference_token_ids(byte_library, text), 0])
        for i, text in read_corpus(corpus)
    ]
    expected = sort_rows((i, len(ids), crc32(packed(ids))) for i, ids in encoded)
    stored = sorted(
        queries.stored_tokens(spark, corpus).collect(), key=lambda row: row.start
    )
    assert (
        sort_rows((row.doc_id, row.n_tokens, row.ids_crc32) for row in stored)
        == expected
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]


def test_reads_selected_documents_across_multiple_files(spark, tmp_path, byte_library):
    texts = [generate_text(40, seed) for seed in range(300)]
    output_dir = tmp_path / "token files"
    write_args = str(output_dir), resolve_tokenizer_path(queries.BYTE_TOKENIZER), 99_999
    with settings(spark, LARGE_DATA_SETTINGS):
        write_tokens(
            create_documents_df(spark, texts).repartition(4),
            *write_args,
            file_tokens=3000,
        )
    assert len(list(output_dir.glob("*.zst"))) > 10
    (output_dir / "tokens-00000000-000000-of-a-lost-task.zst").write_bytes(
        b"unfinished"
    )

    ids = [[*reference_token_ids(byte_library, text), 99_999] for text in texts]
    offsets = list(accumulate(map(len, ids), initial=0))
    expected = [(i, offsets[i], len(ids[i]), packed(ids[i])) for i in range(300)]
    assert rows_of(read_tokens(spark, str(output_dir))) == expected
    assert rows_of(read_tokens(spark, str(output_dir), [299, 7, 1000])) == [
        expected[7],
        expected[299],
    ]
    assert rows_of(read_tokens(spark, str(output_dir), [])) == []
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, texts), *write_args)
