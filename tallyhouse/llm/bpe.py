"""Encode text to BPE token IDs and decode it again, exactly as a tokenizer file specifies.

The file's normalizer and pre-tokenizer split the text into pre-tokens. :mod:`merge_tree` applies
the merges once per distinct pre-token on each worker. No shuffle is needed.

Results are columns computed from ``text`` alone, so document IDs, duplicate rows and other columns
have no effect. Null text is treated as empty and produces no tokens. Special tokens in the text are
mapped to their IDs; none are added, and there is no truncation or padding. Empty input produces
empty output.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    concat_lists,
    build_list_array,
    sizes_to_offsets,
    iter_batch_slices,
    list_lengths,
    to_python_strings,
)
from tallyhouse.llm.merge_tree import MergeTable
from tallyhouse.llm.texts import WordCache, map_texts
from tallyhouse.llm.tokenizer import (
    Encoder,
    preserves_word_boundaries,
    get_stage_steps,
    make_cached_word_encoder,
)

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, start=0x100)
)

UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

TOKENS_PER_BLOCK = 1 << 21


class BytePairCodec:
    """Byte-level BPE codec for a ``.json`` tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._keeps_words_apart = preserves_word_boundaries(config)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        self._inner_ids, self._last_ids = np.zeros(
            (2, max(CODEPOINT_TO_BYTE) + 1), np.int32
        )
        for codepoint in CODEPOINT_TO_BYTE:
            self._inner_ids[codepoint], self._last_ids[codepoint] = (
                vocab[chr(codepoint)],
                vocab[chr(codepoint) + word_suffix],
            )

        self._restores_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        id_to_bytes = {
            i: to_bytes(token) for token, i in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encoder(self) -> Encoder:
        """Return a function that encodes a batch of texts to token IDs."""
        cached_merge = WordCache(self._merge, share=0.25)

        def encode_batch(texts: pa.StringArray) -> pa.ListArray:
            pre_tokens: list[str] = []
            offsets = [0]
            for text in to_python_strings(texts):
                pre_tokens += self._pre_tokens(text)
                offsets.append(len(pre_tokens))
            return concat_lists(
                cached_merge(pa.array(pre_tokens, pa.string())), np.diff(offsets)
            )

        return (
            make_cached_word_encoder(encode_batch, 0.75)
            if self._keeps_words_apart
            else encode_batch
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs to text, skipping out-of-vocabulary IDs.

        If the tokenizer file has no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        sizes = list_lengths(ids)
        if token_bytes.null_count:
            sizes = np.diff(
                sizes_to_offsets(np.asarray(token_bytes.is_valid()))[
                    sizes_to_offsets(sizes)
                ]
            )
        tokens = build_list_array(token_bytes.drop_null(), sizes)
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        byte_strings = to_python_strings(pc.binary_join(tokens, b""))
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    def _pre_tokens(self, text: str) -> list[str]:
        """Pre-tokenize text. Special tokens get a leading space, which no other pre-token can have."""
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(" " + part)
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    piece
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def _merge(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        is_special = pc.starts_with(pre_tokens, " ")
        masked_tokens = pc.if_else(is_special, "!", pre_tokens)
        sizes = pc.utf8_length(masked_tokens).to_numpy()
        codepoints = np.frombuffer(
            "".join(to_python_strings(masked_tokens)).encode("utf-16-le"), "<u2"
        )
        symbols = self._inner_ids[codepoints]
        last_indices = sizes_to_offsets(sizes)[1:] - 1
        symbols[last_indices] = self._last_ids[codepoints[last_indices]]
        special_tokens = to_python_strings(pre_tokens.filter(is_special))
        symbols[last_indices[np.asarray(is_special)]] = [
            self._special_ids[s[1:]] for s in special_tokens
        ]
        return build_list_array(*self._merges.apply(symbols, sizes))


def encode_text(codec: BytePairCodec) -> Column:
    """Encode the ``text`` column to token IDs, without truncation."""
    return map_texts(codec.encoder(), "array<int>")


def decode_ids(codec: BytePairCodec, ids: Column) -> Column:
    """Decode an array of token IDs, keeping special tokens. Null decodes to an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                codec.decode(batch[chunk])
                for chunk in iter_batch_slices(list_lengths(batch), TOKENS_PER_BLOCK)
            )

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array()))


def round_trip(codec: BytePairCodec) -> Column:
    """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""
    encode = codec.encoder()

    def encode_and_decode(texts: pa.StringArray) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return map_texts(encode_and_decode, "ids array<int>, decoded string")


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(character) in CODEPOINT_TO_BYTE for character in token)
    return (
        token.translate(CODEPOINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    is_byte_level = any(
        step["type"] == "ByteLevel" for step in get_stage_steps(config, "pre_tokenizer")
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        o
        for o in UNSUPPORTED_TOKEN_OPTIONS
        if any(t[o] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )
