"""Encode blocks of texts with the ``tokenizers`` library, caching each distinct word's encoding."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    concat_lists,
    build_list_array,
    list_lengths,
    to_python_strings,
)
from tallyhouse.llm.texts import WordCache, split_words

Encoder = Callable[[pa.StringArray], pa.ListArray]

# Tokenizer pipeline steps that never depend on context across a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

ENCODE_BATCH_SIZE = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def get_stage_steps(config: dict, stage: str) -> list[dict]:
    """List the steps of a tokenizer config's ``normalizer`` or ``pre_tokenizer`` stage."""
    step = config[stage]
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def preserves_word_boundaries(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text.

    Words are defined by :func:`split_words`.
    """
    first_step = next(iter(get_stage_steps(config, "pre_tokenizer")), {})
    return (
        any(supported.items() <= first_step.items() for supported in SPLITTING_STEPS)
        and all(
            step["type"] == "ByteLevel"
            for step in get_stage_steps(config, "pre_tokenizer")[1:]
        )
        and all(
            step in LOCAL_NORMALIZERS for step in get_stage_steps(config, "normalizer")
        )
        and not config["model"].get("dropout")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def make_cached_word_encoder(encode: Encoder, cache_fraction: float = 1.0) -> Encoder:
    """Return a text encoder that calls ``encode`` only for words missing from its cache."""
    cache = WordCache(encode, cache_fraction)

    def encode_words(texts: pa.StringArray) -> pa.ListArray:
        words = split_words(texts)
        return concat_lists(cache(words.flatten()), list_lengths(words))

    return encode_words


class SharedTokenizer:
    """A ``.json`` tokenizer that adds no special tokens and neither truncates nor pads.

    The file is read on the driver and the tokenizer is broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self.longest_special = max(
            (len(t["content"]) for t in config["added_tokens"]), default=0
        )
        self._keeps_words_apart = preserves_word_boundaries(config)
        self._shared = spark.sparkContext.broadcast(tokenizer)

    def library(self) -> Tokenizer:
        """Return the underlying ``tokenizers.Tokenizer``."""
        return self._shared.value

    def encoder(self) -> Encoder:
        """Return a function that encodes a block of texts as token ids."""
        return (
            make_cached_word_encoder(self._encode_each)
            if self._keeps_words_apart
            else self._encode_each
        )

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        token_ids = [np.zeros(0, np.int32)]
        token_counts = [np.zeros(0, np.int64)]
        for batch in batched(to_python_strings(texts), ENCODE_BATCH_SIZE):
            # One pre-tokenized input encodes each text independently, using only the task's core.
            encoding = self.library().encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.int32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(batch))
            )
        return build_list_array(np.concatenate(token_ids), np.concatenate(token_counts))
