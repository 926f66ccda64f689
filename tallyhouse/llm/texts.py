"""Pass texts to Python UDFs in size-bounded blocks, and cache results per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import build_list_array, iter_batch_slices, utf8_bytes

TextFunction = Callable[[pa.StringArray], pa.Array]

# Spark's default Arrow batch of texts is much larger, and is copied off-heap on the executor.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
BLOCK_BYTES = 3 << 20

# Per-worker memory budget shared by all of an operator's caches.
MEMO_BYTES = 32 << 20

# The last two UTF-8 bytes of each non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Like :func:`text_or_empty`, with U+FFFD replacing invalid UTF-8, which Python can't decode."""
    return F.make_valid_utf8(text_or_empty())


def blocks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Split a batch of non-null texts into blocks, so task memory doesn't grow with batch size."""
    for block_slice in iter_batch_slices(
        pc.binary_length(texts).to_numpy(), BLOCK_BYTES
    ):
        yield texts[block_slice].cast(pa.string())


def cache_per_worker(work: TextFunction) -> TextFunction:
    """Make each Python worker reuse its first copy of ``work``, so its caches persist across tasks.

    A worker retains a broadcast's value for as long as its tasks use that broadcast. If the session
    has no Arrow batch size configured, this sets it to :data:`BATCH_BYTES` and leaves it set.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    worker_cache = spark.sparkContext.broadcast({})

    def run(texts: pa.StringArray) -> pa.Array:
        result = worker_cache.value.setdefault("work", work)(texts)
        pa.default_memory_pool().release_unused()
        return result

    return run


def map_texts(work: TextFunction, return_type: str) -> Column:
    """Apply ``work`` to blocks of :func:`valid_utf8_text` as an Arrow UDF, one value per text."""
    cached_fn = cache_per_worker(work)

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(cached_fn, blocks(batch))

    return F.arrow_udf(map_blocks, return_type)(valid_utf8_text())


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts into words, keeping leading whitespace so that concatenation restores the text.

    Splits occur where a run of whitespace starts with an ASCII character, and between a lowercase
    ASCII letter and a period or comma.
    """
    data, offsets = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1] | is_punctuation[1:] & is_lowercase[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return build_list_array(words, np.diff(np.searchsorted(word_offsets, offsets)))


class WordCache:
    """Memoizes the result of ``compute`` for each distinct word.

    When the cache exceeds its ``share`` of :data:`MEMO_BYTES`, it evicts the newest half, since
    frequent words tend to be seen first.
    """

    def __init__(self, compute: TextFunction, share: float = 1.0) -> None:
        self._compute = compute
        self._max_bytes = share * MEMO_BYTES
        self._words = pa.array([], pa.string())
        self.values = compute(self._words)

    def __call__(self, words: pa.StringArray) -> pa.Array:
        """Return the value of each word."""
        indices = self.places(words)
        return self.values.take(indices)

    def places(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index into ``values``. Indices are valid only until the next call."""
        if self._words.nbytes + self.values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self.values = self._words[:half], self.values[:half]
        encoded = words.dictionary_encode()
        # Hashing the block's words and probing with the cached ones keeps the hash table small.
        cache_hits = pc.index_in(self._words, encoded.dictionary)
        indices = np.full(len(encoded.dictionary), -1, np.int32)
        indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = encoded.dictionary.take(cache_misses)
        self.values = pa.concat_arrays([self.values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return indices[encoded.indices.to_numpy()]
