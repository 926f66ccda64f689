"""Test wide rows for set membership without shuffling them.

A bitset is a table of 64-bit words. Before it is broadcast, it is OR-folded into a fixed number of
words, which bounds the broadcast size for any input. Folding can only set more bits, so there are
no false negatives, but callers must run an exact check to rule out false positives.

If a set has far more words than the limit, most rows test positive. Clusters with large executors
can raise the limit with the session config :data:`MAX_BROADCAST_WORDS_KEY`, at about 40 bytes per
word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_WORDS_KEY = "spark.tallyhouse.bitset.maxBroadcastWords"

# About 40 MB as a broadcast table.
MAX_BROADCAST_WORDS = 1 << 20


def word_index(key: Column) -> Column:
    """Return the index of the word that holds an integer key's bit. Null is treated as zero."""
    return F.shiftright(F.coalesce(key, F.lit(0)).cast("long"), 6)


def bit_mask(key: Column) -> Column:
    """Return a 64-bit mask with only the integer key's bit set."""
    bit_offset = F.pmod(F.coalesce(key, F.lit(0)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)


def with_bitset_words(rows: DataFrame, index: Column, bitsets: DataFrame) -> DataFrame:
    """Add to each row the word at ``index`` from every column of ``bitsets`` except ``word``."""
    bitset_cols = [name for name in bitsets.columns if name != "word"]
    max_words = F.lit(
        int(
            rows.sparkSession.conf.get(
                MAX_BROADCAST_WORDS_KEY, str(MAX_BROADCAST_WORDS)
            )
        )
    )
    folded_bitsets = bitsets.groupBy(F.pmod("word", max_words).alias("word")).agg(
        *[F.bit_or(name).alias(name) for name in bitset_cols]
    )
    return (
        rows.withColumn("word", F.pmod(index, max_words))
        .join(F.broadcast(folded_bitsets), "word", "left")
        .fillna(0, bitset_cols)
        .drop("word")
    )


def split_by_keys(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their integer ``key`` is possibly in ``lookup_keys`` or definitely not."""
    bitset = lookup_keys.select(
        word_index(F.col(key)).alias("word"), bit_mask(F.col(key)).alias("bits")
    )
    row_key = F.col("row")[key]
    rows_with_bits = with_bitset_words(
        rows.select(F.struct("*").alias("row")), word_index(row_key), bitset
    )
    is_set = F.col("bits").bitwiseAND(bit_mask(row_key)) != 0
    return rows_with_bits.filter(is_set).select("row.*"), rows_with_bits.filter(
        ~is_set
    ).select("row.*")
