"""Find exact duplicate texts with a two-pass Bloom filter, shuffling only duplicate candidates.

The first pass adds each text's hash to a blocked counting Bloom filter, whose blocks are partially
aggregated in each task and then merged. Counters that reach two form a standard Bloom filter of
possibly duplicated hashes. The second pass probes it with each row: a miss proves the text is
unique, so only the hits are grouped by SHA-256.

Texts are compared in full without normalization, and null is treated as empty. Among duplicates,
the largest ``doc_id`` is kept, with null IDs sorting lowest. Extra columns may have any name and
don't affect matching. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bitsets import with_bitset_words
from tallyhouse.llm.texts import text_or_empty
from tallyhouse.operators.joins import split_join
from tallyhouse.sources.scratch import materialize

# A block is one integer holding three banks of five 4-bit counters; a hash increments one counter
# per bank. With one block per row, the false positive rate is about 2%.
BANKS, BANK_SIZE, COUNTER_BITS = 3, 5, 4
BLOCK_SIZE = BANKS * BANK_SIZE
MAX_COUNT = 2**COUNTER_BITS - 1
BLOCKS_PER_WORD = 64 // BLOCK_SIZE


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows with the same ID and text are all counted and get the same result. Texts are read once.
    """
    digests = materialize(
        documents.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")),
        "digests",
    )
    candidates, unique_rows = split_duplicate_candidates(digests, F.col("text_sha256"))
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        unique_rows.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
        .unionByName(split_join(candidates, groups, "text_sha256"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per text with all its columns.

    Ties on ``doc_id`` go to the row whose other columns sort last when cast to a string, then to
    empty text over null. This makes the result independent of row order and task retries.
    """
    candidates, unique_rows = split_duplicate_candidates(documents, text_or_empty())
    tiebreaker = F.col("row").dropFields("text").cast("string")
    precedence = F.struct("row.doc_id", tiebreaker, F.isnotnull("row.text"))
    deduplicated = (
        candidates.select(
            F.sha2(text_or_empty(), 256).alias("digest"), F.struct("*").alias("row")
        )
        .groupBy("digest")
        .agg(F.max_by("row", precedence).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))


def split_duplicate_candidates(
    df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be duplicated and those that are definitely unique."""
    num_blocks = max(1, df.count())
    cell_exprs = [
        f"{bank * BANK_SIZE} + int(pmod(xxhash64(hash, {bank}), {BANK_SIZE}))"
        for bank in range(BANKS)
    ]
    hashed_df = df.select(
        F.struct("*").alias("row"), F.xxhash64(key).alias("hash")
    ).selectExpr(
        "row",
        f"pmod(hash, {num_blocks}) AS block",
        " + ".join(f"shiftleft(1L, ({cell}) * {COUNTER_BITS})" for cell in cell_exprs)
        + " AS raised",
        " + ".join(f"shiftleft(1L, {cell})" for cell in cell_exprs) + " AS cells",
    )
    word_index = F.expr(f"block DIV {BLOCKS_PER_WORD}")
    mask = F.expr(f"shiftleft(cells, int(block % {BLOCKS_PER_WORD}) * {BLOCK_SIZE})")
    bloom_filter = _find_collision_cells(hashed_df).select(
        word_index.alias("word"), mask.alias("repeats")
    )
    probed_df = with_bitset_words(
        hashed_df, word_index, materialize(bloom_filter, "bloom-filter")
    )
    is_hit = F.col("repeats").bitwiseAND(mask) == mask
    return probed_df.filter(is_hit).select("row.*"), probed_df.filter(~is_hit).select(
        "row.*"
    )


def _find_collision_cells(hashed_df: DataFrame) -> DataFrame:
    """Return a ``cells`` bitmask of counters above one for each ``block`` that may hold duplicates.

    If a block has enough rows for a counter to overflow, all its bits are set.
    """
    collision_mask_sql = " + ".join(
        f"if(shiftright(counters, {cell * COUNTER_BITS}) & {MAX_COUNT} > 1, {1 << cell}L, 0L)"
        for cell in range(BLOCK_SIZE)
    )
    bank_masks = [(2**BANK_SIZE - 1) << bank * BANK_SIZE for bank in range(BANKS)]
    return (
        hashed_df.groupBy("block")
        .agg(F.try_sum("raised").alias("counters"), F.count("*").alias("hits"))
        .filter("hits > 1")
        .selectExpr(
            "block",
            f"if(hits > {MAX_COUNT}, {sum(bank_masks)}L, {collision_mask_sql}) AS cells",
        )
        .filter(" AND ".join(f"cells & {mask} != 0" for mask in bank_masks))
    )
