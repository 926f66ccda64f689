"""Join strategies for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At 8 bytes per hash, broadcasting this many keys stays well under 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Row count at which a key is considered hot, and that key's expected count in the sample.
FLOOD_ROWS = 100_000
HOT_KEY_MIN_OCCURRENCES = 100
MAX_HOT_KEYS = 1_000


def split_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    step relies on its partitioning. Joining an aggregate on its grouping key, or grouping by the
    join key afterwards, silently disables the optimization. Adding a key hash to the join keys
    leaves the result unchanged but gives the join a partitioning that no other step shares.

    Small inputs are still auto-broadcast. If both sides are unique on the key, a plain join is safe
    and saves a shuffle. For a left join with duplicate right-side keys, see :func:`lookup_join`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Vary the seed per join so that two joins on the same key don't share a partitioning either.
    join_seed = crc32(" ".join(left.columns + right.columns).encode())
    key_hash = F.xxhash64(*join_keys, F.lit(join_seed))
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def lookup_join(
    left: DataFrame, right: DataFrame, key: str, flooded: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that should be unique on ``key`` but may have many duplicates.

    Spark never splits the right side of a left join, since no single split can tell that a row is
    unmatched. The hot keys in ``flooded`` must exist in ``right``. That guarantees a match, so they
    can use an inner join, where both sides can be split.
    """
    if not flooded:
        return split_join(left, right, key, "left")
    is_hot_key = F.col(key).isin(*flooded).eqNullSafe(True)
    non_skewed_df = split_join(
        left.filter(~is_hot_key), right.filter(~is_hot_key), key, "left"
    )
    return non_skewed_df.unionByName(
        split_join(left.filter(is_hot_key), right.filter(is_hot_key), key)
    )


def join_aggregate(
    rows: DataFrame,
    agg_df: DataFrame,
    key: str,
    flooded: Sequence[str],
    salt_column: str,
) -> DataFrame:
    """Left-join an aggregate on its string grouping ``key``, reusing the aggregation's shuffle.

    Spark can't split such a join, so the hot keys of ``rows``, listed in ``flooded``, go through
    :func:`split_join`. Rows with a null key are distributed by ``salt_column``.
    """
    if flooded:
        is_hot_key = F.col(key).isin(*flooded).eqNullSafe(True)
        skewed_df = split_join(
            rows.filter(is_hot_key), agg_df.filter(is_hot_key), key, "left"
        )
        return join_aggregate(
            rows.filter(~is_hot_key), agg_df, key, [], salt_column
        ).unionByName(skewed_df)
    salted_key = F.coalesce(key, F.col(salt_column).cast("string"))
    join_condition = (salted_key == F.col("_total_key")) & F.isnotnull(key)
    renamed_df = agg_df.withColumnRenamed(key, "_total_key")
    return rows.join(renamed_df, join_condition, "left").drop("_total_key")


def find_hot_keys(rows: DataFrame, key: str) -> list[str]:
    """Return the most frequent ``key`` values that reach the hot key threshold in a sample.

    Triggers a job that reads only that column. Keys the sample misses use the regular join path.
    """
    sample_df = (
        rows.select(key).dropna().sample(HOT_KEY_MIN_OCCURRENCES / FLOOD_ROWS, seed=0)
    )
    hot_key_counts = (
        sample_df.groupBy(key).count().filter(F.col("count") >= HOT_KEY_MIN_OCCURRENCES)
    )
    return [
        value for value, _ in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def prefilter(
    large_df: DataFrame, batch_df: DataFrame, on: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Drop rows of ``large_df`` that can't match ``batch_df`` to reduce a later join's shuffle.

    The batch's key hashes are broadcast only if ``batch_row_count`` is within the broadcast limit.
    Above the limit, or on a hash collision, unmatched rows remain for the later join to discard.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return large_df
    key_hash = F.xxhash64(*on)
    batch_hashes = F.broadcast(batch_df.select(key_hash.alias("_wanted_hash")))
    return large_df.join(batch_hashes, key_hash == F.col("_wanted_hash"), "left_semi")
