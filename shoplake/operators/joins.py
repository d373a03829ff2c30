"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from shoplake.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from shoplake.scratch import materialize

# Caps the broadcast size of the bitmap filter. Each word has 64 bits.
_BITMAP_WORDS = 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join a large ``df`` to a ``lookup_df`` with few rows per key. Null keys never match.

    Spark broadcasts ``lookup_df`` if its measured size allows it. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only when both sides come directly from a shuffle. A table that was just
    grouped by the join key would skip its shuffle and lose that skew handling; the null-safe comparison preserves it
    by giving the join its own partitioning.
    """
    keys = [keys] if isinstance(keys, str) else keys
    for key in keys:
        lookup_df = lookup_df.filter(col(key).isNotNull())
    return join_null_safe(df, lookup_df, keys, how)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    census: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Run a salted :func:`lookup` on a join key that is known to be skewed, such as a user or product id.

    Unless ``lookup_df`` is small enough to broadcast, rows whose key is hot in ``census`` are salted with a hash of
    ``spread_by``, and only those keys are replicated in ``lookup_df``. Unlike a random salt, a hash sends a row to
    the same partition when its stage is retried.
    """
    if fits_broadcast(lookup_df) or not (hot_keys := HotKeys(census, key)):
        return lookup(df, lookup_df, key, how)
    salt_buckets = coalesce(SALT_BUCKETS_COLUMN, lit(1))
    salted = hot_keys.mark(df).withColumn(
        "_salt", pmod(xxhash64(spread_by), salt_buckets)
    )
    replicated = hot_keys.mark(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return lookup(
        salted.drop(SALT_BUCKETS_COLUMN),
        replicated.drop(SALT_BUCKETS_COLUMN),
        [key, "_salt"],
        how,
    ).drop("_salt")


def split_by_hash_filter(
    df: DataFrame,
    row_hash: Column,
    target_hashes: DataFrame,
    num_words: int = _BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``row_hash`` may be in ``target_hashes`` and all others.

    The bitmap filter compares only some bits of each hash, so the first result can contain false positives. Their
    rate grows with the number of target hashes.
    """

    def locate_bit(value: Column) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(value, lit(64)).cast("int")
        )
        return pmod(shiftright(value, 6), lit(num_words)), bit_mask

    word_index, bit_mask = locate_bit(col("hash"))
    bitmap = materialize(
        target_hashes.toDF("hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = locate_bit(row_hash)
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap), might_match, "left_semi"), df.join(
        broadcast(bitmap), might_match, "left_anti"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if the session allows no broadcasts."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_limit(df.sparkSession)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
