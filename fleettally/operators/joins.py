"""Join helpers for very large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.session import materialize

# Broadcasting this many 8-byte hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Keys per 64-bit Bloom filter word, chosen for a false positive rate of about 1%.
_KEYS_PER_WORD = 4


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``summary_df``, an aggregate by ``keys``, allowing skewed keys to be split.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. The aggregate is already partitioned by its keys and wouldn't be reshuffled, leaving
    all rows of a hot key in one task. Adding the keys' hash as a join key forces that shuffle.
    """
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, summary_df)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` ahead of a high-fan-out join.

    Otherwise Spark would coalesce partitions based on the join's input size, not its output size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def semi_join_by_hash(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``. Key column types must match.

    Keys are compared by hash, so a rare collision may keep all rows of an extra key. Up to
    ``MAX_BROADCAST_KEYS`` distinct hashes are broadcast, which avoids shuffling ``df``; larger sets
    use a sort-merge join.
    """
    hashes = _distinct_key_hashes(keys_df, keys)
    can_broadcast = hashes.count() <= MAX_BROADCAST_KEYS
    hinted_hashes = F.broadcast(hashes) if can_broadcast else hashes.hint("merge")
    return df.join(
        hinted_hashes, F.xxhash64(*keys) == F.col("wanted_hash"), "left_semi"
    )


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter like ``semi_join_by_hash``, but never shuffle ``df`` and allow more false positives.

    If there are too many hashes to broadcast, they are packed into a blocked Bloom filter of
    bounded size, where each hash sets three bits of one word. A false positive keeps all rows of
    that key, so use this only where extra keys cost work but don't affect correctness.
    """
    hashes = _distinct_key_hashes(keys_df, keys)
    row_hash = F.xxhash64(*keys)
    key_hash = F.col("wanted_hash")
    num_hashes = hashes.count()
    if num_hashes <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(hashes), row_hash == key_hash, "left_semi")
    num_words = min(num_hashes // _KEYS_PER_WORD + 1, MAX_BROADCAST_KEYS)
    bloom_filter = hashes.groupBy(F.pmod(key_hash, num_words).alias("sieve_word")).agg(
        F.bit_or(_bloom_filter_bits(key_hash)).alias("sieve_bits")
    )
    all_bits_set = (
        _bloom_filter_bits(row_hash).bitwiseAND(F.bitwise_not("sieve_bits")) == 0
    )
    word_matches = F.pmod(row_hash, num_words) == F.col("sieve_word")
    return df.join(F.broadcast(bloom_filter), word_matches & all_bits_set, "left_semi")


def _distinct_key_hashes(keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        keys_df.select(F.xxhash64(*keys).alias("wanted_hash")).distinct()
    )


def _bloom_filter_bits(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
