"""Helpers for joining a large, possibly skewed table to a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables hold a few numbers per row, so this many rows take on the order of 100 MB.
BROADCAST_ROWS = 1_000_000

# Bloom filter size in 64-bit words. The false positive rate is about 25% at 20 million keys.
SIEVE_WORDS = 1_000_000


def prepare_lookup_table(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast or rebalance the smaller side of a join to mitigate skew on the larger side.

    The table is broadcast if it has at most ``BROADCAST_ROWS`` rows; rows are counted unless
    ``max_rows`` gives an upper bound. Larger tables are rebalanced, because AQE splits a skewed
    partition only if both sides come directly from a shuffle, which aggregation output does not.
    """
    row_count = lookup.count() if max_rows is None else max_rows
    return (
        F.broadcast(lookup) if row_count <= BROADCAST_ROWS else lookup.hint("rebalance")
    )


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Inner join ``rows`` to a lookup table of at most ``max_rows`` rows, expecting few matches.

    If the lookup is too large to broadcast, a fixed-size Bloom filter of its join keys is broadcast
    instead. It has no false negatives and drops most unmatched rows before the shuffle.
    """
    if max_rows > BROADCAST_ROWS:
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(SIEVE_WORDS))
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), bit_hash.bitwiseAND(63).cast("int")
            )
            for bit_hash in (key_hash, F.shiftright(key_hash, 6))
        )
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = lookup.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
        might_match = (word_index == F.col("sieve_word")) & (
            mask.bitwiseAND(F.col("sieve_bits")) == mask
        )
        rows = rows.join(F.broadcast(bloom_filter), might_match, "left_semi")
    return rows.join(prepare_lookup_table(lookup, max_rows), list(keys))
