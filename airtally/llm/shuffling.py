"""Partitioning and join utilities that are robust to key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Cap the partition count to keep shuffle metadata manageable.
MAX_TASKS = 2**17
# Once there are enough ranges to saturate a cluster, range size grows by up to RANGE_GROWTH times.
ENOUGH_RANGES, RANGE_GROWTH = 2**10, 64
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 32
# An id and digest take about 200 bytes in a hash table, so this limits a broadcast to about 20 MB.
BROADCAST_KEYS = 100_000


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return ``ceil(total / partition_size)``, with a minimum of one."""
    return max(1, -(-(total or 0) // partition_size))


def hash_partition_id(parts: int | Column, *key_cols: Column | str) -> Column:
    """Hash the given columns to a deterministic partition id in ``[0, parts)``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(parts)).cast("int")


def repartition_by_part(rows: DataFrame, parts: int) -> DataFrame:
    """Create one partition per value of the int column ``part``, capped at ``MAX_TASKS``."""
    return rows.repartitionById(min(parts, MAX_TASKS), F.col("part"))


def repartition_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    parts: int,
    keys: Sequence[str],
    then: Sequence[str] = (),
) -> DataFrame:
    """Repartition wide rows and left-join a narrow lookup table, shuffling the rows only once.

    The join is null-safe on ``part`` and ``keys``, and ``lookup`` must be unique on those columns.
    Each output partition is sorted by ``keys``, followed by ``then``.
    """
    join_keys = ["part", *keys]
    unioned = rows.withColumn("is_row", F.lit(True)).unionByName(
        lookup, allowMissingColumns=True
    )
    lookup_first_window = Window.partitionBy(*join_keys).orderBy("is_row", *then)
    frame = lookup_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lookup_cols = {
        c: F.first(c).over(frame) for c in lookup.columns if c not in join_keys
    }
    joined = (
        repartition_by_part(unioned, parts)
        .withColumns(lookup_cols)
        .sortWithinPartitions(*join_keys, "is_row", *then)
    )
    return joined.filter("is_row").drop("is_row")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join instead of a broadcast for the next join with this DataFrame.

    The planner estimates size from the input files. Ids compress well and exploded arrays add many
    rows, so a table that looks small can be fifty times larger when broadcast.
    """
    return df.hint("merge")


def as_key_set(keys: DataFrame) -> DataFrame:
    """Add join hints to distinct keys used to filter wide rows in a semi or anti join.

    Up to ``BROADCAST_KEYS`` keys are broadcast. Larger sets use a shuffle hash join, which avoids
    sorting the rows.
    """
    if keys.count() <= BROADCAST_KEYS:
        return F.broadcast(keys)
    return keys.hint("rebalance").hint("shuffle_hash")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table that is unique on ``key``, using salting to handle skew.

    The salt is a hash of ``salt_by``. Each lookup row is replicated only for the salt values that
    occur with its key, so rare keys add no overhead.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "salt", hash_partition_id(num_partitions_for(num_partitions, 2), salt_by)
    )
    replicated = (
        salted.select(key, "salt").distinct().join(force_shuffle_join(lookup), key)
    )
    return salted.join(force_shuffle_join(replicated), [key, "salt"], how).drop("salt")


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a numeric key. Each bound is the inclusive start of the next range."""

    bounds: tuple[int | float, ...]

    @classmethod
    def balanced(
        cls, rows: DataFrame, key: str, weight: Column, target_weight: int
    ) -> "KeyRanges":
        """Compute up to roughly ``MAX_RANGES`` ranges of about ``target_weight`` each.

        The target is increased for large tables. Keys are sampled by hash, in proportion to their
        weight, so unlike with ``repartitionByRange`` the bounds depend only on the data. ``rows``
        is scanned twice.
        """
        weighted = rows.select(F.col(key).alias("key"), weight.alias("weight")).dropna()
        total = weighted.agg(F.sum("weight")).first()[0]
        scaled_weight = min(
            num_partitions_for(total, ENOUGH_RANGES), RANGE_GROWTH * target_weight
        )
        target_weight = max(
            target_weight, scaled_weight, num_partitions_for(total, MAX_RANGES)
        )
        sample_interval = num_partitions_for(target_weight, SAMPLES_PER_RANGE)
        sample = (
            weighted.filter(
                F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < F.col("weight")
            )
            .groupBy("key")
            .agg(F.sum(F.greatest("weight", F.lit(sample_interval))).alias("weight"))
            .toArrow()
            .sort_by("key")
        )
        weights = sample["weight"].to_numpy()
        range_ids = (np.cumsum(weights) - weights) // target_weight
        return cls(tuple(sample["key"].to_numpy()[1:][np.diff(range_ids) > 0].tolist()))

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def part(self, key: str) -> Column:
        """Return the key's range index using binary search. Null keys map to the first range."""
        if not self.bounds:
            return F.lit(0)
        sql_type = "bigint" if isinstance(self.bounds[0], int) else "double"
        bounds = F.split(F.lit(",".join(map(repr, self.bounds))), ",").cast(
            f"array<{sql_type}>"
        )
        strides = [2**power for power in reversed(range(len(self.bounds).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(bounds, index + stride - 1) <= F.col(key)
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)
