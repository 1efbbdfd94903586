"""Skew-aware repartitioning that bounds task size in high-cardinality aggregations.

Spark partially aggregates each input split before the shuffle. With about as many groups as rows,
this saves nothing: a task holds its whole split, then emits partial aggregates that are wider than
the input rows. Repartitioning first, in proportion to the row count, keeps task memory constant.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.session import configured
from airtally.sources.folders import materialize

ROWS_PER_TASK = 400_000
_PROBES_PER_TASK = 200

# With more shuffle partitions than this, Spark buffers all rows of an input split in memory.
UNBUFFERED_TASKS = 200
# A buffered row takes about a third of the memory of an aggregated one.
_TASKS_PER_SPLIT = 3
_MIN_SPLITS = "spark.sql.files.minPartitionNum"
# Session config is shared between threads, so this lock guards overrides of _MIN_SPLITS.
_SPLITTING = Lock()


@dataclass(frozen=True)
class Size:
    """Estimated row counts, in total and for the hottest key. Adding sizes bounds their union."""

    count: float
    hottest: float

    def __add__(self, other: "Size") -> "Size":
        return Size(self.count + other.count, self.hottest + other.hottest)


def repartition_by_keys(rows: DataFrame, count: float, *keys: str) -> DataFrame:
    """Repartition about ``count`` rows by non-skewed keys. Small inputs are returned unchanged."""
    if count <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(count / ROWS_PER_TASK), parallelism), *keys)


def _sample_fraction() -> float:
    return min(1.0, _PROBES_PER_TASK / ROWS_PER_TASK)


def estimate_size(rows: DataFrame, *keys: str) -> Size:
    """Estimate the size by sampling keys in one pass. A streaming DataFrame counts as empty."""
    if rows.isStreaming:
        return Size(0, 0)
    fraction = _sample_fraction()
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    stats = key_counts.agg(F.sum("count"), F.max("count")).first()
    return Size(*((value or 0) / fraction for value in stats))


def estimate_raw_and_distinct_sizes(
    rows: DataFrame, keys: Sequence[str], distinct_col: str
) -> tuple[Size, Size]:
    """Estimate raw size and a bound after deduplicating on keys and ``distinct_col``, in one pass."""
    fraction = _sample_fraction()
    grouped = rows.select(*keys, distinct_col).sample(fraction, seed=0).groupBy(*keys)
    counts = grouped.agg(
        F.count("*").alias("count"), F.count_distinct(distinct_col).alias("folded")
    )
    stats = counts.agg(F.sum("count"), F.max("count"), F.max("folded")).first()
    count, hottest, hottest_distinct = ((value or 0) / fraction for value in stats)
    return Size(count, hottest), Size(count, hottest_distinct)


def estimate_sizes_by(rows: DataFrame, part: str, *keys: str) -> DataFrame:
    """Return the exact row ``count`` and estimated ``hottest`` key count per value of ``part``."""
    fraction = _sample_fraction()
    sampled_key_hash = F.when(F.rand(seed=0) < fraction, F.xxhash64(*keys))
    counts = rows.withColumn("probe", sampled_key_hash).groupBy(part, "probe").count()
    hottest = F.expr("max(nvl2(probe, count, 0))") / fraction
    return counts.groupBy(part).agg(
        F.sum("count").alias("count"), hottest.alias("hottest")
    )


def sum_sizes(sizes: DataFrame) -> Size:
    """Combine the rows returned by ``estimate_sizes_by`` into an overall size."""
    stats = sizes.agg(F.sum("count"), F.max("hottest")).first()
    return Size(*(value or 0 for value in stats))


def _get_bound_or_estimate(
    rows: DataFrame, keys: Sequence[str], at_most: Size | None
) -> Size:
    """Use the bound if it rules out skew, else estimate. Wrongly assuming skew costs a shuffle."""
    if at_most is not None and at_most.hottest <= ROWS_PER_TASK:
        return at_most
    return estimate_size(rows, *keys)


def _repartition_for_size(
    rows: DataFrame, keys: Sequence[str], size: Size
) -> DataFrame:
    if size.hottest <= ROWS_PER_TASK:
        return repartition_by_keys(rows, size.count, *keys)
    salted = rows.withColumn("input_split", F.spark_partition_id())
    return repartition_by_keys(salted, size.count, *keys, "input_split").drop(
        "input_split"
    )


def repartition_skew_aware(
    rows: DataFrame, *keys: str, at_most: Size | None = None
) -> DataFrame:
    """Repartition rows for an aggregation or window whose keys include ``keys``.

    An extra pass over the keys estimates the row count. If a single key would overload a task, the
    keys are salted by input split, so its rows are partially aggregated before they are combined.
    A known upper bound, ``at_most``, skips that pass as long as it rules out such a hot key.
    """
    return _repartition_for_size(
        rows, keys, _get_bound_or_estimate(rows, keys, at_most)
    )


def repartition_and_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    stored: bool = False,
    at_most: Size | None = None,
) -> DataFrame:
    """Aggregate by ``keys`` with bounded task size on both sides of the shuffle.

    If the scan tasks would buffer their rows, the number of input splits is also derived from the
    row count. Spark only computes splits at execution time, so that result is materialized eagerly.
    With ``stored`` it is materialized at any size, so the caller need not write a second copy.
    """
    size = _get_bound_or_estimate(rows, keys, at_most)
    aggregated = _repartition_for_size(rows, keys, size).groupBy(*keys).agg(*aggregates)
    if size.count <= UNBUFFERED_TASKS * ROWS_PER_TASK:
        return materialize(aggregated) if stored else aggregated
    spark = rows.sparkSession
    num_splits = math.ceil(size.count / (_TASKS_PER_SPLIT * ROWS_PER_TASK))
    with _SPLITTING:
        min_splits = int(
            spark.conf.get(_MIN_SPLITS, None) or spark.sparkContext.defaultParallelism
        )
        with configured(spark, {_MIN_SPLITS: str(max(num_splits, min_splits))}):
            return materialize(aggregated)
