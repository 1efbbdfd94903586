"""Deterministic stratified sampling for charts that cannot show every point.

Each row gets an exponentially distributed arrival time from a hash of its content, and the earliest
arrivals are sampled. Duplicates are collapsed into one row with a count, but each copy keeps its
own selection probability.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.chance import deterministic_exponential
from airtally.items import columns
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item, unpivot_items
from airtally.operators.wind import count_wind_speeds
from airtally.sources.folders import materialize


def _take_earliest_arrivals(
    df: DataFrame, keys: Sequence[str], size: int, cutoff_filter: str
) -> DataFrame:
    """Take the earliest ``size`` copies per stratum whose ``finish`` time passes ``cutoff_filter``.

    Only each row's first arrival is computed initially. Arrival times for its other copies are
    generated only for the few rows that can still be sampled.
    """
    tie_breakers = [name for name in df.columns if name not in keys]
    arrival_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("finish", *tie_breakers)
    )

    def take_top_n(arrivals: DataFrame) -> DataFrame:
        return (
            arrivals.filter(cutoff_filter)
            .withColumn("draw_no", arrival_rank)
            .filter(f"draw_no <= {size}")
        )

    def interarrival_time(copy_index: Column) -> Column:
        return deterministic_exponential("fingerprint", *keys, copy_index) / (
            F.col("copies") - copy_index
        )

    candidates = take_top_n(df.withColumn("finish", interarrival_time(F.lit(0))))
    copy_window = Window.partitionBy(*keys, "draw_no").orderBy("copy")
    exploded = candidates.withColumn(
        "copy", F.expr(f"explode(sequence(0, int(least(copies, {size})) - 1))")
    ).withColumn("finish", F.sum(interarrival_time(F.col("copy"))).over(copy_window))
    return take_top_n(exploded).drop("finish", "copy", "copies", "fingerprint")


def stratified_sample(
    df: DataFrame, strata: DataFrame, size: int, margin: float = 2.0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum without replacement, numbered by ``draw_no``.

    Each row represents ``copies`` identical rows and has a ``fingerprint`` used as its random seed.
    ``strata`` holds each stratum's keys and its ``population``.

    Only about ``margin`` times the required number of rows are sorted. If that leaves a stratum
    short, sampling falls back to sorting all rows; the result is the same either way.
    """
    keys = [name for name in strata.columns if name != "population"]
    num_strata, expected_rows = strata.selectExpr(
        "count(*)", f"sum(least(population, {size}))"
    ).first()
    candidates = df.join(prepare_lookup_table(strata, num_strata), keys)
    cutoff_filter = f"-expm1(-finish) * population <= {margin * size}"
    sample = materialize(_take_earliest_arrivals(candidates, keys, size, cutoff_filter))
    return (
        sample
        if sample.count() == expected_rows
        else _take_earliest_arrivals(candidates, keys, size, "true")
    )


def sample_wind_scatter(
    graded: DataFrame, wind: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` reading-wind pairs per item and wind speed, so rare speeds are kept."""
    pairs = graded.join(
        prepare_lookup_table(count_wind_speeds(wind), wind.count()), "measured_at"
    )
    strata = aggregate_by_item(
        pairs, ["wind_speed"], population="sum(nvl2({item}, copies, 0))"
    )

    key_cols = ["wind_speed", "station", "measured_at"]
    # xxhash64 skips nulls, so encode them as NaN, which is never a valid reading.
    value_cols = [F.expr(f"coalesce({name}, double('NaN'))") for name in columns()]
    deduplicated = (
        pairs.groupBy(*key_cols, *columns())
        .agg(F.sum("copies").alias("copies"))
        .withColumn("fingerprint", F.xxhash64(F.lit(seed), *key_cols, *value_cols))
    )
    readings = unpivot_items(
        deduplicated, [*key_cols, "copies", "fingerprint"], value="{item}"
    )
    sample = stratified_sample(
        readings.filter("value IS NOT NULL"), materialize(strata), size
    )
    return sample.withColumnRenamed("population", "stratum_pairs").select(
        "item",
        "wind_speed",
        "draw_no",
        "stratum_pairs",
        "station",
        "measured_at",
        "value",
    )
