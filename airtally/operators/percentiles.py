"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.cleaning import filter_known_station_and_time, with_calendar
from airtally.operators.grading import valid_readings

BANDS_PER_DOUBLING = 256

# Every nonzero double is larger in magnitude than 2 ** -_LOWEST_EXPONENT.
_LOWEST_EXPONENT = 1075


def _band_index(value: Column) -> Column:
    """Map a value of any unit or sign to the order-preserving index of a narrow log-scale band."""
    magnitude = (F.log2(F.abs(value)) + _LOWEST_EXPONENT) * BANDS_PER_DOUBLING
    return F.coalesce(F.signum(value) * F.rint(magnitude), F.lit(0.0))


def exact_percentiles(
    readings: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the ``readings`` count and nearest-rank percentiles per key. Keys must not be null.

    Each ``p<n>`` is the smallest value with at least n percent of readings at or below it. To avoid
    sorting a whole group, a histogram of value bands locates the band containing each percentile,
    and only the distinct values in that band are sorted.
    """
    value_counts = (
        readings.groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("band", _band_index(F.col("value")))
    )
    band_window = Window.partitionBy(*keys).orderBy("band")
    group_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_percentile = " OR ".join(
        f"{percentile:d} * readings BETWEEN 100 * below + 1 AND 100 * (below + size)"
        for percentile in percentiles
    )
    target_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(band_window) - F.col("size"),
                "readings": F.sum("size").over(group_window),
            }
        )
        .filter(contains_percentile)
    )
    value_window = Window.partitionBy(*keys, "band").orderBy("value")
    percentile_exprs = [
        F.expr(
            f"min(IF(100 * at_or_below >= {percentile} * readings, value, NULL)) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    return (
        value_counts.join(target_bands, [*keys, "band"])
        .withColumn("at_or_below", F.col("below") + F.sum("copies").over(value_window))
        .groupBy(*keys, "readings")
        .agg(*percentile_exprs)
    )


def annual_percentiles(
    graded: DataFrame, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Compute exact percentiles and the maximum per item, station and year."""
    readings = valid_readings(with_calendar(filter_known_station_and_time(graded)))
    annual_stats = exact_percentiles(
        readings, ["item", "station", "year"], [*percentiles, 100]
    )
    return annual_stats.withColumnRenamed("p100", "maximum")
