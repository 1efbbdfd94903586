"""Sketch-based approximate aggregations, which shuffle kilobytes of state instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import calendar, hour_number, month_start
from airtally.operators.cleaning import filter_known_station_and_time, filter_known_time
from airtally.operators.grading import IS_BAD
from airtally.operators.reshape import aggregate_by_item, per_item

# KLL quantile sketch size (k). This value gives a rank error of about 0.02%.
SKETCH_SIZE = 2**14

# Two-stage merge: sketches from the scan tasks are merged into this many groups, then into one.
MERGE_GROUPS = 1024

# Log2 of the number of HyperLogLog registers. This value gives a standard error of 0.6%.
REGISTER_BITS = 15


def approx_quantiles(
    graded: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 90, 98, 99)
) -> DataFrame:
    """Estimate percentiles per item and year. Each estimate is an observed value."""
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    partial_sketches = (
        filter_known_time(graded)
        .withColumn("merge_group", merge_group)
        .groupBy(*calendar("year"), "merge_group")
        .agg(*per_item(sketch=f"kll_sketch_agg_double({{item}}, {SKETCH_SIZE})"))
    )
    yearly_sketches = aggregate_by_item(
        partial_sketches,
        ["year"],
        sketch=f"kll_merge_agg_double({{item}}_sketch, {SKETCH_SIZE})",
    ).withColumn("readings", F.kll_sketch_get_n_double("sketch"))
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(
        F.col("readings") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    return (
        yearly_sketches.select("*", F.posexplode(estimates).alias("place", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("item", "year", "percentile", "readings", "estimate")
    )


def approx_station_hours(graded: DataFrame) -> DataFrame:
    """Estimate distinct station-hours with a valid and with a bad reading, per item and month.

    The row with a null ``month`` is the all-time total. Months are disjoint, so it is the sum of
    the monthly estimates.
    """

    def approx_distinct_sql(condition: str) -> str:
        sketch = f"hll_sketch_agg(IF({condition}, station_hour, NULL), {REGISTER_BITS})"
        # Union the sketch with itself, as the estimate of an unmerged sketch depends on row order.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    station_hour = F.xxhash64("station", hour_number("measured_at"))
    monthly_counts = aggregate_by_item(
        filter_known_station_and_time(graded).withColumn("station_hour", station_hour),
        [month_start("measured_at").alias("month")],
        monitored=approx_distinct_sql("{item} IS NOT NULL"),
        bad=approx_distinct_sql(IS_BAD),
    )
    return (
        monthly_counts.filter("monitored > 0")
        .groupingSets([["item", "month"], ["item"]], "item", "month")
        .agg(
            F.sum("monitored").alias("station_hours"),
            F.sum("bad").alias("bad_station_hours"),
        )
    )
