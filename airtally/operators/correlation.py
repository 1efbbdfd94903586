"""Pearson correlations of the readings with wind speed and with each other.

Readings that share a wind speed are pre-aggregated to their count, mean and variance, and duplicate
wind records become a weight. This avoids a many-to-many join of measurements and wind records.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number, hour_start, seconds_between
from airtally.items import ITEMS, column, columns
from airtally.operators.cleaning import filter_known_station
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import aggregate_by_item, per_item
from airtally.operators.wind import filter_hourly_speeds, count_wind_speeds

_MAX_PHASES = 60

_MOMENTS = {
    "readings": "count({item})",
    "mean": "avg({item})",
    "variance": "var_pop({item})",
    "low": "min({item})",
    "high": "max({item})",
}

# Constant series are detected from their min and max, since rounding error can leave them with a
# variance just above zero.
_CORR = """IF(x_varies AND y_varies AND sxx * syy > 0,
    greatest(-1, least(1, sxy / sqrt(sxx * syy))), NULL) AS corr"""


def _fit_lines(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``pairs, slope, intercept, corr`` per key from the moments of grouped readings.

    Each group has one ``wind_speed``, and its readings are weighted by ``copies``. Groups are
    centred before summing, so a heavily duplicated record causes no precision loss for the others.
    """
    key_window = Window.partitionBy(*keys)
    weight = F.col("weight")

    def weighted_mean(name: str) -> Column:
        return F.sum(weight * F.col(name).cast("double")).over(key_window) / F.sum(
            weight
        ).over(key_window)

    sums = (
        moments.filter("readings > 0")
        .withColumn("weight", F.expr("readings * copies"))
        .withColumns({"x": weighted_mean("wind_speed"), "y": weighted_mean("mean")})
        .groupBy(*keys, "x", "y")
        .agg(
            F.expr("sum(weight) AS pairs"),
            F.expr("sum(weight * pow(wind_speed - x, 2)) AS sxx"),
            F.expr("sum(weight * (pow(mean - y, 2) + variance)) AS syy"),
            F.expr("sum(weight * (wind_speed - x) * (mean - y)) AS sxy"),
            F.expr("min(wind_speed) < max(wind_speed) AS x_varies"),
            F.expr("min(low) < max(high) AS y_varies"),
        )
    )
    return sums.selectExpr(
        *keys,
        "pairs",
        "IF(x_varies, IF(y_varies, sxy / sxx, 0), NULL) AS slope",
        "y - slope * x AS intercept",
        _CORR,
    )


def _fill_missing_keys(keys: DataFrame, fitted: DataFrame) -> DataFrame:
    """Return ``pairs`` and ``corr`` for every key, with 0 and null for unmatched keys."""
    return keys.join(fitted, keys.columns, "left").selectExpr(
        *keys.columns, "zeroifnull(pairs) AS pairs", "corr"
    )


def _filter_matching_phases(df: DataFrame, wind: DataFrame) -> DataFrame:
    """Drop records whose phase (offset within the hour) matches no wind record.

    Such records cannot join at any lag, and aggregating by timestamp would barely reduce them. The
    filter is only an optimisation, and is skipped if ``wind`` has more than ``_MAX_PHASES`` phases.
    """
    phase = seconds_between(
        hour_start(hour_number("measured_at")), F.col("measured_at")
    )
    phases = [row[0] for row in wind.select(phase).distinct().take(_MAX_PHASES + 1)]
    return df.filter(phase.isin(phases)) if len(phases) <= _MAX_PHASES else df


def lagged_wind_correlation(
    graded: DataFrame,
    wind: DataFrame,
    max_lag_hours: int = 12,
    items: Sequence[str] = ITEMS,
) -> DataFrame:
    """Correlate valid readings with wind speed lagged by 0 to ``max_lag_hours`` hours.

    Returns one row for every item and lag. ``corr`` is null unless both series vary.
    """
    lagged_speeds = (
        count_wind_speeds(wind)
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn(
            "measured_at", F.expr("measured_at + make_dt_interval(0, lag_hours)")
        )
    )
    matching = _filter_matching_phases(graded, filter_hourly_speeds(wind))
    moments = aggregate_by_item(matching, ["measured_at"], items, **_MOMENTS)
    fitted = _fit_lines(
        moments.join(lagged_speeds, "measured_at"), ["item", "lag_hours"]
    )

    all_keys = graded.sparkSession.range(max_lag_hours + 1, numPartitions=1).select(
        F.explode(F.lit(list(items))).alias("item"),
        F.col("id").cast("int").alias("lag_hours"),
    )
    return _fill_missing_keys(all_keys, fitted)


def wind_correlation(
    graded: DataFrame,
    wind: DataFrame,
    nulls: Literal["zero", "pairwise"] = "zero",
    items: Sequence[str] = ITEMS,
) -> DataFrame:
    """Correlate each item with wind speed at the same timestamp, returning ``item, pairs, corr``.

    ``nulls="zero"`` fills nulls with 0, as ``DataFrame.stat.corr`` does, and so treats a missing
    reading as clean air. ``"pairwise"`` drops such pairs, which is statistically sounder.
    """
    if nulls == "zero":
        graded = graded.fillna(0, columns(items=items))
        wind = wind.fillna(0, ["average_wind_speed"])
    elif nulls != "pairwise":
        raise ValueError(f"nulls must be 'zero' or 'pairwise', not {nulls!r}")
    return lagged_wind_correlation(graded, wind, 0, items).drop("lag_hours")


def station_wind_sensitivity(graded: DataFrame, wind: DataFrame) -> DataFrame:
    """Fit a least-squares regression of readings on wind speed, per item and station."""
    speeds = prepare_lookup_table(count_wind_speeds(wind), wind.count())
    matched = filter_known_station(graded).join(speeds, "measured_at")
    moments = aggregate_by_item(
        matched, ["station", "wind_speed", "copies"], **_MOMENTS
    )
    return _fit_lines(moments, ["item", "station"])


def pollutant_correlations(
    graded: DataFrame, items: Sequence[str] = ITEMS
) -> DataFrame:
    """Correlate each pair of items over the records in which both are valid.

    Records are pre-aggregated to central moments per null pattern, which all item pairs reuse.
    Raw sums of squares are never subtracted, so small variances stay accurate.
    """
    keys = ["item_a", "item_b"]
    item_pairs = {(a, b): (column(a), column(b)) for a, b in combinations(items, 2)}
    null_pattern = sum(
        F.isnull(name).cast("int") * 2**n for n, name in enumerate(columns(items=items))
    )
    moments = graded.groupBy(null_pattern).agg(
        F.expr("count(*) AS records"),
        *per_item(items, mean="sum({item}) / count(*)", variance="var_pop({item})"),
        *per_item(items, low="min({item})", high="max({item})"),
        *(F.expr(f"covar_pop({x}, {y}) AS {x}_by_{y}") for x, y in item_pairs.values()),
    )
    format_stats = "struct({0}_mean mean, {0}_variance variance, {0}_low low, {0}_high high)".format
    pair_structs = ", ".join(
        f"struct('{a}' item_a, '{b}' item_b, {format_stats(x)} a, {format_stats(y)} b, {x}_by_{y} covariance)"
        for (a, b), (x, y) in item_pairs.items()
    )
    key_window = Window.partitionBy(*keys)

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col("records") * F.col(name)).over(key_window) / F.sum(
            "records"
        ).over(key_window)

    sums = (
        moments.selectExpr("records", f"inline(array({pair_structs}))")
        .filter("covariance IS NOT NULL")
        .withColumns({"x": weighted_mean("a.mean"), "y": weighted_mean("b.mean")})
        .groupBy(*keys)
        .agg(
            F.expr("sum(records) AS pairs"),
            F.expr("sum(records * (a.variance + pow(a.mean - x, 2))) AS sxx"),
            F.expr("sum(records * (b.variance + pow(b.mean - y, 2))) AS syy"),
            F.expr("sum(records * (covariance + (a.mean - x) * (b.mean - y))) AS sxy"),
            F.expr("min(a.low) < max(a.high) AS x_varies"),
            F.expr("min(b.low) < max(b.high) AS y_varies"),
        )
    )
    all_keys = graded.sparkSession.createDataFrame(
        pa.table(list(zip(*item_pairs)), names=keys)
    )
    return _fill_missing_keys(all_keys, sums.selectExpr(*keys, "pairs", _CORR))
