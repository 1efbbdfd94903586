"""Estimate the baseline level of each station and item using sigma clipping.

Clipping operates on each group's value counts. The retained values always form a contiguous range,
so each iteration is an aggregation that produces one row per group, regardless of group size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.cleaning import filter_known_station
from airtally.operators.grading import valid_readings
from airtally.operators.joins import prepare_lookup_table
from airtally.sources.folders import materialize

# Retain readings exactly on the clipping threshold, regardless of floating-point rounding.
TIE_TOLERANCE = 1e-9

_GROUP_KEYS = ["item", "station"]


def _compute_group_stats(value_counts: DataFrame) -> DataFrame:
    """Compute each group's count, range, mean and standard deviation from its value counts.

    Sums are centred on the ``baseline`` column, an approximate mean, for numerical stability.
    """
    sums = value_counts.groupBy(*_GROUP_KEYS).agg(
        F.expr("max(readings) AS readings"),
        F.expr("sum(copies) AS kept"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("max(baseline) AS origin"),
        F.expr("sum(copies * (value - baseline)) AS offsets"),
        F.expr("sum(copies * (value - baseline) * (value - baseline)) AS squares"),
    )
    return sums.selectExpr(
        "* EXCEPT (origin, offsets, squares)",
        "IF(low = high, low, origin + offsets / kept) AS baseline",
        "sqrt(try_divide(IF(low = high, 0, abs(squares - offsets * offsets / kept)), kept - 1))"
        " AS stddev",
    )


def clipped_baseline(
    graded: DataFrame, sigma: float = 3.0, passes: int = 10
) -> DataFrame:
    """Drop readings more than ``sigma`` standard deviations from the mean, up to ``passes`` times.

    Each pass recomputes the statistics from the remaining readings. ``rounds`` counts the passes
    that removed readings. A group converges once its minimum and maximum are within the threshold,
    and iteration stops when all groups have converged.
    """
    readings = valid_readings(filter_known_station(graded))
    value_counts = materialize(
        readings.groupBy(*_GROUP_KEYS, "value").agg(F.count("*").alias("copies"))
    )
    means = materialize(
        value_counts.groupBy(*_GROUP_KEYS).agg(
            F.expr("sum(copies) AS readings"),
            F.expr("sum(copies * value) / sum(copies) AS baseline"),
        )
    )
    threshold = f"{sigma * (1 + TIE_TOLERANCE)}D * stddev"
    is_converged = F.expr(
        f"low = high OR greatest(baseline - low, high - baseline) <= {threshold}"
    )

    remaining = value_counts.join(prepare_lookup_table(means), _GROUP_KEYS)
    results = []
    for iteration in range(passes + 1):
        stats = materialize(_compute_group_stats(remaining)).withColumn(
            "rounds", F.lit(iteration)
        )
        is_final = is_converged | F.lit(iteration == passes)
        results.append(stats.filter(is_final))
        if not (num_active := stats.filter(~is_final).count()):
            break
        remaining = value_counts.join(
            prepare_lookup_table(stats.filter(~is_final), num_active), _GROUP_KEYS
        ).filter(f"value BETWEEN low AND high AND abs(value - baseline) <= {threshold}")
    return reduce(DataFrame.union, results).selectExpr(
        *_GROUP_KEYS,
        "rounds",
        "kept",
        "readings - kept AS removed",
        "baseline",
        "stddev",
    )
