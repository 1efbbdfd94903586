"""Kinds of site, told apart by the shape of the stations' daily NO2 cycle.

The clustering is k-means, run as DataFrame aggregations with several starts sharing each pass.
Its seeds come from hashes of the station codes. MLlib's would depend on how the stations are
partitioned, and the same input could then give other clusters on another cluster of machines.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.chance import deterministic_exponential
from airtally.models.convergence import warn_not_converged
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.joins import prepare_lookup_table
from airtally.sources.folders import materialize

_HOURS = range(24)


def daily_profiles(graded: DataFrame) -> DataFrame:
    """Each station's 24 hour-of-day means of NO2 as a ``profile`` that averages 1."""
    return (
        filter_known_station_and_time(graded)
        .filter("no2 IS NOT NULL")
        .groupBy("station", F.hour("measured_at").alias("hour"))
        .agg(F.avg("no2").alias("mean"))
        .groupBy("station")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            F.expr("avg(mean) AS average"),
        )
        .filter(f"size(means) = {len(_HOURS)} AND average > 0")
        # Rounding keeps profiles equal that differ only by the order of summation.
        .selectExpr(
            "station", "transform(means, mean -> round(mean / average, 12)) AS profile"
        )
    )


def _squared_distance(centre: Column) -> Column:
    squares = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each profile's nearest ``cluster`` and squared ``gap`` to it, once per ``start``.

    ``centres`` is indexed by start, cluster and hour.
    """
    starts = list(range(len(centres)))
    table = profiles.sparkSession.createDataFrame(
        pa.table({"start": starts, "centres": centres.tolist()})
    )
    return (
        profiles.withColumn("start", F.explode(F.lit(starts)))
        .join(prepare_lookup_table(table, len(starts)), "start")
        .withColumn("gaps", F.transform("centres", _squared_distance))
        .selectExpr(
            "*",
            "array_min(gaps) AS gap",
            "int(array_position(gaps, gap)) - 1 AS cluster",
        )
    )


def _init_centres(profiles: DataFrame, clusters: int, starts: int) -> np.ndarray:
    """Pick distinct profiles as centres: farthest first for start 0, k-means++ for the others."""
    first = profiles.orderBy("station").first()["profile"]
    centres = np.tile(first, (starts, 1, 1))
    for taken in range(1, clusters):
        luck = F.when(
            F.col("start") > 0,
            deterministic_exponential("station", "start", F.lit(taken)),
        )
        claim = F.struct(F.col("gap") / F.coalesce(luck, F.lit(1.0)), "station")
        candidates = _assign_clusters(profiles, centres).filter("gap > 0")
        picks = sorted(
            candidates.groupBy("start").agg(F.max_by("profile", claim)).collect()
        )
        if not picks:
            break
        centres = np.concatenate([centres, [[profile] for _, profile in picks]], axis=1)
    return centres


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, starts: int = 4, max_passes: int = 100
) -> DataFrame:
    """Give ``station, cluster_no, distance``, with clusters numbered by their smallest station.

    No cluster is empty, so there are fewer only if there are fewer distinct profiles. The passes
    end when no centre moves; reaching ``max_passes`` first gives a ``NotConverged`` warning.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("station", "0 AS cluster_no", "0D AS distance")

    centres = _init_centres(profiles, clusters, starts)
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    best_score = -np.inf
    for _ in range(max_passes):
        means = centres.copy()
        sizes, founders = np.zeros((2, *centres.shape[:2]), dtype=np.int64)
        members = _assign_clusters(profiles, centres).groupBy("start", "cluster")
        summary = members.agg(F.count("*"), F.min("station"), mean_profile).collect()
        for start, cluster, *found in summary:
            sizes[start, cluster], founders[start, cluster], means[start, cluster] = (
                found
            )

        # The spread between clusters is largest where the spread within them is smallest.
        scores = np.where(
            sizes.all(axis=1), (sizes * (means**2).sum(axis=2)).sum(axis=1), -np.inf
        )
        if scores.max() > best_score:
            start, best_score = scores.argmax(), scores.max()
            best = centres[start], means[start], founders[start]
        if np.allclose(means, centres, rtol=0, atol=1e-9):
            break
        centres = means
    else:
        warn_not_converged("the clustering of stations", max_passes)

    centres, means, founders = best
    labels = pa.table(
        {
            "cluster": range(len(means)),
            "cluster_no": founders.argsort().argsort().astype("int32"),
            "mean": means.tolist(),
        }
    )
    return (
        _assign_clusters(profiles, centres[None])
        .join(
            prepare_lookup_table(
                profiles.sparkSession.createDataFrame(labels), len(means)
            ),
            "cluster",
        )
        .select(
            "station",
            "cluster_no",
            F.sqrt(_squared_distance(F.col("mean"))).alias("distance"),
        )
    )
