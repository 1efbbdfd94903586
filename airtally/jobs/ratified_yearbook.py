"""Year-end job that publishes ratified readings and station statistics, one year at a time."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number
from airtally.items import columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.deliveries import RECORD_KEY
from airtally.operators.grading import attach_thresholds
from airtally.operators.reshape import aggregate_by_item, per_item
from airtally.operators.settlement import ratify, select_ratified_readings
from airtally.operators.spreading import (
    Size,
    estimate_raw_and_distinct_sizes,
    repartition_skew_aware,
)
from airtally.scale import Scale
from airtally.sources.folders import (
    materialize,
    new_run_folder,
    publishing,
    list_visible_names,
)
from airtally.sources.reports import write_report
from airtally.sources.stores import read_folders

_READINGS_SCHEMA = (
    "item string, station bigint, measured_at timestamp_ntz, value double"
)
_STATION_STATS_SCHEMA = (
    "item string, station bigint, year int, heading string, "
    "accepted bigint, rejected bigint, hours bigint, mean double"
)


def _estimate_size_bounds(
    versions: DataFrame, fault_labels: DataFrame
) -> tuple[Size, Size]:
    """Estimate upper bounds on the input sizes for ratification and hourly averaging.

    Grouping by hour covers both, because rows with the same timestamp fall in the same hour.
    """
    keys = versions.select(*RECORD_KEY).union(
        filter_known_station_and_time(fault_labels).select(*RECORD_KEY)
    )
    with_hour = keys.withColumn("hour", hour_number("measured_at"))
    return estimate_raw_and_distinct_sizes(
        with_hour, ["station", "hour"], "measured_at"
    )


def _write_by_year(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ratified records by year; return all records and those with a rejected reading.

    The same write copies the latter to a separate partition, so reads can prune all other records.
    """
    any_rejected = F.greatest(*columns("rejected"))
    copy_flags = F.when(any_rejected, F.lit([False, True])).otherwise(F.lit([False]))
    exploded = records.withColumn("is_copy", F.explode(copy_flags))
    exploded.write.partitionBy("year", "is_copy").parquet(folder)
    stored = records.sparkSession.read.schema(exploded.schema).parquet(folder)
    return stored.filter("NOT is_copy"), stored.filter("is_copy")


def compute_station_stats(
    records: DataFrame, scale: Scale, size_bound: Size | None = None
) -> DataFrame:
    """Compute reading counts and the mean of hourly means per item, station and ``year``.

    Only accepted readings are averaged. ``records`` is the output of ``ratify`` with a ``year``
    column added, and ``size_bound`` is a known upper bound on its size.
    """
    with_hour = records.withColumn("hour", hour_number("measured_at"))
    hourly_stats = (
        repartition_skew_aware(with_hour, "station", "hour", at_most=size_bound)
        .groupBy("station", "year", "hour")
        .agg(
            *per_item(
                kept="count(IF({item}_rejected, NULL, {item}_value))",
                refused="count(IF({item}_rejected, {item}_value, NULL))",
                mean="avg(IF({item}_rejected, NULL, {item}_value))",
            )
        )
    )
    station_stats = aggregate_by_item(
        hourly_stats,
        ["station", "year"],
        accepted="sum({item}_kept)",
        rejected="sum({item}_refused)",
        hours="count({item}_mean)",
        mean="avg({item}_mean)",
    )
    return attach_thresholds(
        station_stats.filter("accepted + rejected > 0"), scale
    ).selectExpr(
        "item",
        "station",
        "year",
        "label AS heading",
        "accepted",
        "rejected",
        "hours",
        "mean",
    )


def _build_station_report(station_stats: DataFrame, scale: Scale) -> DataFrame:
    means = (F.max(F.when(F.col("item") == item, F.col("mean"))) for item in scale)
    report = station_stats.groupBy("station").agg(*means)
    return report.toDF("station", *(bounds.label for bounds in scale.values()))


@dataclass(frozen=True)
class Yearbook:
    """A folder per published year, with ``ratified``, ``rejected``, ``figures`` and ``report.csv``.

    Each year is published by an atomic rename and is then immutable, even if late data arrives.
    """

    spark: SparkSession
    folder: str

    def years(self) -> list[int]:
        """Return the published years."""
        return [
            int(name)
            for name in list_visible_names(self.spark, self.folder)
            if name.isdigit()
        ]

    def publish(
        self,
        versions: DataFrame,
        fault_labels: DataFrame,
        scale: Scale,
        years: Collection[int] | None = None,
    ) -> None:
        """Ratify and publish ``years`` (all by default), skipping those already published.

        ``versions`` is the output of ``build_record_versions``. All pending years are ratified in
        one pass, then written and published one at a time.
        """
        time = F.col("measured_at")
        year_col = F.year("measured_at")
        is_pending = ~year_col.isin(self.years())
        if years is not None:
            # Unlike a filter on the derived year, a timestamp range allows data skipping.
            start, end = (
                F.expr(f"make_timestamp_ntz({year:d}, 1, 1, 0, 0, 0)")
                for year in (min(years, default=0), max(years, default=0) + 1)
            )
            is_pending &= year_col.isin(*years) & (time >= start) & (time < end)
        versions = versions.filter(is_pending)
        fault_labels = fault_labels.filter(is_pending)
        raw_size, ratified_size = _estimate_size_bounds(versions, fault_labels)
        records = ratify(versions, fault_labels, raw_size).withColumn("year", year_col)

        run_dir = new_run_folder(self.spark, "settled")
        stored_records, with_rejections = _write_by_year(records, run_dir)
        station_stats = materialize(
            compute_station_stats(stored_records, scale, ratified_size)
        )
        for partition_name in list_visible_names(self.spark, run_dir):
            year = int(partition_name.removeprefix("year="))
            in_year = F.col("year") == year
            with publishing(self.spark, f"{self.folder}/{year}") as staging_dir:
                ratified = select_ratified_readings(
                    stored_records.filter(in_year), rejected=False
                )
                ratified.write.parquet(f"{staging_dir}/ratified")
                rejected = select_ratified_readings(
                    with_rejections.filter(in_year), rejected=True
                )
                rejected.write.parquet(f"{staging_dir}/rejected")
                year_stats = station_stats.filter(in_year)
                year_stats.write.parquet(f"{staging_dir}/figures")
                write_report(
                    _build_station_report(year_stats, scale),
                    f"{staging_dir}/report.csv",
                    header=True,
                )

    def _read(self, dataset: str, schema: str) -> DataFrame:
        folders = [f"{self.folder}/{year}/{dataset}" for year in self.years()]
        return read_folders(self.spark, folders, schema)

    def ratified(self) -> DataFrame:
        """Return the accepted readings for all published years."""
        return self._read("ratified", _READINGS_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return the readings rejected by technicians."""
        return self._read("rejected", _READINGS_SCHEMA)

    def figures(self) -> DataFrame:
        """Return the output of ``compute_station_stats`` for all published years."""
        return self._read("figures", _STATION_STATS_SCHEMA)
