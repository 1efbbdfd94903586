"""Updatable Parquet tables, stored as a series of immutable folders.

Each update is committed with one atomic rename, so readers and restarted jobs never see a partial
update. A table supports a single writer at a time.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import day_number, month_start
from airtally.sources.folders import (
    exists,
    make_folder,
    new_staging_folder,
    publish,
    publishing,
    list_visible_names,
)

FOLDERS_PER_BATCH = 16

_APPEND_MARKER = "+"


def format_version(version: int) -> str:
    """Zero-pad a version number so that folder names sort in numeric order."""
    return f"{version:010d}"


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read all Parquet files under ``folders``, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def write_partitioned(df: DataFrame, partition_col: str, folder: str) -> None:
    """Write partitioned Parquet, rebalancing to get evenly sized files instead of one per task."""
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(folder)


def read_increments(
    spark: SparkSession, folder: str, schema: str, subfolder: str = ""
) -> DataFrame:
    """Read all committed increments of an append-only table, or one ``subfolder`` of each."""
    increments = list_visible_names(spark, folder)
    return read_folders(
        spark, [f"{folder}/{increment}/{subfolder}" for increment in increments], schema
    )


def next_increment_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next increment of an append-only table."""
    return f"{folder}/{format_version(len(list_visible_names(spark, folder)))}"


@dataclass(frozen=True)
class MonthlyTable:
    """A large table that is partitioned by the month of ``time_column`` and updated per partition.

    An update either overwrites partitions or appends to them. Reads combine each partition's latest
    overwrite with any later appends.
    """

    spark: SparkSession
    folder: str
    schema: str
    time_column: str

    def updates(self) -> list[str]:
        """Return the labels of the committed updates, oldest first."""
        return [
            name.partition("-")[2]
            for name in list_visible_names(self.spark, self.folder)
        ]

    def months_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct month start dates in ``df``. The date range bounds the result size."""
        months = df.select(month_start(self.time_column)).distinct().toDF("month")
        return [month for (month,) in months.selectExpr("string(month)").collect()]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given months."""
        active_paths = {}
        for update in list_visible_names(self.spark, self.folder):
            for partition in list_visible_names(self.spark, f"{self.folder}/{update}"):
                prior_paths = (
                    active_paths.get(partition, [])
                    if update.endswith(_APPEND_MARKER)
                    else []
                )
                active_paths[partition] = [
                    *prior_paths,
                    f"{self.folder}/{update}/{partition}",
                ]
        partitions = (
            active_paths.keys()
            if months is None
            else {f"month={month}" for month in months}
        )
        paths = [
            path for partition in partitions for path in active_paths.get(partition, [])
        ]
        return read_folders(self.spark, paths, self.schema)

    def replace_months(
        self, df: DataFrame, label: str, also: Collection[str] = ()
    ) -> None:
        """Overwrite the months present in ``df``, and empty any other months listed in ``also``."""
        if "/" in label or label.endswith(_APPEND_MARKER):
            raise ValueError(
                f"an update's label names a folder and cannot be {label!r}"
            )
        self._write(df, label, also)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows without rewriting existing data."""
        self._write(df, label + _APPEND_MARKER, ())

    def _write(self, df: DataFrame, label: str, also: Collection[str]) -> None:
        with publishing(
            self.spark, f"{next_increment_path(self.spark, self.folder)}-{label}"
        ) as staging_dir:
            write_partitioned(
                df.withColumn("month", month_start(self.time_column)),
                "month",
                staging_dir,
            )
            for month in also:
                make_folder(self.spark, f"{staging_dir}/month={month}")


def collect_distinct_days(records: DataFrame) -> list[int]:
    """Collect the sorted distinct day numbers of ``measured_at``. The date range bounds their count."""
    return sorted(
        day for (day,) in records.select(day_number("measured_at")).distinct().collect()
    )


@dataclass(frozen=True)
class DailyHistory:
    """A stream's record history, partitioned by day so that a batch reads only the days it needs.

    The history is append-only. A batch with more than ``FOLDERS_PER_BATCH`` days, as in a backfill,
    buckets adjacent days together. A replayed batch skips the folders that it already committed.
    """

    spark: SparkSession
    folder: str
    schema: str

    def before(self, batch_id: int, days: Sequence[int]) -> DataFrame:
        """Read earlier batches from the partitions covering ``days``, which must be sorted ascending."""
        paths = []
        for day_range in list_visible_names(self.spark, self.folder):
            first_day, last_day = map(int, day_range.split("_to_"))
            if bisect_left(days, first_day) < bisect_right(days, last_day):
                batches = list_visible_names(
                    self.spark, partition_dir := f"{self.folder}/{day_range}"
                )
                paths += [
                    f"{partition_dir}/{name}"
                    for name in batches
                    if int(name) < batch_id
                ]
        return read_folders(self.spark, paths, self.schema)

    def add(
        self,
        batch_id: int,
        days: Sequence[int],
        records: DataFrame,
        *,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write a batch's records, which must all fall on ``days``, and read them back from storage.

        ``rebalance`` is unnecessary if the records were just shuffled into evenly sized partitions.
        """
        bucket_days, staging_dir, paths = 1, new_staging_folder(self.folder), []
        while len({day // bucket_days for day in days}) > FOLDERS_PER_BATCH:
            bucket_days *= 2
        bucket_start = F.floor(day_number("measured_at") / bucket_days) * bucket_days
        bucketed_df = records.withColumn("day", bucket_start)
        if rebalance:
            write_partitioned(bucketed_df, "day", staging_dir)
        else:
            bucketed_df.write.partitionBy("day").parquet(staging_dir)
        for name in list_visible_names(self.spark, staging_dir):
            start = int(name.removeprefix("day="))
            paths.append(
                f"{self.folder}/{start}_to_{start + bucket_days - 1}/{format_version(batch_id)}"
            )
            if not exists(self.spark, paths[-1]):
                publish(self.spark, f"{staging_dir}/{name}", paths[-1])
        return read_folders(self.spark, paths, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for frequent small upserts such as a stream's.

    An upsert writes only its own rows, and reads return the latest version of each key. With
    ``merge_every`` at 20, every 20th upsert compacts the previous 19, every 400th the previous 399,
    and so on. Read and write amplification therefore both grow only logarithmically.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    merge_every: int = 20

    def _first_held(self, version: int) -> int:
        """Return the earliest version whose rows are compacted into the folder of ``version``."""
        num_versions = 1
        while (version + 1) % (num_versions * self.merge_every) == 0:
            num_versions *= self.merge_every
        return version + 1 - num_versions

    def _live_folders(self, min_version: int = 0) -> list[str]:
        active_folders, covered_from = [], math.inf
        for name in reversed(list_visible_names(self.spark, self.folder)):
            if min_version <= int(name) < covered_from:
                active_folders.append(f"{self.folder}/{name}")
                covered_from = self._first_held(int(name))
        return active_folders

    def _versions(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self.spark, folders, f"{self.schema}, version bigint")

    def _combine(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*versions.columns), "version").alias("newest")
        return versions.groupBy(*self.keys).agg(latest_row).select("newest.*")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the latest row for each key.

        ``condition`` is pushed down to the scan. Once it is true for a key, it must be true for all
        later versions of that key.
        """
        folders = self._live_folders()
        df = self._versions(folders).filter(condition)
        return (self._combine(df) if len(folders) > 1 else df).drop("version")

    def holds(self, version: int) -> bool:
        """Return whether the upsert with this version has been committed."""
        return exists(self.spark, f"{self.folder}/{format_version(version)}")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows with unique keys. ``version`` must be greater than all earlier versions."""
        df = df.withColumn("version", F.lit(version).cast("bigint"))
        first_version = self._first_held(version)
        if first_version < version:
            df = self._combine(
                self._versions(self._live_folders(first_version)).unionByName(df)
            )
        with publishing(
            self.spark, f"{self.folder}/{format_version(version)}"
        ) as staging_dir:
            df.write.parquet(staging_dir)
