"""Hourly station means from a stream that may contain duplicate records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import hour_number, hour_start, hours
from airtally.items import columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.grading import grade_and_mask
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.reshape import per_item
from airtally.operators.spreading import (
    Size,
    estimate_size,
    estimate_sizes_by,
    repartition_skew_aware,
    sum_sizes,
)
from airtally.operators.timeline import aggregate_by_station_hour
from airtally.scale import Scale
from airtally.sources.folders import exists, materialize, publishing, list_visible_names
from airtally.sources.stores import (
    DailyHistory,
    collect_distinct_days,
    read_folders,
    read_increments,
    format_version,
)
from airtally.sources.tables import READINGS_SCHEMA, SCHEMAS
from airtally.streaming.job import StreamJob

ALLOWED_LATENESS_HOURS = 72

_DEDUP_KEY_SCHEMA = f"station bigint, measured_at timestamp_ntz, {READINGS_SCHEMA}"
_HOUR_STATS_SCHEMA = "hour int, count bigint, hottest double"
_TOTALS_SCHEMA = "station bigint, hour int, records bigint, " + ", ".join(
    f"{name}_total double, {name}_count bigint" for name in columns()
)


def _write_batch_hour_stats(
    records: DataFrame, batch_id_col: Column, folder: str
) -> tuple[list[int], Size]:
    """Write a batch's per-hour statistics, and return its distinct days and estimated size."""
    sizes = estimate_sizes_by(
        records.withColumn("hour", hour_number("measured_at")), "hour", "station"
    )
    sizes.withColumn("batch", batch_id_col).write.parquet(folder)
    # The date range bounds the row count, so a single task can aggregate without a shuffle.
    stats_df = read_folders(
        records.sparkSession, [folder], _HOUR_STATS_SCHEMA
    ).coalesce(1)
    return collect_distinct_days(
        stats_df.withColumn("measured_at", hour_start("hour"))
    ), sum_sizes(stats_df)


def _deduplicate_new_records(
    records: DataFrame, size: Size, seen: DataFrame
) -> DataFrame:
    """Return the distinct records not in ``seen``. Duplicates are combined before the shuffle."""
    keys = ["station", "measured_at"]
    incoming = records.select(*seen.columns, F.lit(True).alias("is_new"))
    existing = seen.withColumn("is_new", F.lit(False))
    combined = repartition_skew_aware(
        incoming.union(existing), *keys, at_most=size + estimate_size(seen, *keys)
    )
    deduplicated = combined.groupBy(seen.columns).agg(F.every("is_new").alias("is_new"))
    return deduplicated.filter("is_new").drop("is_new")


def _find_multi_batch_hours(batch_hours: DataFrame) -> DataFrame:
    """Return the hours that appear in multiple batches, or in a batch with no stored ID."""
    is_shared = F.expr(
        "min(batch) < max(batch) OR count(batch) < count(*) AS is_shared"
    )
    return batch_hours.groupBy("hour").agg(is_shared).filter("is_shared").select("hour")


class HourlyMeans(StreamJob):
    """Aggregates deduplicated records, and quarantines those received more than three days late.

    Lateness is based on a record's event and arrival times, not on a watermark. Files may therefore
    arrive in any order, and every record is counted, dropped as a duplicate, or quarantined. Each
    batch deduplicates against the history for the same days and writes only its partial aggregates.
    """

    @property
    def _batches(self) -> str:
        return f"{self.folder}/batches"

    def start(self, measurements: DataFrame, scale: Scale) -> StreamingQuery:
        """Start the query on a stream of raw measurements."""
        writer = filter_known_station_and_time(measurements).writeStream
        return self._launch(writer.foreachBatch(partial(self._store, scale)))

    def _store(self, scale: Scale, batch_df: DataFrame, batch_id: int) -> None:
        target = f"{self._batches}/{format_version(batch_id)}"
        if exists(self.spark, target):
            return
        deadline = F.col("measured_at") + hours(ALLOWED_LATENESS_HOURS)
        is_on_time = (F.col("received_at") <= deadline).eqNullSafe(True)
        on_time_df = batch_df.filter(is_on_time)
        batch_id_col = F.lit(batch_id).cast("bigint")
        history = DailyHistory(self.spark, f"{self.folder}/seen", _DEDUP_KEY_SCHEMA)
        with publishing(self.spark, target) as staging_dir:
            days, size = _write_batch_hour_stats(
                on_time_df, batch_id_col, f"{staging_dir}/hours"
            )
            deduplicated = _deduplicate_new_records(
                on_time_df, size, history.before(batch_id, days)
            )
            new_records = history.add(batch_id, days, deduplicated, rebalance=False)
            batch_totals = aggregate_by_station_hour(
                grade_and_mask(new_records, scale),
                F.count("*").alias("records"),
                *per_item(total="sum({item})", count="count({item})"),
                at_most=size,
            )
            batch_totals.withColumn("batch", batch_id_col).write.parquet(
                f"{staging_dir}/totals"
            )
            batch_df.filter(~is_on_time).write.parquet(f"{staging_dir}/too_late")

    def _batch_hours(self) -> DataFrame:
        """Return each batch's hours, falling back to its totals if it has no per-hour statistics."""
        paths = []
        for name in list_visible_names(self.spark, self._batches):
            stats_path = f"{self._batches}/{name}/hours"
            paths.append(
                stats_path
                if exists(self.spark, stats_path)
                else f"{self._batches}/{name}/totals"
            )
        return read_folders(self.spark, paths, "hour int, batch bigint")

    def read(self) -> DataFrame:
        """Return the current distinct record count and means for each station and hour.

        Most hours appear in one batch and are already fully aggregated, so only the rest are shuffled.
        """
        totals = read_increments(
            self.spark, self._batches, f"{_TOTALS_SCHEMA}, batch bigint", "totals"
        )
        multi_batch_hours = prepare_lookup_table(
            materialize(_find_multi_batch_hours(self._batch_hours()))
        )
        totals = totals.drop("batch")
        sums = (
            F.sum(name).alias(name) for name in totals.drop("station", "hour").columns
        )
        merged = (
            totals.join(multi_batch_hours, "hour", "left_semi")
            .groupBy("station", "hour")
            .agg(*sums)
        )
        return merged.unionByName(
            totals.join(multi_batch_hours, "hour", "left_anti")
        ).select(
            "station",
            hour_start("hour").alias("hour_start"),
            "records",
            *per_item(mean="try_divide({item}_total, {item}_count)"),
        )

    def too_late(self) -> DataFrame:
        """Return the quarantined late records, including any with a null ``received_at``."""
        return read_increments(
            self.spark, self._batches, SCHEMAS["measurements"], "too_late"
        )
