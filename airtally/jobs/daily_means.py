"""An incrementally updated table of daily means per station."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import hours
from airtally.items import columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.reshape import per_item
from airtally.operators.timeline import station_day_keys
from airtally.sources.folders import materialize
from airtally.sources.stores import MonthlyTable

LATE_AFTER_HOURS = 6

_TOTALS = {
    "row_count": "bigint",
    "late_rows": "bigint",
    **dict.fromkeys(columns("total"), "double"),
    **dict.fromkeys(columns("count"), "bigint"),
}
_SCHEMA = ", ".join(["station bigint", "day date", *map(" ".join, _TOTALS.items())])


def is_late() -> Column:
    """Return whether a record arrived more than ``LATE_AFTER_HOURS`` after it was measured."""
    return F.col("received_at") - F.col("measured_at") > hours(LATE_AFTER_HOURS)


class DailyMeans:
    """Daily means stored as sums and counts, so updates do not reprocess earlier records."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MonthlyTable(spark, folder, _SCHEMA, "day")

    def add_batch(self, graded: DataFrame, batch_name: str) -> bool:
        """Merge a batch into the daily station totals; return False if it was already applied."""
        applied_batches = self._table.updates()
        if batch_name in applied_batches:
            return False
        daily_totals = (
            filter_known_station_and_time(graded)
            .groupBy(*station_day_keys())
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_late()).alias("late_rows"),
                *per_item(total="sum({item})", count="count({item})"),
            )
        )
        if applied_batches:
            batch_totals = materialize(daily_totals)
            daily_totals = (
                self._table.read(self._table.months_of(batch_totals))
                .unionByName(batch_totals)
                .groupBy("station", "day")
                .agg(*(F.expr(f"sum({name}) AS {name}") for name in _TOTALS))
            )
        self._table.replace_months(daily_totals, batch_name)
        return True

    def read(self) -> DataFrame:
        """Return one row per station and day, with record counts and per-item means."""
        means = per_item(mean="try_divide({item}_total, {item}_count)")
        return self._table.read().select(
            "station", "day", "row_count", "late_rows", *means
        )
