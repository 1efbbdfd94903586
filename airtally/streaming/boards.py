"""Materialized views over a stream of graded records.

Arbitrarily late records must be included, so these jobs set no watermark. State size is still
independent of the record count: one row per station, or four rows per day.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.cleaning import (
    filter_known_station_and_time,
    filter_known_station,
    filter_known_time,
)
from airtally.operators.grading import IS_BAD
from airtally.operators.reshape import aggregate_by_item
from airtally.operators.shares import LEVEL_COUNTS_EXPR
from airtally.sources.stores import KeyedTable
from airtally.streaming.job import StreamJob, force_evaluation


class MaterializedView(StreamJob, ABC):
    """A table that is incrementally updated from one streaming aggregation."""

    schema: str
    keys: tuple[str, ...]

    @abstractmethod
    def summarise(self, graded: DataFrame) -> DataFrame:
        """Aggregate graded records. Supports both batch and streaming DataFrames."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/board", self.schema, self.keys)

    def start(self, graded: DataFrame) -> StreamingQuery:
        """Start the query on a stream of graded records, upserting each batch's changed rows."""
        writer = self.summarise(graded).writeStream.outputMode("update")
        return self._launch(writer.foreachBatch(self._upsert))

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            force_evaluation(updates_df)
        else:
            self._table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Return the view as of the last committed batch."""
        return self._table.read()


class LevelShareView(MaterializedView):
    """Each station's count and share of valid readings per item and level."""

    schema = (
        "item string, station bigint, level int, readings bigint, percentage double"
    )
    keys = ("item", "station", "level")

    def summarise(self, graded: DataFrame) -> DataFrame:
        # A station's counts are in one state row, so any change re-emits all of its percentages.
        return (
            aggregate_by_item(
                filter_known_station(graded), ["station"], tally=LEVEL_COUNTS_EXPR
            )
            .selectExpr("*", "posexplode(tally) AS (level, readings)")
            .filter("readings > 0")
            .withColumn(
                "percentage", F.expr("readings / aggregate(tally, 0L, (a, b) -> a + b)")
            )
            .drop("tally")
        )


class StationStatusView(MaterializedView):
    """Each station's latest valid reading and level per item."""

    schema = "item string, station bigint, measured_at timestamp_ntz, value double, level int"
    keys = ("item", "station")

    def summarise(self, graded: DataFrame) -> DataFrame:
        reading = (
            "struct(measured_at, received_at, {item} AS value, {item}_quality AS level)"
        )
        latest = aggregate_by_item(
            filter_known_station_and_time(graded),
            ["station"],
            latest=f"max(nvl2({{item}}, {reading}, NULL))",
        )
        return (
            latest.filter("latest IS NOT NULL")
            .select(*self.keys, "latest.*")
            .drop("received_at")
        )


class NetworkMeanView(MaterializedView):
    """The network-wide mean and share of bad readings in 24-hour windows that slide by six hours."""

    schema = (
        "item string, period_start timestamp_ntz, period_end timestamp_ntz, "
        "readings bigint, mean double, bad_share double"
    )
    keys = ("item", "period_start")

    def summarise(self, graded: DataFrame) -> DataFrame:
        windowed_df = aggregate_by_item(
            filter_known_time(graded),
            [F.window("measured_at", "24 hours", "6 hours")],
            readings="count({item})",
            mean="avg({item})",
            bad=f"count_if({IS_BAD})",
        )
        return windowed_df.filter("readings > 0").selectExpr(
            "item",
            "window.start AS period_start",
            "window.end AS period_end",
            "readings",
            "mean",
            "bad / readings AS bad_share",
        )
