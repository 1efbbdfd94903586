"""Streaming alerts for episodes of very bad air quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.clock import hour_number, hours
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.grading import readings_at_levels
from airtally.scale import VERY_BAD
from airtally.sources.stores import KeyedTable
from airtally.streaming.job import StreamJob, get_time_bounds

MAX_GAP_HOURS = 3

_INSTRUMENT_KEYS = ("item", "station")
_ALERT_SCHEMA = (
    "item string, station bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "readings bigint, peak double, absorbed boolean"
)


def aggregate_triggers_by_slot(triggers: DataFrame) -> DataFrame:
    """Pre-aggregate triggering readings into partial alerts, one per ``MAX_GAP_HOURS`` time slot.

    This limits each instrument to a few rows per day, regardless of how often it reports.
    """
    slot = F.floor(hour_number("measured_at") / MAX_GAP_HOURS).alias("slot")
    return (
        triggers.groupBy(*_INSTRUMENT_KEYS, slot)
        .agg(
            F.expr("min(measured_at) AS first_at"),
            F.expr("max(measured_at) AS last_at"),
            F.expr("count(*) AS readings"),
            F.expr("max(value) AS peak"),
        )
        .drop("slot")
    )


def compute_alert_changes(alerts: DataFrame, slots: DataFrame) -> DataFrame:
    """Sessionize new slots with existing alerts and return the new or updated alerts.

    An alert that is merged into one with an earlier start is flagged as ``absorbed``.
    """
    window = Window.partitionBy(*_INSTRUMENT_KEYS).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("first_at") > previous_end + hours(MAX_GAP_HOURS)
    episodes = (
        slots.selectExpr("*", "true AS is_new")
        .unionByName(alerts.selectExpr("*", "false AS is_new"))
        .withColumn("spell", F.count_if(exceeds_gap).over(window))
        .groupBy(*_INSTRUMENT_KEYS, "spell")
        .agg(
            F.expr("min(first_at) AS start"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(readings) AS readings"),
            F.expr("max(peak) AS peak"),
            F.expr("any(is_new) AS changed"),
            F.expr("collect_list(first_at) FILTER (WHERE NOT is_new) AS former_starts"),
        )
    )
    return (
        episodes.filter("changed")
        .selectExpr(
            "*", "explode(array_union(array(start), former_starts)) AS first_at"
        )
        .selectExpr(*alerts.columns, "first_at != start AS absorbed")
    )


class BadAirAlerts(StreamJob):
    """Maintains one alert per item, station and episode of very bad readings at most three hours apart.

    An arbitrarily late reading can merge two alerts, so no alert is ever final. Alerts are persisted
    in a table rather than in streaming state, and each batch upserts only the rows it changes.
    """

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/alerts",
            _ALERT_SCHEMA,
            (*_INSTRUMENT_KEYS, "first_at"),
        )

    def start(self, graded: DataFrame) -> StreamingQuery:
        """Start the query on a stream of graded records."""
        triggers = readings_at_levels(filter_known_station_and_time(graded), [VERY_BAD])
        projected_df = triggers.select(*_INSTRUMENT_KEYS, "measured_at", "value")
        return self._launch(projected_df.writeStream.foreachBatch(self._update))

    def _update(self, triggers: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            return
        min_time, _ = get_time_bounds(triggers)
        candidates = self.read(since=min_time - hours(MAX_GAP_HOURS))
        self._table.upsert(
            compute_alert_changes(candidates, aggregate_triggers_by_slot(triggers)),
            batch_id,
        )

    def read(self, since: Column | None = None) -> DataFrame:
        """Return all alerts, including open ones, or only those ending at or after ``since``."""
        time_filter = "true" if since is None else F.col("last_at") >= since
        return self._table.read(time_filter).filter("NOT absorbed").drop("absorbed")
