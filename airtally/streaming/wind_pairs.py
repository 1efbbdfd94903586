"""Join a stream of measurements with a stream of wind records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.items import columns
from airtally.operators.cleaning import filter_known_time
from airtally.operators.joins import prepare_lookup_table
from airtally.operators.wind import hourly_wind
from airtally.sources.folders import exists, write_table
from airtally.sources.stores import (
    DailyHistory,
    collect_distinct_days,
    read_increments,
    format_version,
)
from airtally.sources.tables import READINGS_SCHEMA
from airtally.streaming.job import StreamJob

_MEASUREMENT_SCHEMA = f"measured_at timestamp_ntz, station bigint, {READINGS_SCHEMA}"
_WIND_VALUES_SCHEMA = "average_wind_dir int, average_wind_speed int"
_WIND_SCHEMA = f"measured_at timestamp_ntz, {_WIND_VALUES_SCHEMA}"


class WindJoinJob(StreamJob):
    """Joins measurements to hourly wind records on event time, appending each match exactly once.

    Either side may arrive arbitrarily late, so history can never be evicted. A stream-stream join
    would hold every measurement in executor state; this job stores the history in Parquet instead,
    and each batch reads a side's history only for the days on which the other side has new records.
    """

    @property
    def _pairs(self) -> str:
        return f"{self.folder}/pairs"

    def start(self, graded: DataFrame, wind: DataFrame) -> StreamingQuery:
        """Start the query on a stream of graded records and a stream of wind records."""
        measurements = graded.selectExpr(
            "'measured' AS side", "measured_at", "station", *columns()
        )
        hourly_wind_df = hourly_wind(wind).selectExpr(
            "'wind' AS side", "measured_at", "average_wind_dir", "average_wind_speed"
        )
        combined = filter_known_time(
            measurements.unionByName(hourly_wind_df, allowMissingColumns=True)
        )
        return self._launch(combined.writeStream.foreachBatch(self._match))

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        target = f"{self._pairs}/{format_version(batch_id)}"
        if exists(self.spark, target):
            return

        def append_to_history(
            side: str, schema: str
        ) -> tuple[DailyHistory, list[int], DataFrame]:
            history = DailyHistory(self.spark, f"{self.folder}/{side}", schema)
            side_df = batch_df.filter(F.col("side") == side).to(
                StructType.fromDDL(schema)
            )
            days = collect_distinct_days(side_df)
            return history, days, history.add(batch_id, days, side_df)

        measurement_history, measurement_days, new_measurements = append_to_history(
            "measured", _MEASUREMENT_SCHEMA
        )
        wind_history, wind_days, new_wind = append_to_history("wind", _WIND_SCHEMA)
        known_wind = wind_history.before(batch_id, measurement_days).union(new_wind)
        prior_measurements = measurement_history.before(batch_id, wind_days)
        joined = new_measurements.join(prepare_lookup_table(known_wind), "measured_at")
        write_table(
            joined.union(
                prior_measurements.join(prepare_lookup_table(new_wind), "measured_at")
            ),
            target,
        )

    def read(self) -> DataFrame:
        """Return all joined rows as of the last committed batch."""
        return read_increments(
            self.spark, self._pairs, f"{_MEASUREMENT_SCHEMA}, {_WIND_VALUES_SCHEMA}"
        )
