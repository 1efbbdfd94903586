"""Base class and shared helpers for streaming jobs."""

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.session import configured, is_local

# Caps the micro-batch size, so that a backlog is processed in separately checkpointed batches.
BYTES_PER_BATCH = 32 * 2**30

# A query copies the session config on start, so jobs must not change it concurrently.
_START_LOCK = Lock()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    # No job waits for a watermark to emit results, so no-data micro-batches have nothing to write.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if is_local(spark):
        # State store partitions are never coalesced, and each writes files in every batch.
        key = "spark.sql.shuffle.partitions"
        settings[key] = str(
            min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)
        )
    return settings


def force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output already exists, so that its state is committed too."""
    batch_df.write.format("noop").mode("append").save()


def get_time_bounds(
    batch_df: DataFrame, time_column: str = "measured_at"
) -> list[Column]:
    """Return a batch's min and max timestamps as literals, for predicate pushdown into history scans."""
    bounds = batch_df.selectExpr(
        f"string(min({time_column}))", f"string(max({time_column}))"
    ).first()
    return [F.lit(bound).cast("timestamp_ntz") for bound in bounds]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes all available input and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _START_LOCK, configured(self.spark, _stream_settings(self.spark)):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )
