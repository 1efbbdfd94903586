"""Streaming ingestion and grading of measurement files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.jobs.loading import LoadResult, split_by_outcome, with_outcome
from airtally.operators.grading import grade_and_mask
from airtally.scale import Scale
from airtally.sources.feeds import MEASUREMENT_FEED, validate_lines, watch_files
from airtally.sources.folders import exists, publishing
from airtally.sources.stores import read_increments, format_version
from airtally.sources.tables import LEVELS_SCHEMA, READINGS_SCHEMA
from airtally.streaming.job import BYTES_PER_BATCH, StreamJob

_OUTPUT_SCHEMA = (
    f"measured_at timestamp_ntz, station bigint, latitude double, longitude double, {READINGS_SCHEMA}, "
    f"{LEVELS_SCHEMA}, file_name string, line_text string, reason string"
)


class GradedFileIngestJob(StreamJob):
    """Appends the cleaned, graded records of each new file to a table, regardless of lateness."""

    def start(self, landing_dir: str, scale: Scale) -> StreamingQuery:
        """Start ingesting from ``landing_dir``. Malformed lines are quarantined and never fail the job."""
        lines = watch_files(self.spark, landing_dir, BYTES_PER_BATCH)
        return self._launch(
            lines.writeStream.foreachBatch(partial(self._append, scale))
        )

    def _append(self, scale: Scale, raw_lines: DataFrame, batch_id: int) -> None:
        target = f"{self.folder}/lines/{format_version(batch_id)}"
        if exists(self.spark, target):
            return
        graded = grade_and_mask(
            validate_lines(raw_lines, MEASUREMENT_FEED).drop("address"), scale
        )
        graded = graded.withColumn("file_name", F.expr("nvl2(reason, file_name, NULL)"))
        with publishing(self.spark, target) as staging_dir:
            with_outcome(graded).write.partitionBy("outcome").parquet(staging_dir)

    def _stored(self) -> LoadResult:
        stored_df = read_increments(self.spark, f"{self.folder}/lines", _OUTPUT_SCHEMA)
        return split_by_outcome(with_outcome(stored_df))

    def read(self) -> DataFrame:
        """Return the graded records ingested so far."""
        return self._stored().records

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._stored().quarantine
