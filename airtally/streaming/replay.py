"""Replay stored data as a stream, to backfill or test a streaming job."""

from collections.abc import Iterator
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import day_number
from airtally.operators.joins import prepare_lookup_table
from airtally.session import configured
from airtally.sources.folders import (
    exists,
    make_folder,
    publish,
    publishing,
    list_visible_names,
)
from airtally.sources.stores import format_version

ROWS_PER_REPLAY_BATCH = 1_000_000_000
ROWS_PER_FILE = 250_000

# A task writes to only a few replay batches. Keeping a file open for each avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# An unsorted write fails if that setting is reverted mid-write, so replays write one at a time.
_WRITE_LOCK = Lock()


def move_to_landing(
    spark: SparkSession, pending_dir: str, landing_dir: str, at_a_time: int
) -> Iterator[None]:
    """Move pending entries to ``landing_dir`` in name order, yielding after every ``at_a_time``.

    Yields once even if nothing is pending, as an interrupted run may have left moved entries unread.
    """
    make_folder(spark, landing_dir)
    names = list_visible_names(spark, pending_dir)
    for offset in range(0, max(len(names), 1), at_a_time):
        for name in names[offset : offset + at_a_time]:
            publish(spark, f"{pending_dir}/{name}", f"{landing_dir}/{name}")
        yield


def _assign_replay_batches(
    df: DataFrame, time_column: str, min_batches: int
) -> DataFrame:
    """Assign rows to batches of consecutive whole days with roughly equal row counts."""
    with_day_df = df.withColumn("replay_day", F.zeroifnull(day_number(time_column)))
    daily_counts = (
        with_day_df.groupBy("replay_day").count().toArrow().sort_by("replay_day")
    )
    counts = daily_counts["count"].to_numpy()
    rows_per_batch = min(ROWS_PER_REPLAY_BATCH, counts.sum() // min_batches + 1)
    batch_names = [
        format_version(batch_id)
        for batch_id in (counts.cumsum() - counts) // rows_per_batch
    ]
    day_to_batch = daily_counts.drop("count").append_column(
        "instalment", pa.array(batch_names, pa.string())
    )
    lookup = prepare_lookup_table(
        df.sparkSession.createDataFrame(day_to_batch), len(day_to_batch)
    )
    return with_day_df.join(lookup, "replay_day").drop("replay_day")


class Replay:
    """Splits a table into batches by ``time_column`` and moves them to a landing folder in order.

    When recreated on the same ``folder``, a replay resumes with the batches that are still pending.
    """

    def __init__(
        self, df: DataFrame, time_column: str, folder: str, min_batches: int = 2
    ):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = f"{folder}/waiting"
        self._landing = f"{folder}/landing"
        make_folder(self._spark, self._landing)
        if not exists(self._spark, self._waiting):
            with publishing(self._spark, self._waiting) as staging_dir:
                batched_df = _assign_replay_batches(df, time_column, min_batches)
                writer = batched_df.write.partitionBy("instalment")
                with _WRITE_LOCK, configured(self._spark, _CONCURRENT_WRITER_SETTINGS):
                    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                        staging_dir
                    )

    def stream(self) -> DataFrame:
        """Stream the landing folder. Each replay batch reaches a job within a single micro-batch."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._landing, recursiveFileLookup=True)

    def instalments(self) -> Iterator[None]:
        """Return an iterator that moves one replay batch to the landing folder per iteration."""
        return move_to_landing(self._spark, self._waiting, self._landing, 1)
