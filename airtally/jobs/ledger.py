"""Incremental, exactly-once ingestion of measurement files."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.jobs.loading import QUARANTINE_COLUMNS, with_outcome
from airtally.operators.cleaning import clean_measurements
from airtally.sources.feeds import MEASUREMENT_FEED, list_files, scan_files
from airtally.sources.folders import publishing
from airtally.sources.stores import next_increment_path, read_folders, read_increments

_LINES_SCHEMA = (
    f"file_name string, {MEASUREMENT_FEED.schema}, line_text string, reason string"
)
_LEDGER_SCHEMA = (
    "file_name string, data_lines bigint, loaded_rows bigint, rejected_lines bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class FileLoader:
    """An append-only measurement table with a ledger of ingested files.

    Each batch of rows is committed atomically with its ledger entries by a single rename. If a
    run fails before the rename, none of the batch is visible and the next run retries its files.
    """

    spark: SparkSession
    folder: str
    files_per_step: int = 10_000

    def _lines(self) -> DataFrame:
        return read_increments(self.spark, self.folder, _LINES_SCHEMA, "lines")

    def ledger(self) -> DataFrame:
        """Return one row per ingested file, with its line counts and time range."""
        return read_increments(self.spark, self.folder, _LEDGER_SCHEMA, "ledger")

    def records(self) -> DataFrame:
        """Return the cleaned records from all ingested files, each with its ``file_name``."""
        return self._lines().filter("reason IS NULL").drop("line_text", "reason")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all ingested files."""
        return self._lines().filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)

    def load_new_files(self, landing_dir: str) -> int:
        """Load the files under ``landing_dir`` that are not in the ledger, and return their count.

        Files are identified by their path relative to ``landing_dir``, so different offices can
        use the same base names.
        """
        landing_files = list_files(self.spark, landing_dir)
        loaded_count = 0
        while True:
            pending = landing_files.join(self.ledger(), "file_name", "left_anti")
            batch = (
                pending.groupBy("file_name")
                .agg(F.collect_list("path"))
                .take(self.files_per_step)
            )
            if batch:
                self._load(
                    landing_dir,
                    [_escape_glob(path) for _, paths in batch for path in paths],
                )
            loaded_count += len(batch)
            if len(batch) < self.files_per_step:
                return loaded_count

    def _load(self, landing_dir: str, paths: list[str]) -> None:
        parsed = scan_files(self.spark, landing_dir, MEASUREMENT_FEED, paths)
        lines = with_outcome(clean_measurements(parsed))
        files = list_files(self.spark, landing_dir, paths)
        with publishing(
            self.spark, next_increment_path(self.spark, self.folder)
        ) as staging_dir:
            lines.write.partitionBy("outcome").parquet(f"{staging_dir}/lines")
            staged_lines = read_folders(
                self.spark, [f"{staging_dir}/lines"], _LINES_SCHEMA
            )
            build_ledger_entries(files, staged_lines).write.parquet(
                f"{staging_dir}/ledger"
            )


def build_ledger_entries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the line counts and time range of each file. Header-only files get zero counts."""
    counts = lines.groupBy("file_name").agg(
        F.expr("count(*) AS data_lines"),
        F.expr("count_if(reason IS NULL) AS loaded_rows"),
        F.expr("count(reason) AS rejected_lines"),
        F.expr("min(measured_at) FILTER (WHERE reason IS NULL) AS first_time"),
        F.expr("max(measured_at) FILTER (WHERE reason IS NULL) AS last_time"),
    )
    return (
        files.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )
