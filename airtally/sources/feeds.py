"""Readers for the network's three CSV feeds: measurements, thresholds and wind.

The first line of each file is always treated as a header, and fields are mapped by position. Files
are read once, as raw lines. Spark's CSV parser splits the leading fields into strings, which are
validated and cast here because Spark's own conversion would accept ``1d``, ``Infinity``, padded
numbers and empty fields.

A *validated* DataFrame has one row per line, containing the typed fields and, for malformed lines,
the original ``line_text`` and a rejection ``reason``. ``reason`` is null for valid lines.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clock import parse_timestamp
from airtally.sources.archive import source_file_name
from airtally.sources.tables import RECORD_SCHEMA, SCHEMAS


@dataclass(frozen=True)
class Feed:
    """The schema of a CSV feed. Its last field is numeric, so lines with too few fields fail."""

    name: str
    schema: str

    @property
    def fields(self) -> dict[str, str]:
        """The SQL type of each field, in file order."""
        return dict(field.split() for field in self.schema.split(","))


MEASUREMENT_FEED = Feed("measurement", RECORD_SCHEMA)
THRESHOLD_FEED = Feed("threshold", SCHEMAS["thresholds"])
WIND_FEED = Feed("wind", SCHEMAS["wind"])

# The default scale: code, name, unit and upper bounds of the good, normal, bad and very bad levels.
DEFAULT_THRESHOLDS = (
    (1, "SO2", "ppm", 0.02, 0.05, 0.15, 1.0),
    (2, "NO2", "ppm", 0.03, 0.06, 0.2, 2.0),
    (3, "O3", "ppm", 0.03, 0.09, 0.15, 0.5),
    (4, "CO", "ppm", 2.0, 9.0, 15.0, 50.0),
    (5, "PM10", "µg/m³", 30.0, 80.0, 150.0, 600.0),
    (6, "PM2.5", "µg/m³", 15.0, 35.0, 75.0, 500.0),
)

_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A(?:[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN)\z"
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+)?[^,]*+'

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 2**33


def _text_schema(feed: Feed) -> str:
    return ", ".join(f"{name} string" for name in feed.fields)


def _try_cast_field(text: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return F.coalesce(text, F.lit(""))
    if sql_type == "timestamp_ntz":
        return parse_timestamp(text)
    pattern = _DECIMAL_PATTERN if sql_type == "double" else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate the data lines in ``line_text``, preserving the other columns.

    Fields beyond the feed's schema are stripped before parsing, so any number of them is allowed.
    """
    line = F.col("line_text")
    leading = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(feed.fields) - 1}}}", 0
    )
    # Wrap from_csv in a generator so that each line is parsed once; downstream filters would
    # otherwise reparse it for every field they reference.
    fields = F.explode(F.array(F.from_csv(leading, _text_schema(feed), _CSV_OPTIONS)))
    parsed = lines.withColumn("fields", fields).withColumns(
        {
            col: _try_cast_field(F.col(f"fields.{col}"), dtype)
            for col, dtype in feed.fields.items()
        }
    )

    def has_null_field(*dtypes: str) -> Column:
        null_checks = [
            f"{col} IS NULL" for col, dtype in feed.fields.items() if dtype in dtypes
        ]
        return F.expr(" OR ".join(null_checks) or "false")

    bad_time = has_null_field("timestamp_ntz")
    bad_num = has_null_field("int", "bigint", "double")
    field_count = F.regexp_count(
        F.concat(F.lit(","), leading), F.lit(f",{_FIELD_PATTERN}")
    )
    reason = (
        F.when(line == "", "empty")
        .when(field_count < len(feed.fields), "too_few_fields")
        .when(bad_time, "bad_time")
        .otherwise("bad_number")
    )
    malformed = bad_time | bad_num
    error_columns = {
        "line_text": F.when(malformed, line),
        "reason": F.when(malformed, reason),
    }
    return parsed.withColumns(error_columns).drop("fields")


def _clone_session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Create a separate session whose scans read at most one file split per task.

    A scan is partitioned using the settings of the session that created it, regardless of which
    session executes it.
    """
    scan_session = spark.newSession()
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return scan_session


def _extract_raw_lines(spark: SparkSession, scan: DataFrame, root: str) -> DataFrame:
    """Return lines and file metadata from another session's text scan, bound to ``spark``."""
    view = f"lines_{uuid.uuid4().hex}"
    scan.select(
        source_file_name(spark, root).alias("file_name"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("place"),
        F.col("value").alias("line_text"),
    ).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def validate_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Drop each file's header line and validate the rest. ``raw_lines`` must be in scan order.

    Sorting the result by ``place`` restores each file's original line order.
    """
    row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
    indexed_lines = raw_lines.withColumn(
        "place", F.col("place").withField("row", row_index)
    )
    return parse_records(
        indexed_lines.filter("place.file_block_start > 0 OR place.row > 0"), feed
    )


def list_files(
    spark: SparkSession, root: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """List ``file_name`` and ``path`` for all files under ``root``, or only those at ``paths``.

    No files are opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(paths or [root]))
    return files.select(source_file_name(spark, root).alias("file_name"), "path")


def scan_files(
    spark: SparkSession, root: str, feed: Feed, paths: Sequence[str] | None = None
) -> DataFrame:
    """Validate the data lines of all CSV files under ``root``, or only those at ``paths``.

    ``file_name`` is each file's path relative to ``root``.
    """
    scan = _clone_session_without_file_packing(spark).read.text(
        list(paths or [root]), recursiveFileLookup=True
    )
    return validate_lines(_extract_raw_lines(spark, scan, root), feed)


def watch_files(spark: SparkSession, root: str, bytes_per_batch: int) -> DataFrame:
    """Stream raw lines from files under ``root``. Pass each micro-batch to ``validate_lines``."""
    reader = _clone_session_without_file_packing(spark).readStream.option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return _extract_raw_lines(spark, reader.text(root, recursiveFileLookup=True), root)


def read_feed(
    spark: SparkSession, path: str, feed: Feed, *, strict: bool = True
) -> DataFrame:
    """Read a feed's typed records. Fail on malformed lines if ``strict``; otherwise skip them."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string(
            "%s in %s: %s", "reason", "file_name", "line_text"
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return scan_files(spark, path, feed).filter(is_valid).select(*feed.fields)


def read_measurements(
    spark: SparkSession, path: str, *, strict: bool = True
) -> DataFrame:
    """Read measurement files without cleaning their values."""
    return read_feed(spark, path, MEASUREMENT_FEED, strict=strict)


def read_thresholds(
    spark: SparkSession, path: str | None = None, *, strict: bool = True
) -> DataFrame:
    """Read threshold files, or return the default thresholds if ``path`` is None."""
    if path is None:
        return spark.createDataFrame(DEFAULT_THRESHOLDS, THRESHOLD_FEED.schema)
    return read_feed(spark, path, THRESHOLD_FEED, strict=strict)


def read_wind(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read wind files, dropping ``wind_site`` because the data applies to the whole region."""
    return read_feed(spark, path, WIND_FEED, strict=strict).drop("wind_site")
