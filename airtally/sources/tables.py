"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from airtally.items import columns

READINGS_SCHEMA = ", ".join(f"{name} double" for name in columns())
LEVELS_SCHEMA = ", ".join(f"{name} int" for name in columns("quality"))
RECORD_SCHEMA = (
    "measured_at timestamp_ntz, station bigint, address string, "
    f"latitude double, longitude double, {READINGS_SCHEMA}"
)
_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "measurements": f"{RECORD_SCHEMA}, received_at timestamp_ntz",
    "thresholds": (
        "item_code bigint, item_name string, unit string, "
        "good double, normal double, bad double, very_bad double"
    ),
    "wind": (
        "wind_site string, measured_at timestamp_ntz, measurement_period string, "
        "average_wind_dir int, average_wind_speed int, max_wind_angle int, max_wind_speed int"
    ),
    "measurement_revisions": (
        f"revision_id bigint, issued_at timestamp_ntz, change_kind string, {RECORD_SCHEMA}"
    ),
    "fault_labels": (
        "label_id bigint, station bigint, measured_at timestamp_ntz, item string, faulty boolean"
    ),
    "districts": (
        "district_id bigint, district_name string, "
        "boundary array<struct<longitude: double, latitude: double>>"
    ),
    "measurement_lines": _LINES_SCHEMA,
    "wind_lines": _LINES_SCHEMA,
    "threshold_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, **options
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)
