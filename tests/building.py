"""Helpers for building small test inputs and inspecting outputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.items import ITEMS
from airtally.scale import ItemScale
from airtally.sources.feeds import DEFAULT_THRESHOLDS
from airtally.sources.tables import SCHEMAS

SCALE = {
    item: ItemScale(*bounds, f"{name} in {unit}")
    for item, (_, name, unit, *bounds) in zip(ITEMS, DEFAULT_THRESHOLDS)
}


def make_timestamp(time):
    """Convert an ISO string or a number of hours since 2018-01-01 to a datetime."""
    if isinstance(time, str):
        return datetime.fromisoformat(time)
    if isinstance(time, (int, float)):
        return datetime(2018, 1, 1) + timedelta(hours=time)
    return time


def make_measurement(station, time, **fields):
    """Build a measurement record; ``received_at`` defaults to the measurement time."""
    return {
        "station": station,
        "measured_at": make_timestamp(time),
        "received_at": make_timestamp(time or 0),
        **fields,
    }


def make_wind_record(time, speed, direction=0, period="H"):
    """Build a wind record."""
    return {
        "measured_at": make_timestamp(time),
        "measurement_period": period,
        "average_wind_speed": speed,
        "average_wind_dir": direction,
    }


def make_revision(revision_id, issue_time, kind, station, time, **fields):
    """Build a revision of the measurement for the given station and time."""
    metadata = {
        "revision_id": revision_id,
        "issued_at": make_timestamp(issue_time),
        "change_kind": kind,
    }
    return {
        **metadata,
        "station": station,
        "measured_at": make_timestamp(time),
        **fields,
    }


def _arrow_table(schema, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, name_or_ddl, rows):
    """Create a DataFrame from dicts or tuples, given a known table name or a DDL schema."""
    schema = StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl))
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_data_folder(folder, **tables):
    """Write tables of dicts or tuples and the default thresholds to Parquet; return the folder."""
    for name, rows in {"thresholds": DEFAULT_THRESHOLDS, **tables}.items():
        table = _arrow_table(StructType.fromDDL(SCHEMAS[name]), rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def rows(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def write_lines(path, *lines):
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def fingerprint(folder):
    """Map each file under a folder to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
