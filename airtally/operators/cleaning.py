"""Row-level cleaning and filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from airtally.functions.clock import calendar
from airtally.functions.text import clean_address, normalize_item_name
from airtally.items import MISSING_CODE


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def replace_sentinels_with_null(
    df: DataFrame, sentinel: float = MISSING_CODE, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``sentinel`` with null in the ``subset`` columns (default: all numeric columns)."""
    if subset is None:
        subset = numeric_columns(df)
    return df.withColumns(
        {name: F.expr(f"IF(`{name}` = {sentinel}, NULL, `{name}`)") for name in subset}
    )


def clean_measurements(measurements: DataFrame) -> DataFrame:
    """Replace missing-value sentinels with null and remove commas from ``address``, if present."""
    cleaned = replace_sentinels_with_null(measurements)
    if "address" not in measurements.columns:
        return cleaned
    return cleaned.withColumn("address", clean_address("address"))


def normalize_item_names(thresholds: DataFrame) -> DataFrame:
    """Normalise ``item_name`` to match the reading column names."""
    return thresholds.withColumn("item_name", normalize_item_name("item_name"))


def filter_known_station(df: DataFrame) -> DataFrame:
    """Keep the records whose station is neither null nor the missing-value sentinel."""
    return df.filter(f"station != {MISSING_CODE}")


def filter_known_time(df: DataFrame) -> DataFrame:
    """Keep the records with a non-null ``measured_at``."""
    return df.filter("measured_at IS NOT NULL")


def filter_known_station_and_time(df: DataFrame) -> DataFrame:
    """Keep the records with both a known station and a known timestamp."""
    return filter_known_time(filter_known_station(df))


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one calendar year, using a range predicate that can be pushed down to the scan."""
    return df.filter(
        f"measured_at >= TIMESTAMP_NTZ '{year:04d}-01-01' "
        f"AND measured_at < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar ``year``, ISO ``week``, ``day`` of the year and ``hour``."""
    return df.select("*", *calendar("year", "week", "day", "hour"))
