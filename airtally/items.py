"""The pollutants ("items") that stations measure, and their column names."""

from collections.abc import Iterable

ITEMS = ("SO2", "NO2", "O3", "CO", "PM10", "PM2_5")

# Sentinel that the network sends for a missing numeric value.
MISSING_CODE = -1


def column(item: str, suffix: str = "") -> str:
    """Return the name of an item's reading column (``pm10``) or derived column (``pm10_mean``)."""
    return f"{item.lower()}_{suffix}" if suffix else item.lower()


def columns(suffix: str = "", items: Iterable[str] = ITEMS) -> list[str]:
    """Return one column name per item, in item order."""
    return [column(item, suffix) for item in items]
