"""The air-quality scale: four bounds per item that classify its readings into five levels."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from airtally.functions.text import normalize_item_name
from airtally.items import ITEMS

GOOD, NORMAL, BAD, VERY_BAD, OFF_SCALE = LEVELS = range(5)

# The exclusive upper bounds of levels 0 to 3.
BOUND_NAMES = ("good", "normal", "bad", "very_bad")


class ItemScale(NamedTuple):
    """The level bounds and axis label (e.g. ``SO2 in ppm``) for one item."""

    good: float
    normal: float
    bad: float
    very_bad: float
    label: str = ""

    @property
    def bounds(self) -> tuple[float, float, float, float]:
        return self.good, self.normal, self.bad, self.very_bad


Scale = Mapping[str, ItemScale]


class ScaleError(ValueError):
    """Raised when an item's thresholds are missing, incomplete or duplicated."""


def collect_scale(
    thresholds: DataFrame, items: Sequence[str] = ITEMS, *, allow_missing: bool = False
) -> Scale:
    """Collect the bounds of ``items`` to the driver for use as literals in query plans.

    At most ``len(items) + 1`` rows are collected, regardless of table size: any extra row must be
    a duplicate item, which is an error.
    """
    item = normalize_item_name("item_name")
    rows = (
        thresholds.filter(item.isin(*items))
        .select(item.alias("item"), "item_name", "unit", *BOUND_NAMES)
        .take(len(items) + 1)
    )
    item_scales = {}
    for row in rows:
        bounds = [row[name] for name in BOUND_NAMES]
        if row["item"] in item_scales:
            raise ScaleError(f"{row['item']} has more than one set of bounds")
        if None in bounds:
            raise ScaleError(f"{row['item']} lacks one of its four bounds")
        item_scales[row["item"]] = ItemScale(
            *bounds, label=f"{row['item_name']} in {row['unit']}"
        )

    missing = [name for name in items if name not in item_scales]
    if missing and not allow_missing:
        raise ScaleError(f"no bounds for {', '.join(missing)}")
    return {name: item_scales[name] for name in items if name in item_scales}
