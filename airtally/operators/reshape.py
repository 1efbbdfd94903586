"""Helpers for applying SQL expression templates to every item.

Readings stay in wide format for as long as possible, so a row is hashed, sorted and shuffled
once instead of six times. The helpers take Spark SQL templates in which ``{item}`` is a placeholder
for an item's reading column, such as ``avg({item})`` or ``max({item}_quality)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from airtally.items import ITEMS, column


def per_item(items: Sequence[str] = ITEMS, **templates: str) -> list[Column]:
    """Build an ``<item>_<name>`` column for each named template and item."""
    return [
        F.expr(f"{template.format(item=column(item))} AS {column(item, name)}")
        for name, template in templates.items()
        for item in items
    ]


def window_per_item(
    df: DataFrame, window: WindowSpec, items: Sequence[str] = ITEMS, **templates: str
) -> DataFrame:
    """Add an ``<item>_<name>`` column for each named window function and item."""
    return df.withColumns(
        {
            column(item, name): F.expr(template.format(item=column(item))).over(window)
            for name, template in templates.items()
            for item in items
        }
    )


def unpivot_items(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    items: Sequence[str] = ITEMS,
    **templates: str,
) -> DataFrame:
    """Unpivot each row to one per item, with ``item``, ``id_cols`` and a column per template."""

    def build_item_struct(item: str) -> str:
        fields = (
            f"{template.format(item=column(item))} AS {name}"
            for name, template in templates.items()
        )
        return f"struct('{item}' AS item, {', '.join(fields)})"

    long_df = df.select(
        *id_cols, F.expr(f"inline(array({', '.join(map(build_item_struct, items))}))")
    )
    return long_df.selectExpr("item", "* EXCEPT (item)")


def aggregate_by_item(
    df: DataFrame,
    keys: Sequence[Column | str],
    items: Sequence[str] = ITEMS,
    **templates: str,
) -> DataFrame:
    """Aggregate all items in one pass and return one row per item and group."""
    wide_df = df.groupBy(*keys).agg(*per_item(items, **templates))
    result_templates = {name: f"{{item}}_{name}" for name in templates}
    return unpivot_items(
        wide_df, wide_df.columns[: len(keys)], items, **result_templates
    )
