"""Grading readings against the quality scale and masking off-scale values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.levels import quality_level
from airtally.items import ITEMS, column, columns
from airtally.operators.cleaning import (
    clean_measurements,
    replace_sentinels_with_null,
    filter_known_station,
)
from airtally.operators.reshape import aggregate_by_item, unpivot_items
from airtally.scale import BAD, OFF_SCALE, VERY_BAD, ItemScale, Scale

# Per-item predicate templates: a valid reading graded bad or very bad, and an off-scale reading.
IS_BAD = f"{{item}}_quality IN ({BAD}, {VERY_BAD})"
IS_OFF_SCALE = f"{{item}}_quality = {OFF_SCALE}"


def grade(cleaned: DataFrame, scale: Scale, suffix: str = "quality") -> DataFrame:
    """Add an ``<item>_<suffix>`` column with the quality level of each item in the scale."""
    dtypes, level_cols = dict(cleaned.dtypes), {}
    for item in scale:
        bounds = scale[item].bounds
        if dtypes.get(column(item)) == "float":
            # As a 32-bit float, 0.02 is less than the double 0.02 and would miss its threshold.
            bounds = np.float32(bounds).tolist()
        level_cols[column(item, suffix)] = quality_level(column(item), bounds)
    return cleaned.withColumns(level_cols)


def mask_outliers(unmasked: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Treat off-scale readings as errors and set them to null, keeping their quality level."""
    mask_template = f"IF({IS_OFF_SCALE}, NULL, {{item}})"
    return unmasked.withColumns(
        {name: F.expr(mask_template.format(item=name)) for name in columns(items=items)}
    )


def grade_and_mask(measurements: DataFrame, scale: Scale) -> DataFrame:
    """Clean, grade and mask raw measurements to build the base table for all reports."""
    return mask_outliers(grade(clean_measurements(measurements), scale), list(scale))


def attach_thresholds(df: DataFrame, scale: Scale) -> DataFrame:
    """Add the four thresholds and ``label`` of each row's ``item``; null if not in the scale."""
    item_index = F.array_position(F.lit(list(scale)), F.col("item")).cast("int") - 1
    return df.withColumns(
        {
            name: F.get(F.lit(list(values)), item_index)
            for name, values in zip(ItemScale._fields, zip(*scale.values()))
        }
    )


def _unpivot_readings(records: DataFrame, items: Sequence[str]) -> DataFrame:
    item_cols = {
        column(item, suffix) for item in (*ITEMS, *items) for suffix in ("", "quality")
    }
    id_cols = [name for name in records.columns if name not in item_cols]
    return unpivot_items(
        records, id_cols, items, value="{item}", level="{item}_quality"
    )


def valid_readings(graded: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Unpivot to one row per valid reading: ``item``, non-item columns, ``value`` and ``level``."""
    return _unpivot_readings(graded, items).filter(
        "value IS NOT NULL AND level IS NOT NULL"
    )


def readings_at_levels(
    records: DataFrame, levels: Sequence[int], items: Sequence[str] = ITEMS
) -> DataFrame:
    """Return one row per reading at any of ``levels``, with the schema of ``valid_readings``."""
    return _unpivot_readings(records, items).filter(F.col("level").isin(*levels))


def extreme_readings(unmasked: DataFrame, items: Sequence[str] = ITEMS) -> DataFrame:
    """Return off-scale readings for review. Must be called before masking."""
    return readings_at_levels(unmasked, [OFF_SCALE], items).drop("level")


def masking_effect(unmasked: DataFrame) -> DataFrame:
    """Compute the mean per station and item, with and without off-scale readings."""
    return aggregate_by_item(
        filter_known_station(unmasked),
        ["station"],
        readings="count({item})",
        masked=f"count_if({IS_OFF_SCALE})",
        mean_before="avg(nanvl({item}, NULL))",
        mean_after=f"avg(IF({IS_OFF_SCALE}, NULL, {{item}}))",
    ).filter("readings > 0")


def compare_scales(
    measurements: DataFrame, present: Scale, proposed: Scale
) -> DataFrame:
    """Count readings per item by their levels under the present and proposed scales.

    ``new_level`` is null for items missing from the proposed scale.
    """
    null_defaults = {column(item, "new"): F.lit(None).cast("int") for item in present}
    graded = grade(
        replace_sentinels_with_null(measurements), present, "old"
    ).withColumns(null_defaults)
    transition_counts = (
        unpivot_items(
            grade(graded, proposed, "new"),
            [],
            list(present),
            old_level="{item}_old",
            new_level="{item}_new",
        )
        .groupBy("item", "old_level", "new_level")
        .agg(F.count("*").alias("readings"))
        .filter("old_level IS NOT NULL")
    )
    total = F.sum("readings").over(Window.partitionBy("item"))
    return transition_counts.withColumn("share", F.col("readings") / total)
