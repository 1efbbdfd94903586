"""Quality levels and their colours."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.scale import OFF_SCALE, VERY_BAD

CHANNELS = ("red", "green", "blue")

# The map colours of levels 0 to 3 as (red, green, blue): blue, green, amber, red.
PALETTE = ((0.0, 0.0, 1.0), (0.0, 0.8, 0.0), (1.0, 0.8, 0.0), (1.0, 0.0, 0.0))


def quality_level(value_col: str, bounds: Sequence[float | str]) -> Column:
    """Return the index of the first bound greater than the value in ``value_col``.

    Bounds are numbers or column names; NaN bounds are skipped. A value equal to a bound gets the
    worse level. NaN and values above all bounds map to ``OFF_SCALE``, and nulls stay null.
    """
    limits = [
        bound if isinstance(bound, str) else f"double('{bound}')" for bound in bounds
    ]
    when_clauses = " ".join(
        f"WHEN {value_col} < nanvl({limit}, NULL) THEN {level}"
        for level, limit in enumerate(limits)
    )
    return F.expr(
        f"CASE {when_clauses} WHEN {value_col} IS NOT NULL THEN {OFF_SCALE} END"
    )


def palette_colour(level: Column) -> dict[str, Column]:
    """Return a level's colour as one column per RGB channel; null for off-scale levels."""
    return {
        channel: F.get(F.lit(list(channel_values)), level)
        for channel, channel_values in zip(CHANNELS, zip(*PALETTE))
    }


def blended_colour(
    value: Column, level: Column, bounds: Sequence[str]
) -> dict[str, Column]:
    """Interpolate from a level's colour at its lower bound to the next level's at its upper bound.

    Level 0 starts at zero, and negative values are extrapolated. The last level has a fixed colour.
    """
    bin_edges = F.array(F.lit(0.0), *bounds)
    lower = F.get(bin_edges, level)
    upper = F.get(bin_edges, level + 1)
    weight = F.try_divide(upper - value, upper - lower)
    start_rgb = palette_colour(level)
    end_rgb = palette_colour(F.least(level + 1, F.lit(VERY_BAD)))
    return {
        name: end_rgb[name] + weight * (start_rgb[name] - end_rgb[name])
        for name in CHANNELS
    }
