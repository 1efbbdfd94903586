"""Cleaning and normalization of text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_address(address: Column | str) -> Column:
    """Replace commas with semicolons so the address is safe to write to unquoted CSV."""
    return F.replace(address, F.lit(","), F.lit(";"))


def normalize_item_name(name: Column | str) -> Column:
    """Replace ``PM2.5`` with ``PM2_5`` so it can be used as a column name."""
    return F.replace(name, F.lit("PM2.5"), F.lit("PM2_5"))
