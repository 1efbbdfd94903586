"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text_column(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def id_column(name: str) -> Column:
    """Cast an id column to long, keeping its name."""
    return F.col(name).cast("long").alias(name)


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a comparison or grouping key."""
    return F.unhex(F.sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Each pass doubles the range an element covers, so n elements take O(n log n) steps.
    Appending to an array in a fold would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)
