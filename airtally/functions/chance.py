"""Hash-based pseudorandom values that are deterministic across partitionings and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_exponential(*key_cols: Column | str) -> Column:
    """Return a positive standard exponential variate that depends only on ``key_cols``."""
    return -F.log(
        (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / float(2**52)
    )
