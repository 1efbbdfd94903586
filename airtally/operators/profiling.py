"""Column profiling and table previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.items import columns
from airtally.operators.cleaning import replace_sentinels_with_null, numeric_columns
from airtally.operators.grading import grade, mask_outliers
from airtally.operators.summaries import STATISTICS
from airtally.scale import Scale


def profile(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation and range per numeric column in one scan.

    NaNs are counted but excluded from the statistics. Values are unpivoted and aggregated with
    whole-stage codegen; a single wide aggregate has too many fields for it and takes twice as long.
    """
    numeric_cols = numeric_columns(df)
    cast_exprs = ", ".join(f"double(`{name}`)" for name in numeric_cols)
    unpivoted = df.selectExpr(f"posexplode(array({cast_exprs})) AS (place, value)")
    # Add one null per column so an empty input still yields rows. Nulls affect no statistic.
    null_rows = df.sparkSession.range(len(numeric_cols), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    return (
        unpivoted.union(null_rows)
        .withColumn("number", F.expr("nanvl(value, NULL)"))
        .groupBy("place")
        .agg(
            F.expr("count(value) AS non_null"),
            F.expr("count(value) - count(number) AS nans"),
            *(
                F.expr(template.format(item="number")).alias(name)
                for name, template in STATISTICS.items()
            ),
            F.expr("min(number) AS minimum"),
            F.expr("max(number) AS maximum"),
        )
        .select(F.get(F.lit(numeric_cols), "place").alias("column_name"), "*")
        .drop("place")
    )


def profile_stages(measurements: DataFrame, scale: Scale) -> DataFrame:
    """Profile the measurements at the ``cleaned`` and ``graded`` stages in one scan.

    Masking does not affect station or position, so these are profiled once and reported for both.
    """
    reading_cols = columns(items=scale)
    level_cols = columns("quality", scale)
    prefix = "unmasked_"
    with_unmasked = grade(replace_sentinels_with_null(measurements), scale).withColumns(
        {prefix + name: F.col(name) for name in reading_cols}
    )
    name = F.col("column_name")
    stages = (
        F.when(name.startswith(prefix), F.lit(["cleaned"]))
        .when(name.isin(*reading_cols, *level_cols), F.lit(["graded"]))
        .otherwise(F.lit(["cleaned", "graded"]))
    )
    return (
        profile(mask_outliers(with_unmasked, list(scale)))
        .select(F.explode(stages).alias("stage"), "*")
        .withColumn("column_name", F.replace(name, F.lit(prefix)))
    )


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first rows. Pass ``order_by`` (ascending, nulls last) for reproducible results."""
    if order_by:
        df = df.orderBy(*map(F.asc_nulls_last, order_by))
    return df.limit(num_rows)
