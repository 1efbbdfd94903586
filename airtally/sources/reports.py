"""Read and write headerless CSV reports, the export format for charts and maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.sources.folders import publishing

# Spark's defaults would truncate timestamps to milliseconds and trim whitespace from strings.
_WRITE_OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    report: DataFrame, path: str, *, single_file: bool = True, header: bool = False
) -> None:
    """Write a CSV directory with nulls as empty fields, failing if ``path`` already exists.

    With ``single_file``, rows are sorted by all columns and written by a single task. This suits
    summaries; disable it for row-level extracts.
    """
    quoted_columns = ["`{}`".format(name.replace("`", "``")) for name in report.columns]
    with publishing(report.sparkSession, path) as staging_dir:
        df = (
            report.repartition(1).sortWithinPartitions(*quoted_columns)
            if single_file
            else report
        )
        df.write.options(**_WRITE_OPTIONS).csv(staging_dir, header=header)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str | Sequence[str]
) -> DataFrame:
    """Read a headerless report, assigning column names by position.

    If ``schema`` is a list of column names, the types are inferred in an extra pass over the data.
    """
    reader = spark.read.options(escape='"', mode="FAILFAST")
    if isinstance(schema, (StructType, str)):
        return reader.csv(path, schema=schema)
    return reader.csv(path, inferSchema=True).toDF(*schema)


def export_report(
    report: DataFrame, path: str, *, single_file: bool = True
) -> DataFrame:
    """Write a headerless report and read it back from the CSV files."""
    write_report(report, path, single_file=single_file)
    return read_report(report.sparkSession, path, report.schema)
