"""Load raw CSV files into typed tables and quarantine malformed lines."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.items import ITEMS
from airtally.operators.cleaning import clean_measurements, normalize_item_names
from airtally.operators.wind import IS_HOURLY
from airtally.scale import BOUND_NAMES, Scale, collect_scale
from airtally.sources.feeds import (
    MEASUREMENT_FEED,
    THRESHOLD_FEED,
    WIND_FEED,
    Feed,
    parse_records,
    scan_files,
)
from airtally.sources.folders import exists, publishing, write_table
from airtally.sources.reports import write_report

QUARANTINE_COLUMNS = ("file_name", "line_text", "reason")


class LoadResult(NamedTuple):
    """The output of a load: typed ``records``, and malformed lines in ``quarantine``."""

    records: DataFrame
    quarantine: DataFrame


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add the ``outcome`` partition column, so one write separates loaded and quarantined lines."""
    return parsed.drop("place").withColumn(
        "outcome", F.expr("nvl2(reason, 'quarantined', 'loaded')")
    )


def split_by_outcome(df: DataFrame) -> LoadResult:
    """Split a table partitioned by ``outcome`` into loaded records and quarantined lines."""
    return LoadResult(
        df.filter("outcome = 'loaded'").drop("outcome", *QUARANTINE_COLUMNS),
        df.filter("outcome = 'quarantined'").select(*QUARANTINE_COLUMNS),
    )


def _store(parsed: DataFrame, folder: str, resume: bool) -> LoadResult:
    spark = parsed.sparkSession
    lines = with_outcome(parsed).withColumn(
        "file_name", F.expr("nvl2(reason, file_name, NULL)")
    )
    if not (resume and exists(spark, folder)):
        with publishing(spark, folder) as staging_dir:
            lines.write.partitionBy("outcome").parquet(staging_dir)
    return split_by_outcome(spark.read.schema(lines.schema).parquet(folder))


def load_measurements(
    spark: SparkSession, path: str, folder: str, *, resume: bool = False
) -> LoadResult:
    """Clean the measurement files under ``path`` and write the records to a new ``folder``.

    With ``resume``, the output of a previously completed load is reused instead of raising.
    """
    return _store(
        clean_measurements(scan_files(spark, path, MEASUREMENT_FEED)), folder, resume
    )


def load_hourly_wind(
    spark: SparkSession, path: str, folder: str, *, resume: bool = False
) -> LoadResult:
    """Load hourly wind records like ``load_measurements``, but without cleaning the values."""
    parsed = scan_files(spark, path, WIND_FEED).drop("wind_site")
    return _store(parsed.filter(f"{IS_HOURLY} OR reason IS NOT NULL"), folder, resume)


def deduplicate_thresholds(lines: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate valid threshold lines, keeping the first per file and item by ``order_col``.

    ``definitions`` is the line count before deduplication, and ``ascending`` indicates whether
    the bounds are strictly increasing and therefore form a valid scale.
    """
    value_cols = ["item_code", "unit", *BOUND_NAMES]
    return (
        normalize_item_names(lines)
        .groupBy("file_name", "item_name")
        .agg(
            F.min_by(F.struct(*value_cols), order_col).alias("first"),
            F.count("*").alias("definitions"),
        )
        .select("file_name", "item_name", "first.*", "definitions")
        # NaN sorts above every number, so only the last bound needs an explicit NaN check.
        .withColumn(
            "ascending",
            F.expr(
                "good < normal AND normal < bad AND bad < very_bad AND NOT isnan(very_bad)"
            ),
        )
    )


def _scan_thresholds(spark: SparkSession, path: str) -> DataFrame:
    origin = F.struct("file_name", "place")
    return scan_files(spark, path, THRESHOLD_FEED).withColumn("origin", origin)


def load_thresholds(
    spark: SparkSession, path: str, folder: str, *, resume: bool = False
) -> LoadResult:
    """Store the threshold files under ``path``; return records via ``deduplicate_thresholds``."""
    lines, quarantine = _store(_scan_thresholds(spark, path), folder, resume)
    return LoadResult(
        deduplicate_thresholds(lines.select("*", "origin.file_name"), "origin"),
        quarantine,
    )


def read_scale_file(spark: SparkSession, path: str) -> Scale:
    """Read a scale from a threshold file, using the first well-formed line for each item."""
    lines = _scan_thresholds(spark, path).filter("reason IS NULL")
    return collect_scale(deduplicate_thresholds(lines, "origin"))


def missing_items(
    files: DataFrame, definitions: DataFrame, items: Sequence[str] = ITEMS
) -> DataFrame:
    """Return a (``file_name``, ``item_name``) row for each item that a file does not define."""
    expected = files.select(
        "file_name", F.explode(F.lit(list(items))).alias("item_name")
    )
    return expected.distinct().join(
        definitions, ["file_name", "item_name"], "left_anti"
    )


def validate_archive(archives: Mapping[Feed, DataFrame], folder: str) -> DataFrame:
    """Validate the archived lines and return the malformed ones, read back from storage.

    Writes malformed lines to ``<folder>/quarantine``, and per-file counts of accepted and
    rejected lines to ``<folder>/file_counts``.
    """
    malformed_dfs, line_dfs = [], []
    for feed, lines in archives.items():
        lines = lines.select(
            F.lit(feed.name).alias("feed"), "file_name", "line_no", "line_text"
        )
        parsed = parse_records(lines.filter("line_no > 1"), feed)
        malformed_dfs.append(
            parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason")
        )
        line_dfs.append(lines.drop("line_text"))
    quarantine = write_table(
        reduce(DataFrame.union, malformed_dfs), f"{folder}/quarantine"
    )

    counts = (
        reduce(DataFrame.union, line_dfs)
        .unionByName(
            quarantine.select("feed", "file_name", "reason"), allowMissingColumns=True
        )
        .groupBy("feed", "file_name")
        .agg(
            F.expr("count_if(line_no > 1) - count(reason) AS accepted"),
            F.expr("count(reason) AS rejected"),
        )
    )
    write_report(counts, f"{folder}/file_counts", single_file=False, header=True)
    return quarantine
