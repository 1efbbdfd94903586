"""Restore CSV files from the line archive so that deliveries can be replayed through a loader.

The archive stores each delivered file as rows of ``file_name, line_no, line_text``. A file is
restored in numbered chunks, ``piece=<file name>.<number>``, so that very large files can be
written in parallel.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.folders import get_path_depth, publishing

LINES_PER_CHUNK = 250_000

_CHUNK_PATH_PATTERN = r"(?<![^/])piece=([^/]*)\.\d+/[^/]+$"


def _encode_chunk_name(file_name_col: str, index: Column) -> Column:
    """Build a chunk name from the percent-encoded file name and the zero-padded chunk index.

    ``~`` replaces ``%`` so that file systems and URIs do not escape the name again.
    """
    encoded = F.replace(F.url_encode(file_name_col), F.lit("*"), F.lit("%2A"))
    return F.concat_ws(
        ".", F.translate(encoded, "%", "~"), F.lpad(index.cast("string"), 9, "0")
    )


def source_file_name(spark: SparkSession, root: str) -> Column:
    """Return the scanned file's path relative to ``root``, mapping chunks to their original file.

    If ``root`` is the file itself, return its base name.
    """
    relative_pattern = (
        rf"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{0,{get_path_depth(spark, root)}}}/(.+)"
    )
    path = F.regexp_extract("_metadata.file_path", relative_pattern, 1)
    encoded_name = F.translate(F.regexp_extract(path, _CHUNK_PATH_PATTERN, 1), "~", "%")
    base_path = F.replace(
        F.regexp_replace(path, _CHUNK_PATH_PATTERN, ""), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(F.concat(base_path, encoded_name))


def restore_files(
    lines: DataFrame,
    header: Iterable[str],
    landing: str,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> str:
    """Restore archived files to the new directory ``landing`` and return its path.

    Line order and content are preserved. Chunks that do not contain line 1 get a header row built
    from the column names in ``header``.
    """
    chunk_name = _encode_chunk_name(
        "file_name", F.floor((F.col("line_no") - 1) / lines_per_chunk)
    )
    chunked = lines.select(chunk_name.alias("piece"), "line_no", "line_text")
    headerless = (
        chunked.groupBy("piece")
        .agg(F.min("line_no").alias("first"))
        .filter("first > 1")
    )
    headers = headerless.select("piece", F.lit(1), F.lit(",".join(header)))
    with publishing(lines.sparkSession, landing) as staging_dir:
        (
            chunked.union(headers)
            .repartition("piece")
            .sortWithinPartitions("piece", "line_no")
            .drop("line_no")
            .write.partitionBy("piece")
            .text(staging_dir)
        )
    return landing
