"""Directory utilities for the cluster's shared file system.

Output is written to a hidden staging directory and renamed on completion, so a restarted job can
treat any existing output directory as complete. Like streaming checkpoints, this requires a file
system with atomic renames. Nothing is ever overwritten or deleted.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate data that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique run directory path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/airtally/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options) -> DataFrame:
    """Write ``df`` under the checkpoint root with the given Parquet ``options`` and read it back.

    This truncates its lineage, survives executor loss and gives the planner accurate size stats.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "step")
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Count the components of the absolute path, stopping before the first with a glob wildcard."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    absolute_path = file_system.makeQualified(hadoop_path).toUri().getPath().rstrip("/")
    return re.split(r"[*?\[{]", f"{absolute_path}/")[0].count("/") - 1


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


def new_staging_folder(parent: str) -> str:
    """Return a unique hidden staging path under ``parent`` that can be published by renaming."""
    return posixpath.join(parent, "_staging", uuid.uuid4().hex)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Commit a completed staging directory by renaming it to ``target``."""
    require_path_absent(spark, target)
    file_system, target_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_filesystem_and_path(spark, staged)[1], target_path):
        raise OSError(f"could not rename {staged} to {target}")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory path and rename it to ``target`` if the block succeeds."""
    require_path_absent(spark, target)
    staging_dir = new_staging_folder(posixpath.dirname(target.rstrip("/")))
    yield staging_dir
    publish(spark, staging_dir, target)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically write ``df`` as a new Parquet table and read it back."""
    spark = df.sparkSession
    with publishing(spark, folder) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(folder)
