"""A three-step commit protocol for shard files written directly by tasks.

A task writes each file under a temporary name and renames it on completion. Spark's output
committer then writes the manifest, which lists the files from one successful attempt per task.
Finally, the staging directory is renamed to its final path. Readers only open files listed in the
manifest.

Tasks access the directory through ``pyarrow.fs``, so it must be on HDFS or a shared mount.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.shuffling import repartition_by_part
from airtally.sources.folders import make_folder, publishing


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so tasks and Spark resolve the same path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def new_shard_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty, hidden staging directory that is renamed to ``folder`` on success."""
    with publishing(spark, folder) as staging_dir:
        make_folder(spark, staging_dir)
        yield staging_dir


@contextmanager
def new_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` on success.

    All attempts of a task must write identical bytes, since any of them may commit the file.
    """
    file_system, folder = FileSystem.from_uri(uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    final_path = f"{folder}/{name}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    try:
        file_system.move(temp_path, final_path)
    except OSError:
        if not file_system.get_file_info(final_path).is_file:
            raise


def open_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file as a raw input stream, without decompression."""
    file_system, folder = FileSystem.from_uri(uri)
    return file_system.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def write_manifest(file_metadata: DataFrame, folder: str) -> None:
    """Trigger the tasks that write the shard files and save their metadata as the manifest."""
    file_metadata.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest of a committed directory, with one row per file."""
    return spark.read.schema(schema).parquet(f"{folder}/manifest")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition by ``part`` so that all files from a writer task go to one reader task."""
    return repartition_by_part(
        manifest, (manifest.agg(F.max("part")).first()[0] or 0) + 1
    )
