"""Binary file I/O for Spark tasks on storage shared by all executors.

Tasks access the files through Arrow, so a folder may be on a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.folders import Folder, resolve_arrow_location, escape_glob


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its full path. Raise if it exists and is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty.")
    folder.make()
    return folder.path


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``file`` and ``file_bytes`` for files under ``folder`` that match ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    files_df = reader.load(escape_glob(str(folder)))
    return files_df.select(
        F.col("path").alias("file"), F.col("length").alias("file_bytes")
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_arrow_location(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves a hidden temporary file that readers ignore; its retry reuses ``name``.
    """
    filesystem, path = resolve_arrow_location(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
