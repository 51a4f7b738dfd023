"""File and folder utilities that resolve the file system from the location's URI."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, with its scheme, as Spark formats it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names in a folder in descending order, fetching each name lazily."""
    file_system, glob_pattern = _resolve_hadoop_path(spark, f"{folder}/*")
    for status in reversed(file_system.globStatus(glob_pattern) or []):
        yield status.getPath().getName()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a location returned by `qualify_path`."""
    uri = quote(location, safe=":/@")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
