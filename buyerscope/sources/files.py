"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, name: str) -> str:
    """Join a folder path and an entry name. Works for URIs, which ``pathlib`` would mangle."""
    return f"{str(folder).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return bool(_glob(spark, escape_glob(path)))


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.getParent().getName()
        for marker in _glob(spark, join_path(escape_glob(parent), "*/_SUCCESS"))
    )


def partition_values(table: DataFrame, column: str) -> list[str]:
    """Return a partition column's sorted distinct values as they appear in the file paths, without opening files."""
    return sorted(
        {re.findall(f"/{column}=([^/]*)/", path)[-1] for path in table.inputFiles()}
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it recursively on exit."""
    folder = join_path(parent, f"buyerscope-{uuid.uuid4().hex}")
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _glob(spark: SparkSession, pattern: str) -> list:
    """Return matching Hadoop paths. PySpark has no file listing API, and its readers skip names starting with '_'."""
    file_system, path = _resolve(spark, pattern)
    return [status.getPath() for status in file_system.globStatus(path) or ()]


def _resolve(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
