"""Path utilities backed by the Spark session's Hadoop file systems (local, HDFS, S3, ...)."""

import re
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and with its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_temp_dir(spark: SparkSession) -> str:
    """Return the temporary directory of the default file system."""
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the non-hidden names in ``folder``, or nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match the glob ``pattern``, including hidden ones."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def get_folder_version(spark: SparkSession, folder: str) -> str | None:
    """Return a version token that changes whenever Spark writes under ``folder``.

    This relies on Spark never reusing a file name.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    name = (
        _find_any_file(file_system, hadoop_path)
        if file_system.exists(hadoop_path)
        else None
    )
    return (
        name and f"{name} {file_system.getContentSummary(hadoop_path).getFileCount()}"
    )


def _find_any_file(file_system, hadoop_path) -> str | None:
    entries = file_system.listStatusIterator(hadoop_path)
    folders = []
    while entries.hasNext():
        if (entry := entries.next()).isDirectory():
            folders.append(entry.getPath())
        elif not (name := entry.getPath().getName()).startswith(("_", ".")):
            return name
    return next(
        filter(None, (_find_any_file(file_system, folder) for folder in folders)), None
    )


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Split a :func:`qualify_path` result into a PyArrow file system and path for Python workers."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
