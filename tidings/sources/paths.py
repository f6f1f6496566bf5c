"""Looking up paths through Spark's file systems, so that shared stores work like local folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; access errors are raised."""
    files, where = _file_system(spark, path)
    return files.exists(where)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder ``path``, or none if there is no such folder."""
    files, where = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as a table of several part files is."""
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` and those above it."""
    files, where = _file_system(spark, path)
    files.mkdirs(where)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made."""
    files, where = _file_system(spark, path)
    files.delete(where, True)
