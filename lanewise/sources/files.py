"""Looking at folders in any store that Spark can reach."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system, path object) of ``path``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = file_system(spark, path)
    return files.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    files, target = file_system(spark, path)
    files.mkdirs(target)


def partitions(spark: SparkSession, path: str, depth: int = 1) -> dict[str, tuple[str, frozenset[str]]]:
    """For each folder ``depth`` partition columns below ``path``: the first column's value and the data files."""
    files, target = file_system(spark, path)
    found = {}
    level = [(str(target), None)] if files.exists(target) else []
    for _ in range(depth):
        level = [(s.getPath().toString(), value or unquote(s.getPath().getName().partition("=")[2]))
                 for folder, value in level for s in files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
                 if s.isDirectory() and "=" in s.getPath().getName()]
    for folder, value in level:
        inside = files.listStatus(spark._jvm.org.apache.hadoop.fs.Path(folder))
        found[folder] = value, frozenset(s.getPath().getName() for s in inside)
    return found
