"""Files and folders on any file system that the Spark session can reach."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The Hadoop file system of ``path`` and the path as that file system knows it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _resolve(spark, path)
    return system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, target = _resolve(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its scheme and host."""
    system, target = _resolve(spark, path)
    return system.makeQualified(target).toUri().getPath()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``."""
    system, target = _resolve(spark, folder)
    return sorted(status.getPath().getName() for status in system.listStatus(target))


def write_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file, such as a run report, and return its path."""
    system, target = _resolve(spark, path)
    out = system.create(target, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file that this run has written."""
    system, path = _resolve(spark, source)
    if not system.rename(path, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this run has made."""
    system, target = _resolve(spark, path)
    system.delete(target, True)
