"""Look into folders on any file system that Spark reaches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    system, target = _opened(spark, path)
    return system.exists(target)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if there is no such folder."""
    system, target = _opened(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(target)) if system.exists(target) else []


def _below(spark: SparkSession, path: str) -> Iterator:
    """The status of every file at or below ``path``."""
    system, target = _opened(spark, path)
    files = system.listFiles(target, True) if system.exists(target) else None
    while files and files.hasNext():
        yield files.next()


def files_below(spark: SparkSession, folder: str) -> Iterator[str]:
    """Names of all files in ``folder`` and its folders."""
    return (entry.getPath().getName() for entry in _below(spark, folder))


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name for the present state of the files at or below ``path``, from their names, sizes and times of change."""
    entries = sorted(f"{e.getPath()}|{e.getLen()}|{e.getModificationTime()}" for e in _below(spark, path))
    return hashlib.sha256("\n".join(entries).encode()).hexdigest()[:16]


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a file or folder its final name, which must be free. Folders above it are made."""
    system, source = _opened(spark, path)
    target = _opened(spark, to)[1]
    system.mkdirs(target.getParent())
    if system.exists(target) or not system.rename(source, target):
        raise OSError(f"can't rename {path} to {to}")
