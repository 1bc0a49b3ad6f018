"""Helpers for listing folders and reading small files through the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_file_metadata(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the name, size and modification time of data files at a path or glob, without opening them."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    pending = list(file_system.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = file_system.listStatus(status.getPath())
            pending += [
                child
                for child in children
                if not child.getPath().getName().startswith(("_", "."))
            ]
        else:
            yield status.getPath().getName(), status.getLen(), status.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file, into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8-sig")
