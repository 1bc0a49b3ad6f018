"""Helpers for direct file I/O from tasks, for formats that Spark does not support."""

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from shelfcast.sources import files


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the session's filesystem scheme so that it resolves identically on every node."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a URI and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def task_attempt_stem() -> str:
    """Return a file stem that sorts by partition and is unique to this task attempt.

    Retried and speculative tasks therefore never overwrite each other's files. A manifest lists only
    the files of attempts that Spark accepted, and readers load only the files in the manifest.
    """
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
