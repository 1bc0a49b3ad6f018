"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a job that reads one never has to repeat the work behind it.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files


@dataclass
class _ScratchScope:
    paths: list[str] = field(default_factory=list)
    checkpoints: list[tuple[DataFrame, DataFrame]] = field(default_factory=list)


_current_scope: ContextVar[_ScratchScope] = ContextVar("scratch_scope")


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfcast-", ignore_cleanup_errors=True)


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{_create_local_temp_dir().name}"
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, registered for cleanup if a scratch scope is active."""
    path = f"{_get_shared_scratch_dir(spark)}/shelfcast-{prefix}-{uuid.uuid4().hex}"
    _current_scope.get(_ScratchScope()).paths.append(path)
    return path


def checkpoint(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    Unlike ``DataFrame.checkpoint``, this allows column pruning downstream and gives Spark accurate
    size statistics for deciding whether to broadcast the result.
    """
    checkpoints = _current_scope.get(_ScratchScope()).checkpoints
    for source_df, checkpointed_df in checkpoints:
        if source_df.columns == df.columns and source_df.sameSemantics(df):
            return checkpointed_df
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    checkpoints.append((df, checkpointed_df))
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Reuse intermediate tables within a ``with`` block and delete them on exit.

    A table needed by several jobs in the block is computed once, so their inputs must not change during
    the block. Only directories created in the block are deleted; DataFrames that read them become invalid.
    """
    scope = _ScratchScope()
    token = _current_scope.set(scope)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for path in scope.paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
