"""Merge-on-read tables with one current row per key, where write cost scales with the size of the change.

Only new or changed rows are appended, as a new ``revision``, and ``Table.read`` returns the latest
revision of each key. A partition is compacted only after it has accumulated many such writes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelfcast.operators.frames import (
    semi_join,
    union_by_name,
    compute_partition_count,
    anti_join,
)
from shelfcast.scratch import checkpoint
from shelfcast.sources.tables import (
    REVISION_COLUMN,
    UNPARTITIONED,
    Outputs,
    Table,
    count_rows_by_partition,
)

# A partition spread over more writes than this is compacted into one.
MAX_WRITES_PER_PARTITION = 64

# Target number of rows per task, counting both incoming and existing rows.
ROWS_PER_TASK = 1_000_000

# If existing rows outnumber incoming rows by more than this factor, prefilter them to the incoming keys.
_PREFILTER_RATIO = 10

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass
class KeyedTable(Table):
    """A table with a ``schema``, a ``period`` and a ``key``, which must determine the partition. Keys may be null."""

    key: tuple[str, ...] = ()
    max_writes: int = MAX_WRITES_PER_PARTITION

    def _file_schema(self) -> StructType:
        return StructType.fromDDL(self.schema).add(
            REVISION_COLUMN, "integer", metadata={"key": list(self.key)}
        )

    def _stamp(self, df: DataFrame, write_number: int) -> DataFrame:
        return df.select(
            "*",
            F.lit(write_number).alias(
                REVISION_COLUMN, metadata={"key": list(self.key)}
            ),
        )

    def _differing(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return anti_join(
            df.to(StructType.fromDDL(self.schema)), existing_df, *existing_df.columns
        )

    def _dates(self) -> list[str]:
        schema = StructType.fromDDL(self.schema)
        return [name for name in self.key if schema[name].dataType == DateType()]

    def _meet(self, updates_df: DataFrame) -> DataFrame:
        """Union the updates, given a null ``revision``, with at least all existing revisions of their keys.

        A single shuffle co-locates each key's rows in tasks of bounded size. If the key includes a date, rows
        are range-partitioned by it, so each task covers few table partitions and can write without another shuffle.
        """
        df = union_by_name([self.read([]), updates_df]).withColumn(
            REVISION_COLUMN, F.lit(None).cast("int")
        )
        partition_counts = count_rows_by_partition(df, self.period)
        n_rows = sum(partition_counts.values())
        if folders := self.folders({*partition_counts, UNPARTITIONED}):
            existing_df = self._load(
                self.spark.read.schema(self._file_schema()), folders
            )
            if (n_existing := existing_df.count()) > _PREFILTER_RATIO * n_rows:
                existing_df = semi_join(
                    existing_df, df.select(*self.key).distinct(), *self.key
                )
                n_existing = _PREFILTER_RATIO * n_rows
            df = union_by_name([df, existing_df])
            n_rows = n_rows + n_existing
        n_tasks = compute_partition_count(df, n_rows, ROWS_PER_TASK)
        if date_columns := self._dates():
            return df.repartitionByRange(
                n_tasks, *dict.fromkeys([*date_columns, *self.key])
            )
        return df.repartition(n_tasks, *self.key)

    def changes(self, updates_df: DataFrame, combine_fn: CombineFn) -> DataFrame:
        """Return the rows that ``merge`` would write: those that are new or changed after ``combine_fn``."""
        updates_df = checkpoint(
            combine_fn(union_by_name([self.read([]), updates_df])), "arrivals"
        )
        existing_df = semi_join(self.read_around(updates_df), updates_df, *self.key)
        return (
            self._differing(
                combine_fn(union_by_name([existing_df, updates_df])), existing_df
            )
            if self.periods()
            else updates_df
        )

    def merge(
        self, updates_df: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> "KeyedTable":
        """Merge updates into the table. ``combine_fn`` must reduce any mix of updates and its own output to one row per key."""
        return (
            self
            if self.has(label)
            else self.revise(self.changes(updates_df, combine_fn), label)
        )

    def accumulate(
        self, updates_df: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> "KeyedTable":
        """Single-shuffle ``merge`` for cases where every update changes its key's row, such as counters."""
        if self.has(label):
            return self
        key_window = Window.partitionBy(*self.key)
        is_update = F.isnull(REVISION_COLUMN)
        should_combine = is_update | (
            F.bool_or(is_update).over(key_window)
            & (F.col(REVISION_COLUMN) == F.max(REVISION_COLUMN).over(key_window))
        )
        df = (
            self._meet(updates_df)
            .withColumn(REVISION_COLUMN, should_combine)
            .filter(F.col(REVISION_COLUMN))
            .drop(REVISION_COLUMN)
        )
        return self.revise(combine_fn(df), label, gather=not self._dates())

    def supersede(
        self, updates_df: DataFrame, dedup_fn: CombineFn, label: str | None = None
    ) -> "KeyedTable":
        """Single-shuffle ``merge`` where ``dedup_fn`` keeps each key's highest-ranked row intact, like ``latest_per_key``.

        ``revision`` is the final tie-breaker and null ranks lowest, so an existing row is kept over an incoming duplicate.
        """
        if self.has(label):
            return self
        return self.revise(
            dedup_fn(self._meet(updates_df)).filter(F.isnull(REVISION_COLUMN)),
            label,
            gather=not self._dates(),
        )

    def upsert(self, df: DataFrame) -> "KeyedTable":
        """Insert or update rows by key. Idempotent: repeating an upsert writes no rows."""
        df = checkpoint(df.to(StructType.fromDDL(self.schema)), "revised-rows")
        row_struct = F.struct(*df.columns)
        is_changed = F.isnull(REVISION_COLUMN) & ~F.equal_null(
            row_struct,
            F.max_by(row_struct, REVISION_COLUMN).over(Window.partitionBy(*self.key)),
        )
        changed_df = (
            self._meet(df)
            .withColumn(REVISION_COLUMN, is_changed)
            .filter(F.col(REVISION_COLUMN))
        )
        return self.revise(changed_df, gather=not self._dates())

    def revise(
        self, df: DataFrame, label: str | None = None, gather: bool = True
    ) -> "KeyedTable":
        """Like ``upsert``, for rows known to be new or changed. ``gather=False`` skips the rebalance before writing."""
        self._write(df, "append", label, gather)
        if partitions_to_compact := [
            partition
            for partition, folders in self._current().items()
            if len(folders) > self.max_writes
        ]:
            self.replace_periods(self.read(partitions_to_compact))
        return self


def open_keyed_table(
    outputs: Outputs,
    name: str,
    schema: str,
    key: tuple[str, ...],
    period: Column | None = None,
) -> KeyedTable:
    """Open a keyed table in an output folder. Without a ``period``, all rows go in a single partition."""
    schema = outputs.source.with_ids(schema)
    if period is None:
        return KeyedTable(
            outputs.spark,
            outputs.path(name),
            schema,
            F.lit("all"),
            gather=False,
            key=key,
        )
    return KeyedTable(outputs.spark, outputs.path(name), schema, period, key=key)
