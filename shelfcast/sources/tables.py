"""Output tables stored as zstd Parquet, with atomic writes so that an interrupted job cannot corrupt them.

Spark's overwrite modes delete the old files before the new ones are in place. Here every write goes
to a new numbered subfolder instead, and is committed once Spark creates its ``_SUCCESS`` marker::

    weekly_sales/00000001.overwrite/period=2019-06-10/part-...
    weekly_sales/00000001.overwrite/period=2019-06-17/part-...
    weekly_sales/00000002.replace.batch-7/period=2019-06-17/part-...

Nothing is ever deleted; ``Table.obsolete_paths`` lists what is safe to delete. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.frames import empty_dataframe, union_by_name, anti_join
from shelfcast.schemas import DEFAULT_SOURCE_FORMAT, SourceFormat
from shelfcast.scratch import new_scratch_path
from shelfcast.sources import files
from shelfcast.sources.delimited import SHEET_CSV_OPTIONS, SHEET_READ_OPTIONS

MAX_SPREADSHEET_ROWS = 1_048_576

# Placeholder partition name for unpartitioned tables.
UNPARTITIONED = ""

# Column holding each row's write number in ``sources.keyed`` tables. Its metadata lists the key columns.
REVISION_COLUMN = "revision"


class MissingTableError(FileNotFoundError):
    """Raised when a table has no committed write."""


def get_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def _format_partition_name(period: Column) -> Column:
    return F.coalesce(period.cast("string"), F.lit("undated"))


def get_partition_names(df: DataFrame, period: Column) -> set[str]:
    """Collect the distinct partition names in ``df``. Partitions are date-based, so the result is small."""
    return {
        name
        for (name,) in df.select(_format_partition_name(period)).distinct().collect()
    }


def count_rows_by_partition(df: DataFrame, period: Column) -> dict[str, int]:
    """Return the row count of each partition in ``df``, keyed by partition name."""
    return dict(df.groupBy(_format_partition_name(period)).count().collect())


@dataclass
class Table:
    """A file-backed table.

    With a ``schema``, rows are conformed to it and a table that was never written reads as empty.
    With a ``period`` as well (a partition expression such as the row's week), an update reads and
    rewrites only the affected partitions. Set ``gather=False`` if every write targets a single
    partition, to avoid the rebalance shuffle.

    A ``label`` acts as an idempotency key: a write is skipped if one with the same label has already
    been committed, which makes it safe to retry a batch or a chunk.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    period: Column | None = None
    gather: bool = True
    _contents: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )
    _written_schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False
    )

    def _attempts(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if re.match(r"\d+\.", name)
        ]

    def writes(self) -> list[str]:
        """Return the names of the committed writes, oldest first."""
        names = self._attempts()
        for name in set(names) - set(self._contents):
            entries = files.list_names(self.spark, f"{self.path}/{name}")
            if "_SUCCESS" in entries:
                self._contents[name] = [
                    entry for entry in entries if not entry.startswith(("_", "."))
                ]
        return [name for name in names if name in self._contents]

    def exists(self) -> bool:
        return bool(self.writes())

    def has(self, label: str | None) -> bool:
        return label is not None and any(
            name.endswith(f".{label}") for name in self.writes()
        )

    def _folders_of(self, write_name: str) -> dict[str, str]:
        folder = f"{self.path}/{write_name}"
        entries = self._contents[write_name]
        partition_folders = {
            entry.removeprefix("period="): f"{folder}/{entry}"
            for entry in entries
            if entry.startswith("period=")
        }
        return partition_folders or ({UNPARTITIONED: folder} if entries else {})

    def _current(self) -> dict[str, list[str]]:
        snapshot: dict[str, list[str]] = {}
        for write_name in self.writes():
            mode = write_name.split(".")[1]
            if mode == "overwrite":
                snapshot = {}
            for partition, folder in self._folders_of(write_name).items():
                snapshot[partition] = (
                    [*snapshot.get(partition, []), folder]
                    if mode == "append"
                    else [folder]
                )
        return snapshot

    def periods(self) -> set[str]:
        return set(self._current())

    def last_written_periods(self) -> set[str]:
        return set(self._folders_of(self.writes()[-1]))

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders that hold the current rows, optionally limited to ``partitions``.

        External tools can read them directly. If rows have a ``revision``, only the highest per key is current.
        """
        folder_groups = [
            folders
            for partition, folders in self._current().items()
            if partitions is None or partition in partitions
        ]
        return [folder for folders in folder_groups for folder in folders]

    def obsolete_paths(self, keep_labels: bool = True) -> list[str]:
        """Return the data paths superseded by later writes. ``_SUCCESS`` markers are kept to preserve the labels.

        A stream only ever replays its last batch. For streaming tables, pass ``keep_labels=False`` to list
        the entire folder of each superseded write, so the folder count stays small however long the stream runs.
        """
        active_folders = set(self.folders())
        write_names = self.writes()
        paths = []
        retained_writes = {
            *write_names[-1:],
            *[write_name for write_name in write_names if write_name.count(".") > 1][
                -1:
            ],
        }
        for write_name in write_names:
            folder = f"{self.path}/{write_name}"
            entries = [f"{folder}/{entry}" for entry in self._contents[write_name]]
            obsolete_entries = [
                entry for entry in entries if not {folder, entry} & active_folders
            ]
            paths += (
                obsolete_entries
                if keep_labels
                or obsolete_entries != entries
                or write_name in retained_writes
                else [folder]
            )
        return paths

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        folder_groups = [
            folders
            for partition, folders in self._current().items()
            if partitions is None or partition in partitions
        ]
        if not folder_groups and self.schema:
            return empty_dataframe(self.spark, self.schema)
        if not folder_groups:
            raise MissingTableError(f"{self.path} holds no finished table.")
        base_folders = [folders[0] for folders in folder_groups]
        delta_folders = [folder for folders in folder_groups for folder in folders[1:]]
        schema = (
            self._file_schema()
            or self._written_schemas.get(base_folders[0])
            or self._load(self.spark.read, base_folders).schema
        )
        reader = self.spark.read.schema(schema)
        if not (
            key := REVISION_COLUMN in schema.names
            and schema[REVISION_COLUMN].metadata.get("key")
        ):
            return self._load(reader, base_folders + delta_folders)
        # Keys are unique within a write, so each partition's base write, which holds most rows, needs no deduplication.
        df = self._load(reader, base_folders)
        if delta_folders:
            # Each key has few revisions. Unlike a whole-row aggregate, a window shuffles only the columns in use.
            delta_df = self._load(reader, delta_folders)
            next_revision = F.lead(REVISION_COLUMN).over(
                Window.partitionBy(*key).orderBy(REVISION_COLUMN)
            )
            latest_df = delta_df.withColumn(REVISION_COLUMN, next_revision).filter(
                F.isnull(REVISION_COLUMN)
            )
            df = union_by_name([anti_join(df, delta_df, *key), latest_df])
        return df.drop(REVISION_COLUMN)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, plus any unpartitioned data."""
        if self.period is None or not self.exists():
            return self.read()
        return self.read(get_partition_names(df, self.period) | {UNPARTITIONED})

    def overwrite(self, df: DataFrame, label: str | None = None) -> "Table":
        return self._write(df, "overwrite", label)

    def append(self, df: DataFrame, label: str | None = None) -> "Table":
        return self._write(df, "append", label)

    def append_new(self, df: DataFrame, *key: str) -> "Table":
        """Append only the rows whose key is not in the table yet. Rows with the same key must share a partition."""
        new_df = anti_join(df, self.read_around(df).select(*key).distinct(), *key)
        # Spark writes a file even for an empty DataFrame, unless the write is partitioned.
        return (
            self
            if self.period is None and self.exists() and new_df.isEmpty()
            else self.append(new_df)
        )

    def replace_periods(self, df: DataFrame, label: str | None = None) -> "Table":
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        return self._write(df, "replace", label)

    def compact(self) -> "Table":
        """Compact the current rows into a single write, making all earlier data obsolete."""
        if self.period is None and self.periods() - {UNPARTITIONED}:
            raise ValueError(
                f"{self.path} is kept by period; compact it through the job's own Table object."
            )
        return self.overwrite(self.read())

    def _write(
        self, df: DataFrame, mode: str, label: str | None, gather: bool = True
    ) -> "Table":
        if self.has(label):
            return self
        write_number = 1 + max(
            (int(name.split(".")[0]) for name in self._attempts()), default=0
        )
        if self.schema:
            df = self._stamp(df.to(StructType.fromDDL(self.schema)), write_number)
        if self.period is None:
            writer = df.write
        else:
            partitioned_df = df.withColumn(
                "period", _format_partition_name(self.period)
            )
            # Rebalancing writes a small partition as one file and splits a large one across several tasks.
            partitioned_df = (
                partitioned_df.hint("rebalance", "period")
                if self.gather and gather
                else partitioned_df
            )
            writer = partitioned_df.write.partitionBy("period")
        folder = f"{self.path}/{write_number:08d}.{mode}" + (
            f".{label}" if label else ""
        )
        self._save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True),
            folder,
        )
        self._written_schemas[folder] = df.schema
        return self

    def _file_schema(self) -> StructType | None:
        return StructType.fromDDL(self.schema) if self.schema else None

    def _stamp(self, df: DataFrame, write_number: int) -> DataFrame:
        return df

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder, compression="zstd")

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders, recursiveFileLookup=True)


@dataclass
class SpreadsheetTable(Table):
    """A table stored as UTF-8 CSV files, each with a header and within the spreadsheet row limit."""

    max_lines: int = MAX_SPREADSHEET_ROWS

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**SHEET_CSV_OPTIONS, maxRecordsPerFile=self.max_lines - 1).csv(
            folder
        )

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.options(**SHEET_READ_OPTIONS).csv(folders)


class Outputs:
    """A job's output folder, which defaults to a new folder under the shared scratch folder.

    Store and SKU ID columns in the table schemas use the types defined by ``source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        source: SourceFormat = DEFAULT_SOURCE_FORMAT,
    ):
        self.spark = spark
        self.source = source
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str | None = None, period: Column | None = None
    ) -> Table:
        return Table(
            self.spark, self.path(name), schema and self.source.with_ids(schema), period
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name, get_schema_ddl(df)).overwrite(df).read()

    def store_sheet(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``store``, but write CSV files for planners, clustered by store and sorted by SKU."""
        sorted_df = df.hint("rebalance", "store_id").sortWithinPartitions(
            "store_id", "sku_id"
        )
        return (
            SpreadsheetTable(self.spark, self.path(name), get_schema_ddl(df))
            .overwrite(sorted_df)
            .read()
        )
