"""A Spark data source for WARC files, with one row per record.

Files, or splits of large files, are packed into partitions by size. Filters on header columns are
pushed down to the scan, which parses each record's headers first and skips the payload unless the
record matches.

Each write appends data files, then commits a manifest listing them and the record types they contain.
In a directory with manifests, only listed files are read, so output from failed tasks and jobs is never
visible, and files with no matching record type are pruned. In other directories, all WARC files are read.
"""

import json
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.batches import SLICE_BYTES, slices
from shelfcast.llm.storage import task_attempt_stem, qualify_uri, resolve_filesystem
from shelfcast.llm.warc_format import (
    CORRUPTION_ERRORS,
    HEADER_COLUMNS,
    MalformedWarcError,
    format_record,
    gzip_member,
    open_range,
    read_records,
)

_SCALAR_COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "http_status": "int",
    "payload_bytes": "bigint",
}
COLUMNS = _SCALAR_COLUMNS | {
    "headers": "map<string,string>",
    "http_headers": "map<string,string>",
    "payload": "binary",
}

# Writers roll over to a new file at this size, and readers use it as the target partition size.
FILE_BYTES = 128 << 20
GZIP_LEVEL = 3

_MANIFEST_PREFIX = "_manifest-"
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)


def _unwrap_negations(condition: datasource.Filter) -> datasource.Filter:
    return (
        _unwrap_negations(condition.child)
        if isinstance(condition, datasource.Not)
        else condition
    )


def _is_header_filter(condition: datasource.Filter) -> bool:
    leaf_filter = _unwrap_negations(condition)
    return (
        isinstance(leaf_filter, (*_COMPARISONS, *_NULL_TESTS))
        and ".".join(leaf_filter.attribute) in _SCALAR_COLUMNS
    )


def _evaluate_filter(condition: datasource.Filter, record: dict) -> bool | None:
    """Evaluate a filter against a record using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_TESTS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


@dataclass
class _WarcFile:
    name: str
    size: int
    record_types: list[str | None] | None = None


@dataclass
class _FileSplit:
    file: _WarcFile
    start: int
    stop: int


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    files: list[_WarcFile]


def _list_files(uri: str) -> list[_WarcFile]:
    """List the WARC files at ``uri``, with each ``name`` set to the full path."""
    file_system, path = resolve_filesystem(uri)
    if (file_info := file_system.get_file_info(path)).is_file:
        return [_WarcFile(path, file_info.size)]
    entries = [
        entry
        for entry in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
    ]
    files, manifest_folders = [], set()
    for manifest in (
        entry for entry in entries if entry.base_name.startswith(_MANIFEST_PREFIX)
    ):
        folder = manifest.path.rpartition("/")[0]
        manifest_folders.add(folder)
        with file_system.open_input_stream(manifest.path) as stream:
            files += [
                _WarcFile(**file | {"name": f"{folder}/{file['name']}"})
                for file in json.loads(stream.read())
            ]
    for entry in entries:
        if (
            entry.path.endswith((".warc", ".warc.gz"))
            and entry.path.rpartition("/")[0] not in manifest_folders
        ):
            files.append(_WarcFile(entry.path, entry.size))
    return sorted(files, key=lambda file: file.name)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.uri = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", FILE_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.split_bytes = int(options.get("splitBytes", 0))
        self.schema = to_arrow_schema(schema)
        self.conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def _may_match(self, file: _WarcFile) -> bool:
        type_filters = [
            condition
            for condition in self.conditions
            if _unwrap_negations(condition).attribute == ("record_type",)
        ]
        return file.record_types is None or any(
            all(
                _evaluate_filter(condition, {"record_type": record_type})
                for condition in type_filters
            )
            for record_type in file.record_types
        )

    def _ranges(self, file: _WarcFile) -> list[_FileSplit]:
        split_size = self.split_bytes if self.split_bytes > 0 else file.size + 1
        return [
            _FileSplit(file, start, min(start + split_size, file.size))
            for start in range(0, file.size, split_size)
        ]

    def partitions(self) -> Sequence[datasource.InputPartition]:
        splits = [
            split
            for file in _list_files(self.uri)
            if self._may_match(file)
            for split in self._ranges(file)
        ]
        sizes = np.array([split.stop - split.start for split in splits], np.int64)
        target_bytes = min(self.partition_bytes, sizes.sum() // self.min_partitions + 1)
        groups = [splits[group] for group in slices(sizes, target_bytes)]
        return [datasource.InputPartition(group) for group in groups or [[]]]

    def _wanted(self, record: dict) -> bool:
        return all(_evaluate_filter(condition, record) for condition in self.conditions)

    def _records(self, split: _FileSplit) -> Iterator[dict]:
        with resolve_filesystem(self.uri)[0].open_input_file(split.file.name) as file:
            try:
                stream = open_range(file, split.file.size, split.start, split.stop)
                yield from read_records(
                    stream, self._wanted, "payload" in self.schema.names
                )
            except CORRUPTION_ERRORS as error:
                raise MalformedWarcError(
                    f"{split.file.name}, from byte {split.start}: {error}"
                ) from error

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            rows.append(record)
            batch_bytes += len(record.get("payload", b"")) + 1024
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.uri = options["path"]
        self.file_bytes = int(options.get("fileBytes", FILE_BYTES))
        self.gzip_level = int(options.get("gzipLevel", GZIP_LEVEL))
        # Commit an empty manifest up front so that readers ignore unlisted files even if this write never completes.
        self.commit([])

    def _write_file(self, name: str, records: Iterator[dict]) -> _WarcFile:
        file_system, folder = resolve_filesystem(self.uri)
        bytes_written, record_types = 0, set()
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=1 << 20
        ) as file:
            for record in records:
                data = format_record(record)
                bytes_written += file.write(
                    gzip_member(data, self.gzip_level) if self.gzip_level else data
                )
                record_types.add(record.get("record_type"))
                if bytes_written >= self.file_bytes:
                    break
        return _WarcFile(name, bytes_written, list(record_types))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (record for chunk in chunks for record in chunk.to_pylist())
        stem = task_attempt_stem()
        suffix = ".warc.gz" if self.gzip_level else ".warc"
        file_names = (f"{stem}-{file_index:05d}{suffix}" for file_index in count())
        return _WarcCommitMessage(
            [
                self._write_file(next(file_names), chain([first], records))
                for first in records
            ]
        )

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        file_system, folder = resolve_filesystem(self.uri)
        file_system.create_dir(folder)
        manifest_name = f"{_MANIFEST_PREFIX}{uuid.uuid4().hex}.json"
        with file_system.open_output_stream(f"{folder}/.{manifest_name}") as stream:
            stream.write(
                json.dumps(
                    [vars(file) for message in messages for file in message.files]
                ).encode()
            )
        file_system.move(f"{folder}/.{manifest_name}", f"{folder}/{manifest_name}")


class WarcDataSource(datasource.DataSource):
    """The ``warc`` data source. Read it with ``read_warc``, which isolates pushed-down filters between queries."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in COLUMNS.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "WARC files are only ever added to a folder; write with mode 'append'."
            )
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] = tuple(COLUMNS),
    partition_bytes: int = FILE_BYTES,
    split_bytes: int = 0,
) -> DataFrame:
    """Read the records matching ``where`` from a WARC file, or recursively from a directory.

    Payloads are read only if ``columns`` or ``where`` references ``payload``. Missing headers are
    null, and keys in the header maps are lowercase. A corrupt file fails the read.

    If ``split_bytes`` is set, larger files are read in parallel in splits of that size. Leave it at
    0 if payloads may be WARC files themselves: a split that starts inside one fails the read.

    Only ``where`` is pushed down; later filters run in Spark. Spark 4.1 stores one set of pushed filters
    per loaded Python data source, so filtering one DataFrame in two ways would otherwise lose rows.
    """
    register_warc(spark)
    # Spark does no column pruning for Python data sources, so limit the scan schema to the referenced columns.
    filter_tokens = set(re.findall(r"\w+", str(where).lower()))
    scan_columns = dict.fromkeys(
        [*columns, *[column for column in COLUMNS if column in filter_tokens]]
    )
    reader = spark.read.format("warc").schema(
        ", ".join(f"{column} {COLUMNS[column]}" for column in scan_columns)
    )
    reader.options(
        partitionBytes=partition_bytes,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    records_df = reader.load(qualify_uri(spark, path), splitBytes=split_bytes)
    return (records_df if where is None else records_df.where(where)).select(
        F.inline(F.array(F.struct(*columns)))
    )


def write_warc(
    records_df: DataFrame,
    folder: str,
    file_bytes: int = FILE_BYTES,
    gzip_level: int = GZIP_LEVEL,
) -> None:
    """Append rows with a subset of ``COLUMNS`` to ``folder``, gzipping each record separately.

    A ``gzip_level`` of 0 disables compression. Null headers are omitted, a null payload is written as
    empty, and columns not in ``COLUMNS`` are ignored.
    """
    spark = records_df.sparkSession
    register_warc(spark)
    warc_columns = [
        F.col(column).cast(data_type)
        for column, data_type in COLUMNS.items()
        if column in records_df.columns
    ]
    writer = records_df.select(*warc_columns).write.format("warc").mode("append")
    writer.options(fileBytes=file_bytes, gzipLevel=gzip_level).save(
        qualify_uri(spark, folder)
    )
