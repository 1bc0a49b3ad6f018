"""Read and write token ids as files of length-delimited records, for random access by training jobs.

A folder contains ``<name>.records`` and ``<name>.index`` files in the format described in
``record_format``, and a Parquet table ``manifest`` that lists them in order. The manifest is written
last. Unlisted files are orphans from failed tasks and are never read.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import pack_binaries, offsets_of, slices, split_batches
from shelfcast.llm.record_format import (
    INDEX_ENTRY_DTYPE,
    CorruptRecordError,
    deserialize,
    frame_records,
    serialize,
    unframe_records,
)
from shelfcast.llm.storage import task_attempt_stem, qualify_uri, resolve_filesystem
from shelfcast.llm.tokenizer import TokenizerFile, sanitize_text
from shelfcast.sources.tables import Table

END_ID = 0

# Target file size. A task rolls over to a new file after writing about this many bytes.
FILE_BYTES = 256 << 20

_LOCATION_SCHEMA = (
    "name string, offset bigint, size bigint, record bigint, start bigint"
)


def _iter_framed_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, end_id: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield each document's cumulative byte offset, framed record and token count."""
    encode, byte_offset = tokenizer.encoder(), 0
    for batch in split_batches(batches):
        sequences = [
            np.append(ids, np.int32(end_id))
            for ids in encode(batch["text"]).to_numpy(zero_copy_only=False)
        ]
        records = frame_records(
            list(map(serialize, batch["doc_id"].to_pylist(), sequences))
        )
        for record, ids in zip(records, sequences, strict=True):
            yield byte_offset, record, len(ids)
            byte_offset += len(record)


def _write_file(
    uri: str, name: str, documents: Iterable[tuple[int, bytes, int]]
) -> pa.RecordBatch:
    file_system, folder = resolve_filesystem(uri)
    file_system.create_dir(folder)
    index_entries = []
    byte_offset = 0
    token_offset = 0
    with file_system.open_output_stream(
        f"{folder}/{name}.records", buffer_size=1 << 20
    ) as file:
        for _, record, n_tokens in documents:
            file.write(record)
            index_entries.append((byte_offset, len(record), token_offset))
            byte_offset, token_offset = (
                byte_offset + len(record),
                token_offset + n_tokens,
            )
    with file_system.open_output_stream(f"{folder}/{name}.index") as file:
        file.write(np.array(index_entries, INDEX_ENTRY_DTYPE).tobytes())
    return pa.record_batch(
        {"name": [name], "n_records": [len(index_entries)], "n_tokens": [token_offset]}
    )


def _manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest")


def write_token_records(
    docs_df: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one record per text, with all its token ids followed by ``end_id``, in ascending integer id order.

    Returns the manifest: ``name, n_records, n_tokens, first_record, first_token`` per file. Writing
    to an existing folder replaces its contents for readers, but does not delete old files.

    Null or empty text produces a record containing only ``end_id``. Rows are not deduplicated;
    rows with the same id are ordered by a hash of their text, and null ids sort last. Empty input
    produces no files. Other columns are not read.

    Texts are range-partitioned by id in a single shuffle, and each task writes its own files.
    """
    spark = docs_df.sparkSession
    uri = qualify_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem = task_attempt_stem()
        documents = _iter_framed_documents(batches, tokenizer, end_id)
        for file_number, file_documents in groupby(
            documents, lambda document: document[0] // file_bytes
        ):
            yield _write_file(uri, f"{stem}-{file_number:08d}", file_documents)

    texts_df = docs_df.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sorted_df = texts_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    files_df = sorted_df.mapInArrow(
        write_partition, "name string, n_records bigint, n_tokens bigint"
    )
    preceding_window = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {
        f"first_{unit}": F.zeroifnull(F.sum(f"n_{unit}s").over(preceding_window))
        for unit in ("record", "token")
    }
    return (
        _manifest_table(spark, folder)
        .overwrite(files_df.withColumns(offset_cols))
        .read()
    )


def _read_index_entries(
    uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the index entries of the files in the manifest, with global record numbers and token offsets."""
    file_system, folder = resolve_filesystem(uri)
    for manifest_row in (row for batch in manifest for row in batch.to_pylist()):
        with file_system.open_input_stream(
            f"{folder}/{manifest_row['name']}.index"
        ) as file:
            index = np.frombuffer(file.read(), INDEX_ENTRY_DTYPE)
        if len(index) != manifest_row["n_records"]:
            raise CorruptRecordError(
                f"The index of {manifest_row['name']} disagrees with the manifest."
            )
        yield pa.record_batch(
            {
                "name": pa.repeat(manifest_row["name"], len(index)),
                "offset": index["offset"],
                "size": index["size"],
                "record": manifest_row["first_record"] + np.arange(len(index)),
                "start": manifest_row["first_token"] + index["start"],
            }
        )


def _read_framed_records(uri: str, locations: pa.RecordBatch) -> list[bytes]:
    """Read the records at ``locations``, coalescing contiguous records in a file into a single read."""
    file_system, folder = resolve_filesystem(uri)
    names, offsets, sizes = (
        locations[column].to_numpy(zero_copy_only=False)
        for column in ("name", "offset", "size")
    )
    split_points = 1 + np.flatnonzero(
        (names[1:] != names[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
    )
    records = []
    for run_start, run_sizes in zip(
        [0, *split_points], np.split(sizes, split_points), strict=True
    ):
        with file_system.open_input_file(
            f"{folder}/{names[run_start]}.records"
        ) as file:
            reader = pa.BufferReader(file.read_at(run_sizes.sum(), offsets[run_start]))
        records.extend(map(reader.read, run_sizes.tolist()))
    return records


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for locations in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["size"].to_numpy())
    ):
        doc_ids, sequences = zip(
            *map(deserialize, unframe_records(_read_framed_records(uri, locations))),
            strict=True,
        )
        ids, offsets = np.concatenate(sequences, dtype="<u4"), offsets_of(
            [len(ids) for ids in sequences]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "record": locations["record"],
                "start": locations["start"],
                "n_tokens": np.diff(offsets),
                "ids": (
                    pack_binaries(ids, offsets)
                    if packed
                    else pa.ListArray.from_arrays(offsets, ids.view("<i4"))
                ),
            }
        )


def _record_schema(packed: bool) -> str:
    return f"doc_id bigint, record bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"


def _partition_manifest_by_file(spark: SparkSession, folder: str) -> DataFrame:
    manifest_df = _manifest_table(spark, folder).read()
    return manifest_df.repartitionByRange(max(manifest_df.count(), 1), "name")


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, record, start, n_tokens, ids`` for every record, verifying all checksums.

    ``record`` and ``start`` are the zero-based global record number and token offset. ``ids`` is an
    array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    uri = qualify_uri(spark, folder)
    return _partition_manifest_by_file(spark, folder).mapInArrow(
        lambda manifest: _fetch_records(
            uri, _read_index_entries(uri, manifest), packed
        ),
        _record_schema(packed),
    )


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the rows of ``read_token_records`` in a random order determined only by ``seed``.

    Only the index is shuffled. Tasks then fetch their records from the files by offset.
    """
    uri = qualify_uri(spark, folder)
    locations_df = _partition_manifest_by_file(spark, folder).mapInArrow(
        lambda manifest: _read_index_entries(uri, manifest), _LOCATION_SCHEMA
    )
    return locations_df.orderBy(F.xxhash64(F.lit(seed), "record")).mapInArrow(
        lambda batches: _fetch_records(uri, batches, packed), _record_schema(packed)
    )
