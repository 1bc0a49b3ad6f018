"""A read-only map from strings to integer lists, stored as sorted 64-bit digests in memory-mapped files.

Entries are hash-partitioned into shards by xxHash64. Each shard is an Arrow file sorted by digest that
also stores the full strings. Tasks memory-map the files, so workers on the same machine share one
copy and only the pages accessed by a search are read. A batch lookup runs one vectorised binary
search per shard and verifies every match against the stored string.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import offsets_of, run_start_mask
from shelfcast.llm.rows import stored
from shelfcast.llm.storage import task_attempt_stem, qualify_uri, resolve_filesystem
from shelfcast.sources.tables import Table

# Target shard size. Each shard is sorted by a single task.
SHARD_BYTES = 64 << 20

# Maximum total size of remote shards, which must be copied to each machine's local disk before use.
MAX_COPIED_BYTES = 8 << 30

_MANIFEST = "shard int, n_shards int, name string, n_bytes bigint"
_VALUES = pa.list_(pa.int32())


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def _is_mounted(uri: str) -> bool:
    return uri.startswith("file:")


def _manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest")


def write_digest_array(
    entries: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Overwrite the digest array in ``folder`` with the given ``text, values`` rows. Texts must be unique.

    Readers use the latest committed manifest, so failed tasks and interrupted builds do not affect them.
    """
    spark = entries.sparkSession
    entries = stored(
        entries.select(_digest(F.col("text")).alias("digest"), "text", "values"),
        "digest-entries",
    )
    size = entries.agg(
        F.sum(F.octet_length("text") + 4 * F.size("values") + 16)
    ).first()[0]
    uri = qualify_uri(spark, folder)
    n_shards = math.ceil((size or 1) / shard_bytes)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        shard = pa.Table.from_batches(batches).combine_chunks()
        (file_system, path), name = (
            resolve_filesystem(uri),
            f"{task_attempt_stem()}.arrow",
        )
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as file, pa.ipc.new_file(
            file, shard.schema
        ) as writer:
            writer.write_table(shard)
        shard_id, shard_count = (
            pa.array([value], pa.int32())
            for value in (shard["digest"][0].as_py() % n_shards, n_shards)
        )
        yield pa.record_batch(
            {
                "shard": shard_id,
                "n_shards": shard_count,
                "name": [name],
                "n_bytes": [shard.nbytes],
            }
        )

    shards = entries.repartitionById(
        n_shards, F.pmod("digest", F.lit(n_shards)).cast("int")
    )
    _manifest_table(spark, folder).overwrite(
        shards.sortWithinPartitions("digest").mapInArrow(write_shard, _MANIFEST)
    )


def _search_shard(
    shard: pa.RecordBatch, digests: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Look up each text in a shard and return its values, or null if it is missing."""
    shard_digests = shard["digest"].to_numpy()
    rows = np.full(len(digests), -1)
    positions = np.searchsorted(shard_digests, digests)
    pending = np.arange(len(digests))
    # Entries with colliding digests are adjacent, so probe the next entry when the stored string does not match.
    while len(pending := pending[positions[pending] < len(shard_digests)]):
        pending = pending[shard_digests[positions[pending]] == digests[pending]]
        is_match = pc.equal(
            shard["text"].take(positions[pending]), texts.take(pending)
        ).to_numpy(zero_copy_only=False)
        rows[pending[is_match]], pending = (
            positions[pending[is_match]],
            pending[~is_match],
        )
        positions[pending] += 1
    return shard["values"].take(pa.array(rows, mask=rows < 0)).cast(_VALUES)


@dataclass(frozen=True)
class DigestArray:
    """A handle to a digest array. Tasks read shards from the ``mounted`` folder if set, otherwise from ``SparkFiles``."""

    n_shards: int
    names: dict[int, str]
    mounted: str | None

    def _map(self, number: int) -> pa.RecordBatch:
        name = self.names[number]
        path = (
            str(PurePosixPath(self.mounted, name))
            if self.mounted
            else SparkFiles.get(name)
        )
        return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)

    def _get(self, digests: np.ndarray, texts: pa.Array) -> pa.Array:
        shard_ids = digests % self.n_shards
        # Search in digest order for locality: consecutive lookups mostly hit pages that are already cached.
        order = np.lexsort((digests, shard_ids))
        results = [pa.array([], _VALUES)]
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(shard_ids[order]))
        )[1:]:
            if (shard_id := shard_ids[indices[0]]) in self.names:
                results.append(
                    _search_shard(
                        self._map(shard_id), digests[indices], texts.take(indices)
                    )
                )
            else:
                results.append(pa.nulls(len(indices), _VALUES))
        return pa.concat_arrays(results).take(np.argsort(order))

    def get_all(self, texts: Column | str) -> Column:
        """Look up each element of an array of non-null strings and return their values, with null for missing keys."""

        @F.arrow_udf("array<array<int>>")
        def probe(digests: pa.Array, texts: pa.Array) -> pa.Array:
            values = self._get(digests.flatten().to_numpy(), texts.flatten())
            return pa.ListArray.from_arrays(
                offsets_of(texts.value_lengths().to_numpy()).astype(np.int32), values
            )

        return probe(F.transform(texts, _digest), texts)


def open_digest_array(
    spark: SparkSession, folder: str, max_copied_bytes: int = MAX_COPIED_BYTES
) -> DigestArray:
    """Open a digest array for lookups.

    Shards on a shared mount are memory-mapped in place, with no size limit. Remote shards are copied
    to every machine, provided their total size does not exceed ``max_copied_bytes``.
    """
    shards = _manifest_table(spark, folder).read().collect()
    uri = qualify_uri(spark, folder)
    n_shards = shards[0].n_shards if shards else 1
    names = {shard.shard: shard.name for shard in shards}
    if _is_mounted(uri):
        return DigestArray(n_shards, names, resolve_filesystem(uri)[1])
    if (size := sum(shard.n_bytes for shard in shards)) > max_copied_bytes:
        raise ValueError(
            f"{folder} holds {size} bytes, too many to copy to every machine. Put it on a shared mount."
        )
    for name in names.values():
        spark.sparkContext.addFile(f"{uri}/{name}")
    return DigestArray(n_shards, names, None)
