"""Convert texts to sets of word shingles and count the shingles each set shares with other sets.

A shingle is a 64-bit hash of consecutive words. Words are split on ASCII whitespace, with A to Z
lowercased. A text shorter than the shingle width has one shingle, and a text with no words has none.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    pack_binaries,
    flatten_bytes,
    run_start_mask,
    split_batches,
    sorted_distinct,
    text_slices,
    hash_words,
)

# Target number of shingles per counting task.
SHARD_SHINGLES = 2_000_000

# Bytes of text per shuffle batch. Large batches keep the number of rows per shard low.
_SHUFFLE_BATCH_BYTES = 4 << 20

# Tags are truncated to 32 bits for up to this many sets. At most 1 set in 64 then has a tag collision.
_MAX_SETS_FOR_SHORT_TAGS = 1 << 26

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel owner tag for a shingle that is already known to occur in multiple sets.
_SHARED_TAG = 0


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingles of each text."""
    for row_slice in text_slices(texts):
        word_hashes, offsets = hash_words(pc.ascii_lower(texts[row_slice]))
        # Zero-pad each text so that shingles never span two texts and short texts fill a whole window.
        word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for shift in range(width):
            shingles += word_hashes[shift : shift + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        n_words = np.diff(offsets)
        starts = offsets[:-1] + width * np.arange(len(n_words))
        stops = starts + np.maximum(n_words - width + 1, n_words > 0)
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
            yield sorted_distinct(shingles[start:stop].view(np.int64))


def _compute_set_tag(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct of a non-null text's sorted, distinct ``shingles``, with their ``size`` and ``set_id``."""
    struct_type = pa.struct(
        {"size": pa.int64(), "set_id": pa.binary(), "shingles": pa.list_(pa.int64())}
    )

    @F.arrow_udf("size bigint, set_id binary, shingles array<bigint>")
    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        return pa.array(
            [
                (len(members), xxhash.xxh3_128_digest(members), members)
                for members in sets
            ],
            struct_type,
        )

    return build_shingle_sets(text)


def set_summary(text: Column | str, width: int) -> Column:
    """Return a struct of the ``size``, 128-bit digest ``set_id`` and 64-bit digest ``tag`` of a text's shingle set."""
    struct_type = pa.struct(
        {"size": pa.int64(), "set_id": pa.binary(), "tag": pa.int64()}
    )

    @F.arrow_udf("size bigint, set_id binary, tag bigint")
    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, width)
        return pa.array(
            [
                (
                    len(members),
                    xxhash.xxh3_128_digest(members),
                    _compute_set_tag(members),
                )
                for members in sets
            ],
            struct_type,
        )

    return summarize_sets(text)


def tag_bits(n_sets: int) -> int:
    """Return how many leading ``tag`` bits are needed to keep collisions rare among ``n_sets`` sets."""
    return 32 if n_sets <= _MAX_SETS_FOR_SHORT_TAGS else 64


def _partition_by_shard(
    shard_ids: np.ndarray, tags: np.ndarray, values: np.ndarray, counted: bool
) -> pa.RecordBatch:
    """Pack (tag, value) pairs into one row per non-empty shard. Each value is a 32-bit shingle or count."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "counted": np.full(len(starts), counted),
            "tags": pack_binaries(tags[order], offsets),
            "values": pack_binaries(values.astype(np.uint32)[order], offsets),
        }
    )


def _collect_shard_values(
    batches: Iterable[pa.RecordBatch], tag_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate all tags and values that were shuffled to a task."""
    tags, values = bytearray(), bytearray()
    for batch in batches:
        tags.extend(flatten_bytes(batch["tags"])[0])
        values.extend(flatten_bytes(batch["values"])[0])
    return np.frombuffer(tags, tag_dtype), np.frombuffer(values, np.uint32)


def count_shared_shingles(
    texts_df: DataFrame,
    width: int,
    n_shingles: int,
    n_tag_bits: int = 64,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return ``tag, n_shared``, an upper bound on the shared shingles of each set in the ``text`` column.

    A set with no output row shares no shingles. Every shingle of every text is counted; ``n_shingles``
    is their total and determines the number of shards. Shingles are shuffled as packed 32-bit values
    within their shard. Two shingles that collide in those bits appear shared, so the result can only
    overcount. Each batch emits a shingle once, however frequent it is. Tags are truncated to their
    leading ``n_tag_bits`` bits, and a count is valid only for a set whose tag is unique.

    Shards report shared shingles because those are rare. With many shards, reporting unshared
    shingles would take an entry for nearly every shingle.
    """
    n_shards = max(
        math.ceil(n_shingles / shard_shingles),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    tag_dtype = np.dtype(f"int{n_tag_bits}")

    def count_by_tag(owner_tags: np.ndarray) -> pa.RecordBatch:
        tags, counts = np.unique(owner_tags, return_counts=True)
        return _partition_by_shard(tags % n_shards, tags, counts, counted=True)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SHUFFLE_BATCH_BYTES):
            sets_by_tag = {
                _compute_set_tag(shingles): shingles
                for shingles in _shingle_sets(batch["text"], width)
            }
            shingles = np.concatenate(list(sets_by_tag.values()))
            tags = (np.array(list(sets_by_tag), np.int64) >> (64 - n_tag_bits)).astype(
                tag_dtype
            )
            owner_tags = np.repeat(
                tags, [len(members) for members in sets_by_tag.values()]
            )
            order = np.argsort(shingles)
            duplicate_idx = np.flatnonzero(~run_start_mask(shingles[order]))
            is_shared = owner_tags == _SHARED_TAG
            is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx - 1]] = True
            yield count_by_tag(owner_tags[is_shared])
            owner_tags[is_shared] = _SHARED_TAG
            shingles, owner_tags = np.delete(shingles, order[duplicate_idx]), np.delete(
                owner_tags, order[duplicate_idx]
            )
            yield _partition_by_shard(
                (shingles >> 32) % n_shards, owner_tags, shingles, counted=False
            )

    def count_shared_in_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        posting_batches = []
        for batch in batches:
            yield batch.filter(batch["counted"])
            posting_batches.append(batch.filter(pc.invert(batch["counted"])))
        owner_tags, shingles = _collect_shard_values(posting_batches, tag_dtype)
        posting_batches.clear()
        order = np.argsort(shingles)
        owner_tags = owner_tags[order]
        shingles = shingles[order]
        starts = np.flatnonzero(run_start_mask(shingles))
        is_shared = np.minimum.reduceat(owner_tags, starts) != np.maximum.reduceat(
            owner_tags, starts
        )
        shared_idx = np.flatnonzero(
            np.repeat(is_shared, np.diff(starts, append=len(owner_tags)))
            & (owner_tags != _SHARED_TAG)
        )
        # Deduplicate (tag, shingle) pairs: a set that occurs in several batches is emitted by each of them.
        shared_idx = shared_idx[np.argsort(owner_tags[shared_idx], kind="stable")]
        yield count_by_tag(
            owner_tags[
                shared_idx[
                    run_start_mask(owner_tags[shared_idx])
                    | run_start_mask(shingles[shared_idx])
                ]
            ]
        )

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tags, counts = _collect_shard_values(batches, tag_dtype)
        tags, tag_idx = np.unique(tags, return_inverse=True)
        yield pa.record_batch(
            {
                "tag": tags.astype(np.int64),
                "n_shared": np.bincount(tag_idx, counts).astype(np.int64),
            }
        )

    shard_schema = "shard int, counted boolean, tags binary, values binary"
    postings_df = (
        texts_df.select("text")
        .mapInArrow(emit_postings, shard_schema)
        .repartitionById(n_shards, "shard")
    )
    partial_counts_df = postings_df.mapInArrow(
        count_shared_in_shard, shard_schema
    ).repartitionById(n_shards, "shard")
    return partial_counts_df.mapInArrow(
        sum_partial_counts, "tag bigint, n_shared bigint"
    )
