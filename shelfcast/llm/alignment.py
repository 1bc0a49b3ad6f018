"""Align the tokens of two tokenizers by the byte spans they cover.

Both tokenizers, A and B, encode the text with a leading space. A *shared boundary* is a byte offset
at which both end a token. These boundaries split the tokens into aligned *groups*.

Tokens are partitioned into chunks by their end byte offset. A chunk's first and last groups may
extend into neighbouring chunks, so each chunk produces a partial alignment, a ``Fragment``, and
adjacent fragments merge into the fragment for their combined range. Single-chunk texts are aligned
without a shuffle. Chunks of longer texts are repartitioned across tasks, and their fragments are
merged with a tree reduction.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import offsets_of, split_batches, unpack_binaries
from shelfcast.llm.rows import stored
from shelfcast.llm.token_bytes import ByteTokenizer
from shelfcast.llm.tokenizer import TokenizerFile, sanitize_text
from shelfcast.operators.frames import union_by_name

CHUNK_BYTES = 32 << 10

# Maximum number of fragments merged at each node of the tree reduction.
FAN_IN = 16

SIZE_TYPE = np.dtype("<u4")
PACKED_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

# Encoding with two tokenizers uses many times the text's size in memory, so tasks process small slices.
_SLICE_BYTES = 1 << 20

_CHUNK_TYPE = pa.struct(
    {
        "a_ids": pa.binary(),
        "b_ids": pa.binary(),
        "a_start": pa.int64(),
        "b_start": pa.int64(),
    }
)
_FRAGMENT_TYPE = pa.struct(dict.fromkeys(PACKED_COLUMNS, pa.binary()))
# Key columns that identify a long text, and position columns that locate a part within it.
_TEXT = ("doc_id", "text_digest", "copies")
_PLACE = ("part", "n_parts")


class ArrowTransform(NamedTuple):
    """The function and output schema for a ``mapInArrow`` call."""

    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: str


class Chunk(NamedTuple):
    """Packed ids of the tokens that end in a byte range, with the start offset of each tokenizer's first token."""

    a_ids: bytes
    b_ids: bytes
    a_start: int
    b_start: int


def _zero_group_sizes(count: int = 0) -> np.ndarray:
    return np.zeros((count, 2), np.int64)


@dataclass(frozen=True)
class Fragment:
    """Partial alignment of a byte range: packed token ids and one row of (A, B) token counts per group.

    ``prefix`` is the left-open group up to the first shared boundary. ``closed`` holds the complete
    groups between boundaries. ``suffix`` is the right-open group after the last boundary, or the whole
    range if there is none. Addition is associative, with the empty fragment as its identity.
    """

    a_ids: bytes = b""
    b_ids: bytes = b""
    prefix: np.ndarray = field(default_factory=_zero_group_sizes)
    closed: np.ndarray = field(default_factory=_zero_group_sizes)
    suffix: np.ndarray = field(default_factory=lambda: _zero_group_sizes(1))

    def __add__(self, other: "Fragment") -> "Fragment":
        ids = (self.a_ids + other.a_ids, self.b_ids + other.b_ids)
        merged_group = self.suffix + other.prefix
        if not len(other.prefix):
            return Fragment(*ids, self.prefix, self.closed, self.suffix + other.suffix)
        if not len(self.prefix):
            return Fragment(*ids, merged_group, other.closed, other.suffix)
        return Fragment(
            *ids,
            self.prefix,
            np.vstack([self.closed, merged_group, other.closed]),
            other.suffix,
        )

    @classmethod
    def of_sizes(cls, a_ids: bytes, b_ids: bytes, sizes: np.ndarray) -> "Fragment":
        return cls(a_ids, b_ids, sizes[:-1][:1], sizes[1:-1], sizes[-1:])

    @classmethod
    def unpacked(cls, a_ids: bytes, b_ids: bytes, *sizes: bytes) -> "Fragment":
        return cls.of_sizes(
            a_ids,
            b_ids,
            np.column_stack([np.frombuffer(buffer, SIZE_TYPE) for buffer in sizes]),
        )

    def packed(self, whole_text: bool) -> tuple[bytes, ...]:
        """Serialize to ``PACKED_COLUMNS`` values. A whole text starts and ends on a boundary, so it has no open groups."""
        sizes = np.vstack(
            [
                self.prefix,
                self.closed,
                _zero_group_sizes() if whole_text else self.suffix,
            ]
        ).astype(SIZE_TYPE)
        return self.a_ids, self.b_ids, sizes[:, 0].tobytes(), sizes[:, 1].tobytes()


@dataclass(frozen=True)
class TokenizerPair:
    a: ByteTokenizer
    b: ByteTokenizer

    @classmethod
    def of(cls, a: TokenizerFile, b: TokenizerFile) -> "TokenizerPair":
        return cls(ByteTokenizer.of(a), ByteTokenizer.of(b))

    def encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
        """Yield batch slices with the A and B token ids of each ``text``. Ids are empty unless both round-trip exactly."""
        get_encoders = cache(lambda: (self.a.encoder(), self.b.encoder()))
        for batch in split_batches(batches, _SLICE_BYTES):
            non_empty_rows = np.flatnonzero(pc.binary_length(batch["text"]).to_numpy())
            prefixed_texts = pc.binary_join_element_wise(
                "", batch["text"].take(non_empty_rows).cast(pa.string()), " "
            )
            a_ids, b_ids = (encode(prefixed_texts) for encode in get_encoders())
            ids = [(np.zeros(0, int), np.zeros(0, int))] * len(batch)
            for i in np.flatnonzero(
                self.a.spells(a_ids, prefixed_texts)
                & self.b.spells(b_ids, prefixed_texts)
            ):
                ids[non_empty_rows[i]] = (
                    a_ids[i].values.to_numpy(),
                    b_ids[i].values.to_numpy(),
                )
            yield batch, ids

    def chunks(
        self, a_ids: np.ndarray, b_ids: np.ndarray, chunk_bytes: int
    ) -> list[Chunk]:
        """Split the token ids into one chunk per ``chunk_bytes`` of text. Always returns at least one chunk."""
        a_offsets = offsets_of(self.a.lengths[a_ids])
        b_offsets = offsets_of(self.b.lengths[b_ids])
        chunk_bounds = np.arange(0, max(a_offsets[-1], 1) + chunk_bytes, chunk_bytes)
        a_splits, b_splits = (
            offsets[1:].searchsorted(chunk_bounds, "right").tolist()
            for offsets in (a_offsets, b_offsets)
        )
        return [
            Chunk(
                self.a.pack(a_ids[a:a_stop]),
                self.b.pack(b_ids[b:b_stop]),
                int(a_offsets[a]),
                int(b_offsets[b]),
            )
            for a, a_stop, b, b_stop in zip(
                a_splits, a_splits[1:], b_splits, b_splits[1:], strict=False
            )
        ]

    def fragment(self, chunk: Chunk) -> Fragment:
        a_ends = (
            chunk.a_start
            + self.a.lengths[np.frombuffer(chunk.a_ids, self.a.id_type)].cumsum()
        )
        b_ends = (
            chunk.b_start
            + self.b.lengths[np.frombuffer(chunk.b_ids, self.b.id_type)].cumsum()
        )
        b_counts = b_ends.searchsorted(a_ends, "right")
        boundaries = np.flatnonzero(np.append(-1, b_ends)[b_counts] == a_ends)
        cum_counts = _zero_group_sizes(len(boundaries) + 2)
        cum_counts[1:-1, 0], cum_counts[1:-1, 1], cum_counts[-1] = (
            boundaries + 1,
            b_counts[boundaries],
            (len(a_ends), len(b_ends)),
        )
        return Fragment.of_sizes(
            chunk.a_ids, chunk.b_ids, cum_counts[1:] - cum_counts[:-1]
        )


def _append_columns(
    batch: pa.RecordBatch, values: list[tuple], fields: pa.StructType
) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *pa.array(values, fields).flatten()],
        [*batch.column_names, *fields.names],
    )


def _iter_tuples(
    batch: pa.RecordBatch | pa.Table, fields: pa.StructType
) -> Iterator[tuple]:
    return zip(*[batch[name].to_pylist() for name in fields.names], strict=True)


def _extend_schema(df: DataFrame, *extra_fields: str) -> str:
    return ", ".join([df.schema.toNullable().toDDL(), *extra_fields])


def _align_short_texts(
    texts: DataFrame, pair: TokenizerPair, then: ArrowTransform | None
) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in pair.encoded(batches):
            chunks = (
                Chunk(pair.a.pack(a_ids), pair.b.pack(b_ids), 0, 0)
                for a_ids, b_ids in ids
            )
            yield _append_columns(
                batch.select(["doc_id"]),
                [pair.fragment(chunk).packed(True) for chunk in chunks],
                _FRAGMENT_TYPE,
            )

    if then:
        return texts.mapInArrow(
            lambda batches: then.function(align(batches)), then.schema
        )
    return texts.mapInArrow(
        align,
        _extend_schema(
            texts.select("doc_id"), *[f"{name} binary" for name in PACKED_COLUMNS]
        ),
    )


def _align_long_texts(
    texts: DataFrame, pair: TokenizerPair, chunk_bytes: int, fan_in: int
) -> DataFrame:
    position_type = pa.struct(dict.fromkeys(_PLACE, pa.int64()))

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in pair.encoded(batches):
            chunks_per_text = [pair.chunks(*id_pair, chunk_bytes) for id_pair in ids]
            text_keys = batch.select(_TEXT).take(
                np.repeat(np.arange(len(batch)), list(map(len, chunks_per_text)))
            )
            parts = [
                (part, len(chunks), *chunk)
                for chunks in chunks_per_text
                for part, chunk in enumerate(chunks)
            ]
            yield _append_columns(
                text_keys, parts, pa.struct([*position_type, *_CHUNK_TYPE])
            )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [
                pair.fragment(Chunk(*chunk)).packed(False)
                for chunk in _iter_tuples(batch, _CHUNK_TYPE)
            ]
            yield _append_columns(
                batch.select([*_TEXT, *_PLACE]), packed, _FRAGMENT_TYPE
            )

    def merge_fragments(table: pa.Table) -> pa.Table:
        fragment = sum(
            (
                Fragment.unpacked(*packed)
                for packed in _iter_tuples(table.sort_by("part"), _FRAGMENT_TYPE)
            ),
            Fragment(),
        )
        part = table["part"][0].as_py() // fan_in
        n_parts = -(-table["n_parts"][0].as_py() // fan_in)
        (text_key,) = table.select(_TEXT).take([0]).to_batches()
        merged = [(part, n_parts, *fragment.packed(whole_text=n_parts == 1))]
        return pa.table(
            _append_columns(
                text_key, merged, pa.struct([*position_type, *_FRAGMENT_TYPE])
            )
        )

    distinct_df = texts.groupBy("doc_id", "text").agg(
        F.md5("text").alias("text_digest"), F.count("*").alias("copies")
    )
    base_schema = _extend_schema(
        distinct_df.select(*_TEXT),
        "part bigint, n_parts bigint, a_ids binary, b_ids binary",
    )
    fragment_schema = f"{base_schema}, a_sizes binary, b_sizes binary"
    chunks_df = distinct_df.mapInArrow(
        split_into_chunks, f"{base_schema}, a_start bigint, b_start bigint"
    ).repartition(*_TEXT, "part")
    pending_df = chunks_df.mapInArrow(align, fragment_schema)
    completed_dfs = []
    while not (completed_dfs and pending_df.isEmpty()):
        grouped = pending_df.groupBy(*_TEXT, F.floor(F.col("part") / fan_in))
        merged_df = stored(
            grouped.applyInArrow(merge_fragments, fragment_schema),
            "alignment-fragments",
        )
        completed_dfs.append(merged_df.filter(F.col("n_parts") == 1))
        pending_df = merged_df.filter(F.col("n_parts") > 1)
    return (
        union_by_name(completed_dfs)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", *PACKED_COLUMNS)
    )


def align_tokens(
    docs: DataFrame,
    pair: TokenizerPair,
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
    id_col: str = "doc_id",
    text_col: str = "text",
    then: ArrowTransform | None = None,
) -> DataFrame:
    """Return ``doc_id, a_ids, b_ids, a_sizes, b_sizes`` per row: the token ids and the token count of each group.

    Ids are packed as each tokenizer's ``id_type`` and sizes as ``SIZE_TYPE``; see ``unpack_alignments``.
    ``chunk_bytes`` and ``fan_in`` do not affect the result. Pass a downstream ``mapInArrow`` as ``then``
    to run it in the same Python worker, which halves the number of workers per task.

    Texts are never truncated, and special tokens in them are treated as plain text. A text has no tokens
    if it is null or empty, or if it does not round-trip byte for byte through both tokenizers. All rows
    are preserved, including duplicates and rows with a null id, and empty input produces empty output.
    Other columns are not read.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "A chunk needs at least one byte, and a node of the tree at least two fragments."
        )
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    is_short = F.octet_length("text") < chunk_bytes
    long_df = _align_long_texts(texts.filter(~is_short), pair, chunk_bytes, fan_in)
    return union_by_name(
        [
            _align_short_texts(texts.filter(is_short), pair, then),
            long_df.mapInArrow(*then) if then else long_df,
        ]
    )


def unpack_alignments(alignments: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Convert the packed binary columns returned by ``align_tokens`` to integer arrays."""

    def unpack_column(name: str, dtype: np.dtype) -> Column:
        @F.arrow_udf("array<int>")
        def unpack(packed: pa.Array) -> pa.Array:
            values, offsets = unpack_binaries(packed, dtype)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.astype(np.int32)
            )

        return unpack(name)

    column_dtypes = zip(
        PACKED_COLUMNS,
        (pair.a.id_type, pair.b.id_type, SIZE_TYPE, SIZE_TYPE),
        strict=True,
    )
    return alignments.withColumns(
        {name: unpack_column(name, dtype) for name, dtype in column_dtypes}
    )
