"""Corpus-level co-occurrence of two tokenizers' ids, computed from the output of ``alignment.align_tokens``.

A *link* is an A token and a B token whose byte ranges overlap. Each span between consecutive token
boundaries, from either tokenizer, belongs to exactly one link, so a text has fewer links than tokens.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.alignment import (
    PACKED_COLUMNS,
    SIZE_TYPE,
    ArrowTransform,
    TokenizerPair,
    align_tokens,
)
from shelfcast.llm.batches import (
    flatten_bytes,
    offsets_of,
    run_start_mask,
    sorted_distinct,
    text_slices,
    unpack_binaries,
)
from shelfcast.llm.rows import spare_name, stored
from shelfcast.operators.frames import lookup

# Maximum number of the most frequent id pairs to broadcast, at 17 bytes each. The rest are joined.
MAX_BROADCAST_PAIRS = 2_000_000

# Approximate bytes of packed A ids that a task processes at a time.
_SLICE_BYTES = 1 << 19

_KEPT = ("doc_id", "a_ids", "b_ids")
_COUNTS = ("n_a", "n_b", "n_groups")


def _slices(a_ids: pa.Array) -> list[slice]:
    return text_slices(a_ids, _SLICE_BYTES)


class _LinkEncoder:
    """Encode id pairs as ``a_id * width + b_id``, holding only the tokenizer state that tasks need."""

    def __init__(self, pair: TokenizerPair):
        self.a_type = pair.a.id_type
        self.b_type = pair.b.id_type
        self.a_lengths = pair.a.lengths
        self.b_lengths = pair.b.lengths
        self.width = len(self.b_lengths)

    def links(
        self, a_packed: pa.Array, b_packed: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded id pair of every link, in order, and the offset of each row's links."""
        (a_ids, a_offsets), (b_ids, _) = unpack_binaries(
            a_packed, self.a_type
        ), unpack_binaries(b_packed, self.b_type)
        a_starts = offsets_of(self.a_lengths.take(a_ids))
        b_starts = offsets_of(self.b_lengths.take(b_ids))
        start_flags = np.zeros(a_starts[-1], np.uint8)
        start_flags[a_starts[:-1]] = 1
        start_flags[b_starts[:-1]] += 2
        start_flags = start_flags.take(np.flatnonzero(start_flags != 0))
        a_idx = np.cumsum(start_flags & 1, dtype=np.int64) - 1
        b_idx = np.cumsum(start_flags >> 1, dtype=np.int64) - 1
        return a_ids.take(a_idx) * np.int64(self.width) + b_ids.take(
            b_idx
        ), a_idx.searchsorted(a_offsets)


def link_counts(alignments_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return ``a_id, b_id, n_documents, is_best`` for every linked id pair.

    Each row counts once per distinct pair it contains, and duplicate rows count separately. A pair is
    best if no other pair with the same A id occurs in more documents. Pairs are pre-aggregated before
    the shuffle, and their cardinality is bounded by the vocabulary sizes.
    """
    link_encoder = _LinkEncoder(pair)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in _slices(batch["a_ids"])
        ):
            links, offsets = link_encoder.links(*chunk.columns)
            doc_pairs = sorted_distinct(
                links * len(chunk) + np.repeat(np.arange(len(chunk)), np.diff(offsets))
            ) // len(chunk)
            run_starts = np.flatnonzero(run_start_mask(doc_pairs))
            yield pa.record_batch(
                {
                    "pair": doc_pairs[run_starts],
                    "n_documents": np.diff(run_starts, append=len(doc_pairs)),
                }
            )

    by_pair = (
        alignments_df.select("a_ids", "b_ids")
        .mapInArrow(count_pairs, "pair bigint, n_documents bigint")
        .groupBy("pair")
    )
    a_id = F.call_function("div", "pair", F.lit(link_encoder.width))
    b_id = F.col("pair") % link_encoder.width
    id_cols = a_id.alias("a_id"), b_id.alias("b_id")
    counts_df = by_pair.agg(F.sum("n_documents").alias("n_documents")).select(
        *id_cols, "n_documents"
    )
    return counts_df.withColumn(
        "is_best",
        F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def _broadcast_frequent_pairs(counts_df: DataFrame, limit: int) -> Broadcast:
    """Broadcast the columns of at most ``limit`` pairs, taking whole log2 count buckets in descending order."""
    log2_bucket = F.floor(F.log2("n_documents"))
    n_pairs = 0
    cutoff_bucket = -1
    for bucket, bucket_size in sorted(
        counts_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + bucket_size) > limit:
            cutoff_bucket = bucket
            break
    frequent_pairs = counts_df.where(log2_bucket > cutoff_bucket).toArrow()
    return counts_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )


def score_links(
    alignments_df: DataFrame,
    counts_df: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's packed lists with ``n_links``, ``n_best`` and ``count_sum``, using ``link_counts`` output.

    ``n_best`` counts the links whose pair is best, and ``count_sum`` sums the document count of every
    link's pair. The counts may come from another corpus; missing pairs count as zero. Frequent pairs
    are looked up in a broadcast, so only the links of rare pairs are shuffled, which avoids hot keys.
    """
    link_encoder, (row_id_col, frequent_col, rare_col) = _LinkEncoder(pair), map(
        spare_name, ("row", "common", "rest")
    )
    counts_df = counts_df.select(
        (F.col("a_id") * link_encoder.width + F.col("b_id")).alias("pair"),
        "n_documents",
        "is_best",
    )
    counts_df = stored(counts_df, "link-counts")
    frequent_pairs = _broadcast_frequent_pairs(counts_df, max_broadcast_pairs)

    @F.arrow_udf("n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    def score_frequent_links(a_ids: pa.Array, b_ids: pa.Array) -> pa.Array:
        pairs, n_documents, is_best = frequent_pairs.value
        # A missing pair gets index -1, which selects the appended zero.
        pair_index = pd.Index(pairs)
        metrics = [np.append(is_best, 0), np.append(n_documents, 0)]
        scores = []
        for row_slice in _slices(a_ids):
            links, offsets = link_encoder.links(a_ids[row_slice], b_ids[row_slice])
            pair_positions = pair_index.get_indexer(links)
            sums = [
                np.diff(offsets_of(metric.take(pair_positions))[offsets])
                for metric in metrics
            ]
            missing_idx = np.flatnonzero(pair_positions < 0)
            rare_links = pa.ListArray.from_arrays(
                missing_idx.searchsorted(offsets).astype(np.int32), links[missing_idx]
            )
            field_names = ["n_links", "n_best", "count_sum", "rare"]
            scores.append(
                pa.StructArray.from_arrays(
                    [np.diff(offsets), *sums, rare_links], field_names
                )
            )
        return pa.concat_arrays(scores)

    scored_df = alignments_df.withColumn(
        frequent_col, score_frequent_links("a_ids", "b_ids")
    ).drop(*PACKED_COLUMNS)
    scored_df = stored(
        scored_df.withColumn(row_id_col, F.monotonically_increasing_id()), "link-scores"
    )
    rare_by_row = lookup(
        scored_df.select(row_id_col, F.explode(F.col(frequent_col).rare).alias("pair")),
        counts_df,
        "pair",
    ).groupBy(row_id_col)
    sums = F.struct(
        F.count_if("is_best").alias("n_best"), F.sum("n_documents").alias("count_sum")
    )
    rare_by_row = rare_by_row.agg(sums.alias(rare_col))
    totals = {
        name: F.col(frequent_col)[name] + F.zeroifnull(F.col(rare_col)[name])
        for name in ("n_best", "count_sum")
    }
    return (
        lookup(scored_df, rare_by_row, row_id_col)
        .withColumns({"n_links": F.col(frequent_col).n_links, **totals})
        .drop(row_id_col, frequent_col, rare_col)
    )


def _interleave_group_ids(
    ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray], n_ids: int
) -> np.ndarray:
    """Interleave ids by group, A before B. Add ``n_ids`` to a group's last A id and ``2 * n_ids`` to its last B id."""
    a_offsets, b_offsets = map(offsets_of, sizes)
    codes = np.empty(a_offsets[-1] + b_offsets[-1], np.int32)
    codes[np.arange(a_offsets[-1]) + np.repeat(b_offsets[:-1], sizes[0])] = ids[0]
    codes[np.arange(b_offsets[-1]) + np.repeat(a_offsets[1:], sizes[1])] = ids[1]
    codes[a_offsets[1:] + b_offsets[:-1] - 1] += n_ids
    codes[a_offsets[1:] + b_offsets[1:] - 1] += 2 * n_ids
    return codes


def _digest_groups(pair: TokenizerPair, id_type: str) -> ArrowTransform:
    """Replace the size columns with counts and the SHA-256 of the groups, serialized as ``a1,a2|b1;a3|b2,b3``."""
    dtypes = dict(
        zip(
            PACKED_COLUMNS,
            (pair.a.id_type, pair.b.id_type, SIZE_TYPE, SIZE_TYPE),
            strict=True,
        )
    )
    n_ids = max(len(pair.a.lengths), len(pair.b.lengths))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
        delimited_ids = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, delimiter, "")
                for delimiter in ",|;"
            ]
        )
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in _slices(batch["a_ids"])
        ):
            arrays, offsets = zip(
                *[
                    unpack_binaries(chunk[name], dtype)
                    for name, dtype in dtypes.items()
                ],
                strict=True,
            )
            text, byte_offsets = flatten_bytes(
                delimited_ids.take(_interleave_group_ids(arrays[:2], arrays[2:], n_ids))
            )
            spans = pairwise(byte_offsets[offsets[0] + offsets[1]].tolist())
            digests = [
                hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
                for start, end in spans
            ]
            counts = dict(zip(_COUNTS, map(np.diff, offsets), strict=False))
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in _KEPT},
                    **counts,
                    "groups_sha256": digests,
                }
            )

    count_fields = ", ".join(f"{name} bigint" for name in _COUNTS)
    return ArrowTransform(
        compute_digests,
        f"doc_id {id_type}, a_ids binary, b_ids binary, {count_fields}, groups_sha256 string",
    )


def alignment_report(
    docs_df: DataFrame,
    pair: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    **align_kwargs: int,
) -> DataFrame:
    """Align ``doc_id, text`` rows and score their links against link counts from the same rows.

    Each row gets ``n_a, n_b, n_groups``, the ``score_links`` metrics, and ``groups_sha256``. A text with no
    tokens gets zeros and an empty digest. ``align_kwargs`` are passed to ``align_tokens``.
    """
    digest_transform = _digest_groups(
        pair, docs_df.schema["doc_id"].dataType.simpleString()
    )
    aligned_df = stored(
        align_tokens(docs_df, pair, then=digest_transform, **align_kwargs),
        "aligned-ids",
    )
    scored_df = score_links(
        aligned_df, link_counts(aligned_df, pair), pair, max_broadcast_pairs
    )
    return scored_df.select(
        "doc_id", *_COUNTS, "n_links", "n_best", "count_sum", "groups_sha256"
    )
