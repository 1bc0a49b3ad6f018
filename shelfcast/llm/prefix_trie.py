"""Build a trie of shared conversation prefixes and compute the tokens that prefix caching would save.

A node is a distinct sequence of leading turns, identified by a 128-bit digest. Every subtree metric is
a sum of per-node *deltas*: each conversation emits deltas for the nodes on its path, and the member
with the smallest id also emits the delta that must be counted once per node. Whole paths can therefore
be hash-partitioned across shards without skew from common prefixes or duplicate conversations.

Each shard indexes its distinct digests with a minimal perfect hash, scatter-adds the deltas into flat
arrays, and rolls each slot up into its parent, deepest first. The partial sums from all shards are then
aggregated per node. Texts are read once, and only their digests are shuffled.
"""

import hashlib
import math
import struct
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.llm.batches import run_start_mask
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.rows import stored
from shelfcast.llm.text import null_to_empty, word_count
from shelfcast.operators.frames import semi_join, lookup, union_by_name

# Approximate number of deltas processed per task.
DELTAS_PER_SHARD = 500_000

# Longer conversations are split into bands of this many turns, processed by separate tasks.
BAND_TURNS = 1024

# Ids of the conversations that end at a node are shuffled in ranges of 2 ** _ID_RANGE_BITS ids.
_ID_RANGE_BITS = 14

_NODE = ("high", "low")
_PARENT = ("parent_high", "parent_low")
_STEP = ("step_high", "step_low")
_SUM_COLUMNS = ("n_convs", "n_leaves", "saved_tokens")
# The SHA-256 is stored as four bigints, since aggregating a string would force a sort-based aggregation.
_ENDS_DIGEST_COLUMNS = tuple(f"ends_{word}" for word in range(4))
_NO_TURN = -(1 << 63)


def _compute_block_offsets(
    turn_digests: DataFrame, hash_halves: dict[str, Column]
) -> DataFrame:
    """Return the starting depth and cumulative XOR of ``hash_halves`` for each ``block`` after a conversation's first."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    digest_cols = [
        F.bit_xor(F.bit_xor(half)).over(preceding_window).alias(f"{name}_before")
        for name, half in hash_halves.items()
    ]
    blocks = turn_digests.groupBy("conv_id", "block").agg(
        F.sum(F.count("*")).over(preceding_window).alias("depth_before"), *digest_cols
    )
    return stored(blocks.dropna(subset="depth_before"), "later-blocks")


def _cumulative_block_window(*order_cols: str) -> WindowSpec:
    """Return a cumulative window partitioned by conversation and ``block``, so each sort covers only one block."""
    return (
        Window.partitionBy("conv_id", "block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _add_depth_and_hashes(
    turn_digests: DataFrame, block_offsets: DataFrame
) -> DataFrame:
    """Join ``block_offsets`` to each turn, then add its ``depth`` and its hashes salted with that depth."""
    depth = F.row_number().over(
        _cumulative_block_window("turn", "content")
    ) + F.zeroifnull("depth_before")
    with_depth = lookup(
        turn_digests, block_offsets, "conv_id", "block", match_nulls=True
    ).withColumn("depth", depth)
    return with_depth.withColumns(
        {name: F.xxhash64(F.lit(name), "depth", "content") for name in _STEP}
    )


def _build_path_nodes(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column, band_turns: int
) -> DataFrame:
    """Return one row per conversation and node on its path, with the node, its parent, ``depth`` and turn ``tokens``."""
    content = F.unhex(
        F.sha2(F.concat(F.sha2(null_to_empty("role"), 256), null_to_empty("text")), 256)
    )
    block = F.coalesce(F.floor(F.col("turn") / band_turns), F.lit(_NO_TURN))
    turn_digests = turns.select(
        "conv_id", "turn", block, content, F.zeroifnull(tokens).cast("bigint")
    )
    turn_digests = stored(
        turn_digests.toDF("conv_id", "turn", "block", "content", "tokens"),
        "turn-digests",
    )

    # A node's digest is the XOR of its turns' hashes. Only multi-block conversations are sorted twice.
    hash_halves = {node: F.col(step) for node, step in zip(_NODE, _STEP, strict=True)}
    depth_offsets = _compute_block_offsets(turn_digests, {})
    multi_block_turns = semi_join(
        turn_digests, depth_offsets.select("conv_id").distinct(), "conv_id"
    )
    hashed_turns = _add_depth_and_hashes(
        turn_digests,
        _compute_block_offsets(
            _add_depth_and_hashes(multi_block_turns, depth_offsets), hash_halves
        ),
    )
    running_xors = {
        node: F.bit_xor(half).over(_cumulative_block_window("depth"))
        for node, half in hash_halves.items()
    }
    paths = hashed_turns.withColumns(
        {
            node: xor.bitwiseXOR(F.zeroifnull(f"{node}_before"))
            for node, xor in running_xors.items()
        }
    )
    parent_cols = {
        parent: F.col(node).bitwiseXOR(hash_halves[node])
        for parent, node in zip(_PARENT, _NODE, strict=True)
    }

    conv_ids = union_by_name(
        df.select("conv_id") for df in (turn_digests, conversations) if df is not None
    ).distinct()
    roots = conv_ids.withColumns(
        {name: F.lit(0) for name in (*_NODE, *_PARENT, "depth", "tokens")}
    )
    return stored(
        union_by_name([paths.withColumns(parent_cols).select(*roots.columns), roots]),
        "node-visits",
    )


def _build_node_deltas(
    path_nodes: DataFrame, end_nodes: DataFrame, nodes: DataFrame, band_turns: int
) -> DataFrame:
    """Return each conversation's ``_SUM_COLUMNS`` deltas for the nodes on its path, by ``band`` and ``level`` within it."""
    per_node_cols = {
        "n_leaves": (F.col("n_children") == 0).cast("int"),
        "saved_tokens": -F.col("tokens"),
    }
    conv_deltas = [
        path_nodes.withColumn("saved_tokens", F.col("tokens")),
        end_nodes.withColumn("n_convs", F.lit(1)),
    ]
    position_cols = {
        "band": F.floor(F.col("depth") / band_turns),
        "level": F.col("depth") % band_turns,
    }
    deltas = (
        union_by_name([*conv_deltas, nodes.withColumns(per_node_cols)])
        .withColumns(position_cols)
        .fillna(0, _SUM_COLUMNS)
    )

    # Carry a conversation's totals from all deeper bands up to the last node of each band, as one extra delta.
    deeper_bands = deltas.filter(F.col("depth") >= band_turns).groupBy(
        "conv_id", (F.col("band") - 1).alias("band")
    )
    boundary_cols = [
        F.min_by(parent, "depth").alias(node)
        for node, parent in zip(_NODE, _PARENT, strict=True)
    ]
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    carry_deltas = deeper_bands.agg(
        *boundary_cols, *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    carry_deltas = carry_deltas.withColumns(
        {name: F.sum(name).over(suffix_window) for name in _SUM_COLUMNS}
    )
    numeric_cols = ("level", *_NODE, *_PARENT, *_SUM_COLUMNS)
    return (
        union_by_name([deltas, carry_deltas])
        .select("conv_id", "band", *numeric_cols)
        .fillna(0, numeric_cols)
    )


def _sum_shard_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a shard's deltas over the subtree of every node that appears in the shard."""
    if not (batches := list(batches)):
        return
    deltas = pa.Table.from_batches(batches)
    digests, parents, delta_values = (
        np.column_stack(deltas.select(names).columns)
        for names in (_NODE, _PARENT, _SUM_COLUMNS)
    )
    node_index = PerfectHash(digests)
    slots = node_index.slots(digests)
    delta_levels = deltas["level"].to_numpy()

    sums = np.zeros((len(node_index), len(_SUM_COLUMNS)), np.int64)
    np.add.at(sums, slots, delta_values)
    levels = np.zeros(len(node_index), np.int64)
    parent_slots = np.full(len(node_index), -1)
    has_parent = delta_levels > 0
    levels[slots[has_parent]], parent_slots[slots[has_parent]] = delta_levels[
        has_parent
    ], node_index.slots(parents[has_parent])

    deepest_first = np.argsort(-levels)[: np.count_nonzero(levels)]
    for children in np.split(
        deepest_first, np.flatnonzero(run_start_mask(levels[deepest_first]))
    ):
        np.add.at(sums, parent_slots[children], sums[children])
    yield pa.record_batch([*node_index.digests.T, *sums.T], [*_NODE, *_SUM_COLUMNS])


def _digest_ending_ids(end_nodes: DataFrame) -> DataFrame:
    """Compute ``_ENDS_DIGEST_COLUMNS`` per node. Partial SHA-256 digests cannot be merged, so id ranges are streamed in order."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_node_ids(node: tuple, id_ranges: Iterator[dict]) -> tuple:
            hasher = hashlib.sha256(next(id_ranges)["ids"].encode())
            for id_range in id_ranges:
                hasher.update(f",{id_range['ids']}".encode())
            return *node, *struct.unpack(">4q", hasher.digest())

        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (hash_node_ids(*group) for group in groupby(rows, itemgetter(*_NODE)))
        while chunk := list(islice(digests, 10_000)):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), [*_NODE, *_ENDS_DIGEST_COLUMNS]
            )

    grouped_by_range = end_nodes.dropna(subset="conv_id").groupBy(
        *_NODE, F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    )
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    sorted_ranges = (
        grouped_by_range.agg(joined_ids.alias("ids"))
        .repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "range")
    )
    return sorted_ranges.mapInArrow(
        hash_partition, _bigint_schema(*_NODE, *_ENDS_DIGEST_COLUMNS)
    )


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _words_to_hex(word_cols: tuple[str, ...]) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(word), 16, "0") for word in word_cols]))


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_marks: int = DELTAS_PER_SHARD,
    band_turns: int = BAND_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. Return its nodes and each conversation's end node.

    A node's members are the conversations that start with its turns. Each node has ``conv_id`` (the
    smallest member id); ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` summed over its subtree; ``ends_sha256``, the hash of the sorted, comma-joined ids of
    the members that end there; and ``node_id, parent_id``. A node saves its turn's ``tokens`` (word count
    by default) for every member but one. The end nodes have columns ``conv_id, depth, node_id``.

    Ids must be integers. ``conversations`` may supply additional ids with no turns, which end at the root.
    Turns are ordered by number, nulls first, with ties broken by a digest of role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and long texts are hashed in full.
    Rows with a null id form one conversation, which counts as a member but is omitted from id lists. With
    no conversations the trie is empty and has no root. Other columns are not read. ``shard_marks`` (deltas
    per shard) and ``band_turns`` only tune partitioning and do not affect the result.
    """
    path_nodes = _build_path_nodes(
        turns,
        conversations,
        word_count("text") if tokens is None else tokens,
        band_turns,
    )
    node_cols = (*_NODE, *_PARENT, "depth", "tokens")
    deepest_nodes = path_nodes.groupBy("conv_id").agg(
        *[F.max_by(name, "depth").alias(name) for name in node_cols]
    )
    end_nodes = stored(deepest_nodes, "conversation-ends")

    distinct_nodes = path_nodes.groupBy(*node_cols).agg(
        F.min("conv_id").alias("conv_id")
    )
    children = (
        distinct_nodes.filter(F.col("depth") > 0)
        .select(*_PARENT, F.lit(1))
        .toDF(*_NODE, "child")
    )
    attribute_aggs = [
        F.max(name).alias(name) for name in distinct_nodes.columns if name not in _NODE
    ]
    nodes = (
        union_by_name([distinct_nodes, children])
        .groupBy(*_NODE)
        .agg(*attribute_aggs, F.count("child").alias("n_children"))
    )
    nodes = stored(nodes, "trie-nodes")

    n_shards = max(
        math.ceil(2 * path_nodes.count() / shard_marks),
        turns.sparkSession.sparkContext.defaultParallelism,
    )
    shards = _build_node_deltas(path_nodes, end_nodes, nodes, band_turns).repartition(
        n_shards, "conv_id", "band"
    )
    partial_sums = shards.mapInArrow(
        _sum_shard_subtrees, _bigint_schema(*_NODE, *_SUM_COLUMNS)
    )
    passthrough_aggs = [
        *attribute_aggs,
        *[F.max(name).alias(name) for name in ("n_children", *_ENDS_DIGEST_COLUMNS)],
    ]
    node_totals = union_by_name(
        [nodes, partial_sums, _digest_ending_ids(end_nodes)]
    ).groupBy(*_NODE)
    node_totals = stored(
        node_totals.agg(
            *passthrough_aggs, *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        ),
        "subtree-sums",
    )

    # Descendants of a single-member node have the same conv_id, so only shared parents need a lookup.
    shared_parents = (
        node_totals.filter(F.col("n_convs") > 1)
        .select(*_NODE, "conv_id")
        .toDF(*_PARENT, "parent_conv_id")
    )
    has_parent = F.col("depth") > 0
    trie = lookup(node_totals, shared_parents, *_PARENT).select(
        "conv_id",
        "depth",
        F.when(has_parent, F.coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce(_words_to_hex(_ENDS_DIGEST_COLUMNS), F.sha2(F.lit(""), 256)).alias(
            "ends_sha256"
        ),
        _words_to_hex(_NODE).alias("node_id"),
        F.when(has_parent, _words_to_hex(_PARENT)).alias("parent_id"),
    )
    return trie, end_nodes.select(
        "conv_id", "depth", _words_to_hex(_NODE).alias("node_id")
    )
