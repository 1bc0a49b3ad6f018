"""Test the prefix trie against a brute-force enumeration of all prefixes. All turns are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.prefix_trie import build_prefix_trie
from tests.compare import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_random_text,
    sha256,
    split_words,
    table,
    add_conflicting_columns,
    write_table,
)

TURN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
PREFIX_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def brute_force_prefix_stats(
    conversations: dict[int | None, list[tuple]],
) -> list[tuple]:
    """Return the ``PREFIX_COLUMNS`` values for every prefix. Each conversation is a list of ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_prefix[tuple(conversations[conv_id][:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    rows = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(split_words(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if conv_id is not None and len(conversations[conv_id]) == len(node)
        )
        counts = len(conv_ids), parents.count(node), len(set(subtree) - set(parents))
        rows.append(
            (
                conv_ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                *counts,
                saved_tokens,
                sha256(terminal_ids),
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_bijective_and_rejects_unknown_keys(n_keys):
    # Digests that differ in only a few bits, or in only one half, are the hardest to distribute evenly.
    numbers = np.arange(-n_keys, n_keys)
    digests = np.column_stack([numbers // 7, numbers % 7 << 60])
    known_keys = digests[::2]
    unknown_keys = digests[1::2]
    perfect_hash = PerfectHash(np.vstack([known_keys, known_keys[:9]]))
    assert (
        sorted(perfect_hash.slots(known_keys)) == list(range(n_keys))
        and (perfect_hash.slots(unknown_keys) == -1).all()
    )
    np.testing.assert_array_equal(
        perfect_hash.digests[perfect_hash.slots(known_keys)], known_keys
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_marks": 200, "band_turns": 3}],
    ids=["usual sizes", "tiny bands"],
)
def test_nodes_match_brute_force(spark, sizes):
    rng = random.Random(0)
    turn_pool = [
        ("user", "a b"),
        ("usera", " b"),
        (None, None),
        ("", ""),
        ("user", "A b"),
    ]
    rows = [
        (conv_id, turn * 2 - 3, *rng.choice(turn_pool[: 2 + turn]))
        for conv_id in [None, *rng.sample(range(-50_000, 50_000), 120)]
        for turn in range(rng.choice([1, 1, 2, 3, 8]))
    ]
    rows += [
        (10**6, rng.choice([None, 0, 1]), "user", text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[4:6]]
    ]
    rows += [
        (2**62 + conv_id, turn, "user", "again")
        for conv_id in range(3)
        for turn in range(20 + 7 * conv_id)
    ]
    rows += [
        (conv_id, 0, "system", make_random_text(0, 100_000))
        for conv_id in (10**7, 10**8)
    ]

    conversations = {10**9: [], -(10**9): []}
    sort_keys = [
        (turn, sha256(sha256(role or "") + (text or "")), i)
        for i, (_, turn, role, text) in enumerate(rows)
    ]
    for conv_id, _, role, text in (rows[i] for *_, i in sort_rows(sort_keys)):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    conv_ids_df = table(spark, TURN_TYPES, [(10**9,), (10**9,), (-(10**9),), (10**6,)])
    conflicting_df = add_conflicting_columns(
        table(spark, TURN_TYPES, rows)
    ).withColumns(dict.fromkeys(("depth", "high", "band"), F.lit("x")))
    nodes_df, terminals_df = build_prefix_trie(conflicting_df, conv_ids_df, **sizes)
    assert values(nodes_df, *PREFIX_COLUMNS) == brute_force_prefix_stats(conversations)

    depths = dict(values(nodes_df, "node_id", "depth"))
    assert all(
        depths.get(parent, -1) == depth - 1
        for parent, depth in values(nodes_df, "parent_id", "depth")
    )
    terminal_depths = {
        conv_id: depths[node]
        for conv_id, node in values(terminals_df, "conv_id", "node_id")
    }
    assert terminal_depths == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_heavily_duplicated_and_very_long_conversations_with_custom_token_counts(spark):
    duplicates_df = spark.range(40_000).selectExpr("id AS conv_id", "0 AS turn")
    turns_df = duplicates_df.union(
        spark.range(20_000).selectExpr("-1", "id")
    ).selectExpr("*", "'user' AS role", "'hi' AS text")
    nodes_df, _ = build_prefix_trie(turns_df, tokens=F.lit(3))
    assert values(nodes_df.filter("depth IN (1, 2, 20000)"), *PREFIX_COLUMNS) == [
        (-1, 1, -1, 40_001, 1, 1, 120_000, sha256(",".join(map(str, range(40_000))))),
        (-1, 2, -1, 1, 1, 1, 0, sha256("")),
        (-1, 20_000, -1, 1, 0, 1, 0, sha256("-1")),
    ]


def test_empty_table_produces_no_nodes(spark, tmp_path):
    assert jobs.conversation_prefixes(
        spark, write_table(tmp_path, "conversations", TURN_TYPES, [])
    ).isEmpty()
