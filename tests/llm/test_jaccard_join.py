"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jaccard_join, jobs
from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import SetIndex, link_groups, merge_skip
from shelfcast.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import values
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    lower,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    split_words,
    table,
    write_table,
)

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(-4, 4), min_size=1), min_size=1, max_size=25
)
THRESHOLD_STRATEGY = st.sampled_from(
    [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def make_shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(lower(text))
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ) - {()}


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sets = [make_shingle_set(text, width) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    labels = label_connected_components(
        len(rows),
        [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        ],
    )
    return sort_rows(
        (row[0], len(shingles), rows[root][0])
        for row, shingles, root in zip(rows, sets, labels, strict=True)
    )


def make_near_duplicate_documents(seed: int) -> list[tuple]:
    """Generate edited copies above and below the threshold, edit chains, and unrelated texts sharing boilerplate."""
    rng, texts = random.Random(seed), []

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.randrange(4)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    for cluster in range(6):
        base = make_random_text(50 + cluster, rng.choice([14, 60, 130])).split()
        texts += [
            replace_random_words(base, rng.randrange(4))[rng.randrange(3) :]
            for _ in range(rng.choice([2, 30, 70]))
        ]
    chain = make_random_text(70, 120).split()
    texts += [chain := replace_random_words(chain, 1) for _ in range(40)]
    texts += [
        f"{make_random_text(71, 80)} {make_random_text(100 + i, i % 15)}".split()
        for i in range(45)
    ]
    return list(
        zip(rng.sample(range(100, 9999), len(texts)), map(" ".join, texts), strict=True)
    )


@given(st.lists(st.sets(st.integers(0, 12)).map(sorted), max_size=9), st.integers(1, 9))
def test_merge_skip_matches_counter(posting_lists, min_count):
    counts = Counter(value for postings in posting_lists for value in postings)
    assert list(merge_skip(posting_lists, min_count)) == sorted(
        entry for entry in counts.items() if entry[1] >= min_count
    )


def test_search_with_many_short_and_long_posting_lists():
    rng = np.random.default_rng(0)
    arrays = [
        np.flatnonzero(rng.random(3000) < np.linspace(0.88, 1, 3000)) for _ in range(60)
    ]
    index = SetIndex(arrays)
    threshold = Fraction(89, 100)
    sets = [frozenset(array.tolist()) for array in arrays]
    for query, query_set in zip(arrays[:10], sets, strict=False):
        expected = {
            i: len(query_set & other)
            for i, other in enumerate(sets)
            if meets_jaccard_threshold(query_set, other, threshold)
        }
        assert index.similar_to(query, threshold) == expected


@settings(deadline=None)
@given(SETS_STRATEGY, THRESHOLD_STRATEGY, st.sampled_from([1, 64]))
def test_search_is_exact_when_all_shingles_collide_on_one_sketch_bit(
    sets, threshold, stride
):
    index = SetIndex([np.array(sorted(shingles)) * stride for shingles in sets])
    for query_set, query in zip(sets, index.sets, strict=True):
        expected = {
            i: len(query_set & other)
            for i, other in enumerate(sets)
            if meets_jaccard_threshold(query_set, other, threshold)
        }
        assert index.similar_to(query, threshold) == expected


@settings(deadline=None)
@given(SETS_STRATEGY, THRESHOLD_STRATEGY, st.data())
def test_link_groups_connects_all_query_matches_without_false_positives(
    sets, threshold, data
):
    groups = [data.draw(st.integers(0, 29)) for _ in sets]
    n_queries = data.draw(st.integers(0, len(sets)))
    actual_edges = list(
        link_groups(
            [np.array(sorted(shingles)) for shingles in sets],
            groups,
            n_queries,
            threshold,
        )
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
    true_edges = [(groups[a], groups[b]) for a, b in pairs]
    query_edges = [(groups[a], groups[b]) for a, b in pairs if a < n_queries]
    assert label_connected_components(
        30, actual_edges + query_edges
    ) == label_connected_components(30, actual_edges)
    assert label_connected_components(
        30, true_edges + actual_edges
    ) == label_connected_components(30, true_edges)


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(nodes[:30]),
        *[(nodes[30], leaf) for leaf in nodes[31:90]],
        (nodes[95], nodes[95]),
    ]
    components_df = connected_components(
        table(spark, {"one": pa.int64(), "other": pa.int64()}, edges + edges[:3])
    )
    assert values(components_df) == [
        (node, root)
        for node, root in enumerate(label_connected_components(100, edges))
        if node != root
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(3, "0.9", 600), (5, "0.8", 100_000)]
)
def test_groups_match_brute_force(spark, width, threshold, tile_shingles):
    rows = [*make_edge_case_documents(), *make_near_duplicate_documents(width)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), width, float(threshold), tile_shingles
    )
    assert values(groups_df) == brute_force_clusters(rows, width, Fraction(threshold))


def test_job_matches_brute_force_on_templated_texts(spark, tmp_path):
    rng = random.Random(0)
    words = make_random_text(1, 160).split()
    texts = [
        [word + rng.choice("12") * (i % 10 == 5) for i, word in enumerate(words)]
        for _ in range(500)
    ]
    rows = [*make_edge_case_documents(), *enumerate(map(" ".join, texts), 100)]
    expected = brute_force_clusters(rows, 3, Fraction(9, 10))
    assert 100 < len({component for *_, component in expected}) < 400
    assert (
        values(
            jobs.near_duplicates(
                spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
            )
        )
        == expected
    )


def test_large_cluster_is_connected_without_all_pairs_comparison(spark, monkeypatch):
    words = make_random_text(1, 150).split()
    row_counts = {}
    original_stored = jaccard_join.stored

    def store_and_count(df, purpose):
        row_counts[purpose] = (df := original_stored(df, purpose)).count()
        return df

    monkeypatch.setattr(jaccard_join, "stored", store_and_count)
    cluster_rows = [
        (i, " ".join([*words[: i % 150], f"x{i}", *words[i % 150 + 1 :]]))
        for i in range(6000)
    ]
    # The excerpt has no unique shingles, so it becomes the cluster's leader despite matching none of its members.
    groups_df = find_near_duplicate_groups(
        documents(spark, [*cluster_rows, (-1, " ".join(words[:100]))])
    )
    assert values(groups_df.groupBy("component_id").count()) == [(-1, 1), (0, 6000)]
    assert row_counts["query-blocks"] <= 1 and row_counts["candidate-sets"] <= 6001


def test_pairs_match_brute_force(spark):
    rows = sorted([*make_near_duplicate_documents(1), (1, None), (2, "")] * 2)
    sets = {doc_id: make_shingle_set(text, 4) for doc_id, text in rows}
    canonical_ids = {
        shingles or doc_id: doc_id for doc_id, shingles in reversed(sets.items())
    }
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), 4, 0.85, tile_shingles=3000
    )
    assert values(members_df) == [
        (doc_id, canonical_ids[sets[doc_id] or doc_id]) for doc_id, _ in rows
    ]
    assert values(pairs_df) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(canonical_ids.values()), 2)
        if meets_jaccard_threshold(sets[a], sets[b], Fraction("0.85"))
    ]


@pytest.mark.parametrize(
    "max_broadcast_keys", [1000, 0], ids=["keys broadcast", "keys merged"]
)
def test_dedup_keeps_one_row_per_group_and_threshold_is_inclusive(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr("shelfcast.llm.rows.MAX_BROADCAST_KEYS", max_broadcast_keys)
    words = make_random_text(1, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (7, below_threshold),
    ]
    rows += [(8, ""), (9, None)]
    docs_df = documents(
        spark,
        [
            *rows,
            (None, "nameless text"),
            (None, "NAMELESS text"),
            (None, "another one"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, values(deduped_df, "doc_id")) == (
        docs_df.columns,
        [None, None, 3, 7, 8, 9],
    )


def test_empty_table_and_invalid_threshold(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents(spark, []), threshold=0)
