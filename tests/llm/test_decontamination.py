"""Test benchmark contamination detection against a brute-force n-gram search. All benchmark items are synthetic."""

import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from shelfcast.llm import jobs
from shelfcast.llm.automaton import Automaton
from shelfcast.llm.decontamination import (
    build_benchmark_automaton,
    drop_contaminated,
    mark_contamination,
)
from tests.compare import records, values
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    lower,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    sha256,
    table,
    write_table,
)

BENCHMARK_ITEM_TYPES = {
    "item_id": pa.int64(),
    "text": pa.string(),
    "answer": pa.string(),
}
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(text: str | None, items: list[tuple]) -> dict:
    word_matches = list(WORD_PATTERN.finditer(lower(text)))
    words = [match[0] for match in word_matches]
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(lower(item_text))
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_indices.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    starts = [
        word_matches[index].start()
        for index in sorted(hit_indices)
        if index - 1 not in hit_indices
    ]
    ends = [
        word_matches[index].end()
        for index in sorted(hit_indices)
        if index + 1 not in hit_indices
    ]
    spans = [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hit_indices),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "spans": spans,
    }


def test_contamination_matches_brute_force(spark):
    items = [
        (9, make_random_text(4, 30, 2)),
        (10, make_random_text(5, 40, 2)),
        (10, "ONE, two"),
        (None, "日本語 🙂"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, make_random_text(0, 25)),
        (5, make_random_text(0, 25)),
        (6, "éclair İstanbul"),
    ]
    rows = [
        *make_edge_case_documents(),
        *[
            (100 + seed, make_random_text(seed, 60, 2).replace("a a", "A, a"))
            for seed in range(30)
        ],
    ]
    docs_df = documents(spark, rows)
    automaton = build_benchmark_automaton(table(spark, BENCHMARK_ITEM_TYPES, items))
    marked_df = mark_contamination(docs_df, automaton)
    assert marked_df.columns == docs_df.columns
    actual = records(marked_df.select("text", "contamination"))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["contamination"] == brute_force_contamination(row["text"], items)


def test_spans_use_original_text_offsets_and_include_answer_matches(spark):
    benchmark_df = table(
        spark,
        BENCHMARK_ITEM_TYPES,
        [(1, "What colour is the café door?", "Deep sea-green")],
    )
    text = "🙂🙂 WHAT   colour\nis the café door!? Not indeep sea green; but (deep, SEA green)."
    automaton = build_benchmark_automaton(benchmark_df, text_cols=["text", "answer"])
    (spans,) = values(
        mark_contamination(documents(spark, [(1, text)]), automaton),
        "contamination.spans",
    )
    passages = [text[span["start"] : span["end"]] for span in spans]
    assert passages == ["WHAT   colour\nis the café door", "deep, SEA green"]


def test_ignores_overlap_shorter_than_ngram_size(spark):
    automaton = build_benchmark_automaton(
        table(spark, BENCHMARK_ITEM_TYPES, [(1, make_random_text(1, 30))])
    )
    docs_df = documents(
        spark, [(1, make_random_text(1, 9)), (2, make_random_text(1, 10)), (3, None)]
    )
    assert values(drop_contaminated(docs_df, automaton), "doc_id", "`a.b`") == [
        (1, "a.b"),
        (3, "a.b"),
    ]


def test_handles_empty_tables(spark):
    empty_automaton = build_benchmark_automaton(table(spark, BENCHMARK_ITEM_TYPES, []))
    assert values(
        drop_contaminated(documents(spark, [(1, "some words")]), empty_automaton),
        "doc_id",
    ) == [1]
    assert mark_contamination(documents(spark, []), empty_automaton).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=12),
    st.integers(0, 500),
)
def test_automaton_finds_all_pattern_occurrences(patterns, n_words):
    lengths = np.array(list(map(len, patterns)), int)
    words = np.random.default_rng(n_words).integers(-1, 3, n_words)
    automaton, terminal_states = Automaton.build(
        np.array(sum(patterns, []), int), lengths.cumsum() - lengths, lengths, 3
    )
    assert sorted(zip(*automaton.matches(words), strict=True)) == sorted(
        {
            (start, start + len(pattern), state)
            for pattern, state in zip(patterns, terminal_states, strict=True)
            for start in range(n_words)
            if words[start : start + len(pattern)].tolist() == pattern
        }
    )


def test_large_benchmark_scans_corpus_once_without_shuffle_or_write(
    spark, tmp_path, capsys
):
    items = [
        (item_id, make_random_text(item_id, 60, 50_000)) for item_id in range(10_000)
    ]
    contaminated_rows = [
        (
            100 + index,
            f"{make_random_text(index, 30)} {items[index * 997][1][40:]}. {items[index][1][:99]}",
        )
        for index in range(10)
    ]
    rows = [
        row for row in make_edge_case_documents() if len(row[1] or "") < 1000
    ] + contaminated_rows
    write_table(tmp_path, "benchmark", BENCHMARK_ITEM_TYPES, items)
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    with patch.object(DataFrameWriter, "parquet") as mock_write:
        (report_df := jobs.benchmark_contamination(spark, tmp_path)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan"),
        plan.count("EvalPython"),
        "Exchange" in plan,
        mock_write.called,
    ) == (1, 1, False, False)

    expected = []
    item_vocabs = [set(item_text.split()) for _, item_text in items]
    for doc_id, text in rows:
        words = set(WORD_PATTERN.findall(lower(text)))
        contamination = brute_force_contamination(
            text,
            [
                item
                for item, vocab in zip(items, item_vocabs, strict=True)
                if vocab & words
            ],
        )
        item_ids = contamination["item_ids"]
        expected.append(
            (
                doc_id,
                contamination["n_words"],
                contamination["n_hit"],
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(item_ids),
            )
        )
    assert values(report_df) == sort_rows(expected) and sum(
        row[-1] for row in expected
    ) == len(contaminated_rows)


def test_rejects_benchmark_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        build_benchmark_automaton(
            table(spark, BENCHMARK_ITEM_TYPES, [(1, make_random_text(1, 30))]),
            max_bytes=1000,
        )
