"""Test source mixing against targets from an iterative reference allocation."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.mixing import allocate_copies, assign_cyclic_weights, mix_sources
from shelfcast.llm.text import word_count
from tests.compare import values
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    read_rows,
    split_words,
    table,
)

WEIGHT_TYPES = {"source": pa.string(), "weight": pa.float64()}


def brute_force_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows: list[tuple]) -> None:
    """Assert that each source meets its target, given rows of ``(source, size, source_size, target, copies)``."""
    by_source = {
        source: [row[1:] for row in rows if row[0] == source]
        for source in {row[0] for row in rows}
    }
    targets = brute_force_targets(
        {
            source: sum(row[0] for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        sizes, source_sizes, actual_targets, copies = np.array(source_rows).T
        assert set(source_sizes) == {sizes.sum()} and actual_targets == pytest.approx(
            targets[source]
        )
        assert abs(sizes @ copies - targets[source]) <= sizes.max() / 2
        assert set(copies) <= {0, 1, 2} and np.ptp(copies) <= 1


def test_job_meets_targets_on_sample_data(spark, sample_dir):
    mix_df = jobs.source_mix(spark, sample_dir)
    expected_sizes = sorted(
        (row["doc_id"], len(split_words(row["text"])))
        for row in read_rows(sample_dir, "documents")
    )
    assert (
        values(mix_df.where("taken = size * copies"), "doc_id", "size")
        == expected_sizes
    )
    assert_meets_targets(
        values(mix_df, "source", "size", "source_size", "target", "copies")
    )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, configured):
    sources = ["b", "B", "é", "", None, "\uffff", "🙂"]
    rows = [
        (doc_id, text, None, sources[i % 7])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    rows += [
        (100 + i, make_random_text(i, 20 + 7 * i), None, sources[i % 5])
        for i in range(200)
    ] + [(99, "", None, "bare")]
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    allocated_df = allocate_copies(docs_df, weights_df, word_count("text")).select(
        "doc_id", "text", "source", "mix.*"
    )
    assert_meets_targets(values(allocated_df.drop("doc_id", "text")))

    expected = [
        (doc_id, text)
        for doc_id, text, n in values(allocated_df, "doc_id", "text", "copies")
        for _ in range(n)
    ]
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    mix_df = mix_sources(docs_df.repartition(3), weights_df, word_count("text"))
    assert (mix_df.columns, values(mix_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(expected),
    )


def test_inclusion_is_proportional_to_priority_and_sample_size_is_fixed(spark):
    columns = [
        "id AS doc_id",
        "if(id < 16000, 'a', 'unlisted') AS source",
        "id % 4 AS score",
    ]
    docs_df = spark.range(20_000).selectExpr(*columns)
    weights_df = table(spark, WEIGHT_TYPES, [("a", 1.0), ("a", None), ("absent", 9.0)])
    allocated_df = allocate_copies(
        docs_df, weights_df, F.lit(1), priority=F.col("score"), budget=0.3
    )
    pdf = pd.DataFrame(
        values(allocated_df, "source", "score", "mix.copies"),
        columns=["source", "score", "copies"],
    )
    assert pdf.groupby("source").copies.sum().to_dict() == {"a": 6000, "unlisted": 0}
    inclusion_rates = pdf[pdf.source == "a"].groupby("score").copies.mean()
    np.testing.assert_allclose(inclusion_rates, [0, 0.25, 0.5, 0.75], atol=0.025)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), word_count("text")
    ).isEmpty()
