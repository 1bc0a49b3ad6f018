"""Test line deduplication against a brute-force in-memory implementation."""

import math
import random
import string
from collections import defaultdict

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.line_dedup import drop_repeated_lines
from tests.compare import values
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    lower,
    make_edge_case_documents,
    sort_rows,
    sha256,
    write_table,
)

LINES = [
    "All rights reserved",
    "\t all RIGHTS reserved \r",
    "all  rights reserved",
    "\u00a0all rights reserved",
    "Écrit par la rédaction",
    "écrit par LA rédaction",
    "ÉCRIT par la rédaction",
    "123456789",
    "1234567890",
    "🙂" * 9,
    "",
]


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower(line.strip(string.whitespace))

    split_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for rank, _, lines in split_docs:
        for line in lines:
            ranks_by_line[normalize_line(line)].add(rank)
    min_rank_by_line = {
        line: min(ranks)
        for line, ranks in ranks_by_line.items()
        if len(line) >= 10 and len(ranks) >= min_documents
    }
    result = []
    for rank, doc_id, lines in split_docs:
        dropped_indices = [
            i
            for i, line in enumerate(lines)
            if min_rank_by_line.get(normalize_line(line), rank) != rank
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        result.append((doc_id, deduped_text, len(lines), dropped_indices))
    return sort_rows(result)


@pytest.mark.parametrize("min_documents", [2, 9])
def test_deduplicated_texts_match_brute_force(spark, min_documents):
    rng = random.Random(0)
    rows = [
        *make_edge_case_documents(),
        *[
            (200 - i, "\n".join(rng.choices(LINES, k=rng.randrange(8))))
            for i in range(30)
        ],
    ]
    assert values(
        drop_repeated_lines(documents(spark, rows), min_documents)
    ) == brute_force_line_dedup(rows, min_documents)


def test_lowest_doc_id_keeps_all_occurrences(spark):
    text = "a notice that repeats\nshort\nA NOTICE THAT REPEATS"
    deduped_df = drop_repeated_lines(documents(spark, [(7, text), (5, text)]))
    assert values(deduped_df) == [(5, text, 3, []), (7, "short", 3, [0, 2])]


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_and_uses_spillable_join(spark, tmp_path, capsys):
    rng = random.Random(1)
    rows = [
        *make_edge_case_documents(),
        *[(100 + i, "\n".join(rng.choices(LINES, k=i % 6))) for i in range(40)],
    ]
    report_df = jobs.repeated_lines(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    expected = [
        (doc_id, n_lines, len(dropped), sha256(text))
        for doc_id, text, n_lines, dropped in brute_force_line_dedup(rows, 2)
    ]
    assert values(report_df) == sort_rows(expected)
    report_df.explain()
    assert "HashJoin" not in capsys.readouterr().out
