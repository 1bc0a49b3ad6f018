"""Test the corpus pipeline on sample documents with injected bad records. The injected texts are synthetic."""

import re
import shutil
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.__main__ import main
from shelfcast.llm.tokenizer import DEFAULT_FILE
from shelfcast.sources.tables import Outputs
from tests.compare import values
from tests.failures import SimulatedCrash, get_file_mtimes, crash_during_write
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    read_rows,
    tokenizer_path,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_drop_injected_records_and_run_resumes_after_crash(
    spark, sample_dir, tmp_path
):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    clean_ids = [
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    ]
    texts = [
        text
        for text in (docs_by_id[doc_id]["text"] for doc_id in clean_ids)
        if 2000 < len(text) < 4000
    ]
    reversed_texts = [" ".join(text.split()[::-1]) for text in texts]
    bad_texts_by_stage = {
        "quality": [
            "### $$$ %%% buy " * 80,
            f"{reversed_texts[0]} you stupid idiot, worthless scum",
        ],
        "near_duplicates": [texts[1], f"{texts[2]} and a few more words"],
        "decontamination": [
            f"{reversed_texts[3]} {read_rows(sample_dir, 'benchmark')[0]['text']}"
        ],
    }
    injected_ids = {
        text: 10**9 + i
        for i, text in enumerate(
            [*sum(bad_texts_by_stage.values(), []), reversed_texts[4]]
        )
    }
    rows = [
        *docs_by_id.values(),
        *[
            {**docs_by_id[clean_ids[0]], "doc_id": doc_id, "text": text}
            for text, doc_id in injected_ids.items()
        ],
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)

    output_dir = tmp_path / "out"
    with crash_during_write("decontamination"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, tmp_path, output_dir)
    mtimes_before_resume = get_file_mtimes(output_dir / "near_duplicates")
    result_df = corpus_pipeline.run(spark, tmp_path, output_dir)
    assert get_file_mtimes(output_dir / "near_duplicates") == mtimes_before_resume

    ids_by_stage = {
        name: values(Outputs(spark, output_dir).table(name).read(), "doc_id")
        for name in STAGES
    }
    remaining_ids = set(injected_ids.values())
    for name, bad_texts in bad_texts_by_stage.items():
        remaining_ids -= {injected_ids[text] for text in bad_texts}
        assert (
            set(ids_by_stage[name]) & set(injected_ids.values()) == remaining_ids
        ), name
    assert len(set(clean_ids) & set(ids_by_stage["quality"])) > 0.98 * len(clean_ids)
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"]) and len(
        ids_by_stage["mixing"]
    ) > len(ids_by_stage["decontamination"])
    assert values(result_df, "doc_id") == ids_by_stage["mixing"]
    assert list(output_dir.glob("tokens/*.records"))


def test_changed_input_or_rebuilt_stage_invalidates_downstream_stages(
    spark, tmp_path, monkeypatch
):
    def write_input(name: str, *ids: int) -> None:
        pq.write_table(pa.table({"doc_id": list(ids)}), tmp_path / f"{name}.parquet")

    def run_pipeline(*stage_names: str) -> tuple[list[int], int]:
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, lambda _, df, __: df) for name in stage_names],
        )
        result_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
        return values(result_df, "doc_id"), len(
            Outputs(spark, tmp_path / "out").table("last").writes()
        )

    for name in ("documents", "labels", "benchmark"):
        write_input(name, 1)
    assert run_pipeline("first", "last") == run_pipeline("first", "last") == ([1], 1)
    write_input("documents", 1, 2)
    with crash_during_write("last"), pytest.raises(SimulatedCrash):
        run_pipeline("first", "last")
    assert run_pipeline("first", "last") == ([1, 2], 2)
    write_input("benchmark", 3, 4)
    assert run_pipeline("first", "last") == ([1, 2], 3)
    assert run_pipeline("first", "added", "last") == ([1, 2], 4)


def test_tokenizer_or_parameter_change_rebuilds_only_affected_stages(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(tokenizer_file: str) -> tuple[list[int], list[int]]:
        shutil.copyfile(tokenizer_file, tmp_path / DEFAULT_FILE)
        n_tokens = values(
            corpus_pipeline.run(spark, tmp_path, tmp_path / "out"), "n_tokens"
        )
        return n_tokens, [
            len(Outputs(spark, tmp_path / "out").table(name).writes())
            for name, _ in stages
        ]

    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pa.table({"doc_id": [1], "text": ["a\n\n\nb"]}),
            tmp_path / f"{name}.parquet",
        )
    stages = [
        *[(name, lambda _, df, __: df) for name in ("quality", "mixing")],
        corpus_pipeline.STAGES[-1],
    ]
    byte_tokenizer = tokenizer_path()
    word_tokenizer = tokenizer_path("word_bpe_49k.json")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert (
        run_pipeline(byte_tokenizer) == run_pipeline(byte_tokenizer) == ([5], [1, 1, 1])
    )
    assert run_pipeline(word_tokenizer) == ([3], [1, 1, 2])
    monkeypatch.setitem(corpus_pipeline.PARAMETERS, "mixing", {"weights": (1, 1)})
    assert run_pipeline(word_tokenizer) == ([3], [1, 2, 3])


def test_stages_keep_expected_edge_case_rows(spark, sample_dir):
    def run_stage(name: str, rows: list[tuple]) -> list[tuple]:
        return values(
            STAGES[name](spark, documents(spark, rows), sample_dir), "doc_id", "text"
        )

    clean_ids = {
        row["doc_id"]
        for row in read_rows(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in clean_ids
    ]
    clean_texts, junk_text = [
        text for text in texts if len(text) > 2000
    ], "### $$$ %%% buy " * 80
    clean_rows = [(None, clean_texts[0]), (1, clean_texts[1]), (1, clean_texts[1])]
    assert (
        run_stage(
            "quality",
            [
                *clean_rows,
                (None, junk_text),
                (1, junk_text),
                (2, junk_text),
                (2, junk_text),
            ],
        )
        == clean_rows
    )

    edge_cases = make_edge_case_documents()
    duplicates = [
        (3, " one two\n"),
        (11, make_random_text(1, 80)),
        (None, make_random_text(1, 80)),
    ]
    assert run_stage("near_duplicates", edge_cases) == sort_rows(
        row for row in edge_cases if row not in duplicates
    )
    leaked_text = read_rows(sample_dir, "benchmark")[0]["text"].upper()
    assert run_stage(
        "decontamination",
        [*edge_cases, (None, leaked_text), (edge_cases[0][0], leaked_text)],
    ) == sort_rows(edge_cases)

    # A single source is upsampled 1.5x: every row appears at least once, and some twice.
    input_counts = Counter(edge_cases)
    output_counts = Counter(run_stage("mixing", edge_cases))
    assert output_counts.keys() == input_counts.keys() and {
        output_counts[row] / input_counts[row] for row in input_counts
    } == {1, 2}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, sample_dir, name):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = STAGES[name](spark, docs_df, sample_dir)
    if name == "token_records":
        assert values(result_df, "doc_id") == values(docs_df, "doc_id")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
    assert STAGES[name](spark, documents(spark, []), sample_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [jobs.repeated_lines, jobs.quality_rules, jobs.source_mix, jobs.formatted_chats],
)
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|ExistingRDD", capsys.readouterr().out
    )


def test_jobs_run_from_cli(spark, sample_dir, tmp_path):
    main(
        [
            "formatted_chats",
            "token_counts",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path),
        ]
    )
    outputs = Outputs(spark, tmp_path)
    assert outputs.table("results/token_counts").read().count() == len(
        read_rows(sample_dir, "documents")
    )
    assert outputs.table("token_counts").exists()
