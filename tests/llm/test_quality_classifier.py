"""Test the quality classifier on held-out labels and the site priors on synthetic hosts of known quality."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jobs
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.fault_model import fit_fault_model, build_weighted_examples
from shelfcast.llm.quality_classifier import (
    drop_low_quality,
    pool_by_site,
    score_quality,
    extract_url_site,
)
from shelfcast.llm.rows import sample_labelled_docs
from tests.compare import records, values
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_rows,
    table,
    write_table,
)


def get_site_columns() -> list:
    return [F.col("source"), F.col("lang")]


@pytest.fixture(scope="module")
def labels(spark, sample_dir):
    return Corpus(spark, sample_dir).labels.selectExpr(
        "doc_id",
        "quality = 0 AS junk",
        "toxic = 1 AS toxic",
        "pmod(hash(doc_id), 3) = 0 AS held_out",
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir, labels):
    return fit_fault_model(
        Corpus(spark, sample_dir).documents,
        labels.where("NOT held_out").drop("held_out"),
    )


def test_classifies_held_out_documents(spark, sample_dir, labels, model):
    scores_df = score_quality(
        Corpus(spark, sample_dir).documents, model, *get_site_columns()
    )
    is_junk, is_toxic, is_kept = np.array(
        values(
            scores_df.join(labels.where("held_out"), "doc_id"), "junk", "toxic", "kept"
        )
    ).T
    assert is_kept[~is_junk & ~is_toxic].mean() > 0.97
    assert is_kept[is_junk].mean() < 0.1 and is_kept[is_toxic].mean() < 0.2


def test_site_priors_improve_weak_classifier_and_shrink_sparse_sites(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"host": rng.zipf(1.4, 30_000) % 2000, "path": rng.integers(3, size=30_000)}
    )
    log_odds = (
        rng.normal(0, 2, 2000)[pdf.host]
        + rng.normal(0, 1.5, (2000, 3))[pdf.host, pdf.path]
    )
    pdf["good"] = rng.random(len(pdf)) < 1 / (1 + np.exp(-log_odds))
    pdf["text_quality"] = 1 / (1 + np.exp(-2 * rng.normal(2.0 * pdf.good - 1)))
    input_df = spark.createDataFrame(pa.table(pdf.astype({"host": str, "path": str})))
    pooled_pdf = pool_by_site(input_df).toArrow().to_pandas()

    error_rates = {
        name: ((pooled_pdf[name] > 0.5) != pooled_pdf.good).mean()
        for name in ("text_quality", "quality")
    }
    assert error_rates["quality"] < 0.85 * error_rates["text_quality"]
    by_host = pooled_pdf.groupby("host").text_quality
    global_mean = pooled_pdf.text_quality.mean()
    n_others = by_host.transform("size") - 1
    leave_one_out_mean = (by_host.transform("sum") - pooled_pdf.text_quality) / n_others
    host_weight = (
        ((pooled_pdf.host_quality - global_mean) / (leave_one_out_mean - global_mean))
        .groupby(n_others)
        .median()
    )
    np.testing.assert_allclose(
        pooled_pdf.path_quality[n_others == 0], global_mean, atol=1e-6
    )
    assert (
        0 < host_weight[1] < host_weight[2] < host_weight[5] < 0.9
        and host_weight.iloc[-1] > 0.99
    )


def test_pooling_is_noop_without_between_site_variance(spark):
    columns = [
        "string(id % 5) AS host",
        "string(id % 2) AS path",
        "id div 10 / 40 AS text_quality",
    ]
    input_df = spark.range(400).selectExpr(*columns)
    assert pool_by_site(input_df).where("abs(quality - text_quality) > 1e-5").isEmpty()


def test_extract_url_site(spark):
    urls = [
        "https://WWW.Example.com/en/a/b?x=1",
        "http://blog.example.org/page.html",
        "not a url",
        None,
    ]
    host, path = extract_url_site("url")
    sites_df = table(spark, {"url": pa.string()}, [(url,) for url in urls]).select(
        host.alias("host"), path.alias("path")
    )
    assert values(sites_df) == [
        (None, None),
        (None, None),
        ("blog.example.org", ""),
        ("example.com", "en"),
    ]


def test_scores_all_edge_case_rows(spark, sample_dir, model):
    texts = [
        *make_edge_case_documents(),
        *[
            (100 + row["doc_id"], row["text"])
            for row in read_rows(sample_dir, "documents")[:20]
        ],
    ]
    rows = [
        (doc_id, text, "en" if text else None, f"s{doc_id % 3}" if doc_id else None)
        for doc_id, text in texts
    ]
    docs_df = documents(spark, rows)
    scores_df = score_quality(docs_df, model, *get_site_columns())
    assert scores_df.where("quality BETWEEN 0 AND 1").count() == len(rows)
    assert scores_df.where(
        "host IS NULL AND abs(quality - text_quality) > 1e-5"
    ).isEmpty()
    filtered_df = drop_low_quality(docs_df, model, *get_site_columns())
    assert filtered_df.columns == docs_df.columns
    assert (
        values(filtered_df, "doc_id") == values(scores_df.where("kept"), "doc_id") != []
    )


def test_untrained_model_keeps_all_documents(spark, labels):
    untrained_model = fit_fault_model(documents(spark, []), labels.drop("held_out"))
    assert values(
        score_quality(
            documents(spark, [(1, None)]), untrained_model, *get_site_columns()
        ),
        "kept",
    ) == [True]
    assert score_quality(
        documents(spark, []), untrained_model, *get_site_columns()
    ).isEmpty()


def test_example_weights_ignore_shared_footer_and_downweight_near_duplicates(spark):
    unrelated_texts = [
        f"{make_random_text(seed, 40)} {make_random_text(0, 60)}"
        for seed in range(1, 201)
    ]
    near_duplicates = [f"{make_random_text(500, 200)} copy{i}" for i in range(8)]
    docs_df = documents(spark, list(enumerate([*unrelated_texts, *near_duplicates])))
    examples_df = build_weighted_examples(
        docs_df, docs_df.selectExpr("doc_id", "false AS junk"), 1000, "doc_id", "text"
    )
    assert values(examples_df, "weight") == [1 / 8] * 8 + [1] * 200


def test_labelled_sample_respects_limit_and_is_uniform(spark):
    docs_df = spark.range(9000).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, NULL, id % 2 = 0) AS junk"
    )
    sampled_ids = values(
        sample_labelled_docs(docs_df, labels_df, 300, "doc_id", "text"), "doc_id"
    )
    assert len(set(sampled_ids)) == 300 and all(doc_id % 9 for doc_id in sampled_ids)
    assert np.histogram(sampled_ids, 3, (0, 9000))[0].min() > 70
    assert (
        values(
            sample_labelled_docs(
                docs_df.repartition(3), labels_df.repartition(5), 300, "doc_id", "text"
            ),
            "doc_id",
        )
        == sampled_ids
    )
    assert (
        build_weighted_examples(docs_df, labels_df, 40, "doc_id", "text").count() == 40
    )


def compute_reference_posteriors(sites: list[tuple], probs: list[float]) -> list[tuple]:
    """Return the host, path and document quality for each document, using a standard nested ANOVA."""
    host_probs = defaultdict(list)
    path_probs = defaultdict(list)
    n = len(probs)
    global_mean = np.mean(probs)
    for site, prob in zip(sites, probs, strict=True):
        host_probs[site[0]].append(prob)
        path_probs[site].append(prob)
    within_var = sum(len(group) * np.var(group) for group in path_probs.values()) / (
        n - len(path_probs)
    )
    ss_path = sum(
        len(group) * (np.mean(group) - np.mean(host_probs[host])) ** 2
        for (host, _), group in path_probs.items()
    )
    ss_host = sum(
        len(group) * (np.mean(group) - global_mean) ** 2
        for group in host_probs.values()
    )
    nested_size = sum(
        len(group) ** 2 / len(host_probs[host])
        for (host, _), group in path_probs.items()
    )
    path_size, host_size = (
        sum(len(group) ** 2 for group in level.values()) / n
        for level in (path_probs, host_probs)
    )
    path_var = (ss_path - (len(path_probs) - len(host_probs)) * within_var) / (
        n - nested_size
    )
    host_var = (
        ss_host
        - (len(host_probs) - 1) * within_var
        - (nested_size - path_size) * path_var
    ) / (n - host_size)
    prior_strengths = max((within_var + path_var) / host_var, 1), max(
        within_var / path_var, 1
    )

    def clipped_odds(prob: float, eps: float) -> float:
        return min(max(prob, eps), 1 - eps) / (1 - min(max(prob, eps), 1 - eps))

    posteriors = []
    for site, prob in zip(sites, probs, strict=True):
        priors = [global_mean]
        for group, strength in zip(
            (host_probs[site[0]], path_probs[site]), prior_strengths, strict=True
        ):
            priors.append(
                (math.fsum(group) - prob + strength * priors[-1])
                / (len(group) - 1 + strength)
            )
        posteriors.append(
            (
                *priors[1:],
                1
                / (
                    1
                    + clipped_odds(global_mean, 0.02)
                    / clipped_odds(priors[2], 0.02)
                    / clipped_odds(prob, 1e-9)
                ),
            )
        )
    return posteriors


def test_job_matches_reference_posteriors(spark, sample_dir, tmp_path):
    rng = np.random.default_rng(0)
    labels = read_rows(sample_dir, "labels")
    junk_ids = {row["doc_id"] for row in labels if not row["quality"]}
    # Concentrate junk documents on a few synthetic hosts, and on one path of each.
    rows = [
        (
            row["doc_id"],
            row["text"],
            *map(str, rng.integers((1, 3) if row["doc_id"] in junk_ids else (3, 14))),
        )
        for row in read_rows(sample_dir, "documents")
    ]
    write_table(
        tmp_path,
        "labels",
        dict.fromkeys(labels[0], pa.int64()),
        [tuple(row.values()) for row in labels],
    )
    scores_df = jobs.document_quality(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    scored_rows = sorted(records(scores_df), key=lambda row: row["doc_id"])
    probs = [
        (1 - row["junk_chance"]) * (1 - row["toxic_chance"]) for row in scored_rows
    ]
    expected = compute_reference_posteriors(
        [(source, lang) for _, _, lang, source in sorted(rows)], probs
    )
    actual = [
        (row["host_quality"], row["path_quality"], row["quality"])
        for row in scored_rows
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    assert (
        [row["kept"] for row in scored_rows]
        == [posterior >= 0.5 for *_, posterior in expected]
        != [prob >= 0.5 for prob in probs]
    )


def test_pages_are_scored_by_url_host_and_first_path_segment(spark, sample_dir):
    scores_df = jobs.page_quality(spark, sample_dir).where("quality BETWEEN 0 AND 1")
    split_urls = sorted(
        (row["page_id"], row["url"].split("/"))
        for row in read_rows(sample_dir, "pages")
    )
    expected = [
        (page_id, parts[2].lower().removeprefix("www."), parts[3])
        for page_id, parts in split_urls
    ]
    assert values(scores_df, "page_id", "host", "path") == expected
